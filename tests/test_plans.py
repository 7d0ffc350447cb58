"""Plan shapes: keep-one limits rows before the shuffle, no Python in relational jobs, no cartesian joins."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from lifebook.operators.cases import claim_benefit
from lifebook.plans import claims as PC
from lifebook.plans import underwriting as PU

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapCoGroupsInPandas")
RELATIONAL = [PC.claim_cases, PC.claim_sla, PC.claimability, PC.claims_at_risk, PC.claim_triage, PC.claims_inbox,
              PC.requirement_analytics, PC.metric_cycle_time, PU.uw_cases, PU.uw_triage, PU.uw_inbox]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_relational_jobs_stay_in_the_jvm(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)
    assert "CartesianProduct" not in text


def test_keep_one_limits_before_the_shuffle(spark, sf0001):
    text = plan_text(PC.conform_claim(spark, sf0001))
    assert "WindowGroupLimit" in text


def test_rules_join_on_an_equi_key(spark, sf0001):
    text = plan_text(PC.rule_results(spark, sf0001))
    assert "BroadcastNestedLoopJoin" not in text
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text


def test_case_view_reads_no_document_text(spark, sf0001):
    text = plan_text(PC.claim_cases(spark, sf0001))
    assert "doc_id" in text
    assert "parsed_text" not in text


def test_bundles_move_document_texts_once(spark, sf0001, capsys):
    keys = PC.conform_claim(spark, sf0001).select("claim_no")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        PC.claim_bundle_for(spark, sf0001, keys).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[.*parsed_text.*", capsys.readouterr().out)
    assert len(moved) == 1


def test_a_policy_with_many_claims_is_split(spark):
    few = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k"}
    before = {k: spark.conf.get(k, None) for k in few}
    claim = spark.range(0, 40_000, 1, 8).select(
        F.format_string("C%d", "id").alias("claim_no"), F.when(F.col("id") % 3 > 0, "P0").otherwise(F.format_string("P%d", "id")).alias("policy_no"),
        F.lit("death").alias("claim_type"))
    benefit = spark.range(0, 40_000, 3).select(
        F.format_string("B%d", "id").alias("benefit_id"), F.format_string("P%d", "id").alias("policy_no"), F.lit("death").alias("benefit_type"),
        F.lit(1.0).alias("sum_assured"), F.lit("in_force").alias("status"), F.lit("").alias("loadings"), F.lit("").alias("exclusions"))
    try:
        for k, v in few.items():
            spark.conf.set(k, v)
        paid = claim_benefit(claim, benefit)
        assert len(paid.collect()) == 40_000
        assert "skew=true" in plan_text(paid)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("job", [PC.claim_cases, PC.claim_benefit, PC.claim_flags, PC.risk_histogram],
                         ids=lambda j: j.__name__)
def test_building_a_plan_runs_nothing(spark, sf0001, job):
    spark.sparkContext.setJobGroup("planning", "building a plan")
    try:
        job(spark, sf0001)
        started = spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(started) == 0


@pytest.mark.parametrize("job,tables", [(PC.risk_histogram, {"claim"}), (PC.facet_values, {"claim"}), (PC.claims_by_province, {"claim", "life"}),
                                        (PC.paid_sum_assured, {"claim", "benefit"})], ids=lambda j: getattr(j, "__name__", ""))
def test_reports_read_only_what_they_need(spark, sf0001, job, tables):
    files = {f.rsplit("/", 1)[-1].removesuffix(".parquet") for f in job(spark, sf0001).inputFiles()}
    assert files == tables
