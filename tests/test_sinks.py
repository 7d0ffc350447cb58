"""Sinks write, read back and rerun to the same result; nothing half-written is visible."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lifebook.operators import conform as K
from lifebook.plans import claims as PC
from lifebook.plans import pipelines as PP
from lifebook.schemas import CLAIM_TABLES
from lifebook.sources import landing, tables
from lifebook.sources.raw import read_raw
from tests.frames import spark_rows


def test_land_twice_gives_same_tables(spark, sf0001, tmp_path):
    target = str(tmp_path / "bronze")
    first = {r.table_name: r.n_rows for r in landing.land_tables(spark, sf0001, target, CLAIM_TABLES).collect()}
    second = {r.table_name: r.n_rows for r in landing.land_tables(spark, sf0001, target, CLAIM_TABLES).collect()}
    assert first == second
    assert first == {t: read_raw(spark, sf0001, t).count() for t in CLAIM_TABLES}
    assert spark_rows(tables.read_table(spark, target, "claim")) == spark_rows(read_raw(spark, sf0001, "claim"))


def test_uncommitted_run_is_invisible(spark, sf0001, tmp_path):
    root = str(tmp_path / "t")
    tables.publish(read_raw(spark, sf0001, "policy"), root, "policy")
    committed = tables.current_version(spark, root, "policy")
    read_raw(spark, sf0001, "policy").limit(3).write.parquet(f"{root}/policy/run=zzzz-unfinished")
    assert tables.current_version(spark, root, "policy") == committed


def test_publish_layers_registers_views(spark, sf0001, tmp_path):
    counts = {(r.object_name, r.layer): r.n_rows for r in PP.publish_claim_layers(spark, sf0001).collect()}
    assert counts[("claim", "silver")] == counts[("claim_cases", "gold")] == counts[("claim_sla", "gold")]
    assert spark.table("claim_cases").count() == counts[("claim_cases", "gold")]
    assert {n for n, layer in counts if layer == "gold"} == {
        "claim_cases", "claim_sla", "decision_split", "claims_at_risk", "claim_funnel", "requirement_analytics"}


def test_stored_tables_are_counted_while_written(spark, sf0001, tmp_path):
    # Made-up claims: one comes twice, one has no number.
    claims = read_raw(spark, sf0001, "claim").limit(3)
    tables.publish(claims.union(claims).union(claims.limit(1).withColumn("claim_no", F.lit(None).cast("string"))), str(tmp_path), "claim")
    tables.publish(read_raw(spark, sf0001, "policy").filter("false"), str(tmp_path), "policy")
    silver = {"claim": ("claim", K.conform_claim), "policy": ("policy", K.conform_policy)}
    counts = landing.publish_layers(spark, str(tmp_path), str(tmp_path / "silver"), silver, {"kinds": lambda s: s["claim"].select("claim_type")})
    n = claims.select("claim_no").distinct().count()
    assert [tuple(r) for r in counts.collect()] == [("claim", "silver", n), ("policy", "silver", 0), ("kinds", "gold", n)]
    read = [f for f in counts.inputFiles() if "/silver/" in f]
    assert read and all("/claim/" in f for f in read)


def test_append_actions_rejects_unknown_kinds(spark, tmp_path):
    # Made-up assessor actions for the test.
    actions = spark.createDataFrame(
        [("C1", "assessor", "accept_synopsis", None), ("C2", "assessor", "delete_claim", "x"),
         ("C3", "lead", "record_referral", "fraud desk"), ("C4", "assessor", None, None)],
        "claim_no string, user_role string, action string, payload string",
    )
    target = str(tmp_path / "log")
    rejected = {r.claim_no for r in landing.append_actions(actions, target).collect()}
    assert rejected == {"C2", "C4"}
    landing.append_actions(actions, target)
    log = landing.read_actions(spark, target)
    assert log.count() == 4
    assert log.filter(F.col("payload").isNull()).count() == 0
    assert log.select("event_id").distinct().count() == 4


def test_merge_same_batch_twice_changes_nothing(spark, sf0001):
    raw = read_raw(spark, sf0001, "claim")
    stored = K.conform_claim(raw.filter(F.col("state").isin("initiated", "lodged")))
    batch = raw.filter(~F.coalesce(F.col("state").isin("initiated", "lodged"), F.lit(False)))
    merged = K.merge_claim_snapshots(stored, batch)
    assert spark_rows(merged.drop("action")) == spark_rows(K.conform_claim(raw))
    again = K.merge_claim_snapshots(merged.drop("action"), batch)
    assert {r.action for r in again.select("action").distinct().collect()} == {"unchanged"}
    assert {r.action for r in merged.select("action").distinct().collect()} <= {"inserted", "updated", "unchanged"}


def test_case_pack_export_is_partitioned(spark, sf0001, tmp_path):
    root = str(tmp_path / "exports")
    out = PP.case_pack_export(spark, sf0001, target=root)
    first = spark_rows(out)
    assert len(first) == PC.claim_cases(spark, sf0001).count()
    assert any(name.startswith("claim_type=") for name in os.listdir(f"{root}/case_pack"))
    again = PP.case_pack_export(spark, sf0001, target=root)
    assert spark_rows(again) == first


def test_quarantine_counts_match_report(spark, odd_dir):
    report = {(r.table_name, r.rule): r.n_failed for r in PP.claim_expectation_report(spark, odd_dir).collect()}
    quarantined = PP.quarantine_claim_rows(spark, odd_dir).groupBy("table_name", "rule").count().collect()
    got = {(r.table_name, r.rule): r["count"] for r in quarantined}
    assert {k: v for k, v in report.items() if v} == got


def test_jobs_over_stored_silver_equal_jobs_over_raw(spark, sf0001, tmp_path):
    from lifebook.plans.books import ClaimsBook
    from lifebook.plans.pipelines import CLAIM_SILVER

    silver = str(tmp_path / "silver")
    for name, (raw_name, conform) in CLAIM_SILVER.items():
        tables.publish(conform(read_raw(spark, sf0001, raw_name)), silver, name)
    stored, raw = ClaimsBook(spark, sf0001, silver=silver), ClaimsBook(spark, sf0001)
    assert spark_rows(stored.cases) == spark_rows(raw.cases)
    assert spark_rows(stored.claimability) == spark_rows(raw.claimability)


def test_merge_into_updates_the_stored_table(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    raw = read_raw(spark, sf0001, "claim")
    tables.publish(K.conform_claim(raw.filter(F.col("state") == "initiated")), root, "claim")
    batch = raw.filter(~F.coalesce(F.col("state") == "initiated", F.lit(False)))
    first = landing.merge_into(root, "claim", batch, K.merge_claim_snapshots)
    assert spark_rows(tables.read_table(spark, root, "claim")) == spark_rows(K.conform_claim(raw))
    assert spark_rows(first.drop("action")) == spark_rows(K.conform_claim(raw))
    again = landing.merge_into(root, "claim", batch, K.merge_claim_snapshots)
    assert {r.action for r in again.select("action").distinct().collect()} == {"unchanged"}
    assert spark_rows(tables.read_table(spark, root, "claim")) == spark_rows(K.conform_claim(raw))
