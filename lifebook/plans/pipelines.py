"""Batch pipelines over a folder of raw tables: landing, publishing, data rules and exports.

Output folders are new run folders under the shared checkpoint folder of the session
(`spark.checkpoint.dir`), so concurrent or repeated runs never collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.operators import cases as C
from lifebook.operators import conform as K
from lifebook.operators import expectations as X
from lifebook.operators import reports as A
from lifebook.operators import rules as R
from lifebook.plans import claims as PC
from lifebook.plans import underwriting as PU
from lifebook.plans.books import DEFAULT_AS_OF, report_date
from lifebook.schemas import CLAIM_TABLES, UW_TABLES
from lifebook.session import work_dir
from lifebook.sources import landing
from lifebook.sources.raw import read_raw


def land_claim_tables(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Land the seven raw claims tables as bronze tables."""
    return landing.land_tables(spark, path, target or work_dir(spark, "bronze-claims"), CLAIM_TABLES)


def land_uw_tables(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Land the five raw underwriting tables as bronze tables."""
    return landing.land_tables(spark, path, target or work_dir(spark, "bronze-uw"), UW_TABLES)


CLAIM_SILVER = {
    "policy": ("policy", K.conform_policy),
    "life": ("life", K.conform_life),
    "benefit": ("benefit", K.conform_benefit),
    "claim": ("claim", K.conform_claim),
    "claim_event": ("claim_event", K.conform_claim_event),
    "requirement": ("requirement", K.conform_requirement),
    "document": ("document", K.conform_document),
}


def claim_gold(as_of=DEFAULT_AS_OF) -> dict:
    """The claims serving views as functions of the stored silver tables."""
    return {
        "claim_cases": lambda s: C.claim_cases(s["claim"], s["policy"], s["life"], s["benefit"], s["requirement"],
                                               s["document"]),
        "claim_sla": lambda s: C.claim_sla(s["claim"], s["claim_event"]),
        "decision_split": lambda s: A.decision_split(s["claim"]),
        "claims_at_risk": lambda s: R.claims_at_risk(s["claim"], s["requirement"], as_of),
        "claim_funnel": lambda s: A.claim_funnel(s["claim"]),
        "requirement_analytics": lambda s: A.requirement_analytics(s["requirement"], s["claim"]),
    }


UW_SILVER = {
    "application": ("application", K.conform_application),
    "uw_life": ("uw_life", K.conform_uw_life),
    "uw_requirement": ("uw_requirement", lambda d: K.conform_uw_passthrough(d, "uw_requirement")),
    "bpm_task": ("bpm_task", lambda d: K.conform_uw_passthrough(d, "bpm_task")),
    "ntu": ("ntu", lambda d: K.conform_uw_passthrough(d, "ntu")),
}


def uw_gold(as_of=DEFAULT_AS_OF) -> dict:
    """The underwriting serving views as functions of the stored silver tables."""

    def cases(s):
        return C.uw_cases(s["application"], s["uw_life"], s["uw_requirement"], s["bpm_task"], s["ntu"], as_of)

    return {
        "uw_cases": cases,
        "uw_journey_split": lambda s: A.uw_journey_split(s["application"]),
        "uw_requirement_analytics": lambda s: A.uw_requirement_analytics(s["uw_requirement"]),
        "uw_ntu_funnel": lambda s: A.uw_ntu_funnel(s["ntu"]),
        "uw_at_risk": lambda s: A.uw_at_risk(cases(s)),
        "uw_workload": lambda s: A.uw_workload(cases(s)),
    }


def publish_claim_layers(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Land the claims tables, store silver and expose the claims serving views by name."""
    as_of = as_of or report_date(spark)
    bronze = work_dir(spark, "bronze-claims")
    landing.land_tables(spark, path, bronze, CLAIM_TABLES)
    return landing.publish_layers(spark, bronze, work_dir(spark, "silver-claims"), CLAIM_SILVER, claim_gold(as_of))


def publish_uw_layers(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Land the underwriting tables, store silver and expose the underwriting serving views by name."""
    as_of = as_of or report_date(spark)
    bronze = work_dir(spark, "bronze-uw")
    landing.land_tables(spark, path, bronze, UW_TABLES)
    return landing.publish_layers(spark, bronze, work_dir(spark, "silver-uw"), UW_SILVER, uw_gold(as_of))


def nightly_refresh(spark: SparkSession, path: str, target: str | None = None, as_of=None) -> DataFrame:
    """Both domains in one run: every conformed table stored, every serving view exposed, and whether each has rows.

    With `target`, tables replace those of the last run there once they are complete.
    """
    as_of = as_of or report_date(spark)
    root = target or work_dir(spark, "nightly")
    silver = CLAIM_SILVER | UW_SILVER | {
        "tp_verification": ("tp_verification", K.conform_verification),
        "uw_decision": ("uw_decision", lambda d: K.conform_uw_passthrough(d, "uw_decision")),
        "uw_case_note": ("uw_case_note", lambda d: K.conform_uw_passthrough(d, "uw_case_note")),
    }
    gold = claim_gold(as_of) | uw_gold(as_of) | {"uw_decision_split": lambda s: A.uw_decision_split(s["uw_decision"])}
    landing.land_tables(spark, path, f"{root}/bronze", list(silver))
    counts = landing.publish_layers(spark, f"{root}/bronze", f"{root}/silver", silver, gold)
    return counts.withColumn("healthy", F.col("n_rows") > 0)


def claim_expectation_report(spark: SparkSession, path: str) -> DataFrame:
    raw = {t: read_raw(spark, path, t) for t in X.CLAIM_RULES}
    return X.expectation_report(raw, X.CLAIM_RULES)


def uw_expectation_report(spark: SparkSession, path: str) -> DataFrame:
    raw = {t: read_raw(spark, path, t) for t in X.UW_RULES}
    return X.expectation_report(raw, X.UW_RULES, X.UW_UNIQUE_KEYS)


def quarantine_claim_rows(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write every raw claims row that breaks a rule, with the rule, to a quarantine table."""
    from lifebook.sources import tables

    raw = {t: read_raw(spark, path, t) for t in X.CLAIM_RULES}
    root = target or work_dir(spark, "quarantine")
    tables.publish(X.quarantine_rows(raw, X.CLAIM_RULES), root, "claim_quarantine")
    return tables.read_table(spark, root, "claim_quarantine")


def case_pack_export(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Export the decision-ready claim rows partitioned by claim type."""
    return landing.export_partitioned(PC.case_pack(spark, path), target or work_dir(spark, "exports"), "case_pack",
                                      "claim_type")


def uw_case_pack_export(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Export the decision-ready underwriting rows partitioned by journey."""
    return landing.export_partitioned(PU.uw_case_pack(spark, path), target or work_dir(spark, "exports"),
                                      "uw_case_pack", "journey_type")
