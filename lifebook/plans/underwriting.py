"""Ready-made underwriting jobs: each takes a session and the folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifebook.operators import cases as C
from lifebook.operators import conform as K
from lifebook.operators import documents as T
from lifebook.operators import metrics as M
from lifebook.operators import reports as A
from lifebook.plans.books import UnderwritingBook


def _book(spark: SparkSession, path: str, as_of=None) -> UnderwritingBook:
    return UnderwritingBook(spark, path, as_of)


def conform_application(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).application


def conform_uw_life(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).uw_life


def conform_uw_requirement(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).uw_requirement


def conform_bpm_task(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).bpm_task


def conform_ntu(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).ntu


def band_sum_at_risk(spark: SparkSession, path: str) -> DataFrame:
    return K.band_sum_at_risk(_book(spark, path).application)


def derive_task_sla(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return K.derive_task_sla(b.bpm_task, b.as_of)


def uw_requirement_rollup(spark: SparkSession, path: str) -> DataFrame:
    return C.uw_requirement_rollup(_book(spark, path).uw_requirement)


def uw_cases(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).cases


def uw_ntu_propensity(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return C.uw_ntu_propensity(b.application, b.uw_life, b.uw_requirement, b.as_of)


def uw_triage(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).triage


def uw_interventions(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).interventions


def uw_requirement_analytics(spark: SparkSession, path: str) -> DataFrame:
    return A.uw_requirement_analytics(_book(spark, path).uw_requirement)


def uw_workload(spark: SparkSession, path: str) -> DataFrame:
    return A.uw_workload(_book(spark, path).cases)


def uw_by_sar_band(spark: SparkSession, path: str) -> DataFrame:
    return A.uw_by_sar_band(_book(spark, path).application)


def uw_journey_split(spark: SparkSession, path: str) -> DataFrame:
    return A.uw_journey_split(_book(spark, path).application)


def uw_ntu_funnel(spark: SparkSession, path: str) -> DataFrame:
    return A.uw_ntu_funnel(_book(spark, path).ntu)


def uw_inbox(spark: SparkSession, path: str) -> DataFrame:
    return A.uw_inbox(_book(spark, path).cases)


def uw_at_risk(spark: SparkSession, path: str) -> DataFrame:
    return A.uw_at_risk(_book(spark, path).cases)


def uw_stale_cases(spark: SparkSession, path: str) -> DataFrame:
    return A.uw_stale_cases(_book(spark, path).cases)


def uw_recoverable_value(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return A.uw_recoverable_value(A.uw_ntu_funnel(b.ntu), b.ntu, A.uw_at_risk_rows(b.cases))


def metric_uw_stp_rate(spark: SparkSession, path: str) -> DataFrame:
    return M.metric_uw_stp_rate(_book(spark, path).application)


def metric_uw_turnaround(spark: SparkSession, path: str) -> DataFrame:
    return M.metric_uw_turnaround(_book(spark, path).cases)


def metric_uw_ntu_rate(spark: SparkSession, path: str) -> DataFrame:
    return M.metric_uw_ntu_rate(_book(spark, path).cases)


def uw_case_context(spark: SparkSession, path: str) -> DataFrame:
    return T.uw_case_context(_book(spark, path).cases)


def uw_requirement_list(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return T.uw_requirement_list(b.application, b.uw_requirement)


def uw_ntu_reason(spark: SparkSession, path: str) -> DataFrame:
    return T.uw_ntu_reason(_book(spark, path).cases)


def uw_case_detail(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return T.uw_case_detail(b.cases, b.uw_requirement)


def uw_kpis(spark: SparkSession, path: str) -> list[tuple[str, str, DataFrame, str]]:
    """The underwriting headline measures over the whole book, as inputs to executive_kpis."""
    b = _book(spark, path)
    return [
        ("underwriting", "stp_rate", M.measure(M.UW_STP_RATE, b.application, ["stp_rate"], by=()), "stp_rate"),
        ("underwriting", "ntu_rate", M.measure(M.UW_NTU_RATE, b.cases, ["ntu_rate"], by=()), "ntu_rate"),
        ("underwriting", "turnaround_days", M.measure(M.UW_TURNAROUND, b.cases, ["avg_cycle_days"], by=()),
         "avg_cycle_days"),
    ]


def uw_objects(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    b = _book(spark, path)
    return {
        "conform_application": b.application, "conform_uw_life": b.uw_life,
        "conform_uw_requirement": b.uw_requirement, "conform_bpm_task": b.bpm_task, "conform_ntu": b.ntu,
        "uw_cases": b.cases, "uw_at_risk": A.uw_at_risk(b.cases),
    }


def uw_case_pack(spark: SparkSession, path: str) -> DataFrame:
    """One decision-ready row per underwriting case: propensity, tier, flags and recommendation."""
    b = _book(spark, path)
    one = b.cases.select("policy_no", "journey_type", "sar_band", "underwriter", "ntu_propensity").dropDuplicates(
        ["policy_no"])
    tiers = b.interventions.filter("action_no = 1").select("policy_no", "tier")
    return (
        one.join(tiers, "policy_no", "left").join(b.triage.select("policy_no", "flags", "recommendation"), "policy_no",
                                                  "left")
        .select("policy_no", "journey_type", "sar_band", "underwriter", "ntu_propensity", "tier", "flags",
                "recommendation")
    )


def uw_synopsis(spark: SparkSession, path: str) -> DataFrame:
    """Template advisory summary for every underwriting case."""
    from lifebook.operators import synopsis as N

    b = _book(spark, path)
    return N.uw_synopsis(b.cases, b.triage)


def uw_broker_ntu_rate(spark: SparkSession, path: str) -> DataFrame:
    """Drop-off rate of applications per broker."""
    return A.uw_broker_ntu_rate(_book(spark, path).cases)
