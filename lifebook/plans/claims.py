"""Ready-made claims jobs: each takes a session and the folder of raw tables.

They read the raw tables with declared schemas, conform them and run one report or view,
returning a lazy DataFrame.  The report date defaults to 2026-07-20.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.operators import cases as C
from lifebook.operators import conform as K
from lifebook.operators import documents as T
from lifebook.operators import metrics as M
from lifebook.operators import reports as A
from lifebook.operators import rules as R
from lifebook.plans.books import ClaimsBook


def _book(spark: SparkSession, path: str, as_of=None) -> ClaimsBook:
    return ClaimsBook(spark, path, as_of)


# ------------------------------------------------------------------ conformed


def conform_policy(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).policy


def conform_life(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).life


def conform_benefit(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).benefit


def conform_claim(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).claim


def conform_claim_event(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).claim_event


def conform_requirement(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).requirement


def conform_document(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).document


def mask_identity(spark: SparkSession, path: str) -> DataFrame:
    return K.mask_identity(_book(spark, path).life)


# ------------------------------------------------------------------ case views


def primary_life(spark: SparkSession, path: str) -> DataFrame:
    return C.primary_life(_book(spark, path).life)


def claim_benefit(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return C.claim_benefit(b.claim, b.benefit)


def requirement_rollup(spark: SparkSession, path: str) -> DataFrame:
    return C.requirement_rollup(_book(spark, path).requirement)


def document_rollup(spark: SparkSession, path: str) -> DataFrame:
    return C.document_rollup(_book(spark, path).document)


def claim_flags(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return C.claim_flags(b.claim, b.policy, b.life)


def claim_cases(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).cases


def claim_sla(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).sla


# ------------------------------------------------------------------ rules


def evidence_flags(spark: SparkSession, path: str) -> DataFrame:
    return R.evidence_flags(_book(spark, path).requirement)


def rule_results(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).rule_results


def claimability(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).claimability


def claims_at_risk(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).at_risk


def claim_triage(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).triage


def claim_queue_tiers(spark: SparkSession, path: str) -> DataFrame:
    return _book(spark, path).queue_tiers


def high_risk_claims(spark: SparkSession, path: str) -> DataFrame:
    return K.flagged_claims(_book(spark, path).cases, "high_risk")


def occupation_mismatch_claims(spark: SparkSession, path: str) -> DataFrame:
    return K.flagged_claims(_book(spark, path).cases, "occupation_mismatch")


# ------------------------------------------------------------------ reports


def claim_funnel(spark: SparkSession, path: str) -> DataFrame:
    return A.claim_funnel(_book(spark, path).claim)


def claim_funnel_by_type(spark: SparkSession, path: str) -> DataFrame:
    return A.claim_funnel_by_type(A.claim_funnel(_book(spark, path).claim))


def requirement_analytics(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return A.requirement_analytics(b.requirement, b.claim)


def claims_by_province(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    lives = C.primary_life(b.life).select("policy_no", "province")
    return A.claims_by_province(b.claim.join(C.shuffled_anew(lives, "policy_no"), "policy_no"))


def decision_split(spark: SparkSession, path: str) -> DataFrame:
    return A.decision_split(_book(spark, path).claim)


def decision_totals(spark: SparkSession, path: str) -> DataFrame:
    return A.decision_totals(A.decision_split(_book(spark, path).claim))


def cycle_time_trend(spark: SparkSession, path: str) -> DataFrame:
    return A.cycle_time_trend(_book(spark, path).sla)


def sla_summary(spark: SparkSession, path: str) -> DataFrame:
    return A.sla_summary(_book(spark, path).sla)


def drop_off_summary(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return A.drop_off_summary(A.claim_funnel(b.claim), R.at_risk_rows(b.claim, b.requirement, b.as_of))


def risk_histogram(spark: SparkSession, path: str) -> DataFrame:
    return A.risk_histogram(_book(spark, path).claim)


def facet_values(spark: SparkSession, path: str) -> DataFrame:
    return A.facet_values(_book(spark, path).claim)


def paid_sum_assured(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    paid = b.claim.filter("state = 'paid'")
    return A.paid_sum_assured(paid.join(C.claim_benefit(paid, b.benefit).select("claim_no", "sum_assured"), "claim_no", "left"))


def sla_status_list(spark: SparkSession, path: str) -> DataFrame:
    return A.sla_status_list(_book(spark, path).sla)


def worst_sla_breaches(spark: SparkSession, path: str) -> DataFrame:
    return A.worst_sla_breaches(_book(spark, path).sla)


def top_assessors(spark: SparkSession, path: str) -> DataFrame:
    return A.top_assessors(_book(spark, path).claim)


def claims_inbox(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return A.claims_inbox(b.cases, b.as_of)


def top_risk_claims(spark: SparkSession, path: str) -> DataFrame:
    return A.top_risk_claims(_book(spark, path).cases)


# ------------------------------------------------------------------ metrics


def metric_pre_lodge_days(spark: SparkSession, path: str) -> DataFrame:
    return M.metric_pre_lodge_days(_book(spark, path).claim)


def metric_cycle_time(spark: SparkSession, path: str) -> DataFrame:
    return M.metric_cycle_time(_book(spark, path).sla)


def metric_decision_mix(spark: SparkSession, path: str) -> DataFrame:
    return M.metric_decision_mix(_book(spark, path).claim)


def metric_ntu_rate(spark: SparkSession, path: str) -> DataFrame:
    return M.metric_ntu_rate(_book(spark, path).claim)


def metric_sla_attainment(spark: SparkSession, path: str) -> DataFrame:
    return M.metric_sla_attainment(_book(spark, path).sla)


def metric_throughput(spark: SparkSession, path: str) -> DataFrame:
    return M.metric_throughput(_book(spark, path).claim)


# ------------------------------------------------------------------ documents


def claim_context(spark: SparkSession, path: str) -> DataFrame:
    return T.claim_context(_book(spark, path).cases)


def policy_benefits(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return T.policy_benefits(b.policy, b.benefit)


def requirement_checklist(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return T.requirement_checklist(b.claim, b.requirement)


def claim_detail(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return T.claim_detail(b.cases, b.requirement, b.document, b.claim_event)


def claim_bundle_for(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """Bundles for the requested claim numbers in `keys` (column `claim_no`)."""
    b = _book(spark, path)
    return T.claim_bundle(
        keys, b.cases, T.policy_benefits(b.policy, b.benefit), T.requirement_checklist(b.claim, b.requirement),
        b.claimability, T.search_claim_documents(b.claim, b.claim_documents, ""),
    )


def search_claim_documents_for(spark: SparkSession, path: str, query: str | None) -> DataFrame:
    b = _book(spark, path)
    return T.search_claim_documents(b.claim, b.document, query)


def claims_kpis(spark: SparkSession, path: str) -> list[tuple[str, str, DataFrame, str]]:
    """The claims headline measures over the whole book, as inputs to executive_kpis."""
    b = _book(spark, path)
    return [
        ("claims", "cycle_days", M.measure(M.CYCLE_TIME, b.sla, ["avg_cycle_days"], by=()), "avg_cycle_days"),
        ("claims", "ntu_rate", M.measure(M.NTU_RATE, b.claim, ["ntu_rate"], by=()), "ntu_rate"),
        ("claims", "sla_attainment_pct", M.measure(M.SLA_ATTAINMENT, b.sla, ["sla_attainment_pct"], by=()),
         "sla_attainment_pct"),
    ]


def claim_objects(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    b = _book(spark, path)
    return {
        "conform_policy": b.policy, "conform_life": b.life, "conform_benefit": b.benefit, "conform_claim": b.claim,
        "conform_claim_event": b.claim_event, "conform_requirement": b.requirement, "conform_document": b.document,
        "claim_cases": b.cases, "claim_sla": b.sla, "claims_at_risk": b.at_risk,
    }


def case_pack(spark: SparkSession, path: str) -> DataFrame:
    """One decision-ready row per claim: case facts, claimability, triage and queue tiers."""
    b = _book(spark, path)
    return (
        b.cases.select("claim_no", "claim_type", "state", "assessor", "risk_score")
        .join(b.claimability.select("claim_no", "claimable", "failed_hard_rules"), "claim_no", "left")
        .join(b.triage.select("claim_no", "recommendation", "discrepancies"), "claim_no", "left")
        .join(b.queue_tiers.select("claim_no", "risk_tier", "drop_off_tier"), "claim_no", "left")
        .select("claim_no", "claim_type", "state", "assessor", "risk_score", "claimable", "failed_hard_rules",
                "recommendation", "discrepancies", "risk_tier", "drop_off_tier")
    )


def approx_median_cycle_time(spark: SparkSession, path: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median lodge-to-decision days per claim type (bounded memory per group)."""
    sla = _book(spark, path).sla.filter(F.col("days_lodge_to_decision").isNotNull())
    return sla.groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("n_decided"),
        F.percentile_approx("days_lodge_to_decision", 0.5, accuracy).cast("double").alias("approx_median_days"),
    )


def claim_synopsis(spark: SparkSession, path: str) -> DataFrame:
    """Template advisory summary for every claim, with similar claims from the document index."""
    from lifebook.operators import retrieval as V
    from lifebook.operators import synopsis as N

    b = _book(spark, path)
    similar = V.similar_claims(b.cases, V.embed_chunks(V.document_chunks(b.document)))
    return N.claim_synopsis(b.cases, b.triage, similar)


def broker_claim_concentration(spark: SparkSession, path: str) -> DataFrame:
    """Claims, early claims and sum assured per policy broker."""
    return A.broker_claim_concentration(_book(spark, path).cases)


def requirement_chase_list(spark: SparkSession, path: str) -> DataFrame:
    """Outstanding requirements of open claims, oldest request first."""
    b = _book(spark, path)
    return A.requirement_chase_list(b.claim, b.requirement, b.as_of)
