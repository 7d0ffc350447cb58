"""Claimability rules, drop-off scores, rule-based triage and work-queue labels.

Rules are rows of a rulebook table; each `rule_key` maps to a Column predicate.  The
rulebook is tiny and fixed by the business, so it travels as a broadcast hash join on an
equi-key (the claim's own type, or 'all') rather than a nested-loop join on an OR.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.functions.columns import as_date, compact_list, days_between, string_list

# The default claimability rulebook: rule_id, claim_type, rule_key, severity.
DEFAULT_RULEBOOK = [
    ("RULE-DEATH-01", "death", "policy_in_force", "hard"),
    ("RULE-DEATH-02", "death", "death_cert_received", "hard"),
    ("RULE-DEATH-03", "death", "not_within_suicide_exclusion", "hard"),
    ("RULE-DISAB-01", "disability", "specialist_report_received", "hard"),
    ("RULE-DISAB-02", "disability", "occupation_consistent", "soft"),
    ("RULE-CI-01", "critical_illness", "diagnosis_confirmed", "hard"),
    ("RULE-INCOME-01", "income", "income_proof_received", "hard"),
    ("RULE-ALL-01", "all", "beneficiary_nominated", "soft"),
    ("RULE-ALL-02", "all", "benefit_in_force", "hard"),
]

# Rules whose failure means evidence is missing.
EVIDENCE_RULE_KEYS = ("death_cert_received", "specialist_report_received", "income_proof_received",
                      "diagnosis_confirmed")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(c, _UPPER, _LOWER)


def rulebook(spark: SparkSession, rows=DEFAULT_RULEBOOK) -> DataFrame:
    return spark.createDataFrame(rows, "rule_id string, claim_type string, rule_key string, severity string")


def evidence_flags(requirement: DataFrame) -> DataFrame:
    """Per claim, 0/1 flags for received evidence (death certificate, specialist, income, diagnosis)."""
    rec = F.col("status") == "received"
    code, desc = F.col("code"), F.col("description")

    def flag(cond: Column, name: str) -> Column:
        return F.max(F.when(rec & cond, F.lit(1)).otherwise(F.lit(0))).cast("int").alias(name)

    return requirement.groupBy("claim_no").agg(
        flag(code == "REQ-DEATH-CERT", "has_death_cert"),
        flag(code == "REQ-SPECIALIST", "has_specialist"),
        flag(ascii_lower(code).contains("income") | ascii_lower(desc).contains("income"), "has_income_proof"),
        flag(ascii_lower(code).contains("diag") | ascii_lower(desc).contains("diagnos"), "has_diagnosis"),
    )


def rule_predicates() -> dict[str, Column]:
    """`rule_key` -> passed, over a row of the case view joined to its evidence flags."""
    no_reqs = F.col("reqs_total") == 0

    def received(flag: str) -> Column:
        return F.coalesce(F.col(flag), F.lit(0)) == 1

    return {
        "benefit_in_force": F.col("benefit_status") == "in_force",
        "policy_in_force": F.col("policy_status") == "in_force",
        "death_cert_received": received("has_death_cert"),
        "specialist_report_received": received("has_specialist"),
        "income_proof_received": received("has_income_proof"),
        "diagnosis_confirmed": received("has_diagnosis") | no_reqs,
        "occupation_consistent": ~F.coalesce(F.col("occupation_mismatch"), F.lit(False)),
        "not_within_suicide_exclusion": (F.col("days_since_inception_at_event") >= 730)
        | (F.col("claim_type") != "death"),
        "beneficiary_nominated": F.lit(True),
    }


def _rule_rows(cases: DataFrame, rules: DataFrame, requirement: DataFrame,
               predicates: Callable[[], dict[str, Column]], how: str) -> DataFrame:
    facts = cases.select(
        "claim_no", "claim_type", "policy_status", "benefit_status", "occupation_mismatch",
        "days_since_inception_at_event", "reqs_total",
    ).join(evidence_flags(requirement), "claim_no", "left")
    keyed = facts.withColumn("_rule_type", F.explode(F.array_distinct(F.array(F.col("claim_type"), F.lit("all")))))
    joined = keyed.join(rules.withColumnRenamed("claim_type", "_rule_type"), "_rule_type", how)
    passed = F.lit(True)
    for key, pred in reversed(list(predicates().items())):
        passed = F.when(F.col("rule_key") == key, pred).otherwise(passed)
    return joined.select("claim_no", "rule_id", "rule_key", "severity", passed.alias("passed"))


def rule_results(cases: DataFrame, rules: DataFrame, requirement: DataFrame,
                 predicates: Callable[[], dict[str, Column]] = rule_predicates) -> DataFrame:
    """One row per claim and applicable rule (its own type, or 'all'), with `passed`.

    Unknown rule keys always pass.  A NULL `passed` is not a failure.
    """
    return _rule_rows(cases, rules, requirement, predicates, "inner")


def _verdicts(results: DataFrame) -> DataFrame:
    failed = F.coalesce(~F.col("passed"), F.lit(False)) & F.col("rule_id").isNotNull()
    sev = F.col("severity")

    def ids(cond: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(cond, F.col("rule_id"))))

    hard = ids(failed & (sev == "hard"))
    return results.groupBy("claim_no").agg(
        (F.size(hard) == 0).alias("claimable"),
        hard.alias("failed_hard_rules"),
        ids(failed & (sev == "soft")).alias("soft_warnings"),
        ids(failed & F.col("rule_key").isin(*EVIDENCE_RULE_KEYS)).alias("missing_docs"),
    )


def claimability(cases: DataFrame, results: DataFrame) -> DataFrame:
    """Per claim: claimable, failed hard rules, soft warnings and missing evidence (sorted lists).

    A claim with no applicable rule is claimable with empty lists.
    """
    empty = string_list([])
    j = cases.select("claim_no").join(_verdicts(results), "claim_no", "left")
    return j.select(
        "claim_no", F.coalesce(F.col("claimable"), F.lit(True)).alias("claimable"),
        *[F.coalesce(F.col(c), empty).alias(c) for c in ("failed_hard_rules", "soft_warnings", "missing_docs")],
    )


def claimability_of(cases: DataFrame, rules: DataFrame, requirement: DataFrame,
                     predicates: Callable[[], dict[str, Column]] = rule_predicates) -> DataFrame:
    """Claimability straight from the case view in one pass: every claim keeps a row even
    without an applicable rule, so the case view is read once."""
    return _verdicts(_rule_rows(cases, rules, requirement, predicates, "left"))


def claims_at_risk(claim: DataFrame, requirement: DataFrame, as_of, min_days: int = 7) -> DataFrame:
    """Pre-lodge claims older than `min_days` with their drop-off propensity, highest first."""
    return at_risk_rows(claim, requirement, as_of, min_days).orderBy(F.col("drop_off_propensity").desc(), F.col("claim_no").asc())


def at_risk_rows(claim: DataFrame, requirement: DataFrame, as_of, min_days: int = 7) -> DataFrame:
    """The rows of `claims_at_risk` in no order.

    propensity = 0.6*min(d/60,1) + 0.4*min(n/5,1) = (min(d,60) + 8*min(n,5)) / 100, which is
    exact in decimal and needs no further rounding at 3 places.
    """
    d = days_between(F.col("event_date"), as_date(as_of))
    pre = claim.filter((F.col("state") == "initiated") & (d > min_days)).select(
        "claim_no", "policy_no", "claim_type", "event_date", d.alias("days_outstanding")
    )
    outstanding = (
        requirement.filter(F.col("status") == "outstanding").groupBy("claim_no").agg(F.count(F.lit(1)).alias("_n"))
    )
    j = pre.join(outstanding, "claim_no", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    hundredths = F.least(F.col("days_outstanding"), F.lit(60)) + F.lit(8) * F.least(n, F.lit(5))
    prop = (hundredths.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast("decimal(20,3)").cast("double")
    return j.select(
        "claim_no", "policy_no", "claim_type", "event_date", "days_outstanding",
        n.alias("n_outstanding_reqs"), prop.alias("drop_off_propensity"),
    )


def claim_triage(cases: DataFrame, high_risk: float = 0.6) -> DataFrame:
    """Discrepancies, an advisory recommendation and citations per claim."""
    mismatch = F.coalesce(F.col("occupation_mismatch"), F.lit(False))
    pol_bad = F.col("policy_status").isNotNull() & (F.col("policy_status") != "in_force")
    ben_bad = F.col("benefit_status").isNotNull() & ~F.col("benefit_status").isin("in_force", "active")
    early = F.coalesce(F.col("early_claim_flag"), F.lit(False))
    outstanding = F.col("outstanding_codes").isNotNull() & (F.col("outstanding_codes") != "")
    risk = F.coalesce(F.col("risk_score"), F.lit(0.0))
    discrepancies = compact_list(
        F.when(mismatch, F.lit("occupation_mismatch")),
        F.when(pol_bad, F.lit("policy_not_in_force")),
        F.when(ben_bad, F.lit("benefit_not_in_force")),
        F.when(early, F.lit("early_claim")),
        F.when(outstanding, F.lit("outstanding_requirements")),
    )
    rec = (
        F.when((risk >= high_risk) | pol_bad, "REFER")
        .when(outstanding, "PEND (await requirements)")
        .when(mismatch, "REFER")
        .otherwise("PAY")
    )
    citations = compact_list(
        F.lit("POL"),
        F.substring_index(F.col("document_ids"), ", ", 1),
        F.when(F.col("reqs_total") > 0,
               F.concat(F.lit("REQ-"), F.col("reqs_received").cast("string"), F.lit("/"),
                        F.col("reqs_total").cast("string"))),
    )
    return cases.select("claim_no", discrepancies.alias("discrepancies"), rec.alias("recommendation"),
                        citations.alias("citations"))


def _one_row_per_case(uw_cases: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of the case view that differ only in task or not-taken-up record, collapsed per policy."""
    return uw_cases.select("policy_no", *[c for c in cols if c != "policy_no"]).dropDuplicates(["policy_no"])


def uw_triage(uw_cases: DataFrame) -> DataFrame:
    """Flags, advisory recommendation and citations per underwriting case.

    If the case view carries the latest decision (`decision_outcome`), a counteroffer on
    file adds a 'counteroffer' flag.
    """
    has_decision = "decision_outcome" in uw_cases.columns
    cols = ["smoker_flag", "risk_score", "occupation_class", "reqs_outstanding", "ntu_propensity"]
    if has_decision:
        cols.append("decision_outcome")
    df = _one_row_per_case(uw_cases, cols)
    risk = F.coalesce(F.col("risk_score"), F.lit(0.0))
    p = F.coalesce(F.col("ntu_propensity"), F.lit(0.0))
    n = F.coalesce(F.col("reqs_outstanding"), F.lit(0))
    cls = F.coalesce(F.col("occupation_class"), F.lit(""))
    items = [
        F.when(F.col("smoker_flag"), F.lit("smoker")),
        F.when(risk >= 0.55, F.lit("impaired_risk")),
        F.when(cls.startswith("C") | cls.startswith("D"), F.lit("manual_or_hazardous_class")),
        F.when(n > 0, F.lit("requirements_outstanding")),
        F.when(p >= 0.6, F.lit("high_ntu_propensity")),
    ]
    if has_decision:
        items.append(F.when(F.col("decision_outcome") == "counteroffer", F.lit("counteroffer")))
    rec = (
        F.when(p >= 0.6, "INTERVENE (NTU risk)")
        .when((risk >= 0.55) | cls.startswith("D"), "REFER TO UNDERWRITER")
        .when(n > 0, "AWAIT REQUIREMENTS")
        .otherwise("STANDARD ACCEPT (indicative)")
    )
    citations = compact_list(F.lit("APP"), F.lit("LIFE"), F.when(n > 0, F.lit("REQ")))
    return df.select("policy_no", compact_list(*items).alias("flags"), rec.alias("recommendation"),
                     citations.alias("citations"))


# Retention actions for a case likely not to be taken up, in the order to take them.
HIGH_TIER_ACTIONS = ("contact_broker", "offer_nurse_visit", "simplify_requirements", "call_client")


def propensity_tier(p: Column, high: float = 0.6, medium: float = 0.35) -> Column:
    return F.when(p >= high, "high").when(p >= medium, "medium").otherwise("low")


def uw_interventions(uw_cases: DataFrame) -> DataFrame:
    """Tier per case and its actions: four for a high tier, 'monitor' otherwise."""
    df = _one_row_per_case(uw_cases, ["ntu_propensity"])
    tier = propensity_tier(F.col("ntu_propensity"))
    actions = F.when(tier == "high", string_list(HIGH_TIER_ACTIONS)).otherwise(string_list(["monitor"]))
    return df.select(
        "policy_no", "ntu_propensity", tier.alias("tier"), F.posexplode(actions).alias("_pos", "action")
    ).select(
        "policy_no", (F.col("_pos") + 1).cast("int").alias("action_no"), "ntu_propensity", "tier", "action"
    )


def claim_queue_tiers(cases: DataFrame, at_risk: DataFrame, as_of, overdue_days: int = 20) -> DataFrame:
    """Risk tier, overdue flag, drop-off tier and requirements label per claim."""
    risk = F.coalesce(F.col("risk_score"), F.lit(0.0))
    days = days_between(F.col("event_date"), as_date(as_of))
    j = cases.select("claim_no", "risk_score", "event_date", "reqs_received", "reqs_total").join(
        at_risk.select("claim_no", "drop_off_propensity"), "claim_no", "left"
    )
    dp = F.col("drop_off_propensity")
    return j.select(
        "claim_no",
        F.when(risk >= 0.6, "high").when(risk >= 0.3, "medium").otherwise("low").alias("risk_tier"),
        days.alias("days_in_stage"),
        (days > overdue_days).alias("overdue"),
        dp.alias("drop_off_propensity"),
        F.when(dp.isNull(), F.lit(None).cast("string")).otherwise(propensity_tier(dp)).alias("drop_off_tier"),
        F.concat(F.col("reqs_received").cast("string"), F.lit("/"), F.col("reqs_total").cast("string"))
        .alias("reqs_label"),
    )
