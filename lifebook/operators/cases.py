"""Case views: one row per claim or application, joined from the conformed tables.

Children are aggregated to one row per parent key before any join (no fan-out), and
joins are grouped by key: first everything on `policy_no`, then everything on
`claim_no`, so each side is shuffled once and later joins reuse the partitioning.
Left joins keep every case even when a child table has nothing for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifebook.functions.columns import as_date, days_between, keep_one, utc_date

CLAIM_COLUMNS = [
    "claim_no", "policy_no", "claim_type", "event_date", "lodge_date", "state", "occupation_at_claim",
    "decision", "decided_date", "assessor", "risk_score", "is_ntu",
]

CASE_COLUMNS = CLAIM_COLUMNS + [
    "policy_status", "inception_date", "broker",
    "occupation_at_inception", "province", "dob", "sensitivity", "smoker_flag",
    "benefit_type", "sum_assured", "benefit_status", "loadings", "exclusions",
    "reqs_received", "reqs_total", "outstanding_codes", "document_ids", "document_count",
    "occupation_mismatch", "days_pre_lodge", "days_since_inception_at_event", "early_claim_flag",
]

APPLICATION_COLUMNS = [
    "policy_no", "submitted_date", "channel", "broker", "benefit_type", "sum_at_risk", "sar_band", "province",
    "journey_type", "underwriter",
]

UW_CASE_COLUMNS = APPLICATION_COLUMNS + [
    "age", "smoker_flag", "occupation_class", "risk_score", "id_number_masked",
    "reqs_total", "reqs_returned", "reqs_outstanding", "outstanding_codes", "oldest_outstanding_req",
    "task_status", "cycle_days", "sla_days", "sla_breach", "opened_ts", "closed_ts",
    "is_ntu", "ntu_bucket", "days_in_diary", "days_req_outstanding", "ntu_propensity",
]

LIFE_COLUMNS = ["life_id", "occupation_at_inception", "province", "dob", "sensitivity", "smoker_flag"]


def joined_codes(code: Column) -> Column:
    """Codes of a group (NULLs skipped) sorted ascending and joined by ', '; '' when none."""
    return F.concat_ws(", ", F.sort_array(F.collect_list(code)))


def shuffled_anew(df: DataFrame, key: str) -> DataFrame:
    """The same rows, but a join on `key` has to shuffle them even if they are grouped by it already.

    Adaptive execution only splits a hot key if both sides of the join are plain shuffles.  The key becomes a
    new expression here, so the planner can't reuse the grouping.
    """
    return df.select(*(F.concat(F.col(c), F.lit("")).alias(c) if c == key else F.col(c) for c in df.columns))


def primary_life(life: DataFrame) -> DataFrame:
    """One life per policy: the lowest life id."""
    lives = life.filter(F.col("policy_no").isNotNull()).select("policy_no", *LIFE_COLUMNS)
    return keep_one(lives, ["policy_no"], [F.col("life_id").asc()])


def benefit_claim_type(claim_type: Column) -> Column:
    """Benefit type that pays a claim type: 'income' claims are paid from 'income_protection'."""
    return F.when(claim_type == "income", F.lit("income_protection")).otherwise(claim_type)


def _benefit_side(benefit: DataFrame) -> DataFrame:
    return benefit.select(
        "policy_no", "benefit_id", "benefit_type", "sum_assured", F.col("status").alias("benefit_status"),
        "loadings", "exclusions",
    )


BENEFIT_FIELDS = ["benefit_id", "benefit_type", "sum_assured", "benefit_status", "loadings", "exclusions"]


def benefit_lists(benefit: DataFrame) -> DataFrame:
    """Per policy: its benefits as a list of structs (one row per policy); benefits of no policy are left out."""
    return _benefit_side(benefit).filter(F.col("policy_no").isNotNull()).groupBy("policy_no").agg(
        F.collect_list(F.struct(*BENEFIT_FIELDS)).alias("benefits"))


def best_benefit(benefits: Column, claim_type: Column) -> Column:
    """The paying benefit among a policy's benefits for a claim of `claim_type`, NULL if none.

    Each benefit becomes a struct of sort keys (type match, in force, largest amount, lowest
    id) followed by its fields, and the smallest struct wins; no sort or window is needed.
    """
    want = benefit_claim_type(claim_type)

    def rank(cond: Column) -> Column:
        return F.when(cond, F.lit(0)).when(~cond, F.lit(1)).otherwise(F.lit(2))

    keyed = F.transform(benefits, lambda b: F.struct(
        rank(b["benefit_type"] == want).alias("_match"),
        rank(b["benefit_status"] == "in_force").alias("_in_force"),
        b["sum_assured"].isNull().alias("_no_amount"),
        (-b["sum_assured"]).alias("_neg_amount"),
        *[b[f].alias(f) for f in BENEFIT_FIELDS],
    ))
    return F.array_min(keyed)


def claim_benefit(claim: DataFrame, benefit: DataFrame) -> DataFrame:
    """The benefit each claim is paid from; claims with no benefit on their policy give no row.

    Claims meet their policy's benefit list in one join on `policy_no`, so adaptive
    execution can split a policy that holds many claims.
    """
    lists = shuffled_anew(benefit_lists(benefit), "policy_no")
    joined = claim.select("claim_no", "policy_no", "claim_type").join(lists, "policy_no")
    best = joined.select("claim_no", best_benefit(F.col("benefits"), F.col("claim_type")).alias("_b"))
    return best.filter(F.col("_b").isNotNull()).select("claim_no", *[F.col("_b")[f].alias(f) for f in BENEFIT_FIELDS])


def requirement_rollup(requirement: DataFrame) -> DataFrame:
    """Per claim: all requirements, those received, and the outstanding codes."""
    st = F.col("status")
    return requirement.groupBy("claim_no").agg(
        F.count(F.lit(1)).alias("reqs_total"),
        F.count_if(st == "received").alias("reqs_received"),
        joined_codes(F.when(st == "outstanding", F.col("code"))).alias("outstanding_codes"),
    )


def verification_rollup(tp_verification: DataFrame) -> DataFrame:
    """Per claim: 'source:summary' pairs sorted and joined by ', '; a NULL summary drops its pair."""
    return tp_verification.groupBy("claim_no").agg(
        joined_codes(F.concat(F.col("source"), F.lit(":"), F.col("result_summary"))).alias("tp_summary")
    )


def document_rollup(document: DataFrame) -> DataFrame:
    """Per claim: its document ids sorted and joined by ', ', and their count."""
    return (
        document.filter(F.col("claim_no").isNotNull())
        .groupBy("claim_no")
        .agg(joined_codes(F.col("doc_id")).alias("document_ids"), F.count(F.lit(1)).alias("document_count"))
    )


def flag_columns() -> list[Column]:
    """Occupation change and early-claim flags over a row with claim, policy and life columns."""
    since = days_between(F.col("inception_date"), F.col("event_date"))
    return [
        (F.col("occupation_at_claim") != F.col("occupation_at_inception")).alias("occupation_mismatch"),
        days_between(F.col("event_date"), F.col("lodge_date")).alias("days_pre_lodge"),
        since.alias("days_since_inception_at_event"),
        (since < 180).alias("early_claim_flag"),
    ]


def _policy_side(policy: DataFrame) -> DataFrame:
    return policy.select("policy_no", F.col("status").alias("policy_status"), "inception_date", "broker")


def claim_flags(claim: DataFrame, policy: DataFrame, life: DataFrame) -> DataFrame:
    """Per claim: occupation mismatch, days before lodging, days since inception and the early flag.

    The join can split a policy that holds many claims.
    """
    facts = shuffled_anew(merge_one_per_key(
        [policy.select("policy_no", "inception_date"),
         primary_life(life).select("policy_no", "occupation_at_inception")],
        "policy_no"), "policy_no")
    joined = claim.select("claim_no", "policy_no", "event_date", "lodge_date", "occupation_at_claim").join(
        facts, "policy_no", "left")
    return joined.select("claim_no", *flag_columns())


POLICY_FACT_COLUMNS = ["policy_no", "policy_status", "inception_date", "broker", "occupation_at_inception", "province",
                       "dob", "sensitivity", "smoker_flag"]


def policy_facts(policy: DataFrame, life: DataFrame, benefit: DataFrame) -> DataFrame:
    """One row per policy number seen in policy, life or benefit: its status and dates, its
    primary life and its list of benefits.

    Each input is already one row per policy, so the three are stacked and grouped once by
    `policy_no` (one shuffle, partial aggregation) instead of chained outer joins; every
    column has at most one non-NULL value per policy.
    """
    parts = [_policy_side(policy), primary_life(life).drop("life_id"), benefit_lists(benefit)]
    return merge_one_per_key(parts, "policy_no").select(*POLICY_FACT_COLUMNS, "benefits")


def merge_one_per_key(parts: list[DataFrame], key: str) -> DataFrame:
    """Outer-merge tables that each hold at most one row per `key`: stack them and group once.

    Every non-key column comes from the one table that has it, NULL where that table has no
    row for the key.  One shuffle with partial aggregation replaces a chain of outer joins.
    """
    types = {}
    for part in parts:
        for f in part.schema.fields:
            types.setdefault(f.name, f.dataType)
    cols = [key] + [c for c in types if c != key]
    stacked = None
    for part in parts:
        aligned = part.select(*[(F.col(c) if c in part.columns else F.lit(None).cast(types[c])).alias(c) for c in cols])
        stacked = aligned if stacked is None else stacked.unionByName(aligned)
    return stacked.groupBy(key).agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols[1:]])


def claim_cases(claim: DataFrame, policy: DataFrame, life: DataFrame, benefit: DataFrame,
                requirement: DataFrame, document: DataFrame, verification: DataFrame | None = None) -> DataFrame:
    """The one-row-per-claim case view over conformed tables.

    Claims meet a one-row-per-policy fact table (policy, primary life, benefit list) in a
    single join on `policy_no`, so adaptive execution can split a policy holding many claims;
    the paying benefit is picked from the list in place, and the per-claim rollups join on
    `claim_no`.
    Given conformed third-party checks, `tp_summary` follows `outstanding_codes`.
    """
    by_policy = claim.join(shuffled_anew(policy_facts(policy, life, benefit), "policy_no"), "policy_no", "left")
    best = best_benefit(F.col("benefits"), F.col("claim_type"))
    one_per_claim = by_policy.select(*CLAIM_COLUMNS, *[c for c in POLICY_FACT_COLUMNS if c not in ("policy_no",)],
                                     *[best[f].alias(f) for f in BENEFIT_FIELDS if f != "benefit_id"])
    joined = (
        one_per_claim.join(requirement_rollup(requirement), "claim_no", "left")
        .join(document_rollup(document), "claim_no", "left")
    )
    checks = []
    if verification is not None:
        joined = joined.join(verification_rollup(verification), "claim_no", "left")
        checks = ["tp_summary"]
    return joined.select(
        *CLAIM_COLUMNS,
        "policy_status", "inception_date", "broker",
        "occupation_at_inception", "province", "dob", "sensitivity", "smoker_flag",
        "benefit_type", "sum_assured", "benefit_status", "loadings", "exclusions",
        F.coalesce("reqs_received", F.lit(0)).cast("bigint").alias("reqs_received"),
        F.coalesce("reqs_total", F.lit(0)).cast("bigint").alias("reqs_total"),
        "outstanding_codes", *checks, "document_ids",
        F.coalesce("document_count", F.lit(0)).cast("bigint").alias("document_count"),
        *flag_columns(),
    )


def claim_sla(claim: DataFrame, claim_event: DataFrame, sla_days: int = 20) -> DataFrame:
    """Per claim: lodge and decision times from its events, days between them and the breach flag."""
    ev = claim_event.groupBy("claim_no").agg(
        F.min(F.when(F.col("event") == "lodged", F.col("event_ts"))).alias("lodge_ts"),
        F.min(F.when(F.col("event") == "decided", F.col("event_ts"))).alias("decided_ts"),
    )
    return sla_from_times(claim.select("claim_no", "claim_type", "assessor").join(ev, "claim_no", "left"), sla_days)


def sla_from_times(df: DataFrame, sla_days: int = 20) -> DataFrame:
    days = days_between(utc_date("lodge_ts"), utc_date("decided_ts"))
    return df.select(
        "claim_no", "claim_type", "assessor", "lodge_ts", "decided_ts",
        days.alias("days_lodge_to_decision"),
        F.lit(sla_days).cast("int").alias("sla_days"),
        (days > F.lit(sla_days)).alias("sla_breach"),
    )


# ---------------------------------------------------------------- underwriting


def uw_requirement_rollup(uw_requirement: DataFrame) -> DataFrame:
    """Per application: counts by status, outstanding codes and the oldest outstanding request."""
    st = F.col("status")
    out = st == "outstanding"
    return uw_requirement.groupBy("policy_no").agg(
        F.count(F.lit(1)).alias("reqs_total"),
        F.count_if(st == "returned").alias("reqs_returned"),
        F.count_if(out).alias("reqs_outstanding"),
        joined_codes(F.when(out, F.col("code"))).alias("outstanding_codes"),
        F.min(F.when(out, F.col("requested_ts"))).alias("oldest_outstanding_req"),
    )


def uw_latest_decision(uw_decision: DataFrame) -> DataFrame:
    """Latest decision per application by decision date (NULLs last)."""
    latest = keep_one(
        uw_decision.filter(F.col("policy_no").isNotNull()), ["policy_no"], [F.col("decided_ts").desc_nulls_last()]
    )
    return latest.select(
        "policy_no", F.col("outcome").alias("decision_outcome"), "decided_ts", "loading_pct", "exclusion",
        "counteroffer_accepted",
    )


def ntu_propensity(days_outstanding: Column, reqs_outstanding: Column, risk_score: Column, band: Column) -> Column:
    """Drop-off propensity of an application, exact decimal arithmetic rounded half up to 3 places.

    min(1, 0.45*min(d/30,1) + 0.30*min(n/3,1) + 0.15*risk + 0.10*big); d defaults to 0.
    LEAST skips NULLs, so a missing risk score gives exactly 1.0.
    """
    d = F.coalesce(days_outstanding, F.lit(0)).cast("decimal(12,0)")
    n = F.coalesce(reqs_outstanding, F.lit(0)).cast("decimal(20,0)")
    risk = risk_score.cast("decimal(20,17)")
    big = F.when(band.isin("R3m-10m", ">R10m"), F.lit(1)).otherwise(F.lit(0)).cast("decimal(1,0)")
    raw = (
        F.lit(0.015).cast("decimal(4,3)") * F.least(d, F.lit(30).cast("decimal(12,0)"))
        + F.lit(0.1).cast("decimal(2,1)") * F.least(n, F.lit(3).cast("decimal(20,0)"))
        + F.lit(0.15).cast("decimal(3,2)") * risk
        + F.lit(0.1).cast("decimal(2,1)") * big
    )
    return F.round(F.least(F.lit(1).cast("decimal(1,0)"), raw), 3).cast("double")


def uw_ntu_propensity(application: DataFrame, uw_life: DataFrame, uw_requirement: DataFrame, as_of) -> DataFrame:
    """Per application: the inputs of its drop-off score and the score."""
    rollup = uw_requirement_rollup(uw_requirement)
    j = (
        application.select("policy_no", "sar_band")
        .join(uw_life.select("policy_no", "risk_score"), "policy_no", "left")
        .join(rollup.select("policy_no", "reqs_outstanding", "oldest_outstanding_req"), "policy_no", "left")
    )
    days = days_between(F.col("oldest_outstanding_req"), as_date(as_of))
    n = F.coalesce(F.col("reqs_outstanding"), F.lit(0)).cast("bigint")
    return j.select(
        "policy_no", "sar_band", "risk_score", n.alias("reqs_outstanding"), days.alias("days_req_outstanding"),
        ntu_propensity(days, n, F.col("risk_score"), F.col("sar_band")).alias("ntu_propensity"),
    )


def uw_cases(application: DataFrame, uw_life: DataFrame, uw_requirement: DataFrame, bpm_task: DataFrame,
             ntu: DataFrame, as_of, sla_days: int = 15, uw_decision: DataFrame | None = None) -> DataFrame:
    """The underwriting case view; duplicated tasks or not-taken-up rows multiply a case.

    Every join is on `policy_no`, so all inputs are shuffled once on that key.  Given
    underwriting decisions, the latest one (outcome, date, loading, exclusion, acceptance)
    follows `oldest_outstanding_req`.
    """
    from lifebook.operators.conform import derive_task_sla

    tasks = derive_task_sla(bpm_task, as_of, sla_days).select(
        "policy_no", F.col("status").alias("task_status"), "cycle_days", "sla_days", "sla_breach", "opened_ts",
        "closed_ts",
    )
    ntu_side = ntu.select("policy_no", F.lit(True).alias("_has_ntu"), "ntu_bucket", "days_in_diary")
    j = (
        application.join(
            uw_life.select("policy_no", "age", "smoker_flag", "occupation_class", "risk_score", "id_number_masked"),
            "policy_no", "left",
        )
        .join(uw_requirement_rollup(uw_requirement), "policy_no", "left")
        .join(tasks, "policy_no", "left")
        .join(ntu_side, "policy_no", "left")
    )
    decision_cols = []
    if uw_decision is not None:
        j = j.join(uw_latest_decision(uw_decision), "policy_no", "left")
        decision_cols = ["decision_outcome", "decided_ts", "loading_pct", "exclusion", "counteroffer_accepted"]
    days = days_between(F.col("oldest_outstanding_req"), as_date(as_of))
    n_out = F.coalesce(F.col("reqs_outstanding"), F.lit(0)).cast("bigint")
    return j.select(
        *APPLICATION_COLUMNS,
        "age", "smoker_flag", "occupation_class", "risk_score", "id_number_masked",
        F.coalesce("reqs_total", F.lit(0)).cast("bigint").alias("reqs_total"),
        F.coalesce("reqs_returned", F.lit(0)).cast("bigint").alias("reqs_returned"),
        n_out.alias("reqs_outstanding"),
        "outstanding_codes", "oldest_outstanding_req", *decision_cols,
        "task_status", "cycle_days", "sla_days", "sla_breach", "opened_ts", "closed_ts",
        F.coalesce(F.col("_has_ntu"), F.lit(False)).alias("is_ntu"),
        "ntu_bucket", "days_in_diary",
        days.alias("days_req_outstanding"),
        ntu_propensity(days, n_out, F.col("risk_score"), F.col("sar_band")).alias("ntu_propensity"),
    )
