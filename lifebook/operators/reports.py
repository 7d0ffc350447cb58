"""Reports: funnels, turnaround analytics, splits with shares, KPIs and ranked work queues.

All are plain group-bys (partial aggregation before the shuffle) over conformed tables
or case views.  Shares of a total use a window over the few aggregated rows, never over
detail rows.  Rankings sort on a total order ending in the row's key, so a limit is
repeatable; `orderBy().limit()` plans as a per-partition top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifebook.functions.columns import (
    as_date, compact_list, days_between, global_row_number, month_start, pct, round_ratio, utc_date,
)

# --------------------------------------------------------------- claims reports


def claim_funnel(claim: DataFrame) -> DataFrame:
    """Claims and drop-offs by claim type and current state (a snapshot)."""
    return claim.groupBy("claim_type", "state").agg(
        F.count(F.lit(1)).alias("n_claims"), F.count_if(F.col("is_ntu")).alias("n_ntu")
    )


def claim_funnel_by_type(funnel: DataFrame) -> DataFrame:
    """The funnel summed over states."""
    return funnel.groupBy("claim_type").agg(
        F.sum("n_claims").cast("bigint").alias("n_claims"), F.sum("n_ntu").cast("bigint").alias("n_ntu")
    )


def requirement_analytics(requirement: DataFrame, claim: DataFrame) -> DataFrame:
    """Turnaround by claim type and requirement code; requirements of unknown claims drop out."""
    j = requirement.join(claim.select("claim_no", "claim_type"), "claim_no")
    rec = F.col("status") == "received"
    days = days_between(utc_date("requested_ts"), utc_date("received_ts"))
    agg = j.groupBy("claim_type", "code").agg(
        F.max("description").alias("description"),
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(rec).alias("n_received"),
        F.count_if(F.col("status") == "outstanding").alias("n_outstanding"),
        F.sum(F.when(rec, days)).alias("_sum_days"),
        F.count(F.when(rec, days)).alias("_n_days"),
    )
    return agg.select(
        "claim_type", "code", "description", "n_total", "n_received", "n_outstanding",
        pct(F.col("n_received"), F.col("n_total"), 2).alias("pct_received"),
        _mean_rounded(F.col("_sum_days"), F.col("_n_days"), 2).alias("avg_days_to_receive"),
    ).orderBy(F.col("n_outstanding").desc(), "claim_type", "code")


def _mean_rounded(total: Column, n: Column, scale: int) -> Column:
    """Exact mean of integers rounded half up at `scale`; NULL when there are none."""
    return round_ratio(total, n, scale)


def claims_by_province(cases: DataFrame) -> DataFrame:
    """Claims per province of the primary life, most first."""
    return (
        cases.filter(F.col("province").isNotNull()).groupBy("province")
        .agg(F.count(F.lit(1)).alias("n_claims")).orderBy(F.col("n_claims").desc(), "province")
    )


def decision_split(claim: DataFrame) -> DataFrame:
    """Decision mix within each claim type: count and share (2 decimals)."""
    agg = claim.filter(F.col("decision").isNotNull()).groupBy("claim_type", "decision").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("claim_type"))
    return agg.select("claim_type", "decision", "n", pct(F.col("n"), total, 2).alias("pct"))


def decision_totals(split: DataFrame) -> DataFrame:
    """Decision counts summed over claim types."""
    return split.groupBy("decision").agg(F.sum("n").cast("bigint").alias("n"))


def cycle_time_trend(sla: DataFrame) -> DataFrame:
    """Mean lodge-to-decision days per month of lodging."""
    return (
        sla.filter(F.col("days_lodge_to_decision").isNotNull())
        .groupBy(month_start(utc_date("lodge_ts")).alias("lodge_month"))
        .agg(F.avg("days_lodge_to_decision").alias("avg_cycle_days"))
    )


def sla_summary(sla: DataFrame) -> DataFrame:
    """One row: breaches, decided claims and mean cycle days."""
    return sla.agg(
        F.count_if(F.col("sla_breach")).alias("n_breaches"),
        F.count("days_lodge_to_decision").alias("n_decided"),
        F.avg("days_lodge_to_decision").alias("avg_cycle_days"),
    )


def drop_off_summary(funnel: DataFrame, at_risk: DataFrame) -> DataFrame:
    """One row: claims not taken up, claims at risk and their mean propensity.

    Both inputs are tagged and unioned, then aggregated once.
    """
    rows = funnel.select(F.col("n_ntu").cast("bigint").alias("_ntu"), F.lit(None).cast("double").alias("_p"),
                         F.lit(False).alias("_risk")).unionByName(
        at_risk.select(F.lit(None).cast("bigint").alias("_ntu"), F.col("drop_off_propensity").alias("_p"),
                       F.lit(True).alias("_risk")))
    return rows.agg(
        F.coalesce(F.sum("_ntu"), F.lit(0)).cast("bigint").alias("total_ntu"),
        F.count_if(F.col("_risk")).alias("n_at_risk"),
        F.avg("_p").alias("avg_propensity"),
    )


# Risk-score bins as half-open [lo, hi) ranges; bins from 0.6 are high risk.
RISK_BIN_EDGES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.01)


def risk_histogram(cases: DataFrame, edges: Sequence[float] = RISK_BIN_EDGES, high_from: float = 0.6) -> DataFrame:
    """Claims per risk bin with empty bins kept; NULL risk counts as 0.

    Each claim gets its bin index by comparing with the literal edges (no float division),
    then the few bin counts are joined onto the literal list of bins.
    """
    spark = cases.sparkSession
    r = F.coalesce(F.col("risk_score"), F.lit(0.0))
    idx = F.lit(None).cast("int")
    for i in reversed(range(len(edges) - 1)):
        idx = F.when((r >= F.lit(edges[i])) & (r < F.lit(edges[i + 1])), F.lit(i)).otherwise(idx)
    counts = cases.select(idx.alias("bin")).filter(F.col("bin").isNotNull()).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n_claims")
    )
    bins = spark.createDataFrame(
        [(i, float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)],
        "bin int, bin_lo double, bin_hi double"
    )
    return bins.join(counts, "bin", "left").select(
        "bin_lo", "bin_hi", F.coalesce(F.col("n_claims"), F.lit(0)).cast("bigint").alias("n_claims"),
        (F.col("bin_lo") >= F.lit(high_from)).alias("high_risk"),
    ).orderBy("bin_lo")


def facet_values(cases: DataFrame, columns: Sequence[str] = ("assessor", "claim_type", "state")) -> DataFrame:
    """Distinct non-NULL values of each filter column, as (facet, value) rows."""
    long = cases.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("facet"), F.col(c).cast("string").alias("value"))
                            for c in columns]))
        .alias("fv")
    ).select("fv.facet", "fv.value")
    return long.filter(F.col("value").isNotNull()).distinct().orderBy("facet", "value")


def paid_sum_assured(cases: DataFrame) -> DataFrame:
    """Total sum assured of paid claims and their number."""
    return cases.filter(F.col("state") == "paid").agg(
        F.sum("sum_assured").cast("decimal(22,2)").alias("total_paid_sum_assured"),
        F.count(F.lit(1)).alias("n_paid_claims"),
    )


def sla_status_list(sla: DataFrame) -> DataFrame:
    """Decided claims with duration and 'breach' or 'within SLA'."""
    return sla.filter(F.col("days_lodge_to_decision").isNotNull()).select(
        "claim_no", "claim_type", "assessor", "days_lodge_to_decision",
        F.when(F.col("sla_breach"), "breach").otherwise("within SLA").alias("sla_status"),
    )


def ranked(df: DataFrame, order: Sequence[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """Number rows 1..k in `order` (which must be total); keep all when `k` is None.

    With a limit this plans as a per-partition top-k followed by one small merge, and the
    numbering runs over at most k rows; without one, rows are numbered range by range.
    """
    if k is None:
        out = global_row_number(df, order, rank_col)
        return out.select(F.col(rank_col).cast("int").alias(rank_col), *df.columns)
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns)


def worst_sla_breaches(sla: DataFrame, k: int = 20) -> DataFrame:
    """The k breaches with the longest lodge-to-decision time."""
    b = sla.filter(F.col("sla_breach")).select("claim_no", "claim_type", "assessor", "days_lodge_to_decision")
    return ranked(b, [F.col("days_lodge_to_decision").desc(), F.col("claim_no").asc()], k)


def top_assessors(claim: DataFrame, k: int = 15) -> DataFrame:
    """The k assessors with most decided claims (by decision date), with paid claims."""
    agg = claim.filter(F.col("decided_date").isNotNull()).groupBy("assessor").agg(
        F.count(F.lit(1)).alias("n_decided"), F.count_if(F.col("decision") == "pay").alias("n_paid")
    )
    return ranked(agg, [F.col("n_decided").desc(), F.col("assessor").asc_nulls_last()], k)


INBOX_COLUMNS = [
    "claim_no", "claim_type", "state", "province", "assessor", "decision", "risk_score", "occupation_mismatch",
    "early_claim_flag", "reqs_received", "reqs_total", "sum_assured", "benefit_status", "event_date", "lodge_date",
]


def claims_inbox(cases: DataFrame, as_of, high_risk: float = 0.6) -> DataFrame:
    """The claims work queue: every claim, riskiest first, with days in stage and a high-risk flag."""
    df = cases.select(
        *INBOX_COLUMNS,
        days_between(F.col("event_date"), as_date(as_of)).alias("days_in_stage"),
        (F.col("risk_score") >= high_risk).alias("high_risk"),
    )
    order = [F.col("risk_score").desc_nulls_last(), F.col("event_date").asc_nulls_last(), F.col("claim_no").asc()]
    # Numbering is range by range, so rows already come out in queue order, partition after partition.
    return global_row_number(df, order, "queue_pos").sortWithinPartitions("queue_pos")


def inbox_sort(sort_by: str) -> list[Column]:
    """Sort keys of the queue page before the final claim number."""
    return {
        "risk_score": [F.col("risk_score").desc_nulls_last()],
        "days_in_stage": [F.col("days_in_stage").desc_nulls_last()],
        "event_date": [F.col("event_date").asc_nulls_last()],
        "claim_no": [],
    }[sort_by]


def inbox_page(inbox: DataFrame, types: Sequence[str] | None = None, states: Sequence[str] | None = None,
               search: str | None = None, flagged_only: bool = False, sort_by: str = "risk_score",
               page: int = 0, size: int = 25) -> DataFrame:
    """One filtered, sorted page of the queue; a page past the end gives the last page.

    The number of matching rows comes from the per-range counts of the numbering, so no
    value comes back to the driver.
    """
    df = inbox
    if types:
        df = df.filter(F.col("claim_type").isin(*types))
    if states:
        df = df.filter(F.col("state").isin(*states))
    if search:
        df = df.filter(F.lower(F.col("claim_no")).contains(search.lower()))
    if flagged_only:
        df = df.filter(F.coalesce(F.col("high_risk"), F.lit(False))
                       | F.coalesce(F.col("occupation_mismatch"), F.lit(False)))
    order = [*inbox_sort(sort_by), F.col("claim_no").asc()]
    cols = ["claim_no", "claim_type", "state", "risk_score", "occupation_mismatch", "days_in_stage", "event_date"]
    numbered = global_row_number(df.select(*cols), order, "_pos", total="_n")
    last_page = F.greatest(F.ceil(F.col("_n") / F.lit(size)), F.lit(1)) - 1
    served = F.least(F.lit(page), last_page)
    page_rows = numbered.filter((F.col("_pos") > served * size) & (F.col("_pos") <= (served + 1) * size))
    return page_rows.select(
        (F.col("_pos") - served * size).cast("int").alias("page_pos"), *cols
    ).orderBy("page_pos")


def top_risk_claims(cases: DataFrame, k: int = 25) -> DataFrame:
    """The k riskiest claims (NULL risk read as 0) with their fraud signals."""
    score = F.coalesce(F.col("risk_score"), F.lit(0.0))
    signals = compact_list(
        F.when(F.coalesce(F.col("early_claim_flag"), F.lit(False)), F.lit("early_claim")),
        F.when(F.coalesce(F.col("occupation_mismatch"), F.lit(False)), F.lit("occupation_mismatch")),
        F.when(F.col("benefit_status").isNotNull() & (F.col("benefit_status") != "in_force"),
               F.lit("benefit_not_in_force")),
        F.when(score >= 0.6, F.lit("high_risk")),
    )
    df = cases.select("claim_no", "claim_type", score.alias("risk_score"), signals.alias("signals"))
    return ranked(df, [F.col("risk_score").desc(), F.col("claim_no").asc()], k)


# --------------------------------------------------------- underwriting reports


def uw_requirement_analytics(uw_requirement: DataFrame) -> DataFrame:
    """Turnaround by requirement code (duplicates counted), most requested first."""
    ret = F.col("status") == "returned"
    days = days_between(F.col("requested_ts"), F.col("returned_ts"))
    agg = uw_requirement.groupBy("code").agg(
        F.max("description").alias("description"),
        F.count(F.lit(1)).alias("n_requested"),
        F.count_if(ret).alias("n_returned"),
        F.count_if(F.col("status") == "outstanding").alias("n_outstanding"),
        F.sum(F.when(ret, days)).alias("_sum_days"),
        F.count(F.when(ret, days)).alias("_n_days"),
    )
    return agg.select(
        "code", "description", "n_requested", "n_returned", "n_outstanding",
        pct(F.col("n_returned"), F.col("n_requested"), 1).alias("pct_returned"),
        _mean_rounded(F.col("_sum_days"), F.col("_n_days"), 1).alias("avg_days_to_return"),
    ).orderBy(F.col("n_requested").desc(), F.col("code").asc_nulls_last())


def uw_workload(uw_cases: DataFrame) -> DataFrame:
    """Cases, breaches, mean cycle days and closed cases per underwriter."""
    agg = uw_cases.groupBy("underwriter").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(F.col("sla_breach")).alias("n_breach"),
        F.sum("cycle_days").alias("_sum"),
        F.count("cycle_days").alias("_n"),
        F.count_if(F.col("task_status") == "closed").alias("n_closed"),
    )
    return agg.select(
        "underwriter", "n_cases", "n_breach", _mean_rounded(F.col("_sum"), F.col("_n"), 1).alias("avg_cycle_days"),
        "n_closed",
    ).orderBy(F.col("n_cases").desc(), F.col("underwriter").asc_nulls_last())


def uw_journey_split(application: DataFrame) -> DataFrame:
    """Applications per journey with share of all (1 decimal)."""
    agg = application.groupBy("journey_type").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return agg.select("journey_type", "n", pct(F.col("n"), total, 1).alias("pct")).orderBy(
        F.col("n").desc(), F.col("journey_type").asc_nulls_last()
    )


def uw_decision_split(uw_decision: DataFrame) -> DataFrame:
    """Decisions by outcome over every decision row, with loadings and exclusions counted."""
    agg = uw_decision.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n"), F.count("loading_pct").alias("n_loadings"),
        F.count("exclusion").alias("n_exclusions"),
    )
    total = F.sum("n").over(Window.partitionBy())
    return agg.select("outcome", "n", pct(F.col("n"), total, 1).alias("pct"), "n_loadings", "n_exclusions").orderBy(
        F.col("n").desc(), F.col("outcome").asc_nulls_last()
    )


def uw_ntu_funnel(ntu: DataFrame) -> DataFrame:
    """Not-taken-up rows by bucket: count, share (1 decimal) and total sum at risk (whole rand)."""
    agg = ntu.groupBy("ntu_bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("sum_at_risk").alias("_sar"))
    total = F.sum("n").over(Window.partitionBy())
    return agg.select(
        "ntu_bucket", "n", pct(F.col("n"), total, 1).alias("pct"),
        F.round(F.col("_sar"), 0).cast("double").alias("total_sar"),
    ).orderBy(F.col("n").desc(), F.col("ntu_bucket").asc_nulls_last())


def uw_by_sar_band(application: DataFrame) -> DataFrame:
    """Applications per sum-at-risk band with the overall total."""
    agg = application.groupBy("sar_band").agg(F.count(F.lit(1)).alias("n"))
    return agg.select("sar_band", "n", F.sum("n").over(Window.partitionBy()).cast("bigint").alias("n_total"))


def uw_queue_order() -> list[Column]:
    """Most likely drop-offs first, larger sums at risk first among equals."""
    return [F.col("ntu_propensity").desc(), F.col("sum_at_risk").desc_nulls_last(), F.col("policy_no").asc()]

UW_INBOX_COLUMNS = [
    "policy_no", "benefit_type", "journey_type", "sar_band", "sum_at_risk", "underwriter", "risk_score",
    "reqs_outstanding", "task_status", "sla_breach", "is_ntu", "ntu_propensity", "days_req_outstanding",
]


def uw_inbox(uw_cases: DataFrame, k: int = 60) -> DataFrame:
    """The k case rows most likely not to be taken up, larger sums at risk first among equals.

    Case rows can repeat exactly (duplicated tasks), so the order ends with every column.
    """
    df = uw_cases.select(*UW_INBOX_COLUMNS)
    rest = [F.col(c).asc_nulls_first() for c in UW_INBOX_COLUMNS
            if c not in ("ntu_propensity", "sum_at_risk", "policy_no")]
    return ranked(df, uw_queue_order() + rest, k)


def uw_at_risk(uw_cases: DataFrame, min_days: int = 7, k: int | None = None) -> DataFrame:
    """Open cases with requirements outstanding for `min_days` or more; all rows unless `k`."""
    out = uw_at_risk_rows(uw_cases, min_days).orderBy(*uw_queue_order())
    return out.limit(k) if k is not None else out


def uw_at_risk_rows(uw_cases: DataFrame, min_days: int = 7) -> DataFrame:
    """The rows of `uw_at_risk` in no order."""
    return uw_cases.filter(
        (F.col("task_status") == "open") & (F.col("reqs_outstanding") > 0) & (F.col("days_req_outstanding") >= min_days)
    ).select(
        "policy_no", "benefit_type", "sar_band", "sum_at_risk", "journey_type", "underwriter", "reqs_outstanding",
        "days_req_outstanding", "ntu_propensity",
    )


def uw_stale_cases(uw_cases: DataFrame, days: int = 14) -> DataFrame:
    """Open cases with a requirement outstanding for more than `days`, largest sum at risk first."""
    df = uw_cases.filter((F.col("task_status") == "open") & (F.col("days_req_outstanding") > days)).select(
        "policy_no", "sum_at_risk", "underwriter", "reqs_outstanding", "days_req_outstanding"
    ).dropDuplicates(["policy_no"])
    return df.orderBy(F.col("sum_at_risk").desc_nulls_last(), F.col("policy_no").asc())


def uw_recoverable_value(ntu_funnel: DataFrame, ntu: DataFrame, at_risk: DataFrame,
                         save_rate: float = 0.25, bucket: str = "requirements_never_returned") -> DataFrame:
    """Cases and sum at risk recoverable by saving `save_rate` of one drop-off bucket.

    The bucket's funnel row, the drop-off rows and the open cases at risk are tagged,
    unioned and aggregated once.
    """
    rate = F.lit(str(save_rate)).cast("decimal(10,6)")
    tag = F.col("_src")
    rows = (
        ntu_funnel.filter(F.col("ntu_bucket") == bucket).select(
            F.lit("bucket").alias("_src"), F.col("n").cast("bigint").alias("_n"), F.col("pct").alias("_pct"),
            F.col("total_sar").cast("double").alias("_sar"))
        .unionByName(ntu.select(F.lit("ntu").alias("_src"), F.lit(None).cast("bigint").alias("_n"),
                                F.lit(None).cast("double").alias("_pct"), F.lit(None).cast("double").alias("_sar")))
        .unionByName(at_risk.select(F.lit("risk").alias("_src"), F.lit(None).cast("bigint").alias("_n"),
                                    F.lit(None).cast("double").alias("_pct"), F.lit(None).cast("double").alias("_sar")))
    )
    agg = rows.agg(
        F.coalesce(F.sum(F.when(tag == "bucket", F.col("_n"))), F.lit(0)).cast("bigint").alias("n_never_returned"),
        F.coalesce(F.max(F.when(tag == "bucket", F.col("_pct"))), F.lit(0.0)).alias("pct_never_returned"),
        F.coalesce(F.sum(F.when(tag == "bucket", F.col("_sar"))), F.lit(0.0)).alias("_bucket_sar"),
        F.count_if(tag == "ntu").alias("total_ntu"),
        F.count_if(tag == "risk").alias("n_open_at_risk"),
    )
    return agg.select(
        "n_never_returned", "pct_never_returned",
        F.round(F.col("n_never_returned").cast("decimal(38,0)") * rate, 0).cast("bigint").alias("recoverable_cases"),
        (F.col("_bucket_sar") * F.lit(save_rate)).alias("recoverable_sar"),
        "total_ntu", "n_open_at_risk",
    )


def object_counts(objects: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table or view, one row each."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("object_name"), "n_rows")
             for name, df in objects.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def counteroffer_count(uw_decision: DataFrame) -> DataFrame:
    """One row: decision rows with outcome 'counteroffer', as a headline figure."""
    return uw_decision.agg(F.count_if(F.col("outcome") == "counteroffer").cast("double").alias("n_counteroffers"))


def executive_kpis(spark: SparkSession, rows: Sequence[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Rows of (domain, kpi, value) from one-row measure results: (domain, kpi, frame, column).

    Add ('underwriting', 'counteroffers', counteroffer_count(decisions), 'n_counteroffers')
    when underwriting decisions are available.
    """
    parts = [df.select(F.lit(d).alias("domain"), F.lit(k).alias("kpi"), F.col(c).cast("double").alias("value"))
             for d, k, df, c in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def broker_claim_concentration(cases: DataFrame) -> DataFrame:
    """Per policy broker: claims, early claims and their rate, total sum assured and share of all claims.

    Brokers are very skewed; the group-by aggregates partially before the shuffle and the
    share is a window over the per-broker rows only.  A NULL broker is its own group.
    """
    early = F.coalesce(F.col("early_claim_flag"), F.lit(False))
    agg = cases.groupBy("broker").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.count_if(early).alias("n_early_claims"),
        F.sum("sum_assured").cast("decimal(22,2)").alias("total_sum_assured"),
    )
    total = F.sum("n_claims").over(Window.partitionBy())
    return agg.select(
        "broker", "n_claims", "n_early_claims",
        F.try_divide(F.col("n_early_claims").cast("double"), F.col("n_claims").cast("double"))
        .alias("early_claim_rate"),
        "total_sum_assured", pct(F.col("n_claims"), total, 2).alias("pct_of_claims"),
    ).orderBy(F.col("n_claims").desc(), F.col("broker").asc_nulls_last())


def requirement_chase_list(claim: DataFrame, requirement: DataFrame, as_of) -> DataFrame:
    """Outstanding requirements of open claims (not decided or paid), oldest request first.

    days_outstanding runs from the UTC date of the request to `as_of`.
    """
    open_claims = claim.filter(~F.coalesce(F.col("state").isin("decided", "paid"), F.lit(False))).select(
        "claim_no", "claim_type", "state", "assessor")
    out = requirement.filter(F.col("status") == "outstanding").join(open_claims, "claim_no").select(
        "claim_no", "claim_type", "state", "assessor", "code", "description", "requested_ts",
        days_between(utc_date("requested_ts"), as_date(as_of)).alias("days_outstanding"),
    )
    return out.orderBy(F.col("days_outstanding").desc_nulls_last(), "claim_no", "code")


def uw_broker_ntu_rate(uw_cases: DataFrame) -> DataFrame:
    """Per application broker: applications, those not taken up, and the rate (one row per case)."""
    one = uw_cases.groupBy("policy_no").agg(F.first("broker").alias("broker"), F.max("is_ntu").alias("is_ntu"))
    agg = one.groupBy("broker").agg(F.count(F.lit(1)).alias("n_applications"), F.count_if("is_ntu").alias("n_ntu"))
    return agg.select("broker", "n_applications", "n_ntu",
                      F.try_divide(F.col("n_ntu").cast("double"), F.col("n_applications").cast("double"))
                      .alias("ntu_rate")).orderBy(F.col("n_applications").desc(), F.col("broker").asc_nulls_last())
