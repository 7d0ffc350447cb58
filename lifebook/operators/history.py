"""How claims move over time: backlog by day, waiting-time curves, paths, timelines, overdue and linked claims.

Every job first reduces claims to counts by type and day (or month), so what is ordered or accumulated
afterwards grows with the calendar and not with the number of claims.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifebook.functions.columns import as_date, days_between, month_start, utc_date
from lifebook.functions.graph import connected_components
from lifebook.session import checkpoint_base

# States in the order in which a claim normally passes them.
STATES = ["initiated", "lodged", "in_assessment", "decided", "paid"]


def _up_to_now(by: str, order: str):
    return Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def claim_backlog(sla: DataFrame, as_of, overdue_days: int = 20) -> DataFrame:
    """Per claim type and calendar day: claims lodged, decided, waiting and waiting for more than `overdue_days`.

    Each claim adds to the day it was lodged, the day it became overdue and the day it was decided; running sums
    over those daily changes give the levels.  Days run from the type's first lodging to `as_of`, without gaps.
    """
    lodged, end = utc_date("lodge_ts"), as_date(as_of)
    days = sla.filter(F.col("lodge_ts").isNotNull()).select(
        "claim_type", lodged.alias("lodged"), F.greatest(lodged, utc_date("decided_ts")).alias("_d"), F.col("decided_ts").isNotNull().alias("_has"))
    days = days.select("claim_type", "lodged", F.when(F.col("_has"), F.col("_d")).alias("decided"),
                       F.date_add("lodged", overdue_days + 1).alias("late"))
    late = F.col("decided").isNull() | (F.col("decided") > F.col("late"))

    def change(day: Column, n_lodged: int, n_decided: int, n_late: int) -> Column:
        return F.struct(day.alias("day"), *(F.lit(n).alias(c) for n, c in ((n_lodged, "n_lodged"), (n_decided, "n_decided"), (n_late, "late"))))

    changes = days.select("claim_type", F.explode(F.array(
        change(F.col("lodged"), 1, 0, 0), change(F.col("decided"), 0, 1, 0),
        change(F.when(late, F.col("late")), 0, 0, 1), change(F.when(late, F.col("decided")), 0, 0, -1))).alias("c"))
    daily = changes.select("claim_type", "c.*").filter(F.col("day") <= end).groupBy("claim_type", "day").agg(
        *(F.sum(c).alias(c) for c in ("n_lodged", "n_decided", "late")))
    calendar = daily.groupBy("claim_type").agg(F.min("day").alias("_from")).select(
        "claim_type", F.explode(F.sequence("_from", end)).alias("day"))
    dense = calendar.join(daily, ["claim_type", "day"], "left").fillna(0)
    so_far = _up_to_now("claim_type", "day")
    return dense.select("claim_type", "day", "n_lodged", "n_decided",
                        F.sum(F.col("n_lodged") - F.col("n_decided")).over(so_far).alias("n_open"), F.sum("late").over(so_far).alias("n_overdue"))


def decision_time_curve(sla: DataFrame, as_of) -> DataFrame:
    """Per claim type and waiting time in days: the share of claims still undecided then (Kaplan-Meier).

    Claims without a decision count as waiting for as long as they have been observed.
    """
    lodged, decided, end = utc_date("lodge_ts"), utc_date("decided_ts"), as_date(as_of)
    known = F.coalesce(decided <= end, F.lit(False))
    waits = sla.filter(lodged <= end).select(
        "claim_type", known.cast("long").alias("decided"),
        F.greatest(F.lit(0), days_between(lodged, F.when(known, decided).otherwise(end))).alias("days"))
    by_days = waits.groupBy("claim_type", "days").agg(F.count(F.lit(1)).alias("n"), F.sum("decided").alias("n_decided"))
    longer = Window.partitionBy("claim_type").orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = by_days.withColumn("n_waiting", F.sum("n").over(longer)).filter("n_decided > 0")
    stay = F.product(1 - F.col("n_decided") / F.col("n_waiting")).over(_up_to_now("claim_type", "days"))
    return steps.select("claim_type", "days", "n_waiting", "n_decided", stay.alias("share_undecided"))


def requirement_stage(requirement: DataFrame, claim_event: DataFrame) -> DataFrame:
    """Per received requirement: the state its claim was in when it arrived, and since when.

    A conformed claim has each state once, so its states fit in a short list beside every requirement.
    """
    order = F.array_position(F.array(*map(F.lit, STATES)), F.col("event"))
    states = claim_event.filter(F.col("event").isin(STATES) & F.col("event_ts").isNotNull()).groupBy("claim_no").agg(
        F.collect_list(F.struct("event_ts", order.alias("order"), "event")).alias("_states"))
    joined = requirement.filter(F.col("received_ts").isNotNull()).join(states, "claim_no", "left")
    reached = F.array_max(F.filter("_states", lambda s: s["event_ts"] <= F.col("received_ts")))
    return joined.select("claim_no", "code", "received_ts", reached["event"].alias("stage"), reached["event_ts"].alias("stage_since"))


def claim_timeline(claim: DataFrame, claim_event: DataFrame, requirement: DataFrame, verification: DataFrame) -> DataFrame:
    """Everything dated that happened on each claim, in order."""
    def entries(df: DataFrame, kind: str, detail: str, ts: str) -> DataFrame:
        return df.filter(F.col(ts).isNotNull()).select("claim_no", F.lit(kind).alias("kind"), F.col(detail).alias("detail"), F.col(ts).alias("entry_ts"))

    every = entries(claim_event, "state", "event", "event_ts").unionByName(
        entries(requirement, "requested", "code", "requested_ts")).unionByName(
        entries(requirement, "received", "code", "received_ts")).unionByName(entries(verification, "checked", "source", "checked_ts"))
    order = Window.partitionBy("claim_no").orderBy("entry_ts", "kind", F.col("detail").asc_nulls_first())
    return every.join(claim.select("claim_no"), "claim_no", "left_semi").select(
        "claim_no", F.row_number().over(order).alias("seq"), "kind", "detail", "entry_ts",
        days_between(F.lag(utc_date("entry_ts")).over(order), utc_date("entry_ts")).alias("days_since_previous"))


def claim_paths(claim_event: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sequences of two or more states that at least `min_share` of all claims pass through, in order but with gaps allowed."""
    order = F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, STATES)), F.col("event")), F.lit(0)), F.lit(len(STATES) + 1))
    paths = claim_event.filter(F.col("event_ts").isNotNull()).groupBy("claim_no").agg(
        F.sort_array(F.collect_list(F.struct("event_ts", order.alias("order"), "event"))).alias("_path"))
    paths = paths.select(F.transform("_path", lambda s: F.array(s["event"])).alias("sequence"))
    checkpoint_base(claim_event.sparkSession)
    paths = paths.checkpoint()
    total = paths.count()
    if not total:
        return claim_event.sparkSession.createDataFrame([], "path string, n_events int, n_claims long, share double")
    # The search may round its threshold up, so it looks a little further and the exact share decides.
    search = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=1_000, sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(paths).filter((F.size("sequence") > 1) & (F.col("freq") >= F.lit(min_share) * total))
    return found.select(F.array_join(F.flatten("sequence"), " > ").alias("path"), F.size("sequence").alias("n_events"),
                        F.col("freq").alias("n_claims"), (F.col("freq") / total).alias("share"))


def cycle_time_summaries(sla: DataFrame, k: int = 1_000) -> DataFrame:
    """Per claim type and month of lodging: the number of decision times and a quantile sketch of them.

    With k = 1,000 a percentile is off by about 0.3 % of the ranks; a summary takes a few kilobytes.
    """
    decided = sla.filter(F.col("days_lodge_to_decision").isNotNull())
    return decided.groupBy("claim_type", month_start(utc_date("lodge_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_decided"), F.kll_sketch_agg_bigint(F.col("days_lodge_to_decision").cast("long"), k).alias("sketch"))


def cycle_time_ranges(summaries: DataFrame, k: int = 1_000) -> DataFrame:
    """Median and 90th percentile of the decision times for every range of months, from stored summaries alone."""
    months = summaries.select("claim_type", F.col("month").alias("to_month"))
    pairs = months.join(months.select("claim_type", F.col("to_month").alias("from_month")), "claim_type").filter("from_month <= to_month")
    merged = pairs.join(summaries, "claim_type").filter("month between from_month and to_month").groupBy(
        "claim_type", "from_month", "to_month").agg(F.sum("n_decided").alias("n_decided"), F.kll_merge_agg_bigint("sketch", k).alias("sketch"))
    return merged.select("claim_type", "from_month", "to_month", "n_decided", *(
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double").alias(name) for q, name in ((0.5, "p50_days"), (0.9, "p90_days"))))


def late_claims_projection(claim: DataFrame, last_day) -> DataFrame:
    """Per claim type and month of the event: claims lodged so far and how many are to be expected in all (chain ladder).

    The growth from one month of delay to the next is taken from all earlier months that show it.
    """
    end = as_date(last_day)
    month_no = lambda d: F.year(d) * 12 + F.month(d)
    seen = claim.filter((F.col("event_date") <= end) & (F.col("lodge_date") <= end)).select(
        "claim_type", month_start(F.col("event_date")).alias("event_month"),
        F.greatest(F.lit(0), month_no("lodge_date") - month_no("event_date")).alias("delay"))
    counts = seen.groupBy("claim_type", "event_month", "delay").agg(F.count(F.lit(1)).alias("n"))
    months = counts.groupBy("claim_type", "event_month").agg(F.sum("n").alias("n_lodged")).withColumn("age", month_no(end) - month_no("event_month"))
    so_far = Window.partitionBy("claim_type", "event_month").orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    triangle = months.select("claim_type", "event_month", "age", F.explode(F.sequence(F.lit(0), "age")).alias("delay")).join(
        counts, ["claim_type", "event_month", "delay"], "left").withColumn("c", F.sum(F.coalesce("n", F.lit(0))).over(so_far))
    following = Window.partitionBy("claim_type", "event_month").orderBy("delay")
    growth = triangle.withColumn("more", F.lead("c").over(following)).filter("age > delay").groupBy("claim_type", "delay").agg(
        F.coalesce(F.try_divide(F.sum("more"), F.sum("c")), F.lit(1.0)).alias("g"))
    onward = Window.partitionBy("claim_type").orderBy(F.col("delay").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factors = growth.select("claim_type", F.col("delay").alias("age"), F.product("g").over(onward).alias("factor"))
    expected = F.col("n_lodged") * F.coalesce("factor", F.lit(1.0))
    return months.join(factors, ["claim_type", "age"], "left").select(
        "claim_type", "event_month", "n_lodged", expected.alias("n_expected"), (expected - F.col("n_lodged")).alias("n_to_come"))


def linked_claims(verification: DataFrame, keys: tuple[str, ...] = ("account", "address")) -> DataFrame:
    """Groups of claims that share a value of one of the `keys` in their checks, directly or through other claims.

    All claims with one value are linked to the lowest of them, so a value shared by many claims makes as many
    links and not as many as there are pairs.  Checks whose result isn't a JSON object link nothing.
    """
    checkpoint_base(verification.sparkSession)
    parsed = verification.select("claim_no", F.try_parse_json("result_json").alias("_v"))
    parsed = parsed.filter(F.schema_of_variant("_v").startswith("OBJECT"))
    named = [F.when(F.schema_of_variant(F.try_variant_get("_v", f"$.{k}", "variant")) == "STRING",
                    F.struct(F.lit(k).alias("key"), F.try_variant_get("_v", f"$.{k}", "string").alias("value"))) for k in keys]
    held = parsed.select("claim_no", F.explode(F.array(*named)).alias("h")).filter("h.value != ''").select("claim_no", "h.key", "h.value").distinct().checkpoint()
    lowest = held.groupBy("key", "value").agg(F.min("claim_no").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n").checkpoint()
    edges = held.join(lowest, ["key", "value"]).select("a", F.col("claim_no").alias("b"))
    groups = connected_components(edges).checkpoint()
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n_claims"))
    return groups.join(sizes, "component").select(F.col("node").alias("claim_no"), F.col("component").alias("group_id"), "n_claims")


def shareable_claims(claim: DataFrame, life: DataFrame, least: int = 10) -> DataFrame:
    """Claims released for research, each with traits that at least `least` released claims share at its level.

    Claims too rare at one level are tried again with coarser traits, and withheld if even those are too rare.
    `life` has one life per policy.  Rows are put in a random order, so their place tells nothing.
    """
    born = (F.floor(F.year("dob") / 10) * 10).cast("int")
    rest = claim.select("policy_no", "claim_type", "event_date", "state", "decision").join(
        life.select("policy_no", "province", born.alias("birth_decade")), "policy_no", "left").drop("policy_no")
    quarter, year = (F.trunc("event_date", unit).cast("date") for unit in ("quarter", "year"))
    nothing = {"province": F.lit(None).cast("string"), "birth_decade": F.lit(None).cast("int")}
    levels = [{"event_period": quarter}, {"event_period": year, "birth_decade": nothing["birth_decade"]}, {"event_period": year, **nothing}]
    traits = ["claim_type", "event_period", "province", "birth_decade"]
    rows = rest.withColumn("level", F.lit(None).cast("int"))
    for level, changed in enumerate(levels, 1):
        # Claims released before form groups of their own, so a very common trait is counted by partial sums.
        keys = {t: changed.get(t, F.col(t) if t in rest.columns else None) for t in traits}
        keyed = rows.select("*", *(c.alias(f"_{t}") for t, c in keys.items()))
        common = keyed.filter("level is null").groupBy(*(f"_{t}" for t in traits)).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= least)
        common = common.select(*(F.col(f"_{t}").alias(f"c_{t}") for t in traits), F.lit(True).alias("_common"))
        match = F.lit(True)
        for t in traits:
            match = match & F.col(f"_{t}").eqNullSafe(F.col(f"c_{t}"))
        joined = keyed.join(common, match & F.col("level").isNull(), "left")
        fresh = F.col("level").isNull() & F.col("_common")
        released = F.struct(*(F.col(f"_{t}").alias(t) for t in traits))
        old = F.col("released") if level > 1 else F.lit(None).cast(
            "struct<claim_type:string,event_period:date,province:string,birth_decade:int>")
        rows = joined.select(*rest.columns, F.when(fresh, released).otherwise(old).alias("released"),
                             F.when(fresh, F.lit(level)).otherwise(F.col("level")).alias("level"))
    return rows.filter("level is not null").select("level", "released.*", "state", "decision").orderBy(F.rand())
