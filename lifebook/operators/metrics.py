"""Metric views: a source, named dimensions and named measures; the caller picks the grain.

Each measure is one aggregate expression over the source rows of a group, so ratios and
medians are always recomputed at the grain asked for, never rolled up from a finer
result.  A zero denominator gives NULL and nothing is rounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifebook.functions.columns import days_between, month_start


def _rate(part: Column, whole: Column, scale: float = 1.0) -> Column:
    """part * scale / whole as double; NULL on a zero whole."""
    return F.try_divide(part.cast("double") * F.lit(scale), whole.cast("double"))


@dataclass(frozen=True)
class Metric:
    """A metric view: `source` builds the filtered source rows from its inputs."""

    name: str
    source: Callable[..., DataFrame]
    dimensions: dict[str, Callable[[], Column]]
    measures: dict[str, Callable[[], Column]] = field(default_factory=dict)


def measure(metric: Metric, inputs: Sequence[DataFrame] | DataFrame, measures: Sequence[str] | None = None,
            by: Sequence[str] | None = None, where: Column | None = None) -> DataFrame:
    """Any subset of a metric's measures at any subset of its dimensions.

    `by=None` means every dimension; `by=()` gives one row over the whole source.  `where`
    filters on dimension values (refer to them by name).
    """
    src = metric.source(*(inputs if isinstance(inputs, (list, tuple)) else [inputs]))
    by = list(metric.dimensions) if by is None else list(by)
    names = list(metric.measures) if measures is None else list(measures)
    for d in by:
        if d not in metric.dimensions:
            raise KeyError(f"{metric.name} has no dimension {d!r}")
    rows = src.select(
        *[metric.dimensions[d]().alias(d) for d in metric.dimensions],
        *[F.col(c) for c in src.columns if c not in metric.dimensions],
    )
    if where is not None:
        rows = rows.filter(where)
    aggs = [metric.measures[m]().alias(m) for m in names]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def _col(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


# --------------------------------------------------------------------- claims

PRE_LODGE = Metric(
    "pre_lodge_days",
    lambda claim: claim.filter(F.col("lodge_date").isNotNull()).withColumn(
        "_days", days_between(F.col("event_date"), F.col("lodge_date"))
    ),
    {"claim_type": _col("claim_type"), "event_month": lambda: month_start(F.col("event_date"))},
    {
        "avg_days_pre_lodge": lambda: F.avg("_days"),
        "median_days_pre_lodge": lambda: F.median("_days").cast("double"),
        "n_lodged_claims": lambda: F.count(F.lit(1)),
    },
)

CYCLE_TIME = Metric(
    "cycle_time",
    lambda sla: sla,
    {"claim_type": _col("claim_type"), "assessor": _col("assessor")},
    {
        "avg_cycle_days": lambda: F.avg("days_lodge_to_decision"),
        "median_cycle_days": lambda: F.median("days_lodge_to_decision").cast("double"),
        "n_decided_claims": lambda: F.count("days_lodge_to_decision"),
    },
)

DECISION_MIX = Metric(
    "decision_mix",
    lambda claim: claim.filter(F.col("decision").isNotNull()),
    {"claim_type": _col("claim_type"), "decision": _col("decision"), "assessor": _col("assessor")},
    {
        "n_decisions": lambda: F.count(F.lit(1)),
        "n_pay": lambda: F.count_if(F.col("decision") == "pay"),
        "n_decline": lambda: F.count_if(F.col("decision") == "decline"),
        "n_refer": lambda: F.count_if(F.col("decision") == "refer"),
        "pay_pct": lambda: _rate(F.count_if(F.col("decision") == "pay"), F.count(F.lit(1)), 100.0),
        "decline_pct": lambda: _rate(F.count_if(F.col("decision") == "decline"), F.count(F.lit(1)), 100.0),
        "refer_pct": lambda: _rate(F.count_if(F.col("decision") == "refer"), F.count(F.lit(1)), 100.0),
    },
)

NTU_RATE = Metric(
    "ntu_rate",
    lambda claim: claim.filter(F.col("state") == "initiated"),
    {"claim_type": _col("claim_type"), "event_month": lambda: month_start(F.col("event_date"))},
    {
        "n_initiated": lambda: F.count(F.lit(1)),
        "n_ntu": lambda: F.count_if(F.col("is_ntu")),
        "ntu_rate": lambda: _rate(F.count_if(F.col("is_ntu")), F.count(F.lit(1))),
    },
)

SLA_ATTAINMENT = Metric(
    "sla_attainment",
    lambda sla: sla.filter(F.col("sla_breach").isNotNull()),
    {"claim_type": _col("claim_type"), "assessor": _col("assessor")},
    {
        "n_decided_claims": lambda: F.count(F.lit(1)),
        "n_within_sla": lambda: F.count_if(~F.col("sla_breach")),
        "sla_attainment_pct": lambda: _rate(F.count_if(~F.col("sla_breach")), F.count(F.lit(1)), 100.0),
    },
)

THROUGHPUT = Metric(
    "throughput",
    lambda claim: claim.filter(F.col("decided_date").isNotNull()),
    {"assessor": _col("assessor"), "claim_type": _col("claim_type"),
     "decided_month": lambda: month_start(F.col("decided_date"))},
    {
        "n_decided": lambda: F.count(F.lit(1)),
        "n_paid": lambda: F.count_if(F.col("decision") == "pay"),
    },
)

# --------------------------------------------------------------- underwriting

# Journeys processed straight through, without an underwriter.
STP_JOURNEYS = ("fast_track", "tele_underwriting")

UW_STP_RATE = Metric(
    "uw_stp_rate",
    lambda application: application,
    {"benefit_type": _col("benefit_type"), "channel": _col("channel")},
    {
        "stp_rate": lambda: _rate(F.count_if(F.col("journey_type").isin(*STP_JOURNEYS)), F.count(F.lit(1))),
        "n_applications": lambda: F.count(F.lit(1)),
    },
)

UW_TURNAROUND = Metric(
    "uw_turnaround",
    lambda uw_cases: uw_cases,
    {"journey_type": _col("journey_type"), "underwriter": _col("underwriter")},
    {
        "avg_cycle_days": lambda: F.avg("cycle_days"),
        "sla_breach_rate": lambda: _rate(F.count_if(F.col("sla_breach")), F.count(F.lit(1))),
    },
)

UW_NTU_RATE = Metric(
    "uw_ntu_rate",
    lambda uw_cases: uw_cases,
    {"journey_type": _col("journey_type"), "sar_band": _col("sar_band")},
    {
        "ntu_rate": lambda: _rate(F.count_if(F.col("is_ntu")), F.count(F.lit(1))),
        "n_applications": lambda: F.count(F.lit(1)),
    },
)

METRICS = {m.name: m for m in (PRE_LODGE, CYCLE_TIME, DECISION_MIX, NTU_RATE, SLA_ATTAINMENT, THROUGHPUT,
                               UW_STP_RATE, UW_TURNAROUND, UW_NTU_RATE)}


def metric_pre_lodge_days(claim: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    return measure(PRE_LODGE, claim, by=by)


def metric_cycle_time(claim_sla: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    return measure(CYCLE_TIME, claim_sla, by=by)


def metric_decision_mix(claim: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    return measure(DECISION_MIX, claim, by=by)


def metric_ntu_rate(claim: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    return measure(NTU_RATE, claim, by=by)


def metric_sla_attainment(claim_sla: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    return measure(SLA_ATTAINMENT, claim_sla, by=by)


def metric_throughput(claim: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    return measure(THROUGHPUT, claim, by=by)


def metric_uw_stp_rate(application: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    return measure(UW_STP_RATE, application, by=by)


def metric_uw_turnaround(uw_cases: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    return measure(UW_TURNAROUND, uw_cases, by=by)


def metric_uw_ntu_rate(uw_cases: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    return measure(UW_NTU_RATE, uw_cases, by=by)
