"""Streaming jobs run to the end of the data present, returning the table they maintain.

State and progress live under a new folder in the shared checkpoint folder; starting the
same job again on that folder resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lifebook.operators import reports as A
from lifebook.session import work_dir
from lifebook.plans.books import report_date
from lifebook.streaming import claims as S
from lifebook.streaming import overdue


def _run(spark: SparkSession, path: str, start, name: str, keys: list[str], schema: str, root: str | None) -> DataFrame:
    root = root or work_dir(spark, f"stream-{name}")
    S.run_to_end(start(spark, path, root, f"{root}/_checkpoint"))
    return S.newest_rows(spark, f"{root}/{name}", keys, schema)


def claim_event_stream(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """The conformed event history kept current from the claim_event stream."""
    return _run(spark, path, S.start_claim_event_history, S.HISTORY, S.HISTORY_KEYS, S.HISTORY_SCHEMA, root)


def claim_sla_stream(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """The claims service-level table kept current from the claim and claim_event streams."""
    return _run(spark, path, S.start_claim_sla, S.SLA, S.SLA_KEYS, S.SLA_SCHEMA, root)


def claim_funnel_stream(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """The claims funnel over the current claims kept from the claim snapshot stream."""
    return A.claim_funnel(_run(spark, path, S.start_current_claims, S.CURRENT, S.CURRENT_KEYS, S.CURRENT_SCHEMA, root))


def claim_overdue_alerts(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Claims not decided within 20 days of lodging as of the report date, from the claim_event stream."""
    root = root or work_dir(spark, "stream-alerts")
    now = dt.datetime.fromisoformat(report_date(spark))
    S.run_to_end(overdue.start_overdue_alerts(spark, path, root, f"{root}/_checkpoint", now))
    return overdue.open_alerts(spark, root)
