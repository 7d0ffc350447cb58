"""Alerts for claims that aren't decided in time, raised by the clock and not by the claim's next event.

For each claim the stream's state holds when it was lodged and decided, as far as is known, and whether an alert is
out.  A claim that isn't due yet sets a timer; if it is still undecided when the timer runs out, the alert is raised
then.  Events may come in any order: one that disproves an alert withdraws it.  State and timers are checkpointed, so
after a restart no alert is lost or raised twice.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from lifebook.streaming.claims import changes_sink, newest_rows, read_raw_stream, start_keyed

ALERTS = "overdue_alert"
ALERT_SCHEMA = "claim_no string, due_date date, decided_ts timestamp, raised boolean"
DAY_MS = 86_400_000
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
# Stands for a time that isn't known yet; an event without a time makes it unknown for good.
NOT_YET, UNKNOWN = 2 ** 62, -(2 ** 62)


class OverdueClaims(StatefulProcessor):
    """Times are microseconds since 1970, UTC.  `now` is what the clock says when the job starts."""

    def __init__(self, now: dt.datetime, days: int):
        # What has to be added to a time of the claims' calendar for the processing time at which it comes.
        self.shift_ms = int(time.time() * 1000) - int(now.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        self.days = days

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.known = handle.getValueState("known", "lodged long, decided long, raised boolean, told long")

    def close(self) -> None:
        pass

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        lodged, decided, raised, told = self.known.get() or (NOT_YET, NOT_YET, False, NOT_YET)
        for r in rows:
            if r.event == "lodged":
                lodged = min(lodged, r.at)
            else:
                decided = min(decided, r.at)
        yield from self._settle(key, lodged, decided, raised, told, timerValues.getCurrentProcessingTimeInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if known := self.known.get():
            yield from self._settle(key, *known, expiredTimerInfo.getExpiryTimeInMs())

    def _settle(self, key, lodged: int, decided: int, raised: bool, told: int, now_ms: int) -> Iterator[Row]:
        day = lambda micros: micros // (1000 * DAY_MS)
        timed = UNKNOWN < lodged < NOT_YET
        due = day(lodged) + self.days if timed else 0
        late = not UNKNOWN < decided < NOT_YET or day(decided) > due
        passed_ms = (due + 1) * DAY_MS + self.shift_ms
        overdue = timed and late and passed_ms <= now_ms
        if timed and late and not overdue:
            self.handle.registerTimer(passed_ms)
        # What an alert says changes with its claim's times.
        says = hash((due, decided)) if overdue else NOT_YET
        if overdue != raised or says != told:
            when = EPOCH + dt.timedelta(microseconds=decided) if UNKNOWN < decided < NOT_YET else None
            yield Row(claim_no=key[0], due_date=EPOCH.date() + dt.timedelta(days=due), decided_ts=when, raised=overdue)
        self.known.update((lodged, decided, overdue, says))


def start_overdue_alerts(spark: SparkSession, source: str, root: str, checkpoint: str, now: dt.datetime, days: int = 20,
                         max_files: int | None = None, every: str | None = None) -> StreamingQuery:
    """Keep alerts under `root` current from the raw claim_event stream; time goes on from `now` at the usual pace.

    Without `every`, the job ends once all events present are processed; a later run raises what came due meanwhile.
    """
    at = F.coalesce(F.unix_micros("event_ts"), F.lit(UNKNOWN))
    events = read_raw_stream(spark, source, "claim_event", max_files).filter(
        F.col("claim_no").isNotNull() & F.col("event").isin("lodged", "decided")).select("claim_no", "event", at.alias("at"))
    changes = events.groupBy("claim_no").transformWithState(
        statefulProcessor=OverdueClaims(now, days), outputStructType=ALERT_SCHEMA, outputMode="Update", timeMode="ProcessingTime")
    return start_keyed(changes, changes_sink(f"{root}/{ALERTS}", lambda rows: rows), checkpoint, ALERTS, every)


def open_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that are out now."""
    return newest_rows(spark, f"{root}/{ALERTS}", ["claim_no"], ALERT_SCHEMA).filter("raised").drop("raised")
