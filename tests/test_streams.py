"""Streaming jobs end equal to their batch counterparts, whatever the batches and restarts."""

from __future__ import annotations

import datetime as dt
import time
from types import SimpleNamespace

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from lifebook.operators import cases as C
from lifebook.operators import conform as K
from lifebook.operators import reports as A
from lifebook.plans import streams
from lifebook.sources.raw import read_raw
from lifebook.streaming import claims as S
from lifebook.streaming import overdue
from tests.frames import spark_rows

N_FILES = 4


def _split(spark, src: str, dst: str, table: str, files: list[int]) -> None:
    """Write the rows of `table` falling in the given shares as separate files, in shuffled order."""
    raw = read_raw(spark, src, table).withColumn("_part", F.pmod(F.xxhash64(*read_raw(spark, src, table).columns),
                                                                  F.lit(N_FILES)))
    for i in files:
        (raw.filter(F.col("_part") == i).drop("_part").orderBy(F.rand(i)).coalesce(1)
         .write.mode("append").parquet(f"{dst}/{table}.parquet"))


@pytest.fixture()
def source(spark, sf0001, tmp_path):
    dst = str(tmp_path / "raw")
    for t in ("claim", "claim_event"):
        _split(spark, sf0001, dst, t, list(range(N_FILES)))
    return dst


def history(spark, root):
    return spark_rows(S.newest_rows(spark, f"{root}/{S.HISTORY}", S.HISTORY_KEYS, S.HISTORY_SCHEMA))


def levels(spark, root):
    return spark_rows(S.newest_rows(spark, f"{root}/{S.SLA}", S.SLA_KEYS, S.SLA_SCHEMA))


def funnel(spark, root):
    return spark_rows(A.claim_funnel(S.newest_rows(spark, f"{root}/{S.CURRENT}", S.CURRENT_KEYS, S.CURRENT_SCHEMA)))


def test_event_history_matches_batch_over_many_batches(spark, sf0001, source, tmp_path):
    root = str(tmp_path / "out")
    S.run_to_end(S.start_claim_event_history(spark, source, root, f"{root}/_cp", max_files=1))
    assert history(spark, root) == spark_rows(K.conform_claim_event(read_raw(spark, sf0001, "claim_event")))


def test_a_batch_run_again_replaces_itself(spark, tmp_path):
    folder = str(tmp_path / "changes")
    sink = S.changes_sink(folder, lambda rows: rows)
    want = {}
    for batch_id, rows in [(0, [("a", 1), ("b", 1), (None, 1)]), (1, [("b", 9), ("c", 9)]), (1, [("b", None)]), (2, []), (3, [("a", 4), (None, 4)])]:
        sink(spark.createDataFrame(rows, "k string, v int"), batch_id)
        want |= dict(rows) if (batch_id, rows[:1]) != (1, [("b", 9)]) else {}
        if rows[:1] != [("b", 9)]:
            assert {r.k: r.v for r in S.newest_rows(spark, folder, ["k"], "k string, v int").collect()} == want
    assert spark.read.parquet(folder).count() == 6


def test_sla_and_funnel_match_batch_after_a_restart(spark, sf0001, tmp_path):
    claim = K.conform_claim(read_raw(spark, sf0001, "claim"))
    events = K.conform_claim_event(read_raw(spark, sf0001, "claim_event"))
    src, root = str(tmp_path / "raw"), str(tmp_path / "out")
    for files in ([0, 1], [2, 3]):
        for t in ("claim", "claim_event"):
            _split(spark, sf0001, src, t, files)
        S.run_to_end(S.start_claim_sla(spark, src, root, f"{root}/_cp-sla", max_files=1))
        S.run_to_end(S.start_current_claims(spark, src, root, f"{root}/_cp-claims", max_files=1))
    assert levels(spark, root) == spark_rows(C.claim_sla(claim, events))
    assert funnel(spark, root) == spark_rows(A.claim_funnel(claim))


def test_ready_made_job_resumes_in_its_folder(spark, sf0001, source, tmp_path):
    want = spark_rows(A.claim_funnel(K.conform_claim(read_raw(spark, sf0001, "claim"))))
    for _ in range(2):
        assert spark_rows(streams.claim_funnel_stream(spark, source, str(tmp_path / "job"))) == want


def overdue_by_hand(events, as_of: dt.date) -> list[tuple]:
    times = {(r.claim_no, r.event): r.event_ts for r in events.collect()}
    out = []
    for (claim, event), lodged in times.items():
        if event == "lodged" and lodged is not None:
            due, decided = lodged.date() + dt.timedelta(days=20), times.get((claim, "decided"))
            if due < as_of and (decided is None or decided.date() > due):
                out.append((claim, due, decided))
    return sorted(out, key=lambda r: r[0])


def test_overdue_alerts_match_batch_after_a_restart(spark, sf0001, tmp_path):
    src, root, today = str(tmp_path / "raw"), str(tmp_path / "alerts"), dt.datetime(2026, 7, 20)
    for files in ([0, 1], [2, 3]):
        _split(spark, sf0001, src, "claim_event", files)
        S.run_to_end(overdue.start_overdue_alerts(spark, src, root, f"{root}/_cp", today, max_files=1))
    want = overdue_by_hand(K.conform_claim_event(read_raw(spark, sf0001, "claim_event")), today.date())
    assert sorted(map(tuple, overdue.open_alerts(spark, root).collect())) == want and want


def test_an_alert_is_raised_by_the_clock(spark, tmp_path):
    # A made-up claim whose last day ends a few seconds after the job starts; no other event comes.
    src, root, now = str(tmp_path / "raw"), str(tmp_path / "alerts"), dt.datetime(2026, 7, 21, 23, 59, 48)
    rows = [("C1", "lodged", dt.datetime(2026, 7, 1, 9))]
    spark.createDataFrame(rows, "claim_no string, event string, event_ts timestamp").write.parquet(f"{src}/claim_event.parquet")
    query = overdue.start_overdue_alerts(spark, src, root, f"{root}/_cp", now, every="1 second")
    try:
        for _ in range(60):
            time.sleep(1)
            if alerts := overdue.open_alerts(spark, root).collect():
                break
    finally:
        query.stop()
    assert [tuple(r) for r in alerts] == [("C1", dt.date(2026, 7, 21), None)]


def test_a_claim_is_read_and_written_once_a_batch():
    """Each look at the stored state is a call to another process, which costs more than the claim's own work."""
    calls = []

    class Known:
        def get(self):
            calls.append("get")

        def update(self, values):
            calls.append("update")

    now = dt.datetime(2026, 7, 20)
    claims = overdue.OverdueClaims(now, days=20)
    claims.known = Known()
    at = int(dt.datetime(2026, 5, 1, 9, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    clock = SimpleNamespace(getCurrentProcessingTimeInMs=lambda: int(time.time() * 1000))
    # Made-up events of one claim that was never decided.
    alerts = list(claims.handleInputRows(("C1",), iter([Row(claim_no="C1", event="lodged", at=at)] * 3), clock))
    assert alerts == [Row(claim_no="C1", due_date=dt.date(2026, 5, 21), decided_ts=None, raised=True)]
    assert calls == ["get", "update"]
