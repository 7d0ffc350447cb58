"""Claims over time and linked claims against plain versions; the drop-off model on held-out applications."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
from collections import Counter

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lifebook.functions.graph import connected_components
from lifebook.operators import history as H
from lifebook.plans import claims, history
from lifebook.plans.case_files import conform_verification

DAY = dt.date


def sla(spark, rows):
    """(claim_type, lodged, decided) as days of January 2026."""
    ts = lambda d: d and dt.datetime(2026, 1, 1, 12) + dt.timedelta(days=d - 1)
    return spark.createDataFrame([(t, ts(a), ts(b)) for t, a, b in rows], "claim_type string, lodge_ts timestamp, decided_ts timestamp")


def test_backlog_by_hand(spark):
    rows = H.claim_backlog(sla(spark, [("death", 1, 3), ("death", 2, None), ("death", 5, 4), ("death", None, 2)]), "2026-01-25").collect()
    by_day = {r.day.day: tuple(r)[2:] for r in rows}
    assert sorted(by_day) == list(range(1, 26))
    assert [by_day[d] for d in (1, 2, 3, 4, 5, 22, 23)] == [
        (1, 0, 1, 0), (1, 0, 2, 0), (0, 1, 1, 0), (0, 0, 1, 0), (1, 1, 1, 0), (0, 0, 1, 0), (0, 0, 1, 1)]


def test_backlog_levels_follow_from_the_changes(spark, sf001):
    last: dict[str, int] = {}
    for r in history.claim_backlog(spark, sf001).orderBy("claim_type", "day").collect():
        assert r.n_open == last.get(r.claim_type, 0) + r.n_lodged - r.n_decided and 0 <= r.n_overdue <= r.n_open
        last[r.claim_type] = r.n_open


def test_curve_by_hand(spark):
    # Ten claims: two decided after 3 days, three after 5; four still wait after 4 days, one after 9.
    rows = [("death", 1, 4)] * 2 + [("death", 1, 6)] * 3 + [("death", 6, None)] * 4 + [("death", 1, None)]
    found = sorted(H.decision_time_curve(sla(spark, rows), "2026-01-10").collect())
    assert [tuple(r)[:4] for r in found] == [("death", 3, 10, 2), ("death", 5, 4, 3)]
    assert [r.share_undecided for r in found] == pytest.approx([0.8, 0.2])


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_linked_claims_equal_a_plain_search(spark, folder, request):
    checks = conform_verification(spark, request.getfixturevalue(folder))
    holders: dict[tuple, set] = {}
    for r in checks.collect():
        try:
            found = json.loads(r.result_json or "")
        except ValueError:
            continue
        for key in ("account", "address") if isinstance(found, dict) else ():
            if isinstance(found.get(key), str) and found[key]:
                holders.setdefault((key, found[key]), set()).add(r.claim_no)
    groups: list[set] = []
    for claims_ in holders.values():
        touching = [g for g in groups if g & claims_]
        groups = [g for g in groups if not g & claims_] + [set(claims_).union(*touching)]
    want = sorted((c, min(g), len(g)) for g in groups if len(g) > 1 for c in g)
    assert sorted(map(tuple, H.linked_claims(checks).collect())) == want and want


def test_long_chains_and_a_shared_address(spark):
    made_up = [(f"C{i:04d}", "bank", json.dumps({"account": f"A{(i + 1) // 2}"})) for i in range(300)]
    made_up += [(f"C{i:04d}", "identity", json.dumps({"address": f"B{i // 2}"})) for i in range(300)]
    made_up += [(f"D{i:04d}", "identity", json.dumps({"address": "hot", "account": ""})) for i in range(2000)]
    made_up += [("E1", "bank", '{"account": 7}'), ("E2", "bank", '{"account": 7}'), ("E3", "bank", '{"account": "A1"'), ("E4", "bank", None)]
    rows = H.linked_claims(spark.createDataFrame(made_up, "claim_no string, source string, result_json string")).collect()
    assert Counter((r.group_id, r.n_claims) for r in rows) == {("C0000", 300): 300, ("D0000", 2000): 2000}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_paths_equal_plain_counts(spark, folder, request):
    path = request.getfixturevalue(folder)
    events: dict[str, list] = {}
    for r in claims.conform_claim_event(spark, path).filter("event_ts is not null").collect():
        place = H.STATES.index(r.event) if r.event in H.STATES else len(H.STATES)
        events.setdefault(r.claim_no, []).append((r.event_ts, place, r.event))
    held = Counter()
    for own in events.values():
        names = [e for _, _, e in sorted(own)]
        held.update({c for n in range(2, len(names) + 1) for c in itertools.combinations(names, n)})
    want = {" > ".join(c): (len(c), n) for c, n in held.items() if 100 * n >= len(events)}
    rows = history.claim_paths(spark, path).collect()
    assert {r.path: (r.n_events, r.n_claims) for r in rows} == want
    assert all(r.share == pytest.approx(r.n_claims / len(events)) for r in rows)


def test_percentiles_of_any_range_are_close(spark, sf001):
    times: dict[tuple, list] = {}
    for r in claims.claim_sla(spark, sf001).filter("days_lodge_to_decision is not null").collect():
        times.setdefault((r.claim_type, r.lodge_ts.date().replace(day=1)), []).append(r.days_lodge_to_decision)
    rows = history.cycle_time_sketches(spark, sf001).collect()
    months = Counter(t for t, _ in times)
    assert len(rows) == sum(n * (n + 1) // 2 for n in months.values())
    for r in rows:
        own = sorted(d for (t, m), ds in times.items() if t == r.claim_type and r.from_month <= m <= r.to_month for d in ds)
        assert r.n_decided == len(own)
        for q, found in ((0.5, r.p50_days), (0.9, r.p90_days)):
            low, high = max(1, math.floor((q - 0.01) * len(own))), min(len(own), math.ceil((q + 0.01) * len(own)))
            assert own[low - 1] <= found <= own[high - 1]


def test_percentiles_of_many_values_are_close(spark):
    # A sketch drops values only once there are many.
    values = spark.range(0, 200_000, 1, 8).select(F.lit("death").alias("claim_type"), F.lit(dt.datetime(2026, 1, 5)).alias("lodge_ts"),
                                                  (F.col("id") * 7919 % 200_000).cast("int").alias("days_lodge_to_decision"))
    row = H.cycle_time_ranges(H.cycle_time_summaries(values)).first()
    assert abs(row.p50_days - 100_000) < 2_000 and abs(row.p90_days - 180_000) < 2_000


def test_projection_by_hand(spark):
    # Of the claims of January to March, seen until March: delays of 0 to 2 months.
    rows = [(1, 1)] * 4 + [(1, 2)] * 4 + [(1, 3)] * 2 + [(2, 2)] * 6 + [(2, 3)] * 2 + [(3, 3)] * 5 + [(3, 4)]
    claim = spark.createDataFrame([("death", DAY(2026, e, 10), DAY(2026, l, 20)) for e, l in rows], "claim_type string, event_date date, lodge_date date")
    found = {r.event_month.month: (r.n_lodged, r.n_expected, r.n_to_come) for r in H.late_claims_projection(claim, "2026-03-31").collect()}
    first, second = (8 + 8) / (4 + 6), 10 / 8
    assert found[1] == (10, 10.0, 0.0)
    assert found[2] == pytest.approx((8, 8 * second, 8 * second - 8))
    assert found[3] == pytest.approx((5, 5 * first * second, 5 * first * second - 5))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_released_claims_hide_in_tens(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = history.shareable_claims(spark, path).collect()
    assert min(Counter(tuple(r)[:5] for r in rows).values()) >= 10
    # The same levels in plain Python.
    lives = {r.policy_no: r for r in claims.primary_life(spark, path).collect()}
    left, want = [], Counter()
    for c in claims.conform_claim(spark, path).collect():
        life, day = lives.get(c.policy_no), c.event_date
        decade = life and life.dob and life.dob.year // 10 * 10
        year, quarter = day and DAY(day.year, 1, 1), day and DAY(day.year, (day.month - 1) // 3 * 3 + 1, 1)
        province = life and life.province
        left.append((((c.claim_type, quarter, province, decade), (c.claim_type, year, province, None), (c.claim_type, year, None, None)), c.state, c.decision))
    for level in range(3):
        sizes = Counter(c[0][level] for c in left)
        want.update((level + 1, *c[0][level], *c[1:]) for c in left if sizes[c[0][level]] >= 10)
        left = [c for c in left if sizes[c[0][level]] < 10]
    assert Counter(map(tuple, rows)) == want


def test_model_tells_lost_applications_apart(spark, sf001):
    rows = history.train_ntu_model(spark, sf001).cache()
    held_out = rows.filter("split = 'holdout'").withColumn("label", F.col("is_ntu").cast("double"))
    assert rows.filter("probability is null or probability < 0 or probability > 1").isEmpty()
    assert BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(held_out) > 0.72
    again = history.train_ntu_model(spark, sf001).withColumnRenamed("probability", "again")
    assert rows.join(again, "policy_no").filter("abs(probability - again) > 1e-6").isEmpty()
