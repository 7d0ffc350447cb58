"""Properties on generated rows: the current claim row matches a plain-Python model of the
preference; shares add up to about 100."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lifebook.operators import conform as K
from lifebook.operators import reports as A
from lifebook.plans.books import ClaimsBook, UnderwritingBook
from lifebook.schemas import RAW

STATES = ["initiated", "lodged", "in_assessment", "decided", "paid", "Paid", None]
DAYS = [None, dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 3, 1)]

claim_rows = st.lists(
    st.tuples(
        st.sampled_from(["C1", "C2", "C3", None]), st.sampled_from(["P1", "P2", None]),
        st.sampled_from(["death", "income"]), st.sampled_from(DAYS), st.sampled_from(DAYS),
        st.sampled_from(STATES), st.sampled_from(["clerk", "Clerk ", None]), st.sampled_from(["pay", None]),
        st.sampled_from(DAYS), st.sampled_from(["as_001", None]), st.sampled_from([0.1, 0.6, None]),
        st.sampled_from([True, False, None]),
    ),
    min_size=1, max_size=25,
)

RANK = {s: i for i, s in enumerate(["initiated", "lodged", "in_assessment", "decided", "paid"], start=1)}


def _asc(v):
    """Ascending with NULLs first."""
    return (v is not None, v if v is not None else 0)


def _latest(v):
    """Latest first with NULLs last."""
    return (v is None, -(v.toordinal()) if v is not None else 0)


def model_current(rows):
    best = {}
    for r in rows:
        if r[0] is None:
            continue
        key = (_latest(r[8]), _latest(r[4]), _latest(r[3]), -RANK.get(r[5], 0), *[_asc(v) for v in r[1:]])
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    return sorted(v[1] for v in best.values())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=claim_rows)
def test_current_claim_row_matches_model(spark, rows):
    df = spark.createDataFrame(rows, RAW["claim"])
    got = sorted(tuple(r) for r in K.conform_claim(df).collect())
    assert got == model_current(rows)
    again = sorted(tuple(r) for r in K.conform_claim(df.orderBy(F.rand(3))).collect())
    assert again == got


def test_shares_add_up(spark, sf001):
    b, u = ClaimsBook(spark, sf001), UnderwritingBook(spark, sf001)
    for row in A.decision_split(b.claim).groupBy("claim_type").agg(F.sum("pct").alias("s")).collect():
        assert abs(row.s - 100) < 0.05 * 4
    for df in (A.uw_journey_split(u.application), A.uw_ntu_funnel(u.ntu)):
        assert abs(df.agg(F.sum("pct")).first()[0] - 100) < 0.05 * df.count()
    n = A.uw_by_sar_band(u.application).collect()
    assert sum(r.n for r in n) == n[0].n_total == u.application.count()


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 10**12)), min_size=1, max_size=30))
def test_ratio_rounding_is_exact(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal

    from lifebook.functions.columns import round_ratio

    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(round_ratio(F.col("n"), F.col("d"), 2, times=100).alias("v")).collect()]
    for (n, d), v in zip(pairs, got):
        if d == 0:
            assert v is None
            continue
        q = (abs(Decimal(n)) * 100 / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert v == float(q if n >= 0 else -q)
