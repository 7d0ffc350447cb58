"""Laws of the conform layer: idempotent, independent of input order, NULL keys dropped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lifebook.operators import conform as K
from lifebook.schemas import RAW
from lifebook.sources.raw import read_raw
from tests.frames import spark_rows

KEEP_ONE = [
    ("policy", K.conform_policy, ["policy_no"]),
    ("life", K.conform_life, ["life_id"]),
    ("benefit", K.conform_benefit, ["benefit_id"]),
    ("claim", K.conform_claim, ["claim_no"]),
    ("requirement", K.conform_requirement, ["claim_no", "code"]),
    ("document", K.conform_document, ["doc_id"]),
    ("application", K.conform_application, ["policy_no"]),
    ("uw_life", K.conform_uw_life, ["policy_no"]),
]


@pytest.mark.parametrize("table,conform,keys", KEEP_ONE, ids=[k[0] for k in KEEP_ONE])
def test_one_row_per_key_and_idempotent(spark, odd_dir, table, conform, keys):
    raw = read_raw(spark, odd_dir, table)
    once = conform(raw)
    assert once.count() == once.select(*keys).distinct().count()
    assert once.filter(" OR ".join(f"{k} IS NULL" for k in keys)).count() == 0
    if table == "application":
        twice = conform(once.drop("sar_band"))
    else:
        twice = conform(once)
    assert spark_rows(twice) == spark_rows(once)


@pytest.mark.parametrize("table,conform,keys", KEEP_ONE, ids=[k[0] for k in KEEP_ONE])
def test_independent_of_input_order(spark, odd_dir, table, conform, keys):
    raw = read_raw(spark, odd_dir, table)
    shuffled = raw.withColumn("_r", F.rand(7)).repartition(5).orderBy("_r").drop("_r")
    assert spark_rows(conform(shuffled)) == spark_rows(conform(raw))


def test_claim_event_null_time_wins(spark):
    raw = spark.createDataFrame(
        [("C1", "lodged", "2026-01-02 10:00:00"), ("C1", "lodged", None), ("C1", "decided", "2026-01-05 00:00:00"),
         ("C1", "decided", "2026-01-04 23:59:59"), ("C1", "LODGED", "2026-01-01 00:00:00"), (None, "lodged", None)],
        "claim_no string, event string, event_ts string",
    ).withColumn("event_ts", F.to_timestamp("event_ts"))
    got = {(r.event, r.event_ts.isoformat() if r.event_ts else None) for r in K.conform_claim_event(raw).collect()}
    assert got == {("lodged", None), ("decided", "2026-01-04T23:59:59"), ("LODGED", "2026-01-01T00:00:00")}


def test_passthrough_keeps_every_row(spark, odd_dir):
    for t in ("uw_requirement", "bpm_task", "ntu"):
        raw = read_raw(spark, odd_dir, t)
        assert K.conform_uw_passthrough(raw, t).count() == raw.count()


def test_mask_identity_is_idempotent(spark):
    life = spark.createDataFrame(
        [("L1", "1234567890123"), ("L2", "123456*******3"), ("L3", None), ("L4", "12345"), ("L5", "12345678901234")],
        "life_id string, id_number_masked string",
    )
    once = K.mask_identity(life)
    assert {r.life_id: r.id_number_masked for r in once.collect()} == {
        "L1": "123456*******3", "L2": "123456*******3", "L3": None, "L4": "12345", "L5": "12345678901234"}
    assert spark_rows(K.mask_identity(once)) == spark_rows(once)


def test_sar_band_edges(spark):
    app = spark.createDataFrame(
        [("A", 999999.99), ("B", 1000000.0), ("C", 2999999.99), ("D", 3000000.0), ("E", 9999999.99),
         ("F", 10000000.0), ("G", None)],
        "policy_no string, sum_at_risk double",
    ).withColumn("sum_at_risk", F.col("sum_at_risk").cast("decimal(14,2)"))
    got = {r.policy_no: r.sar_band for r in K.band_sum_at_risk(app).collect()}
    assert got == {"A": "<R1m", "B": "R1m-3m", "C": "R1m-3m", "D": "R3m-10m", "E": "R3m-10m", "F": ">R10m", "G": None}


def test_documents_dealt_out_by_claim_are_the_same(spark):
    # Made-up rows: a document in two claims, one also without a claim, other versions of one text, exact repeats and missing keys.
    rows = [("D1", "C2", "letter", "F1", "two", None), ("D1", "C1", "letter", "F2", "one", None), ("D1", "C1", "letter", "F2", None, "{}"),
            ("D2", None, "letter", "F3", "no claim", None), ("D2", "C1", "letter", "F3", "a claim", None),
            ("D3", "C2", None, None, "", None), ("D3", "C2", None, None, "", None), (None, "C1", "letter", "F4", "no id", None),
            ("D4", "C3", "report", "F5", None, None), (None, None, None, None, None, None)]
    raw = spark.createDataFrame(rows, RAW["document"]).repartition(4)
    by_claim = spark_rows(K.conform_document(raw, by_claim=True))
    assert by_claim == spark_rows(K.conform_document(raw).filter("claim_no IS NOT NULL"))
    assert [r[0] for r in by_claim] == ["D1", "D3", "D4"]
