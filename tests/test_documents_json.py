"""JSON case documents parse back to the rows they were built from."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F

from lifebook.operators import documents as T
from lifebook.plans import claims as PC
from lifebook.plans.books import ClaimsBook


def _plain(v):
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items() if x is not None}
    return v


def test_context_json_round_trips(spark, odd_dir):
    cases = ClaimsBook(spark, odd_dir).cases
    rows = {r.claim_no: r for r in cases.collect()}
    docs = T.claim_context(cases).collect()
    assert len(docs) == len(rows)
    for d in docs:
        parsed = json.loads(d.context_json)
        expected = {k: _plain(v) for k, v in rows[d.claim_no].asDict().items() if v is not None}
        assert {k: v for k, v in parsed.items() if v is not None} == expected


def test_bundle_parts_equal_their_jobs(spark, sf0001):
    b = ClaimsBook(spark, sf0001)
    keys = b.claim.select("claim_no").union(spark.createDataFrame([("CLM-NOPE",)], "claim_no string"))
    bundles = {r.claim_no: r for r in PC.claim_bundle_for(spark, sf0001, keys).collect()}
    assert bundles["CLM-NOPE"].found is False and bundles["CLM-NOPE"].bundle_json is None
    verdicts = {r.claim_no: _plain(r) for r in b.claimability.collect()}
    checklist = {r.claim_no: _plain(r) for r in T.requirement_checklist(b.claim, b.requirement).collect()}
    for claim_no, row in bundles.items():
        if claim_no == "CLM-NOPE":
            continue
        doc = json.loads(row.bundle_json)
        assert set(doc) == {"context", "benefits", "checklist", "claimability", "documents"}
        assert doc["context"]["claim_no"] == claim_no
        assert {**doc["claimability"], "claim_no": claim_no} == verdicts[claim_no]
        assert doc["checklist"] == checklist[claim_no]
        ids = [x["doc_id"] for x in doc["documents"]]
        assert ids == sorted(ids) and all(x["matched_query"] for x in doc["documents"])
    assert b.claim.filter(F.col("claim_no").isNull()).count() == 0
