"""Summaries, reply parsing and every scorer, seen to pass and to fail on rows built here."""

from __future__ import annotations

import pytest
from lifebook.operators import synopsis as N


def test_structure_replies_fallbacks(spark):
    # Made-up model replies for the test.
    replies = spark.createDataFrame([
        ("A", 'Sure.\n```json\n{"synopsis_markdown": "ok [POL]", "discrepancies": ["x"], '
              '"recommendation": " investigate ", "citations": ["POL"]}\n```'),
        ("B", 'prefix {"synopsis_markdown": "t", "recommendation": "approve"} suffix'),
        ("C", "{not json at all"),
        ("Z", '{"synopsis_markdown": "t", "recommendation": "PAY"}'),
    ], "claim_no string, reply string")
    known = spark.createDataFrame([("A",), ("B",), ("C",)], "claim_no string")
    got = {r.claim_no: r for r in N.structure_replies(replies, known).collect()}
    assert (got["A"].recommendation, got["A"].discrepancies, got["A"].synopsis_text) == ("INVESTIGATE", ["x"], "ok [POL]")
    assert got["B"].recommendation == "REFER"
    assert (got["C"].recommendation, got["C"].synopsis_text) == ("REFER", "{not json at all")
    assert got["Z"].recommendation == "REQUEST INFO"


def test_reply_recommendation_takes_last_marker(spark):
    # Made-up model replies for the test.
    replies = spark.createDataFrame([
        ("A", "Recommendation: PAY\nmore text\nRECOMMENDATION: **Refer.**\nend"),
        ("B", "no marker here"), ("C", "ends with recommendation:"), ("D", None), ("E", "Recommendation:\n\n **REFER**\nbye"),
    ], "claim_no string, reply string")
    triage = spark.createDataFrame([(k, "PEND (await requirements)") for k in "ABCDE"],
                                   "claim_no string, recommendation string")
    got = {r.claim_no: r.recommendation for r in N.reply_recommendations(replies, triage).collect()}
    assert got == {"A": "Refer", "B": "PEND (await requirements)", "C": "PEND (await requirements)",
                   "D": "PEND (await requirements)", "E": "REFER"}


def test_batch_complete_turns_failures_into_null(spark):
    prompts = spark.createDataFrame([("A", "hello"), ("B", "fail please")], "claim_no string, prompt string")

    def factory():
        def complete(p):
            if "fail" in p:
                raise RuntimeError("boom")
            return p.upper()
        return complete

    got = {r.claim_no: r.reply for r in N.batch_complete(prompts, factory).collect()}
    assert got == {"A": "HELLO", "B": None}


@pytest.fixture()
def claim_synopses(spark):
    # Made-up summaries for the test.
    return spark.createDataFrame([
        ("good", "Occupation differs; specialist report outstanding [POL] [DOC-1]", ["occupation mismatch"], "REFER",
         ["POL", "REQ-SPECIALIST"]),
        ("bad", "The claim is approved. [nowhere]", [], "APPROVE", ["XYZ"]),
        ("clean", "No discrepancies found.", [], "PAY", []),
    ], "claim_no string, synopsis_text string, discrepancies array<string>, recommendation string, "
       "citations array<string>")
