"""Lists, rollups and shares of single cases, on small rows invented here with the expected result beside them."""

from __future__ import annotations

import datetime as dt

import numpy as np

from lifebook.operators import cases as C
from lifebook.operators import conform as K
from lifebook.operators import documents as T
from lifebook.operators import metrics as M
from lifebook.operators import reports as A
from lifebook.operators import retrieval as V
from lifebook.plans import claims as PC
from lifebook.plans import pipelines as PP
from lifebook.schemas import RAW

DAY = [dt.date(2026, 3, d) for d in range(1, 10)]
TIME = [dt.datetime(2026, 3, d, 12) for d in range(1, 10)]


def raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW[table])


def got(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_policy_lists_leave_out_benefits_of_no_policy(spark):
    policy = spark.createDataFrame([("P1",), ("P2",)], "policy_no string")
    benefit = K.conform_benefit(raw(spark, "benefit", [
        ("B2", "P1", "death", 10.0, "in_force", None, None), ("B1", "P1", "disability", 5.0, "lapsed", None, None),
        ("B3", None, "death", 1.0, "in_force", None, None)]))
    lists = {r.policy_no: [b.benefit_id for b in r.benefits] for r in T.policy_benefits(policy, benefit).collect()}
    assert lists == {"P1": ["B1", "B2"], "P2": []}
    claim = spark.createDataFrame([("C1", "P1", "death"), ("C2", "P2", "death"), ("C3", None, "death")],
                                  "claim_no string, policy_no string, claim_type string")
    assert [(r.claim_no, r.benefit_id) for r in C.claim_benefit(claim, benefit).collect()] == [("C1", "B2")]


def test_checks_keep_the_latest_per_source(spark):
    checks = K.conform_verification(raw(spark, "tp_verification", [
        ("C1", "identity", None, "old", TIME[0]), ("C1", "identity", None, "new", TIME[1]), ("C1", "identity", None, "undated", None),
        ("C1", "bank", None, "match", TIME[0]), (None, "bank", None, "lost", TIME[0]), ("C9", "bank", None, "no claim", TIME[0])]))
    claim = spark.createDataFrame([("C1",), ("C2",)], "claim_no string")
    lists = {r.claim_no: [(v.source, v.result_summary) for v in r.verifications] for r in T.claim_verifications(claim, checks).collect()}
    assert lists == {"C1": [("bank", "match"), ("identity", "new")], "C2": []}


def test_emails_rules_players_and_first_passes(spark):
    emails = K.conform_email(raw(spark, "email", [
        ("E1", "C1", "in", "s", "first draft", None, TIME[0]), ("E1", "C1", "in", "s", "sent again", None, TIME[1]),
        ("E2", "C1", "out", "s", None, None, TIME[0]), (None, "C1", "in", "s", "no id", None, TIME[0])]))
    assert emails.count() == 2
    assert got(V.email_chunks(emails)) == [("E1", "C1", "email", "sent again")]
    rules = K.conform_rule(raw(spark, "claimability_rule", [
        ("R1", "death", "b_key", "x", "high"), ("R1", "death", "a_key", "y", "low"), (None, "death", "c", "z", "low")]))
    assert got(rules.select("rule_id", "rule_key")) == [("R1", "a_key")]
    players = K.conform_role_player(raw(spark, "role_player", [
        ("P1", "owner", "self", "A"), ("P1", "owner", "self", "A"), ("P1", "payer", "self", "A"), (None, "owner", "self", "B")]))
    assert got(players.select("policy_no", "role")) == [("P1", "owner"), ("P1", "payer")]
    passes = [("P1", "fast_track", DAY[0], True, False)] * 2
    assert got(K.conform_uw_passthrough(raw(spark, "first_pass", passes), "first_pass")) == passes


def test_latest_decision_and_split(spark):
    decisions = raw(spark, "uw_decision", [
        ("P1", "more_requirements", DAY[0], None, None, None), ("P1", "counteroffer", DAY[4], 50, "back", True),
        ("P1", "standard_accept", None, None, None, None), ("P2", "standard_accept", DAY[1], None, None, None),
        ("P2", "counteroffer", DAY[1], 25, None, False), (None, "counteroffer", DAY[8], None, None, None)])
    assert got(C.uw_latest_decision(decisions)) == [
        ("P1", "counteroffer", DAY[4], 50, "back", True), ("P2", "counteroffer", DAY[1], 25, None, False)]
    assert [tuple(r) for r in A.uw_decision_split(decisions).collect()] == [
        ("counteroffer", 3, 50.0, 2, 1), ("standard_accept", 2, 33.3, 0, 0), ("more_requirements", 1, 16.7, 0, 0)]


def test_notes_are_in_time_order_and_found_by_their_words(spark):
    notes = raw(spark, "uw_case_note", [
        ("P1", DAY[3], "b", "asked for a heart scan"), ("P1", DAY[1], "z", "income proof arrived"), ("P1", DAY[3], "a", "called the broker"),
        ("P2", DAY[0], "a", "knee operation last year"), (None, DAY[0], "a", "lost"), ("P2", None, None, None)])
    cases = spark.createDataFrame([("P1",), ("P2",), ("P3",)], "policy_no string")
    lists = {r.policy_no: [n.note_text for n in r.notes] for r in T.uw_note_list(cases, notes).collect()}
    assert lists["P1"] == ["income proof arrived", "called the broker", "asked for a heart scan"]
    assert (len(lists["P2"]), lists["P3"]) == (2, [])
    index = V.embed_chunks(V.note_chunks(notes))
    queries = spark.createDataFrame([("q1", "heart scan"), ("q2", "knee operation")], "query_id string, query_text string")
    best = {r.query_id: (r.chunk_id, r.chunk_text) for r in V.search_notes(queries, index).filter("rank = 1").collect()}
    assert best == {"q1": ("P1-N3", "asked for a heart scan"), "q2": ("P2-N1", "knee operation last year")}


def test_document_search_takes_wildcards(spark):
    claim = spark.createDataFrame([("C1",)], "claim_no string")
    documents = spark.createDataFrame(
        [("D1", "C1", "medical", "The Specialist wrote a REPORT"), ("D2", "C1", "medical", "report by the specialist"),
         ("D3", "C1", "medical", None), ("D4", "C9", "medical", "specialist report")],
        "doc_id string, claim_no string, doc_type string, parsed_text string")

    def matched(query):
        return {r.doc_id: r.matched_query for r in T.search_claim_documents(claim, documents, query).collect()}

    assert matched("specialist%report") == {"D1": True, "D2": False, "D3": None}
    assert matched("r_port") == {"D1": True, "D2": True, "D3": None}
    assert matched("") == {"D1": True, "D2": True, "D3": True}


def test_a_supplied_encoder_makes_the_vectors(spark):
    def encoder():
        return lambda texts: np.array([[len(t), 0.0] for t in texts], np.float32)

    chunks = spark.createDataFrame([("D1", "four"), ("D2", "longer text")], "doc_id string, chunk_text string")
    assert {r.doc_id: [round(x, 6) for x in r.embedding] for r in V.embed_chunks(chunks, encoder_factory=encoder).collect()} == {
        "D1": [1.0, 0.0], "D2": [1.0, 0.0]}


def test_measures_of_chosen_rows_only(spark):
    claim = raw(spark, "claim", [
        (f"C{i}", "P", kind, DAY[0], DAY[1], "decided", None, decision, DAY[2], "as_1", 0.1, False)
        for i, (kind, decision) in enumerate([("death", "pay"), ("death", "decline"), ("death", "refer"), ("income", "refer"), ("income", "pay")])])
    by_type = M.measure(M.DECISION_MIX, claim, ["n_decisions", "pay_pct"], by=["claim_type"], where="decision != 'refer'")
    assert got(by_type) == [("death", 2, 50.0), ("income", 1, 100.0)]


def test_approximate_medians_are_near_the_exact_ones(spark, sf001):
    sla = PC.claim_sla(spark, sf001).filter("days_lodge_to_decision IS NOT NULL").toPandas()
    exact = sla.groupby("claim_type", dropna=False)["days_lodge_to_decision"]
    found = {r.claim_type: r for r in PC.approx_median_cycle_time(spark, sf001).collect()}
    for kind, days in exact:
        assert found[kind].n_decided == len(days)
        assert abs(found[kind].approx_median_days - days.median()) <= 1


def test_underwriting_layers_and_export(spark, sf0001, tmp_path):
    objects = {r.object_name: r for r in PP.publish_uw_layers(spark, sf0001).collect()}
    assert spark.table("uw_cases").count() == objects["uw_cases"].n_rows > 0
    assert spark.table("application").count() == objects["application"].n_rows
    cases = spark.table("uw_cases")
    contexts = T.uw_case_context(cases)
    assert contexts.count() == cases.count()
    assert contexts.filter("get_json_object(context_json, '$.policy_no') != policy_no").isEmpty()
    for _ in range(2):
        pack = PP.uw_case_pack_export(spark, sf0001, str(tmp_path))
    assert pack.count() == cases.select("policy_no").distinct().count()
