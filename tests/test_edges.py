"""Thresholds, NULL paths and ties of the rules and scores, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lifebook.operators import cases as C
from lifebook.operators import conform as K
from lifebook.operators import rules as R

AS_OF = "2026-07-20"


def _d(days_before: int) -> dt.date:
    return dt.date(2026, 7, 20) - dt.timedelta(days=days_before)


def test_claims_at_risk_day_limit_and_score(spark):
    claim = spark.createDataFrame(
        [("C7", "P", "death", _d(7), "initiated"), ("C8", "P", "death", _d(8), "initiated"),
         ("C90", "P", "income", _d(90), "initiated"), ("CX", "P", "death", None, "initiated"),
         ("CL", "P", "death", _d(30), "lodged")],
        "claim_no string, policy_no string, claim_type string, event_date date, state string",
    )
    req = spark.createDataFrame(
        [("C8", "outstanding"), ("C8", "outstanding"), ("C8", "received")] + [("C90", "outstanding")] * 7,
        "claim_no string, status string",
    )
    got = {r.claim_no: (r.days_outstanding, r.n_outstanding_reqs, r.drop_off_propensity)
           for r in R.claims_at_risk(claim, req, AS_OF).collect()}
    assert got == {"C8": (8, 2, 0.24), "C90": (90, 7, 1.0)}


def test_uw_propensity_exact_tie_and_null_risk(spark):
    df = spark.createDataFrame(
        [("tie", 0, 0, 0.43, "R3m-10m"), ("null", 0, 0, None, "<R1m"), ("capped", 400, 9, 0.9, ">R10m"),
         ("full", 30, 3, 1.0, "R3m-10m"), ("plain", 10, 2, 0.31, "R1m-3m")],
        "k string, d int, n int, risk double, band string",
    )
    got = {r.k: r.p for r in df.select("k", C.ntu_propensity(F.col("d"), F.col("n"), F.col("risk"), F.col("band"))
                                           .alias("p")).collect()}
    assert got == {"tie": 0.165, "null": 1.0, "capped": 0.985, "full": 1.0, "plain": 0.397}


def test_task_sla_boundaries(spark):
    tasks = spark.createDataFrame(
        [("A", "u", dt.date(2026, 1, 1), dt.date(2026, 1, 16), "closed", 15),
         ("B", "u", dt.date(2026, 1, 1), dt.date(2026, 1, 17), "closed", 15),
         ("C", "u", dt.date(2026, 7, 10), None, "closed", 15)],
        "policy_no string, assignee string, opened_ts date, closed_ts date, status string, sla_days int",
    )
    got = {r.policy_no: (r.status, r.cycle_days, r.sla_breach) for r in K.derive_task_sla(tasks, AS_OF).collect()}
    assert got == {"A": ("closed", 15, False), "B": ("closed", 16, True), "C": ("open", 10, False)}


def test_claim_sla_boundaries_and_utc_dates(spark):
    claim = spark.createDataFrame([("A", "death", "x"), ("B", "death", "x"), ("C", "death", "x")],
                                  "claim_no string, claim_type string, assessor string")
    ev = spark.createDataFrame(
        [("A", "lodged", "2026-01-01 23:59:00"), ("A", "decided", "2026-01-21 00:01:00"),
         ("B", "lodged", "2026-01-01 00:00:00"), ("B", "decided", "2026-01-22 23:00:00"),
         ("C", "lodged", "2026-01-01 00:00:00")],
        "claim_no string, event string, event_ts string",
    ).withColumn("event_ts", F.to_timestamp("event_ts"))
    got = {r.claim_no: (r.days_lodge_to_decision, r.sla_breach) for r in C.claim_sla(claim, ev).collect()}
    assert got == {"A": (20, False), "B": (21, True), "C": (None, None)}


def _case(spark, rows):
    cols = ("claim_no string, claim_type string, policy_status string, benefit_status string, "
            "occupation_mismatch boolean, early_claim_flag boolean, outstanding_codes string, risk_score double, "
            "document_ids string, reqs_received bigint, reqs_total bigint, days_since_inception_at_event int")
    return spark.createDataFrame(rows, cols)


def test_triage_branches(spark):
    # Each case sits on one side of one limit.
    cases = _case(spark, [
        ("tidy", "income", "in_force", "active", False, False, "", 0.599, "D1, D2", 2, 2, 180),
        ("waits", "critical_illness", "in_force", "in_force", True, False, "REQ-SCAN", 0.2, "D3", 0, 3, 181),
        ("risky", "death", "in_force", "excluded", False, True, "", 0.6, None, 0, 0, 179),
        ("lapsed", "death", "lapsed", "active", None, None, "REQ-ID", None, None, 0, 1, None),
        ("moved", "income", None, None, True, False, None, 0.1, None, 1, 1, 5000),
    ])
    got = {r.claim_no: (r.discrepancies, r.recommendation, r.citations) for r in R.claim_triage(cases).collect()}
    assert got == {
        "tidy": ([], "PAY", ["POL", "D1", "REQ-2/2"]),
        "waits": (["occupation_mismatch", "outstanding_requirements"], "PEND (await requirements)", ["POL", "D3", "REQ-0/3"]),
        "risky": (["benefit_not_in_force", "early_claim"], "REFER", ["POL"]),
        "lapsed": (["policy_not_in_force", "outstanding_requirements"], "REFER", ["POL", "REQ-0/1"]),
        "moved": (["occupation_mismatch"], "REFER", ["POL", "REQ-1/1"]),
    }


def test_rules_and_claimability(spark):
    cases = _case(spark, [
        ("day729", "death", "in_force", "in_force", False, False, "", 0.1, None, 1, 1, 729),
        ("day730", "death", "in_force", "in_force", False, False, "", 0.1, None, 1, 1, 730),
        ("nothing_asked", "critical_illness", "in_force", None, None, None, None, 0.1, None, 0, 0, 900),
        ("no_diagnosis", "critical_illness", "in_force", "lapsed", False, False, "", 0.1, None, 1, 1, 900),
        ("new_job", "disability", "in_force", "in_force", True, False, "", 0.1, None, 1, 1, 900),
    ])
    req = spark.createDataFrame(
        [("day729", "REQ-DEATH-CERT", "x", "received"), ("day730", "REQ-DEATH-CERT", "x", "outstanding"),
         ("no_diagnosis", "REQ-ID", "Identity", "received"), ("new_job", "REQ-SPECIALIST", "x", "received")],
        "claim_no string, code string, description string, status string",
    )
    results = R.rule_results(cases, R.rulebook(spark), req)
    got = {r.claim_no: (r.claimable, r.failed_hard_rules, r.soft_warnings, r.missing_docs)
           for r in R.claimability(cases, results).collect()}
    assert got == {
        "day729": (False, ["RULE-DEATH-03"], [], []),
        "day730": (False, ["RULE-DEATH-02"], [], ["RULE-DEATH-02"]),
        "nothing_asked": (True, [], [], []),
        "no_diagnosis": (False, ["RULE-ALL-02", "RULE-CI-01"], [], ["RULE-CI-01"]),
        "new_job": (True, [], ["RULE-DISAB-02"], []),
    }
    passed = {(r.claim_no, r.rule_key): r.passed for r in results.collect()}
    assert passed[("nothing_asked", "benefit_in_force")] is None


def test_uw_triage_and_tiers(spark):
    cases = spark.createDataFrame(
        [("below", False, 0.549, "B (skilled)", 0, 0.349), ("smokes", True, 0.55, "C (manual)", 0, 0.1),
         ("waits", False, 0.2, "A (professional)", 1, 0.599), ("leaving", None, 0.2, None, 2, 0.6), ("edge", None, None, None, 0, 0.35),
         ("dup", False, 0.1, "D (hazardous)", 0, 0.6), ("dup", False, 0.1, "D (hazardous)", 0, 0.6)],
        "policy_no string, smoker_flag boolean, risk_score double, occupation_class string, reqs_outstanding bigint, "
        "ntu_propensity double",
    )
    got = {r.policy_no: (r.flags, r.recommendation, r.citations) for r in R.uw_triage(cases).collect()}
    assert got["below"] == got["edge"] == ([], "STANDARD ACCEPT (indicative)", ["APP", "LIFE"])
    assert got["smokes"] == (["smoker", "impaired_risk", "manual_or_hazardous_class"], "REFER TO UNDERWRITER", ["APP", "LIFE"])
    assert got["waits"] == (["requirements_outstanding"], "AWAIT REQUIREMENTS", ["APP", "LIFE", "REQ"])
    assert got["leaving"] == (["requirements_outstanding", "high_ntu_propensity"], "INTERVENE (NTU risk)", ["APP", "LIFE", "REQ"])
    tiers = {(r.policy_no, r.action_no): (r.tier, r.action) for r in R.uw_interventions(cases).collect()}
    assert tiers[("edge", 1)] == ("medium", "monitor")
    assert [tiers[("dup", i)] for i in range(1, 5)] == [("high", a) for a in R.HIGH_TIER_ACTIONS]


def test_one_pass_claimability_equals_two_step(spark, odd_dir):
    from lifebook.plans.books import ClaimsBook
    from tests.frames import spark_rows

    b = ClaimsBook(spark, odd_dir)
    two_step = R.claimability(b.cases, R.rule_results(b.cases, R.rulebook(spark), b.requirement))
    assert spark_rows(R.claimability_of(b.cases, R.rulebook(spark), b.requirement)) == spark_rows(two_step)


def test_numbering_within_a_hot_key(spark):
    from lifebook.functions.columns import global_row_number, row_number_within

    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(5)] + [(None, 1)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    got = row_number_within(df, "k", [F.col("v").desc()], "n").collect()
    assert sorted((r.v, r.n) for r in got if r.k == "hot") == sorted((v, 3000 - v) for v in range(3000))
    assert sorted((r.v, r.n) for r in got if r.k == "cold") == [(v, 5 - v) for v in range(5)]
    numbered = global_row_number(df, [F.col("k").asc_nulls_first(), F.col("v").asc()], "n", total="t").collect()
    assert sorted(r.n for r in numbered) == list(range(1, 3007))
    assert {r.t for r in numbered} == {3006}


def test_restricted_search_equals_within_case(spark, sf001):
    from lifebook.operators import retrieval as V
    from lifebook.plans.books import ClaimsBook

    index = V.embed_chunks(V.document_chunks(ClaimsBook(spark, sf001).document)).cache()
    question = "specialist medical report diagnosis"
    within = {(r.claim_no, r.rank): r.doc_id for r in V.search_within_case(question, index).collect()}
    claims = index.select("claim_no").filter(F.col("claim_no").isNotNull()).distinct()
    queries = claims.select(F.col("claim_no").alias("query_id"), F.lit(question).alias("query_text"), "claim_no")
    restricted = {(r.claim_no, r.rank): r.doc_id for r in V.search_documents_filtered(queries.withColumn("doc_type", F.lit(None).cast("string")), index).collect()}
    index.unpersist()
    assert restricted == within


def test_case_view_carries_check_summary_when_given(spark, sf0001):
    from lifebook.plans.books import ClaimsBook

    b = ClaimsBook(spark, sf0001)
    # Made-up third-party check results for the test.
    checks = spark.createDataFrame(
        [("x", "VPD", "clear"), ("x", "bank", None)], "claim_no string, source string, result_summary string"
    ).withColumn("claim_no", F.lit(b.claim.first().claim_no))
    cases = C.claim_cases(b.claim, b.policy, b.life, b.benefit, b.requirement, b.document, checks)
    cols = cases.columns
    assert cols.index("tp_summary") == cols.index("outstanding_codes") + 1
    assert cases.filter(F.col("tp_summary") == "VPD:clear").count() == 1


def test_case_views_have_declared_columns(spark, sf0001):
    from lifebook.plans.books import ClaimsBook, UnderwritingBook

    assert ClaimsBook(spark, sf0001).cases.columns == C.CASE_COLUMNS
    assert UnderwritingBook(spark, sf0001).cases.columns == C.UW_CASE_COLUMNS
