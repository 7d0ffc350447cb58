"""Whole cases from raw rows to verdict, each one day or one document away from another outcome.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from lifebook.operators import cases as C
from lifebook.operators import conform as K
from lifebook.operators import rules as R
from lifebook.schemas import RAW

START = dt.date(2023, 2, 1)
AS_OF = dt.date(2026, 7, 20)


def after(days: int) -> dt.date:
    return START + dt.timedelta(days=days)


def test_claims_from_raw_rows_to_verdict(spark):
    # claim, type, days from inception to event, policy status, occupation at claim, risk, requirements received or not
    told = [("A", "income", 180, "in_force", "Baker", 0.2, {"REQ-INCOME": True}),
            ("B", "death", 179, "lapsed", "Baker", 0.2, {"REQ-DEATH-CERT": True, "REQ-BANK": False}),
            ("C", "disability", 900, "in_force", "Diver", 0.2, {"REQ-SPECIALIST": True})]
    rows: dict[str, list] = {t: [] for t in ("policy", "life", "benefit", "claim", "requirement", "document")}
    for no, kind, days, status, job, risk, evidence in told:
        rows["policy"].append((f"P{no}", START, START, None, status, None))
        rows["life"].append((f"L{no}", f"P{no}", None, None, "Baker", None, None, None))
        rows["benefit"].append((f"B{no}", f"P{no}", kind, 100.0, "in_force", None, None))
        rows["claim"].append((no, f"P{no}", kind, after(days), after(days + 4), "lodged", job, None, None, None, risk, False))
        rows["document"] += [(f"D{no}2", no, "form", None, "text", None), (f"D{no}1", no, "form", None, None, None)]
        for code, here in evidence.items():
            rows["requirement"].append((no, code, None, "received" if here else "outstanding", dt.datetime(2026, 1, 1), None))
    raw = {t: spark.createDataFrame(r, RAW[t]) for t, r in rows.items()}
    requirement = K.conform_requirement(raw["requirement"])
    cases = C.claim_cases(K.conform_claim(raw["claim"]), K.conform_policy(raw["policy"]), K.conform_life(raw["life"]),
                          K.conform_benefit(raw["benefit"]), requirement, K.document_owners(raw["document"]))
    facts = {r.claim_no: (r.days_pre_lodge, r.early_claim_flag, r.occupation_mismatch, r.document_ids) for r in cases.collect()}
    assert facts == {"A": (4, False, False, "DA1, DA2"), "B": (4, True, False, "DB1, DB2"), "C": (4, False, True, "DC1, DC2")}
    verdicts = R.claimability_of(cases, R.rulebook(spark), requirement)
    assert {r.claim_no: r.failed_hard_rules for r in verdicts.collect()} == {"A": [], "B": ["RULE-DEATH-01", "RULE-DEATH-03"], "C": []}
    assert {r.claim_no: r.recommendation for r in R.claim_triage(cases).collect()} == {"A": "PAY", "B": "REFER", "C": "REFER"}


def test_applications_from_raw_rows_to_score(spark):
    # application, occupation class, risk, days that each open requirement has waited, days the task has been open
    told = [("U", "A", 0.2, [10], 15), ("V", "D", 0.5, [], 16), ("W", "B", 0.6, [45, 2, 1], 3)]
    back = lambda days: AS_OF - dt.timedelta(days=days)
    rows: dict[str, list] = {t: [] for t in ("application", "uw_life", "uw_requirement", "bpm_task", "ntu")}
    for no, job, risk, waits, opened in told:
        rows["application"].append((no, back(60), "web", None, "death", 900_000.0, None, "fast_track", None))
        rows["uw_life"].append((no, 40, False, job, None, risk))
        rows["uw_requirement"] += [(no, f"REQ-{k}", None, back(days), None, "outstanding") for k, days in enumerate(waits)]
        rows["bpm_task"].append((no, None, back(opened), None, "open", 15))
    raw = {t: spark.createDataFrame(r, RAW[t]) for t, r in rows.items()}
    plain = [K.conform_uw_passthrough(raw[t], t) for t in ("uw_requirement", "bpm_task", "ntu")]
    cases = C.uw_cases(K.conform_application(raw["application"]), K.conform_uw_life(raw["uw_life"]), *plain, str(AS_OF))
    # 0.015 a day up to 30, 0.1 a requirement up to 3, 0.15 of the risk score
    assert {r.policy_no: (r.ntu_propensity, r.sla_breach) for r in cases.collect()} == {
        "U": (0.28, False), "V": (0.075, True), "W": (0.84, False)}
    assert {r.policy_no: r.recommendation for r in R.uw_triage(cases).collect()} == {
        "U": "AWAIT REQUIREMENTS", "V": "REFER TO UNDERWRITER", "W": "INTERVENE (NTU risk)"}
