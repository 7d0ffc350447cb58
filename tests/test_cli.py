"""The command line runs a job and publishes its result."""

from __future__ import annotations

from lifebook.__main__ import jobs, main
from lifebook.plans import claims
from lifebook.sources import tables
from tests.frames import spark_rows


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"claim_cases", "uw_at_risk", "publish_claim_layers", "claim_event_stream"} <= set(names)
    assert "claim_bundle_for" not in jobs()


def test_runs_and_publishes(spark, sf0001, tmp_path, capsys):
    out = str(tmp_path / "out")
    assert main(["claim_funnel", sf0001, out]) == 0
    assert capsys.readouterr().out.strip() == tables.current_version(spark, out, "claim_funnel")
    assert spark_rows(tables.read_table(spark, out, "claim_funnel")) == spark_rows(claims.claim_funnel(spark, sf0001))


def test_report_date_setting_moves_the_clock(spark, sf0001):
    from lifebook.plans import claims as PC

    base = {r.claim_no: r.days_in_stage for r in PC.claims_inbox(spark, sf0001).collect()}
    spark.conf.set("lifebook.as_of", "2026-07-30")
    try:
        later = {r.claim_no: r.days_in_stage for r in PC.claims_inbox(spark, sf0001).collect()}
    finally:
        spark.conf.unset("lifebook.as_of")
    assert all(later[k] == v + 10 for k, v in base.items() if v is not None)
