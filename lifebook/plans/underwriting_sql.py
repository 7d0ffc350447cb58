"""Reference SQL for the underwriting jobs, written separately in DuckDB's dialect."""

from __future__ import annotations

CONFORMED_UW_CTES = """
application_c AS (
  SELECT policy_no, submitted_date, channel, broker, benefit_type, sum_at_risk,
    CASE WHEN sum_at_risk IS NULL THEN NULL WHEN sum_at_risk < 1000000 THEN '<R1m'
      WHEN sum_at_risk < 3000000 THEN 'R1m-3m' WHEN sum_at_risk < 10000000 THEN 'R3m-10m' ELSE '>R10m' END
      AS sar_band,
    province, journey_type, underwriter
  FROM (
    SELECT * EXCLUDE (rn) FROM (
      SELECT policy_no, submitted_date, channel, broker, benefit_type,
        CAST(CAST(sum_at_risk AS VARCHAR) AS DECIMAL(14,2)) AS sum_at_risk, province, journey_type, underwriter,
        row_number() OVER (PARTITION BY policy_no ORDER BY submitted_date DESC NULLS LAST,
          channel ASC NULLS FIRST, broker ASC NULLS FIRST, benefit_type ASC NULLS FIRST,
          CAST(CAST(sum_at_risk AS VARCHAR) AS DECIMAL(14,2)) ASC NULLS FIRST, province ASC NULLS FIRST,
          journey_type ASC NULLS FIRST, underwriter ASC NULLS FIRST) AS rn
      FROM application WHERE policy_no IS NOT NULL) WHERE rn = 1)),
uw_life_c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_no ORDER BY age ASC NULLS FIRST,
      smoker_flag ASC NULLS FIRST, occupation_class ASC NULLS FIRST, id_number_masked ASC NULLS FIRST,
      risk_score ASC NULLS FIRST) AS rn
    FROM uw_life WHERE policy_no IS NOT NULL) WHERE rn = 1),
ntu_c AS (
  SELECT policy_no, ntu_bucket, sar_band, journey_type,
    CAST(CAST(sum_at_risk AS VARCHAR) AS DECIMAL(14,2)) AS sum_at_risk, days_in_diary FROM ntu),
task_c AS (
  SELECT policy_no, assignee, opened_ts, closed_ts,
    CASE WHEN closed_ts IS NOT NULL THEN 'closed' ELSE 'open' END AS status,
    date_diff('day', opened_ts, coalesce(closed_ts, DATE '2026-07-20')) AS cycle_days, 15 AS sla_days,
    date_diff('day', opened_ts, coalesce(closed_ts, DATE '2026-07-20')) > 15 AS sla_breach
  FROM bpm_task),
uw_rollup_c AS (
  SELECT policy_no, count(*) AS reqs_total, count(*) FILTER (WHERE status = 'returned') AS reqs_returned,
    count(*) FILTER (WHERE status = 'outstanding') AS reqs_outstanding,
    coalesce(string_agg(code, ', ' ORDER BY code) FILTER (WHERE status = 'outstanding'), '') AS outstanding_codes,
    min(requested_ts) FILTER (WHERE status = 'outstanding') AS oldest_outstanding_req
  FROM uw_requirement GROUP BY policy_no),
uw_cases_c AS (
  SELECT a.*, l.age, l.smoker_flag, l.occupation_class, l.risk_score, l.id_number_masked,
    coalesce(r.reqs_total, 0) AS reqs_total, coalesce(r.reqs_returned, 0) AS reqs_returned,
    coalesce(r.reqs_outstanding, 0) AS reqs_outstanding, r.outstanding_codes, r.oldest_outstanding_req,
    t.status AS task_status, t.cycle_days, t.sla_days, t.sla_breach, t.opened_ts, t.closed_ts,
    n.policy_no IS NOT NULL AS is_ntu, n.ntu_bucket, n.days_in_diary,
    date_diff('day', r.oldest_outstanding_req, DATE '2026-07-20') AS days_req_outstanding,
    CAST(round(least(1,
      0.015 * least(coalesce(date_diff('day', r.oldest_outstanding_req, DATE '2026-07-20'), 0), 30)
      + 0.1 * least(coalesce(r.reqs_outstanding, 0), 3)
      + 0.15 * CAST(CAST(l.risk_score AS VARCHAR) AS DECIMAL(38,17))
      + 0.10 * CASE WHEN a.sar_band IN ('R3m-10m', '>R10m') THEN 1 ELSE 0 END), 3) AS DOUBLE) AS ntu_propensity
  FROM application_c a
  LEFT JOIN uw_life_c l ON l.policy_no = a.policy_no
  LEFT JOIN uw_rollup_c r ON r.policy_no = a.policy_no
  LEFT JOIN task_c t ON t.policy_no = a.policy_no
  LEFT JOIN ntu_c n ON n.policy_no = a.policy_no),
uw_at_risk_c AS (
  SELECT policy_no, benefit_type, sar_band, sum_at_risk, journey_type, underwriter, reqs_outstanding,
    days_req_outstanding, ntu_propensity
  FROM uw_cases_c WHERE task_status = 'open' AND reqs_outstanding > 0 AND days_req_outstanding >= 7),
ntu_funnel_c AS (
  SELECT ntu_bucket, count(*) AS n,
    CAST(round(CAST(count(*) AS DECIMAL(38,10)) * 100 / sum(count(*)) OVER (), 1) AS DOUBLE) AS pct,
    CAST(round(sum(sum_at_risk), 0) AS DOUBLE) AS total_sar
  FROM ntu_c GROUP BY ntu_bucket)
"""


def _with(body: str) -> str:
    return f"WITH {CONFORMED_UW_CTES}\n{body}"


CONFORMED_APPLICATION_SQL = _with("SELECT * FROM application_c")
CONFORMED_UW_LIFE_SQL = _with("SELECT * FROM uw_life_c")
CONFORMED_UW_REQUIREMENT_SQL = "SELECT * FROM uw_requirement"
CONFORMED_BPM_TASK_SQL = "SELECT * FROM bpm_task"
CONFORMED_NTU_SQL = _with("SELECT * FROM ntu_c")
SAR_BAND_SQL = _with("SELECT policy_no, sum_at_risk, sar_band FROM application_c")
TASK_SLA_SQL = _with("SELECT * FROM task_c")
UW_REQUIREMENT_ROLLUP_SQL = _with("SELECT * FROM uw_rollup_c")
UW_CASES_SQL = _with("SELECT * FROM uw_cases_c")

UW_NTU_PROPENSITY_SQL = _with("""
SELECT DISTINCT policy_no, sar_band, risk_score, reqs_outstanding, days_req_outstanding, ntu_propensity
FROM uw_cases_c""")

UW_TRIAGE_SQL = _with("""
SELECT DISTINCT policy_no,
  list_filter([CASE WHEN smoker_flag THEN 'smoker' END,
    CASE WHEN coalesce(risk_score, 0) >= 0.55 THEN 'impaired_risk' END,
    CASE WHEN starts_with(occupation_class, 'C') OR starts_with(occupation_class, 'D') THEN 'manual_or_hazardous_class' END,
    CASE WHEN reqs_outstanding > 0 THEN 'requirements_outstanding' END,
    CASE WHEN ntu_propensity >= 0.6 THEN 'high_ntu_propensity' END], lambda x: x IS NOT NULL) AS flags,
  CASE WHEN ntu_propensity >= 0.6 THEN 'INTERVENE (NTU risk)'
    WHEN coalesce(risk_score, 0) >= 0.55 OR coalesce(starts_with(occupation_class, 'D'), false) THEN 'REFER TO UNDERWRITER'
    WHEN reqs_outstanding > 0 THEN 'AWAIT REQUIREMENTS' ELSE 'STANDARD ACCEPT (indicative)' END AS recommendation,
  list_filter(['APP', 'LIFE', CASE WHEN reqs_outstanding > 0 THEN 'REQ' END], lambda x: x IS NOT NULL) AS citations
FROM uw_cases_c""")

UW_REQUIREMENT_ANALYTICS_SQL = """
SELECT code, max(description) AS description, count(*) AS n_requested,
  count(*) FILTER (WHERE status = 'returned') AS n_returned,
  count(*) FILTER (WHERE status = 'outstanding') AS n_outstanding,
  CAST(round(CAST(count(*) FILTER (WHERE status = 'returned') AS DECIMAL(38,10)) * 100 / count(*), 1) AS DOUBLE)
    AS pct_returned,
  CAST(round(avg(CAST(date_diff('day', requested_ts, returned_ts) AS DECIMAL(38,10)))
    FILTER (WHERE status = 'returned'), 1) AS DOUBLE) AS avg_days_to_return
FROM uw_requirement GROUP BY code"""

UW_WORKLOAD_SQL = _with("""
SELECT underwriter, count(*) AS n_cases, count(*) FILTER (WHERE sla_breach) AS n_breach,
  CAST(round(avg(CAST(cycle_days AS DECIMAL(38,10))), 1) AS DOUBLE) AS avg_cycle_days,
  count(*) FILTER (WHERE task_status = 'closed') AS n_closed
FROM uw_cases_c GROUP BY underwriter""")

UW_BY_SAR_BAND_SQL = _with("""
SELECT sar_band, count(*) AS n, sum(count(*)) OVER () AS n_total FROM application_c GROUP BY sar_band""")

UW_JOURNEY_SPLIT_SQL = _with("""
SELECT journey_type, count(*) AS n,
  CAST(round(CAST(count(*) AS DECIMAL(38,10)) * 100 / sum(count(*)) OVER (), 1) AS DOUBLE) AS pct
FROM application_c GROUP BY journey_type""")

UW_NTU_FUNNEL_SQL = _with("SELECT * FROM ntu_funnel_c")

UW_INBOX_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY ntu_propensity DESC, sum_at_risk DESC NULLS LAST, policy_no ASC,
    benefit_type, journey_type, sar_band, underwriter, risk_score, reqs_outstanding, task_status, sla_breach,
    is_ntu, days_req_outstanding) AS INTEGER) AS rank,
  policy_no, benefit_type, journey_type, sar_band, sum_at_risk, underwriter, risk_score, reqs_outstanding,
  task_status, sla_breach, is_ntu, ntu_propensity, days_req_outstanding
FROM uw_cases_c ORDER BY rank LIMIT 60""")

UW_AT_RISK_SQL = _with("SELECT * FROM uw_at_risk_c")

UW_STALE_CASES_SQL = _with("""
SELECT DISTINCT policy_no, sum_at_risk, underwriter, reqs_outstanding, days_req_outstanding
FROM uw_cases_c WHERE task_status = 'open' AND days_req_outstanding > 14""")

UW_RECOVERABLE_VALUE_SQL = _with("""
SELECT coalesce((SELECT n FROM ntu_funnel_c WHERE ntu_bucket = 'requirements_never_returned'), 0) AS n_never_returned,
  coalesce((SELECT pct FROM ntu_funnel_c WHERE ntu_bucket = 'requirements_never_returned'), 0.0) AS pct_never_returned,
  CAST(round(coalesce((SELECT n FROM ntu_funnel_c WHERE ntu_bucket = 'requirements_never_returned'), 0) * 0.25, 0)
    AS BIGINT) AS recoverable_cases,
  coalesce((SELECT total_sar FROM ntu_funnel_c WHERE ntu_bucket = 'requirements_never_returned'), 0) * 0.25
    AS recoverable_sar,
  (SELECT count(*) FROM ntu_c) AS total_ntu, (SELECT count(*) FROM uw_at_risk_c) AS n_open_at_risk""")

METRIC_UW_STP_RATE_SQL = _with("""
SELECT benefit_type, channel,
  count(*) FILTER (WHERE journey_type IN ('fast_track', 'tele_underwriting')) / count(*) AS stp_rate,
  count(*) AS n_applications
FROM application_c GROUP BY 1, 2""")

METRIC_UW_TURNAROUND_SQL = _with("""
SELECT journey_type, underwriter, avg(cycle_days) AS avg_cycle_days,
  count(*) FILTER (WHERE sla_breach) / count(*) AS sla_breach_rate
FROM uw_cases_c GROUP BY 1, 2""")

METRIC_UW_NTU_RATE_SQL = _with("""
SELECT journey_type, sar_band, count(*) FILTER (WHERE is_ntu) / count(*) AS ntu_rate, count(*) AS n_applications
FROM uw_cases_c GROUP BY 1, 2""")

UW_NTU_REASON_SQL = _with("""
SELECT DISTINCT policy_no, ntu_propensity, reqs_outstanding, days_req_outstanding, sar_band, risk_score,
  journey_type, is_ntu, ntu_bucket
FROM uw_cases_c""")

REFERENCE_SQL = {
    "conform_application": CONFORMED_APPLICATION_SQL,
    "conform_uw_life": CONFORMED_UW_LIFE_SQL,
    "conform_uw_requirement": CONFORMED_UW_REQUIREMENT_SQL,
    "conform_bpm_task": CONFORMED_BPM_TASK_SQL,
    "conform_ntu": CONFORMED_NTU_SQL,
    "band_sum_at_risk": SAR_BAND_SQL,
    "derive_task_sla": TASK_SLA_SQL,
    "uw_requirement_rollup": UW_REQUIREMENT_ROLLUP_SQL,
    "uw_cases": UW_CASES_SQL,
    "uw_ntu_propensity": UW_NTU_PROPENSITY_SQL,
    "uw_triage": UW_TRIAGE_SQL,
    "uw_requirement_analytics": UW_REQUIREMENT_ANALYTICS_SQL,
    "uw_workload": UW_WORKLOAD_SQL,
    "uw_by_sar_band": UW_BY_SAR_BAND_SQL,
    "uw_journey_split": UW_JOURNEY_SPLIT_SQL,
    "uw_ntu_funnel": UW_NTU_FUNNEL_SQL,
    "uw_inbox": UW_INBOX_SQL,
    "uw_at_risk": UW_AT_RISK_SQL,
    "uw_stale_cases": UW_STALE_CASES_SQL,
    "uw_recoverable_value": UW_RECOVERABLE_VALUE_SQL,
    "metric_uw_stp_rate": METRIC_UW_STP_RATE_SQL,
    "metric_uw_turnaround": METRIC_UW_TURNAROUND_SQL,
    "metric_uw_ntu_rate": METRIC_UW_NTU_RATE_SQL,
    "uw_ntu_reason": UW_NTU_REASON_SQL,
}

UW_INTERVENTIONS_SQL = _with("""
SELECT policy_no, CAST(a.action_no AS INTEGER) AS action_no, ntu_propensity,
  CASE WHEN ntu_propensity >= 0.6 THEN 'high' WHEN ntu_propensity >= 0.35 THEN 'medium' ELSE 'low' END AS tier,
  a.action
FROM (SELECT DISTINCT policy_no, ntu_propensity FROM uw_cases_c) u
JOIN (VALUES (1, 'contact_broker', true), (2, 'offer_nurse_visit', true), (3, 'simplify_requirements', true),
             (4, 'call_client', true), (1, 'monitor', false)) AS a(action_no, action, high)
  ON a.high = (u.ntu_propensity >= 0.6)""")

UW_REQUIREMENT_LIST_SQL = _with("""
SELECT a.policy_no, coalesce((SELECT list({'code': r.code, 'description': r.description, 'status': r.status,
    'requested_ts': r.requested_ts, 'returned_ts': r.returned_ts}
    ORDER BY r.code, r.requested_ts, r.status, r.description, r.returned_ts NULLS FIRST)
  FROM uw_requirement r WHERE r.policy_no = a.policy_no), []) AS requirements
FROM application_c a""")

UW_CASE_DETAIL_SQL = _with("""
SELECT p.policy_no, coalesce((SELECT list({'code': r.code, 'description': r.description, 'status': r.status,
    'requested_ts': r.requested_ts, 'returned_ts': r.returned_ts}
    ORDER BY r.status DESC, r.code, r.requested_ts, r.description, r.returned_ts NULLS FIRST)
  FROM uw_requirement r WHERE r.policy_no = p.policy_no), []) AS requirements
FROM (SELECT DISTINCT policy_no FROM uw_cases_c) p""")

UW_EXPECTATION_RULES = [
    ("application", "key_not_null", "policy_no IS NOT NULL"),
    ("application", "journey_valid",
     "journey_type IN ('auto_requirements', 'refer_underwriter', 'fast_track', 'tele_underwriting')"),
    ("uw_life", "key_not_null", "policy_no IS NOT NULL"),
    ("uw_requirement", "status_valid", "status IN ('returned', 'outstanding')"),
    ("uw_requirement", "returned_ts_matches", "(returned_ts IS NOT NULL) = (status = 'returned')"),
    ("bpm_task", "status_valid", "status IN ('open', 'closed')"),
    ("ntu", "bucket_valid", "ntu_bucket IN ('requirements_never_returned', 'counteroffer_not_accepted', "
                            "'withdrew_at_quote', 'postpone_lapsed')"),
]

UW_EXPECTATION_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{r}' AS rule, count(*) AS n_checked, "
     f"count(*) FILTER (WHERE NOT coalesce({cond}, false)) AS n_failed FROM {t}" for t, r, cond in UW_EXPECTATION_RULES]
    + [f"SELECT '{t}', 'key_unique', (SELECT count(*) FROM {t}), coalesce((SELECT sum(n) FROM "
       f"(SELECT count(*) AS n FROM {t} GROUP BY policy_no HAVING count(*) >= 2)), 0) " for t in ("bpm_task", "ntu")]
)

REFERENCE_SQL.update({
    "uw_interventions": UW_INTERVENTIONS_SQL,
    "uw_requirement_list": UW_REQUIREMENT_LIST_SQL,
    "uw_case_detail": UW_CASE_DETAIL_SQL,
    "uw_expectation_report": UW_EXPECTATION_REPORT_SQL,
})

UW_BROKER_NTU_RATE_SQL = _with("""
SELECT broker, count(*) AS n_applications, count(*) FILTER (WHERE is_ntu) AS n_ntu,
  count(*) FILTER (WHERE is_ntu) / count(*) AS ntu_rate
FROM (SELECT policy_no, any_value(broker) AS broker, bool_or(is_ntu) AS is_ntu FROM uw_cases_c GROUP BY policy_no)
GROUP BY broker""")

REFERENCE_SQL["uw_broker_ntu_rate"] = UW_BROKER_NTU_RATE_SQL
