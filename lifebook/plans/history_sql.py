"""Reference SQL for the jobs on how claims move over time, written separately in DuckDB's dialect."""

from __future__ import annotations

from lifebook.plans.claims_sql import CONFORMED_CLAIMS_CTES


def _with(query: str, more: str = "") -> str:
    return f"WITH {CONFORMED_CLAIMS_CTES.rstrip().rstrip(',')}{more}\n{query}"


_SLA_DAYS = """,
waits AS (
  SELECT claim_type, CAST(lodge_ts AS DATE) AS l,
    CASE WHEN decided_ts IS NOT NULL THEN greatest(CAST(decided_ts AS DATE), CAST(lodge_ts AS DATE)) END AS d
  FROM sla_c WHERE lodge_ts IS NOT NULL)"""

CLAIM_BACKLOG_SQL = _with("""
SELECT t.claim_type, CAST(g.day AS DATE) AS day,
  count(*) FILTER (WHERE w.l = g.day) AS n_lodged, count(*) FILTER (WHERE w.d = g.day) AS n_decided,
  count(*) FILTER (WHERE w.l <= g.day AND (w.d IS NULL OR w.d > g.day)) AS n_open,
  count(*) FILTER (WHERE w.l < g.day - INTERVAL 20 DAY AND (w.d IS NULL OR w.d > g.day)) AS n_overdue
FROM (SELECT claim_type, min(l) AS first FROM waits GROUP BY claim_type) t,
  generate_series(CAST(t.first AS TIMESTAMP), TIMESTAMP '2026-07-20', INTERVAL 1 DAY) g(day), waits w
WHERE w.claim_type = t.claim_type GROUP BY ALL""", _SLA_DAYS)

DECISION_TIME_CURVE_SQL = _with("""
SELECT claim_type, CAST(days AS INTEGER) AS days, n_waiting, n_decided,
  product(1 - n_decided / n_waiting) OVER (PARTITION BY claim_type ORDER BY days) AS share_undecided
FROM (SELECT e.claim_type, e.days, count(*) AS n_waiting, count(*) FILTER (WHERE o.decided AND o.days = e.days) AS n_decided
      FROM (SELECT DISTINCT claim_type, days FROM observed WHERE decided) e
      JOIN observed o ON o.claim_type = e.claim_type AND o.days >= e.days GROUP BY ALL)""", _SLA_DAYS + """,
observed AS (
  SELECT claim_type, coalesce(d <= DATE '2026-07-20', false) AS decided,
    CASE WHEN d <= DATE '2026-07-20' THEN d - l ELSE DATE '2026-07-20' - l END AS days
  FROM waits WHERE l <= DATE '2026-07-20')""")

REQUIREMENT_STAGE_SQL = _with("""
SELECT claim_no, code, received_ts, event AS stage, event_ts AS stage_since FROM (
  SELECT r.claim_no, r.code, r.received_ts, e.event, e.event_ts,
    row_number() OVER (PARTITION BY r.claim_no, r.code ORDER BY e.event_ts DESC NULLS LAST,
      list_position(['initiated', 'lodged', 'in_assessment', 'decided', 'paid'], e.event) DESC) AS n
  FROM requirement_c r LEFT JOIN event_c e ON e.claim_no = r.claim_no AND e.event_ts <= r.received_ts
    AND e.event IN ('initiated', 'lodged', 'in_assessment', 'decided', 'paid')
  WHERE r.received_ts IS NOT NULL) WHERE n = 1""")

_CHECKS = """,
check_c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_no, source ORDER BY checked_ts DESC NULLS LAST,
      result_json ASC NULLS FIRST, result_summary ASC NULLS FIRST) AS rn
    FROM tp_verification WHERE claim_no IS NOT NULL) WHERE rn = 1)"""

CLAIM_TIMELINE_SQL = _with("""
SELECT claim_no, CAST(row_number() OVER w AS INTEGER) AS seq, kind, detail, ts AS entry_ts,
  CAST(CAST(ts AS DATE) - lag(CAST(ts AS DATE)) OVER w AS INTEGER) AS days_since_previous
FROM (SELECT claim_no, 'state' AS kind, event AS detail, event_ts AS ts FROM event_c
      UNION ALL SELECT claim_no, 'requested', code, requested_ts FROM requirement_c
      UNION ALL SELECT claim_no, 'received', code, received_ts FROM requirement_c
      UNION ALL SELECT claim_no, 'checked', source, checked_ts FROM check_c)
WHERE ts IS NOT NULL AND claim_no IN (SELECT claim_no FROM claim_c)
WINDOW w AS (PARTITION BY claim_no ORDER BY ts, kind, detail NULLS FIRST)""", _CHECKS)

REFERENCE_SQL = {
    "claim_backlog": CLAIM_BACKLOG_SQL,
    "decision_time_curve": DECISION_TIME_CURVE_SQL,
    "requirement_stage": REQUIREMENT_STAGE_SQL,
    "claim_timeline": CLAIM_TIMELINE_SQL,
}
