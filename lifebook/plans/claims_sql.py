"""Reference SQL for the claims jobs, written separately in DuckDB's dialect.

Tests run these over the raw tables (registered as views under their names) and compare
the results with the Spark jobs.  Every ORDER BY spells out its NULL order, because DuckDB
puts NULLs last by default where Spark puts them first.
"""

from __future__ import annotations

# Conformed claims tables as CTEs over the raw tables.
CONFORMED_CLAIMS_CTES = """
policy_c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_no ORDER BY inception_date DESC NULLS LAST,
      signed_date DESC NULLS LAST, broker ASC NULLS FIRST, status ASC NULLS FIRST,
      insurable_interest ASC NULLS FIRST) AS rn
    FROM policy WHERE policy_no IS NOT NULL) WHERE rn = 1),
life_c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY life_id ORDER BY policy_no ASC NULLS FIRST,
      id_number_masked ASC NULLS FIRST, dob ASC NULLS FIRST, occupation_at_inception ASC NULLS FIRST,
      smoker_flag ASC NULLS FIRST, province ASC NULLS FIRST, sensitivity ASC NULLS FIRST) AS rn
    FROM life WHERE life_id IS NOT NULL) WHERE rn = 1),
benefit_c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT benefit_id, policy_no, benefit_type,
      CAST(CAST(sum_assured AS VARCHAR) AS DECIMAL(12,2)) AS sum_assured, status, loadings, exclusions,
      row_number() OVER (PARTITION BY benefit_id ORDER BY policy_no ASC NULLS FIRST,
        benefit_type ASC NULLS FIRST, CAST(CAST(sum_assured AS VARCHAR) AS DECIMAL(12,2)) ASC NULLS FIRST,
        status ASC NULLS FIRST, loadings ASC NULLS FIRST, exclusions ASC NULLS FIRST) AS rn
    FROM benefit WHERE benefit_id IS NOT NULL) WHERE rn = 1),
claim_c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_no ORDER BY decided_date DESC NULLS LAST,
      lodge_date DESC NULLS LAST, event_date DESC NULLS LAST,
      CASE state WHEN 'initiated' THEN 1 WHEN 'lodged' THEN 2 WHEN 'in_assessment' THEN 3
        WHEN 'decided' THEN 4 WHEN 'paid' THEN 5 ELSE 0 END DESC,
      policy_no ASC NULLS FIRST, claim_type ASC NULLS FIRST, state ASC NULLS FIRST,
      occupation_at_claim ASC NULLS FIRST, decision ASC NULLS FIRST, assessor ASC NULLS FIRST,
      risk_score ASC NULLS FIRST, is_ntu ASC NULLS FIRST) AS rn
    FROM claim WHERE claim_no IS NOT NULL) WHERE rn = 1),
event_c AS (
  SELECT claim_no, event,
    CASE WHEN count(*) FILTER (WHERE event_ts IS NULL) > 0 THEN NULL ELSE min(event_ts) END AS event_ts
  FROM claim_event WHERE claim_no IS NOT NULL GROUP BY claim_no, event),
requirement_c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_no, code ORDER BY received_ts DESC NULLS LAST,
      requested_ts DESC NULLS LAST, description ASC NULLS FIRST, status ASC NULLS FIRST) AS rn
    FROM requirement WHERE claim_no IS NOT NULL AND code IS NOT NULL) WHERE rn = 1),
document_c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY claim_no ASC NULLS FIRST,
      doc_type ASC NULLS FIRST, filenet_ref ASC NULLS FIRST, parsed_text ASC NULLS FIRST,
      extracted_json ASC NULLS FIRST) AS rn
    FROM document WHERE doc_id IS NOT NULL) WHERE rn = 1),
primary_life_c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT policy_no, life_id, occupation_at_inception, province, dob, sensitivity, smoker_flag,
      row_number() OVER (PARTITION BY policy_no ORDER BY life_id ASC) AS rn
    FROM life_c WHERE policy_no IS NOT NULL) WHERE rn = 1),
claim_benefit_c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.claim_no, b.benefit_id, b.benefit_type, b.sum_assured, b.status AS benefit_status,
      b.loadings, b.exclusions,
      row_number() OVER (PARTITION BY c.claim_no ORDER BY
        (b.benefit_type = CASE WHEN c.claim_type = 'income' THEN 'income_protection' ELSE c.claim_type END)
          DESC NULLS LAST,
        (b.status = 'in_force') DESC NULLS LAST, b.sum_assured DESC NULLS LAST, b.benefit_id ASC) AS rn
    FROM claim_c c JOIN benefit_c b ON b.policy_no = c.policy_no) WHERE rn = 1),
req_rollup_c AS (
  SELECT claim_no, count(*) AS reqs_total, count(*) FILTER (WHERE status = 'received') AS reqs_received,
    coalesce(string_agg(code, ', ' ORDER BY code) FILTER (WHERE status = 'outstanding'), '') AS outstanding_codes
  FROM requirement_c GROUP BY claim_no),
doc_rollup_c AS (
  SELECT claim_no, string_agg(doc_id, ', ' ORDER BY doc_id) AS document_ids, count(*) AS document_count
  FROM document_c WHERE claim_no IS NOT NULL GROUP BY claim_no),
cases_c AS (
  SELECT c.*, p.status AS policy_status, p.inception_date, p.broker,
    l.occupation_at_inception, l.province, l.dob, l.sensitivity, l.smoker_flag,
    cb.benefit_type, cb.sum_assured, cb.benefit_status, cb.loadings, cb.exclusions,
    coalesce(r.reqs_received, 0) AS reqs_received, coalesce(r.reqs_total, 0) AS reqs_total,
    r.outstanding_codes, d.document_ids, coalesce(d.document_count, 0) AS document_count,
    c.occupation_at_claim <> l.occupation_at_inception AS occupation_mismatch,
    date_diff('day', c.event_date, c.lodge_date) AS days_pre_lodge,
    date_diff('day', p.inception_date, c.event_date) AS days_since_inception_at_event,
    date_diff('day', p.inception_date, c.event_date) < 180 AS early_claim_flag
  FROM claim_c c
  LEFT JOIN policy_c p ON p.policy_no = c.policy_no
  LEFT JOIN primary_life_c l ON l.policy_no = c.policy_no
  LEFT JOIN claim_benefit_c cb ON cb.claim_no = c.claim_no
  LEFT JOIN req_rollup_c r ON r.claim_no = c.claim_no
  LEFT JOIN doc_rollup_c d ON d.claim_no = c.claim_no),
sla_c AS (
  SELECT c.claim_no, c.claim_type, c.assessor, e.lodge_ts, e.decided_ts,
    date_diff('day', CAST(e.lodge_ts AS DATE), CAST(e.decided_ts AS DATE)) AS days_lodge_to_decision,
    20 AS sla_days,
    date_diff('day', CAST(e.lodge_ts AS DATE), CAST(e.decided_ts AS DATE)) > 20 AS sla_breach
  FROM claim_c c LEFT JOIN (
    SELECT claim_no, min(event_ts) FILTER (WHERE event = 'lodged') AS lodge_ts,
      min(event_ts) FILTER (WHERE event = 'decided') AS decided_ts
    FROM event_c GROUP BY claim_no) e ON e.claim_no = c.claim_no),
at_risk_c AS (
  SELECT c.claim_no, c.policy_no, c.claim_type, c.event_date,
    date_diff('day', c.event_date, DATE '2026-07-20') AS days_outstanding,
    coalesce(o.n, 0) AS n_outstanding_reqs,
    CAST(round(0.6 * least(CAST(date_diff('day', c.event_date, DATE '2026-07-20') AS DECIMAL(38,12)) / 60, 1)
      + 0.4 * least(CAST(coalesce(o.n, 0) AS DECIMAL(38,12)) / 5, 1), 3) AS DOUBLE) AS drop_off_propensity
  FROM claim_c c LEFT JOIN (
    SELECT claim_no, count(*) AS n FROM requirement_c WHERE status = 'outstanding' GROUP BY claim_no) o
    ON o.claim_no = c.claim_no
  WHERE c.state = 'initiated' AND date_diff('day', c.event_date, DATE '2026-07-20') > 7)
"""


def _with(body: str) -> str:
    return f"WITH {CONFORMED_CLAIMS_CTES}\n{body}"


CONFORMED_POLICY_SQL = _with("SELECT * FROM policy_c")
CONFORMED_LIFE_SQL = _with("SELECT * FROM life_c")
CONFORMED_BENEFIT_SQL = _with("SELECT * FROM benefit_c")
CONFORMED_CLAIM_SQL = _with("SELECT * FROM claim_c")
CONFORMED_CLAIM_EVENT_SQL = _with("SELECT * FROM event_c")
CONFORMED_REQUIREMENT_SQL = _with("SELECT * FROM requirement_c")
CONFORMED_DOCUMENT_SQL = _with("SELECT * FROM document_c")
PRIMARY_LIFE_SQL = _with("SELECT * FROM primary_life_c")
CLAIM_BENEFIT_SQL = _with("SELECT * FROM claim_benefit_c")
REQUIREMENT_ROLLUP_SQL = _with("SELECT * FROM req_rollup_c")
DOCUMENT_ROLLUP_SQL = _with("SELECT * FROM doc_rollup_c")
CLAIM_CASES_SQL = _with("SELECT * FROM cases_c")
CLAIM_SLA_SQL = _with("SELECT * FROM sla_c")
CLAIMS_AT_RISK_SQL = _with("SELECT * FROM at_risk_c")

MASKED_IDENTITY_SQL = _with("""
SELECT life_id, CASE WHEN regexp_full_match(id_number_masked, '[0-9]{13}')
  THEN substr(id_number_masked, 1, 6) || '*******' || substr(id_number_masked, 13, 1)
  ELSE id_number_masked END AS id_number_masked
FROM life_c""")

CLAIM_FLAGS_SQL = _with("""
SELECT claim_no, occupation_mismatch, days_pre_lodge, days_since_inception_at_event, early_claim_flag
FROM cases_c""")

EVIDENCE_FLAGS_SQL = _with("""
SELECT claim_no,
  max(CASE WHEN status = 'received' AND code = 'REQ-DEATH-CERT' THEN 1 ELSE 0 END) AS has_death_cert,
  max(CASE WHEN status = 'received' AND code = 'REQ-SPECIALIST' THEN 1 ELSE 0 END) AS has_specialist,
  max(CASE WHEN status = 'received' AND (contains(lower(code), 'income') OR contains(lower(description), 'income'))
    THEN 1 ELSE 0 END) AS has_income_proof,
  max(CASE WHEN status = 'received' AND (contains(lower(code), 'diag') OR contains(lower(description), 'diagnos'))
    THEN 1 ELSE 0 END) AS has_diagnosis
FROM requirement_c GROUP BY claim_no""")

CLAIM_FUNNEL_SQL = _with("""
SELECT claim_type, state, count(*) AS n_claims, count(*) FILTER (WHERE is_ntu) AS n_ntu
FROM claim_c GROUP BY claim_type, state""")

CLAIM_FUNNEL_BY_TYPE_SQL = _with("""
SELECT claim_type, count(*) AS n_claims, count(*) FILTER (WHERE is_ntu) AS n_ntu FROM claim_c GROUP BY claim_type""")

DECISION_SPLIT_SQL = _with("""
SELECT claim_type, decision, count(*) AS n,
  CAST(round(CAST(count(*) AS DECIMAL(38,10)) * 100 / sum(count(*)) OVER (PARTITION BY claim_type), 2) AS DOUBLE) AS pct
FROM claim_c WHERE decision IS NOT NULL GROUP BY claim_type, decision""")

DECISION_TOTALS_SQL = _with("SELECT decision, count(*) AS n FROM claim_c WHERE decision IS NOT NULL GROUP BY decision")

REQUIREMENT_ANALYTICS_SQL = _with("""
SELECT c.claim_type, r.code, max(r.description) AS description, count(*) AS n_total,
  count(*) FILTER (WHERE r.status = 'received') AS n_received,
  count(*) FILTER (WHERE r.status = 'outstanding') AS n_outstanding,
  CAST(round(CAST(count(*) FILTER (WHERE r.status = 'received') AS DECIMAL(38,10)) * 100 / count(*), 2) AS DOUBLE)
    AS pct_received,
  CAST(round(avg(CAST(date_diff('day', CAST(r.requested_ts AS DATE), CAST(r.received_ts AS DATE)) AS DECIMAL(38,10)))
    FILTER (WHERE r.status = 'received'), 2) AS DOUBLE) AS avg_days_to_receive
FROM requirement_c r JOIN claim_c c ON c.claim_no = r.claim_no GROUP BY c.claim_type, r.code""")

CLAIMS_BY_PROVINCE_SQL = _with("""
SELECT province, count(*) AS n_claims FROM cases_c WHERE province IS NOT NULL GROUP BY province""")

CYCLE_TIME_TREND_SQL = _with("""
SELECT CAST(date_trunc('month', CAST(lodge_ts AS DATE)) AS DATE) AS lodge_month,
  avg(days_lodge_to_decision) AS avg_cycle_days
FROM sla_c WHERE days_lodge_to_decision IS NOT NULL GROUP BY 1""")

SLA_SUMMARY_SQL = _with("""
SELECT count(*) FILTER (WHERE sla_breach) AS n_breaches, count(days_lodge_to_decision) AS n_decided,
  avg(days_lodge_to_decision) AS avg_cycle_days FROM sla_c""")

DROP_OFF_SUMMARY_SQL = _with("""
SELECT (SELECT count(*) FROM claim_c WHERE is_ntu) AS total_ntu, (SELECT count(*) FROM at_risk_c) AS n_at_risk,
  (SELECT avg(drop_off_propensity) FROM at_risk_c) AS avg_propensity""")

RISK_HISTOGRAM_SQL = _with("""
SELECT CAST(b.bin_lo AS DOUBLE) AS bin_lo, CAST(b.bin_hi AS DOUBLE) AS bin_hi,
  (SELECT count(*) FROM cases_c c WHERE coalesce(c.risk_score, 0) >= CAST(b.bin_lo AS DOUBLE)
     AND coalesce(c.risk_score, 0) < CAST(b.bin_hi AS DOUBLE)) AS n_claims,
  b.bin_lo >= 0.6 AS high_risk
FROM (VALUES (0.0, 0.2), (0.2, 0.4), (0.4, 0.6), (0.6, 0.8), (0.8, 1.01)) AS b(bin_lo, bin_hi)""")

FACET_VALUES_SQL = _with("""
SELECT DISTINCT 'assessor' AS facet, assessor AS value FROM cases_c WHERE assessor IS NOT NULL
UNION SELECT DISTINCT 'claim_type', claim_type FROM cases_c WHERE claim_type IS NOT NULL
UNION SELECT DISTINCT 'state', state FROM cases_c WHERE state IS NOT NULL""")

PAID_SUM_ASSURED_SQL = _with("""
SELECT CAST(sum(sum_assured) AS DECIMAL(22,2)) AS total_paid_sum_assured, count(*) AS n_paid_claims
FROM cases_c WHERE state = 'paid'""")

SLA_STATUS_LIST_SQL = _with("""
SELECT claim_no, claim_type, assessor, days_lodge_to_decision,
  CASE WHEN sla_breach THEN 'breach' ELSE 'within SLA' END AS sla_status
FROM sla_c WHERE days_lodge_to_decision IS NOT NULL""")

WORST_SLA_BREACHES_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY days_lodge_to_decision DESC, claim_no ASC) AS INTEGER) AS rank,
  claim_no, claim_type, assessor, days_lodge_to_decision
FROM sla_c WHERE sla_breach ORDER BY days_lodge_to_decision DESC, claim_no ASC LIMIT 20""")

TOP_ASSESSORS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, assessor ASC NULLS LAST) AS INTEGER) AS rank,
  assessor, count(*) AS n_decided, count(*) FILTER (WHERE decision = 'pay') AS n_paid
FROM claim_c WHERE decided_date IS NOT NULL GROUP BY assessor
ORDER BY n_decided DESC, assessor ASC NULLS LAST LIMIT 15""")

CLAIMS_INBOX_SQL = _with("""
SELECT row_number() OVER (ORDER BY risk_score DESC NULLS LAST, event_date ASC NULLS LAST, claim_no ASC) AS queue_pos,
  claim_no, claim_type, state, province, assessor, decision, risk_score, occupation_mismatch, early_claim_flag,
  reqs_received, reqs_total, sum_assured, benefit_status, event_date, lodge_date,
  date_diff('day', event_date, DATE '2026-07-20') AS days_in_stage, risk_score >= 0.6 AS high_risk
FROM cases_c""")

HIGH_RISK_CLAIMS_SQL = _with("""
SELECT claim_no, claim_type, state, assessor, risk_score FROM cases_c WHERE risk_score > 0.6""")

OCCUPATION_MISMATCH_CLAIMS_SQL = _with("""
SELECT claim_no, claim_type, state, occupation_at_inception, occupation_at_claim FROM cases_c
WHERE occupation_mismatch""")

METRIC_PRE_LODGE_DAYS_SQL = _with("""
SELECT claim_type, CAST(date_trunc('month', event_date) AS DATE) AS event_month,
  avg(date_diff('day', event_date, lodge_date)) AS avg_days_pre_lodge,
  CAST(quantile_cont(date_diff('day', event_date, lodge_date), 0.5) AS DOUBLE) AS median_days_pre_lodge,
  count(*) AS n_lodged_claims
FROM claim_c WHERE lodge_date IS NOT NULL GROUP BY 1, 2""")

METRIC_CYCLE_TIME_SQL = _with("""
SELECT claim_type, assessor, avg(days_lodge_to_decision) AS avg_cycle_days,
  CAST(quantile_cont(days_lodge_to_decision, 0.5) AS DOUBLE) AS median_cycle_days,
  count(days_lodge_to_decision) AS n_decided_claims
FROM sla_c GROUP BY 1, 2""")

METRIC_DECISION_MIX_SQL = _with("""
SELECT claim_type, decision, assessor, count(*) AS n_decisions,
  count(*) FILTER (WHERE decision = 'pay') AS n_pay, count(*) FILTER (WHERE decision = 'decline') AS n_decline,
  count(*) FILTER (WHERE decision = 'refer') AS n_refer,
  100.0 * count(*) FILTER (WHERE decision = 'pay') / count(*) AS pay_pct,
  100.0 * count(*) FILTER (WHERE decision = 'decline') / count(*) AS decline_pct,
  100.0 * count(*) FILTER (WHERE decision = 'refer') / count(*) AS refer_pct
FROM claim_c WHERE decision IS NOT NULL GROUP BY 1, 2, 3""")

METRIC_NTU_RATE_SQL = _with("""
SELECT claim_type, CAST(date_trunc('month', event_date) AS DATE) AS event_month, count(*) AS n_initiated,
  count(*) FILTER (WHERE is_ntu) AS n_ntu, count(*) FILTER (WHERE is_ntu) / count(*) AS ntu_rate
FROM claim_c WHERE state = 'initiated' GROUP BY 1, 2""")

METRIC_SLA_ATTAINMENT_SQL = _with("""
SELECT claim_type, assessor, count(*) AS n_decided_claims, count(*) FILTER (WHERE NOT sla_breach) AS n_within_sla,
  100.0 * count(*) FILTER (WHERE NOT sla_breach) / count(*) AS sla_attainment_pct
FROM sla_c WHERE sla_breach IS NOT NULL GROUP BY 1, 2""")

METRIC_THROUGHPUT_SQL = _with("""
SELECT assessor, claim_type, CAST(date_trunc('month', decided_date) AS DATE) AS decided_month,
  count(*) AS n_decided, count(*) FILTER (WHERE decision = 'pay') AS n_paid
FROM claim_c WHERE decided_date IS NOT NULL GROUP BY 1, 2, 3""")

CLAIM_TRIAGE_SQL = _with("""
SELECT claim_no,
  list_filter([
    CASE WHEN occupation_mismatch THEN 'occupation_mismatch' END,
    CASE WHEN policy_status IS NOT NULL AND policy_status <> 'in_force' THEN 'policy_not_in_force' END,
    CASE WHEN benefit_status IS NOT NULL AND benefit_status NOT IN ('in_force', 'active') THEN 'benefit_not_in_force' END,
    CASE WHEN early_claim_flag THEN 'early_claim' END,
    CASE WHEN coalesce(outstanding_codes, '') <> '' THEN 'outstanding_requirements' END], lambda x: x IS NOT NULL)
    AS discrepancies,
  CASE WHEN coalesce(risk_score, 0) >= 0.6 OR (policy_status IS NOT NULL AND policy_status <> 'in_force') THEN 'REFER'
    WHEN coalesce(outstanding_codes, '') <> '' THEN 'PEND (await requirements)'
    WHEN occupation_mismatch THEN 'REFER' ELSE 'PAY' END AS recommendation,
  list_filter(['POL', split_part(document_ids, ', ', 1),
    CASE WHEN reqs_total > 0 THEN 'REQ-' || reqs_received || '/' || reqs_total END], lambda x: x IS NOT NULL AND x <> '') AS citations
FROM cases_c""")

CLAIM_QUEUE_TIERS_SQL = _with("""
SELECT c.claim_no,
  CASE WHEN coalesce(c.risk_score, 0) >= 0.6 THEN 'high' WHEN coalesce(c.risk_score, 0) >= 0.3 THEN 'medium'
    ELSE 'low' END AS risk_tier,
  date_diff('day', c.event_date, DATE '2026-07-20') AS days_in_stage,
  date_diff('day', c.event_date, DATE '2026-07-20') > 20 AS overdue,
  a.drop_off_propensity,
  CASE WHEN a.drop_off_propensity >= 0.6 THEN 'high' WHEN a.drop_off_propensity >= 0.35 THEN 'medium'
    WHEN a.drop_off_propensity IS NOT NULL THEN 'low' END AS drop_off_tier,
  c.reqs_received || '/' || c.reqs_total AS reqs_label
FROM cases_c c LEFT JOIN at_risk_c a ON a.claim_no = c.claim_no""")

REFERENCE_SQL = {
    "conform_policy": CONFORMED_POLICY_SQL,
    "conform_life": CONFORMED_LIFE_SQL,
    "conform_benefit": CONFORMED_BENEFIT_SQL,
    "conform_claim": CONFORMED_CLAIM_SQL,
    "conform_claim_event": CONFORMED_CLAIM_EVENT_SQL,
    "conform_requirement": CONFORMED_REQUIREMENT_SQL,
    "conform_document": CONFORMED_DOCUMENT_SQL,
    "mask_identity": MASKED_IDENTITY_SQL,
    "primary_life": PRIMARY_LIFE_SQL,
    "claim_benefit": CLAIM_BENEFIT_SQL,
    "requirement_rollup": REQUIREMENT_ROLLUP_SQL,
    "document_rollup": DOCUMENT_ROLLUP_SQL,
    "claim_flags": CLAIM_FLAGS_SQL,
    "claim_cases": CLAIM_CASES_SQL,
    "claim_sla": CLAIM_SLA_SQL,
    "claims_at_risk": CLAIMS_AT_RISK_SQL,
    "evidence_flags": EVIDENCE_FLAGS_SQL,
    "claim_triage": CLAIM_TRIAGE_SQL,
    "claim_queue_tiers": CLAIM_QUEUE_TIERS_SQL,
    "high_risk_claims": HIGH_RISK_CLAIMS_SQL,
    "occupation_mismatch_claims": OCCUPATION_MISMATCH_CLAIMS_SQL,
    "claim_funnel": CLAIM_FUNNEL_SQL,
    "claim_funnel_by_type": CLAIM_FUNNEL_BY_TYPE_SQL,
    "decision_split": DECISION_SPLIT_SQL,
    "decision_totals": DECISION_TOTALS_SQL,
    "requirement_analytics": REQUIREMENT_ANALYTICS_SQL,
    "claims_by_province": CLAIMS_BY_PROVINCE_SQL,
    "cycle_time_trend": CYCLE_TIME_TREND_SQL,
    "sla_summary": SLA_SUMMARY_SQL,
    "drop_off_summary": DROP_OFF_SUMMARY_SQL,
    "risk_histogram": RISK_HISTOGRAM_SQL,
    "facet_values": FACET_VALUES_SQL,
    "paid_sum_assured": PAID_SUM_ASSURED_SQL,
    "sla_status_list": SLA_STATUS_LIST_SQL,
    "worst_sla_breaches": WORST_SLA_BREACHES_SQL,
    "top_assessors": TOP_ASSESSORS_SQL,
    "claims_inbox": CLAIMS_INBOX_SQL,
    "metric_pre_lodge_days": METRIC_PRE_LODGE_DAYS_SQL,
    "metric_cycle_time": METRIC_CYCLE_TIME_SQL,
    "metric_decision_mix": METRIC_DECISION_MIX_SQL,
    "metric_ntu_rate": METRIC_NTU_RATE_SQL,
    "metric_sla_attainment": METRIC_SLA_ATTAINMENT_SQL,
    "metric_throughput": METRIC_THROUGHPUT_SQL,
}

RULEBOOK_VALUES = """(VALUES ('RULE-DEATH-01', 'death', 'policy_in_force', 'hard'),
  ('RULE-DEATH-02', 'death', 'death_cert_received', 'hard'),
  ('RULE-DEATH-03', 'death', 'not_within_suicide_exclusion', 'hard'),
  ('RULE-DISAB-01', 'disability', 'specialist_report_received', 'hard'),
  ('RULE-DISAB-02', 'disability', 'occupation_consistent', 'soft'),
  ('RULE-CI-01', 'critical_illness', 'diagnosis_confirmed', 'hard'),
  ('RULE-INCOME-01', 'income', 'income_proof_received', 'hard'),
  ('RULE-ALL-01', 'all', 'beneficiary_nominated', 'soft'),
  ('RULE-ALL-02', 'all', 'benefit_in_force', 'hard')) AS rb(rule_id, claim_type, rule_key, severity)"""

RULE_RESULTS_SQL = _with(f"""
ev AS (
  SELECT claim_no,
    max(CASE WHEN status = 'received' AND code = 'REQ-DEATH-CERT' THEN 1 ELSE 0 END) AS dc,
    max(CASE WHEN status = 'received' AND code = 'REQ-SPECIALIST' THEN 1 ELSE 0 END) AS sp,
    max(CASE WHEN status = 'received' AND (contains(lower(code), 'income') OR contains(lower(description), 'income'))
      THEN 1 ELSE 0 END) AS inc,
    max(CASE WHEN status = 'received' AND (contains(lower(code), 'diag') OR contains(lower(description), 'diagnos'))
      THEN 1 ELSE 0 END) AS dg
  FROM requirement_c GROUP BY claim_no)
SELECT c.claim_no, rb.rule_id, rb.rule_key, rb.severity,
  CASE rb.rule_key
    WHEN 'benefit_in_force' THEN c.benefit_status = 'in_force'
    WHEN 'policy_in_force' THEN c.policy_status = 'in_force'
    WHEN 'death_cert_received' THEN coalesce(ev.dc, 0) = 1
    WHEN 'specialist_report_received' THEN coalesce(ev.sp, 0) = 1
    WHEN 'income_proof_received' THEN coalesce(ev.inc, 0) = 1
    WHEN 'diagnosis_confirmed' THEN coalesce(ev.dg, 0) = 1 OR c.reqs_total = 0
    WHEN 'occupation_consistent' THEN NOT coalesce(c.occupation_mismatch, false)
    WHEN 'not_within_suicide_exclusion' THEN c.days_since_inception_at_event >= 730 OR c.claim_type <> 'death'
    ELSE true END AS passed
FROM cases_c c LEFT JOIN ev ON ev.claim_no = c.claim_no
JOIN {RULEBOOK_VALUES} ON rb.claim_type = c.claim_type OR rb.claim_type = 'all'""".replace(
    "WITH ", "WITH ", 1)).replace("\nev AS (", ",\nev AS (", 1)

CLAIMABILITY_SQL = RULE_RESULTS_SQL.replace("\nSELECT c.claim_no, rb.rule_id", ",\nrr AS (SELECT c.claim_no, rb.rule_id", 1) + """),
v AS (SELECT claim_no,
  coalesce(list_sort(list(rule_id) FILTER (WHERE passed = false AND severity = 'hard')), []) AS failed_hard_rules,
  coalesce(list_sort(list(rule_id) FILTER (WHERE passed = false AND severity = 'soft')), []) AS soft_warnings,
  coalesce(list_sort(list(rule_id) FILTER (WHERE passed = false AND rule_key IN ('death_cert_received',
    'specialist_report_received', 'income_proof_received', 'diagnosis_confirmed'))), []) AS missing_docs
  FROM rr GROUP BY claim_no)
SELECT c.claim_no, len(coalesce(v.failed_hard_rules, [])) = 0 AS claimable,
  coalesce(v.failed_hard_rules, []) AS failed_hard_rules, coalesce(v.soft_warnings, []) AS soft_warnings,
  coalesce(v.missing_docs, []) AS missing_docs
FROM cases_c c LEFT JOIN v ON v.claim_no = c.claim_no"""

TOP_RISK_CLAIMS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY coalesce(risk_score, 0) DESC, claim_no ASC) AS INTEGER) AS rank,
  claim_no, claim_type, coalesce(risk_score, 0) AS risk_score,
  list_filter([CASE WHEN early_claim_flag THEN 'early_claim' END,
    CASE WHEN occupation_mismatch THEN 'occupation_mismatch' END,
    CASE WHEN benefit_status IS NOT NULL AND benefit_status <> 'in_force' THEN 'benefit_not_in_force' END,
    CASE WHEN coalesce(risk_score, 0) >= 0.6 THEN 'high_risk' END], lambda x: x IS NOT NULL) AS signals
FROM cases_c ORDER BY rank LIMIT 25""")

POLICY_BENEFITS_SQL = _with("""
SELECT p.policy_no, coalesce((SELECT list({'benefit_id': b.benefit_id, 'benefit_type': b.benefit_type,
    'sum_assured': b.sum_assured, 'benefit_status': b.status, 'loadings': b.loadings, 'exclusions': b.exclusions}
    ORDER BY b.benefit_id) FROM benefit_c b WHERE b.policy_no = p.policy_no), []) AS benefits
FROM policy_c p""")

REQUIREMENT_CHECKLIST_SQL = _with("""
SELECT c.claim_no,
  (SELECT count(*) FROM requirement_c r WHERE r.claim_no = c.claim_no) AS reqs_total,
  (SELECT count(*) FROM requirement_c r WHERE r.claim_no = c.claim_no AND r.status = 'received') AS reqs_received,
  (SELECT count(*) FROM requirement_c r WHERE r.claim_no = c.claim_no AND r.status = 'outstanding') AS reqs_outstanding,
  coalesce((SELECT list({'code': r.code, 'description': r.description} ORDER BY r.code, r.description NULLS FIRST)
    FROM requirement_c r WHERE r.claim_no = c.claim_no AND r.status = 'outstanding'), []) AS outstanding,
  coalesce((SELECT list({'code': r.code, 'description': r.description} ORDER BY r.code, r.description NULLS FIRST)
    FROM requirement_c r WHERE r.claim_no = c.claim_no AND r.status = 'received'), []) AS received
FROM claim_c c""")

CLAIM_DETAIL_SQL = _with("""
SELECT c.claim_no,
  coalesce((SELECT list({'code': r.code, 'description': r.description, 'status': r.status,
      'requested_ts': r.requested_ts, 'received_ts': r.received_ts}
    ORDER BY r.status DESC, r.code, r.requested_ts NULLS FIRST) FROM requirement_c r WHERE r.claim_no = c.claim_no), [])
    AS requirements,
  coalesce((SELECT list({'doc_id': d.doc_id, 'doc_type': d.doc_type} ORDER BY d.doc_id)
    FROM document_c d WHERE d.claim_no = c.claim_no), []) AS documents,
  coalesce((SELECT list({'event': e.event, 'event_ts': e.event_ts} ORDER BY e.event_ts NULLS FIRST, e.event)
    FROM event_c e WHERE e.claim_no = c.claim_no), []) AS timeline
FROM cases_c c""")

EXPECTATION_RULES = [
    ("policy", "key_not_null", "policy_no IS NOT NULL"),
    ("policy", "status_valid", "status IN ('in_force', 'lapsed', 'paid_up')"),
    ("policy", "inception_after_signing", "inception_date >= signed_date"),
    ("life", "key_not_null", "life_id IS NOT NULL"),
    ("life", "policy_not_null", "policy_no IS NOT NULL"),
    ("life", "sensitivity_valid", "sensitivity IN ('L1', 'L2')"),
    ("benefit", "key_not_null", "benefit_id IS NOT NULL"),
    ("benefit", "amount_not_negative", "sum_assured >= 0"),
    ("benefit", "status_valid", "status IN ('in_force', 'lapsed', 'excluded')"),
    ("claim", "key_not_null", "claim_no IS NOT NULL"),
    ("claim", "event_date_not_null", "event_date IS NOT NULL"),
    ("claim", "type_valid", "claim_type IN ('death', 'disability', 'critical_illness', 'income')"),
    ("claim", "state_valid", "state IN ('initiated', 'lodged', 'in_assessment', 'decided', 'paid')"),
    ("claim", "decision_valid", "decision IS NULL OR decision IN ('pay', 'decline', 'refer')"),
    ("claim_event", "key_not_null", "claim_no IS NOT NULL"),
    ("claim_event", "event_ts_not_null", "event_ts IS NOT NULL"),
    ("claim_event", "event_valid", "event IN ('initiated', 'lodged', 'in_assessment', 'decided', 'paid')"),
    ("requirement", "key_not_null", "claim_no IS NOT NULL AND code IS NOT NULL"),
    ("requirement", "status_valid", "status IN ('received', 'outstanding')"),
    ("requirement", "received_ts_matches", "(received_ts IS NOT NULL) = (status = 'received')"),
    ("document", "key_not_null", "doc_id IS NOT NULL"),
    ("document", "claim_not_null", "claim_no IS NOT NULL"),
]

CLAIM_EXPECTATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{r}' AS rule, count(*) AS n_checked, "
    f"count(*) FILTER (WHERE NOT coalesce({cond}, false)) AS n_failed FROM {t}"
    for t, r, cond in EXPECTATION_RULES
)

REFERENCE_SQL.update({
    "rule_results": RULE_RESULTS_SQL,
    "claimability": CLAIMABILITY_SQL,
    "top_risk_claims": TOP_RISK_CLAIMS_SQL,
    "policy_benefits": POLICY_BENEFITS_SQL,
    "requirement_checklist": REQUIREMENT_CHECKLIST_SQL,
    "claim_detail": CLAIM_DETAIL_SQL,
})
REFERENCE_SQL["claim_expectation_report"] = CLAIM_EXPECTATION_REPORT_SQL

BROKER_CLAIM_CONCENTRATION_SQL = _with("""
SELECT broker, count(*) AS n_claims, count(*) FILTER (WHERE coalesce(early_claim_flag, false)) AS n_early_claims,
  count(*) FILTER (WHERE coalesce(early_claim_flag, false)) / count(*) AS early_claim_rate,
  CAST(sum(sum_assured) AS DECIMAL(22,2)) AS total_sum_assured,
  CAST(round(CAST(count(*) AS DECIMAL(38,10)) * 100 / sum(count(*)) OVER (), 2) AS DOUBLE) AS pct_of_claims
FROM cases_c GROUP BY broker""")

REQUIREMENT_CHASE_LIST_SQL = _with("""
SELECT r.claim_no, c.claim_type, c.state, c.assessor, r.code, r.description, r.requested_ts,
  date_diff('day', CAST(r.requested_ts AS DATE), DATE '2026-07-20') AS days_outstanding
FROM requirement_c r JOIN claim_c c ON c.claim_no = r.claim_no
WHERE r.status = 'outstanding' AND NOT coalesce(c.state IN ('decided', 'paid'), false)""")

REFERENCE_SQL.update({
    "broker_claim_concentration": BROKER_CLAIM_CONCENTRATION_SQL,
    "requirement_chase_list": REQUIREMENT_CHASE_LIST_SQL,
})
