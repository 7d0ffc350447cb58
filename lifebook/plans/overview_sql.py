"""Reference SQL for the cross-domain jobs, in DuckDB's dialect, built on the per-domain CTEs."""

from __future__ import annotations

from lifebook.plans.claims_sql import CONFORMED_CLAIMS_CTES
from lifebook.plans.underwriting_sql import CONFORMED_UW_CTES

_CTES = f"WITH {CONFORMED_CLAIMS_CTES},\n{CONFORMED_UW_CTES}\n"

_OBJECTS = [
    ("conform_policy", "policy_c"), ("conform_life", "life_c"), ("conform_benefit", "benefit_c"),
    ("conform_claim", "claim_c"), ("conform_claim_event", "event_c"), ("conform_requirement", "requirement_c"),
    ("conform_document", "document_c"), ("claim_cases", "cases_c"), ("claim_sla", "sla_c"),
    ("claims_at_risk", "at_risk_c"), ("conform_application", "application_c"), ("conform_uw_life", "uw_life_c"),
    ("conform_uw_requirement", "uw_requirement"), ("conform_bpm_task", "bpm_task"), ("conform_ntu", "ntu_c"),
    ("uw_cases", "uw_cases_c"), ("uw_at_risk", "uw_at_risk_c"),
]

OBJECT_COUNTS_SQL = _CTES + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS object_name, count(*) AS n_rows FROM {cte}" for name, cte in _OBJECTS)

EXECUTIVE_KPIS_SQL = _CTES + """
SELECT 'claims' AS domain, 'cycle_days' AS kpi, avg(days_lodge_to_decision) AS value FROM sla_c
UNION ALL SELECT 'claims', 'ntu_rate', count(*) FILTER (WHERE is_ntu) / nullif(count(*), 0)
  FROM claim_c WHERE state = 'initiated'
UNION ALL SELECT 'claims', 'sla_attainment_pct', 100.0 * count(*) FILTER (WHERE NOT sla_breach) / nullif(count(*), 0)
  FROM sla_c WHERE sla_breach IS NOT NULL
UNION ALL SELECT 'underwriting', 'stp_rate',
  count(*) FILTER (WHERE journey_type IN ('fast_track', 'tele_underwriting')) / nullif(count(*), 0) FROM application_c
UNION ALL SELECT 'underwriting', 'ntu_rate', count(*) FILTER (WHERE is_ntu) / nullif(count(*), 0) FROM uw_cases_c
UNION ALL SELECT 'underwriting', 'turnaround_days', avg(cycle_days) FROM uw_cases_c"""

REFERENCE_SQL = {"object_counts": OBJECT_COUNTS_SQL, "executive_kpis": EXECUTIVE_KPIS_SQL}
