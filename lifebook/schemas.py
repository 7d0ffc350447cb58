"""Declared schemas of the raw (bronze) and conformed (silver) tables.

Raw tables are always read with these schemas, never inferred.  Claims
timestamps are UTC instants; underwriting "*_ts" columns are plain dates.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, D, TS, DBL, INT, BOOL = StringType(), DateType(), TimestampType(), DoubleType(), IntegerType(), BooleanType()

SUM_ASSURED = DecimalType(12, 2)
SUM_AT_RISK = DecimalType(14, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW = {
    "policy": _schema(
        ("policy_no", S), ("signed_date", D), ("inception_date", D), ("broker", S), ("status", S),
        ("insurable_interest", S),
    ),
    "life": _schema(
        ("life_id", S), ("policy_no", S), ("id_number_masked", S), ("dob", D), ("occupation_at_inception", S),
        ("smoker_flag", BOOL), ("province", S), ("sensitivity", S),
    ),
    "benefit": _schema(
        ("benefit_id", S), ("policy_no", S), ("benefit_type", S), ("sum_assured", DBL), ("status", S),
        ("loadings", S), ("exclusions", S),
    ),
    "claim": _schema(
        ("claim_no", S), ("policy_no", S), ("claim_type", S), ("event_date", D), ("lodge_date", D), ("state", S),
        ("occupation_at_claim", S), ("decision", S), ("decided_date", D), ("assessor", S), ("risk_score", DBL),
        ("is_ntu", BOOL),
    ),
    "claim_event": _schema(("claim_no", S), ("event", S), ("event_ts", TS)),
    "requirement": _schema(
        ("claim_no", S), ("code", S), ("description", S), ("status", S), ("requested_ts", TS), ("received_ts", TS),
    ),
    "document": _schema(
        ("doc_id", S), ("claim_no", S), ("doc_type", S), ("filenet_ref", S), ("parsed_text", S),
        ("extracted_json", S),
    ),
    "email": _schema(
        ("email_id", S), ("claim_no", S), ("direction", S), ("subject", S), ("body", S), ("attachments", S),
        ("sent_ts", TS),
    ),
    "tp_verification": _schema(
        ("claim_no", S), ("source", S), ("result_json", S), ("result_summary", S), ("checked_ts", TS),
    ),
    "claimability_rule": _schema(
        ("rule_id", S), ("claim_type", S), ("rule_key", S), ("description", S), ("severity", S),
    ),
    "role_player": _schema(("policy_no", S), ("role", S), ("relationship", S), ("name", S)),
    "application": _schema(
        ("policy_no", S), ("submitted_date", D), ("channel", S), ("broker", S), ("benefit_type", S),
        ("sum_at_risk", DBL), ("province", S), ("journey_type", S), ("underwriter", S),
    ),
    "uw_life": _schema(
        ("policy_no", S), ("age", INT), ("smoker_flag", BOOL), ("occupation_class", S), ("id_number_masked", S),
        ("risk_score", DBL),
    ),
    "uw_requirement": _schema(
        ("policy_no", S), ("code", S), ("description", S), ("requested_ts", D), ("returned_ts", D), ("status", S),
    ),
    "bpm_task": _schema(
        ("policy_no", S), ("assignee", S), ("opened_ts", D), ("closed_ts", D), ("status", S), ("sla_days", INT),
    ),
    "ntu": _schema(
        ("policy_no", S), ("ntu_bucket", S), ("sar_band", S), ("journey_type", S), ("sum_at_risk", DBL),
        ("days_in_diary", INT),
    ),
    "first_pass": _schema(
        ("policy_no", S), ("journey_type", S), ("first_pass_ts", D), ("auto_requirements_set", BOOL),
        ("referred_to_uw", BOOL),
    ),
    "uw_decision": _schema(
        ("policy_no", S), ("outcome", S), ("decided_ts", D), ("loading_pct", INT), ("exclusion", S),
        ("counteroffer_accepted", BOOL),
    ),
    "uw_case_note": _schema(("policy_no", S), ("note_ts", D), ("author", S), ("note_text", S)),
}

CLAIM_TABLES = ("policy", "life", "benefit", "claim", "claim_event", "requirement", "document")
UW_TABLES = ("application", "uw_life", "uw_requirement", "bpm_task", "ntu")

# Audit log of assessor actions on claims.
APP_EVENTS = _schema(
    ("event_id", S), ("claim_no", S), ("user_role", S), ("action", S), ("payload", S), ("ts", TS),
)
