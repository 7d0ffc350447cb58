"""Data rules on raw tables: a count report and a quarantine of the breaking rows.

Each rule is a Column that is true when a row passes; a false or NULL result fails.
The report takes one aggregate per table (one scan, partial aggregation) and turns the
per-rule counts into rows.  Nothing is dropped from the raw tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifebook.operators.documents import JSON_OPTIONS

# Allowed values of the enumerated columns.
POLICY_STATUSES = ("in_force", "lapsed", "paid_up")
SENSITIVITIES = ("L1", "L2")
BENEFIT_STATUSES = ("in_force", "lapsed", "excluded")
CLAIM_TYPES = ("death", "disability", "critical_illness", "income")
CLAIM_STATES = ("initiated", "lodged", "in_assessment", "decided", "paid")
DECISIONS = ("pay", "decline", "refer")
REQUIREMENT_STATUSES = ("received", "outstanding")
JOURNEYS = ("auto_requirements", "refer_underwriter", "fast_track", "tele_underwriting")
UW_REQUIREMENT_STATUSES = ("returned", "outstanding")
TASK_STATUSES = ("open", "closed")
NTU_BUCKETS = ("requirements_never_returned", "counteroffer_not_accepted", "withdrew_at_quote", "postpone_lapsed")

Rule = Callable[[], Column]


def _c(name: str) -> Column:
    return F.col(name)


CLAIM_RULES: dict[str, dict[str, Rule]] = {
    "policy": {
        "key_not_null": lambda: _c("policy_no").isNotNull(),
        "status_valid": lambda: _c("status").isin(*POLICY_STATUSES),
        "inception_after_signing": lambda: _c("inception_date") >= _c("signed_date"),
    },
    "life": {
        "key_not_null": lambda: _c("life_id").isNotNull(),
        "policy_not_null": lambda: _c("policy_no").isNotNull(),
        "sensitivity_valid": lambda: _c("sensitivity").isin(*SENSITIVITIES),
    },
    "benefit": {
        "key_not_null": lambda: _c("benefit_id").isNotNull(),
        "amount_not_negative": lambda: _c("sum_assured") >= 0,
        "status_valid": lambda: _c("status").isin(*BENEFIT_STATUSES),
    },
    "claim": {
        "key_not_null": lambda: _c("claim_no").isNotNull(),
        "event_date_not_null": lambda: _c("event_date").isNotNull(),
        "type_valid": lambda: _c("claim_type").isin(*CLAIM_TYPES),
        "state_valid": lambda: _c("state").isin(*CLAIM_STATES),
        "decision_valid": lambda: _c("decision").isNull() | _c("decision").isin(*DECISIONS),
    },
    "claim_event": {
        "key_not_null": lambda: _c("claim_no").isNotNull(),
        "event_ts_not_null": lambda: _c("event_ts").isNotNull(),
        "event_valid": lambda: _c("event").isin(*CLAIM_STATES),
    },
    "requirement": {
        "key_not_null": lambda: _c("claim_no").isNotNull() & _c("code").isNotNull(),
        "status_valid": lambda: _c("status").isin(*REQUIREMENT_STATUSES),
        "received_ts_matches": lambda: _c("received_ts").isNotNull() == (_c("status") == "received"),
    },
    "document": {
        "key_not_null": lambda: _c("doc_id").isNotNull(),
        "claim_not_null": lambda: _c("claim_no").isNotNull(),
    },
}

# Rules over the whole table: rows whose key value appears on two or more rows fail.
UNIQUE_KEY = "key_unique"

UW_RULES: dict[str, dict[str, Rule]] = {
    "application": {
        "key_not_null": lambda: _c("policy_no").isNotNull(),
        "journey_valid": lambda: _c("journey_type").isin(*JOURNEYS),
    },
    "uw_life": {"key_not_null": lambda: _c("policy_no").isNotNull()},
    "uw_requirement": {
        "status_valid": lambda: _c("status").isin(*UW_REQUIREMENT_STATUSES),
        "returned_ts_matches": lambda: _c("returned_ts").isNotNull() == (_c("status") == "returned"),
    },
    "bpm_task": {"status_valid": lambda: _c("status").isin(*TASK_STATUSES)},
    "ntu": {"bucket_valid": lambda: _c("ntu_bucket").isin(*NTU_BUCKETS)},
}
UW_UNIQUE_KEYS = {"bpm_task": "policy_no", "ntu": "policy_no"}


def _fails(rule: Column) -> Column:
    return ~F.coalesce(rule, F.lit(False))


def table_report(name: str, df: DataFrame, rules: dict[str, Rule], unique_key: str | None = None) -> DataFrame:
    """(table_name, rule, n_checked, n_failed) for one table, every rule listed even at zero."""
    aggs = [F.count(F.lit(1)).alias("n_checked")]
    aggs += [F.count_if(_fails(r())).alias(f"f_{i}") for i, r in enumerate(rules.values())]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(f"f_{i}").alias("n_failed")) for i, rule in enumerate(rules)
    ])).alias("r")
    out = wide.select(F.lit(name).alias("table_name"), "n_checked", stack).select(
        "table_name", "r.rule", "n_checked", "r.n_failed"
    )
    if unique_key:
        per_key = df.groupBy(unique_key).agg(F.count(F.lit(1)).alias("_n"))
        dup = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_checked"),
            F.coalesce(F.sum(F.when(F.col("_n") >= 2, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_failed"),
        )
        out = out.unionByName(
            dup.select(F.lit(name).alias("table_name"), F.lit(UNIQUE_KEY).alias("rule"), "n_checked", "n_failed")
        )
    return out


def expectation_report(tables: dict[str, DataFrame], rules: dict[str, dict[str, Rule]],
                       unique_keys: dict[str, str] | None = None) -> DataFrame:
    """Rows checked and failing per table and rule, over raw tables; drops nothing."""
    unique_keys = unique_keys or {}
    parts = [table_report(t, tables[t], rules.get(t, {}), unique_keys.get(t)) for t in rules]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_rows(tables: dict[str, DataFrame], rules: dict[str, dict[str, Rule]]) -> DataFrame:
    """One row per raw row and rule it breaks: table_name, rule and the row as JSON."""
    parts = []
    for t, table_rules in rules.items():
        df = tables[t]
        failed = F.filter(
            F.array(*[F.when(_fails(r()), F.lit(name)) for name, r in table_rules.items()]), lambda x: x.isNotNull()
        )
        parts.append(df.select(
            F.lit(t).alias("table_name"), F.explode(failed).alias("rule"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns]), {**JSON_OPTIONS, "ignoreNullFields": "false"})
            .alias("row_json"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
