"""Raw (bronze) to conformed (silver): cast to the declared schema, drop NULL keys, keep one row per key.

Text is kept exactly as stored: no trimming and no re-casing.  Every keep-one uses a
total order (its preference, then all other columns ascending with NULLs first), so
results do not depend on input order and conforming a conformed table changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifebook.functions.columns import as_date, days_between, keep_one
from lifebook.schemas import RAW, SUM_ASSURED, SUM_AT_RISK

# Claim states in the order a claim moves through them; any other value ranks below.
CLAIM_STATES = ("initiated", "lodged", "in_assessment", "decided", "paid")


def _cols(table: str) -> list[str]:
    return [f.name for f in RAW[table].fields]


def _typed(df: DataFrame, table: str, **casts: str) -> DataFrame:
    """Project to the declared columns of `table`, casting where asked.

    Casts are `try_cast`: a value that does not fit the declared type becomes NULL (and is
    counted by the data rules) instead of failing the job.
    """
    return df.select(*[(F.col(c).try_cast(casts[c]) if c in casts else F.col(c)).alias(c) for c in _cols(table)])


def state_rank(state: Column) -> Column:
    """Position of a claim state in its life cycle (1-5); unknown values rank 0."""
    expr = F.lit(0)
    for i, s in reversed(list(enumerate(CLAIM_STATES, start=1))):
        expr = F.when(state == F.lit(s), F.lit(i)).otherwise(expr)
    return expr


def conform_policy(raw: DataFrame) -> DataFrame:
    """One current row per policy: latest inception, then latest signing, NULLs last."""
    df = _typed(raw, "policy").filter(F.col("policy_no").isNotNull())
    return keep_one(df, ["policy_no"],
                    [F.col("inception_date").desc_nulls_last(), F.col("signed_date").desc_nulls_last()])


def conform_life(raw: DataFrame) -> DataFrame:
    """One row per life: the lowest policy number wins, a NULL policy ranking first."""
    df = _typed(raw, "life").filter(F.col("life_id").isNotNull())
    return keep_one(df, ["life_id"], [F.col("policy_no").asc_nulls_first()])


def conform_role_player(raw: DataFrame) -> DataFrame:
    """Distinct role players with a policy number."""
    return _typed(raw, "role_player").filter(F.col("policy_no").isNotNull()).distinct()


def conform_benefit(raw: DataFrame) -> DataFrame:
    """One row per benefit: lowest policy number first; amount to decimal(12,2), half away from zero."""
    df = _typed(raw, "benefit", sum_assured=SUM_ASSURED.simpleString()).filter(F.col("benefit_id").isNotNull())
    return keep_one(df, ["benefit_id"], [F.col("policy_no").asc_nulls_first()])


def conform_claim(raw: DataFrame) -> DataFrame:
    """Collapse the claim snapshot feed to the current row per claim.

    Latest decided, lodge and event dates (NULLs last), then the state furthest along.
    """
    df = _typed(raw, "claim").filter(F.col("claim_no").isNotNull())
    return keep_one(df, ["claim_no"], claim_preference())


def claim_preference() -> list[Column]:
    """Order in which claim snapshots are preferred (first is current)."""
    return [
        F.col("decided_date").desc_nulls_last(),
        F.col("lodge_date").desc_nulls_last(),
        F.col("event_date").desc_nulls_last(),
        state_rank(F.col("state")).desc(),
    ]


def conform_claim_event(raw: DataFrame) -> DataFrame:
    """One row per (claim, event) with its first time; any NULL time makes the result NULL.

    A plain aggregate, so partial aggregation runs before the shuffle and hot keys stay cheap.
    """
    df = _typed(raw, "claim_event").filter(F.col("claim_no").isNotNull())
    return df.groupBy("claim_no", "event").agg(
        F.when(F.count_if(F.col("event_ts").isNull()) > 0, F.lit(None)).otherwise(F.min("event_ts"))
        .cast("timestamp").alias("event_ts")
    )


def conform_requirement(raw: DataFrame) -> DataFrame:
    """One row per (claim, code): latest receipt, then latest request, NULLs last."""
    df = _typed(raw, "requirement").filter(F.col("claim_no").isNotNull() & F.col("code").isNotNull())
    return keep_one(
        df, ["claim_no", "code"], [F.col("received_ts").desc_nulls_last(), F.col("requested_ts").desc_nulls_last()]
    )


def conform_document(raw: DataFrame, by_claim: bool = False) -> DataFrame:
    """One row per document: lowest claim number first, NULL ranking first.

    With `by_claim`, documents without a claim are left out and the others are dealt out by claim.  A job that
    gathers documents per claim then moves each text once; otherwise it moves by document and again by claim.
    """
    df = _typed(raw, "document").filter(F.col("doc_id").isNotNull())
    if not by_claim:
        return keep_one(df, ["doc_id"], [F.col("claim_no").asc_nulls_first()])
    owners = document_owners(raw).withColumn("_owner", F.lit(True))
    rows = df.withColumn("_owner", F.lit(False)).unionByName(owners, allowMissingColumns=True).filter(
        F.col("claim_no").isNotNull()).repartition("claim_no")
    # The row to keep comes right after the one that says the document belongs to this claim.
    others = [F.col(c).asc_nulls_first() for c in df.columns if c not in ("claim_no", "doc_id")]
    w = Window.partitionBy("claim_no", "doc_id").orderBy(F.col("_owner").desc(), *others)
    return rows.withColumn("_kept", F.lag("_owner").over(w)).filter("_kept").select(*df.columns)


def document_owners(raw: DataFrame) -> DataFrame:
    """(doc_id, claim_no) of `conform_document`, without reading any text."""
    lowest = F.when(F.count_if(F.col("claim_no").isNull()) == 0, F.min("claim_no"))
    return raw.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(lowest.alias("claim_no"))


def conform_email(raw: DataFrame) -> DataFrame:
    """One row per email: latest sent time, NULLs last."""
    df = _typed(raw, "email").filter(F.col("email_id").isNotNull())
    return keep_one(df, ["email_id"], [F.col("sent_ts").desc_nulls_last()])


def conform_verification(raw: DataFrame) -> DataFrame:
    """One row per (claim, source): latest check, NULLs last."""
    df = _typed(raw, "tp_verification").filter(F.col("claim_no").isNotNull())
    return keep_one(df, ["claim_no", "source"], [F.col("checked_ts").desc_nulls_last()])


def conform_rule(raw: DataFrame) -> DataFrame:
    """One row per rule id: lowest rule key first."""
    df = _typed(raw, "claimability_rule").filter(F.col("rule_id").isNotNull())
    return keep_one(df, ["rule_id"], [F.col("rule_key").asc_nulls_first()])


def sar_band(amount: Column) -> Column:
    """Sum-at-risk band; an edge belongs to the upper band; NULL gives NULL."""
    return (
        F.when(amount.isNull(), F.lit(None).cast("string"))
        .when(amount < 1_000_000, "<R1m")
        .when(amount < 3_000_000, "R1m-3m")
        .when(amount < 10_000_000, "R3m-10m")
        .otherwise(">R10m")
    )


def conform_application(raw: DataFrame) -> DataFrame:
    """Latest submission per policy number, amount to decimal(14,2), with its sum-at-risk band."""
    df = _typed(raw, "application", sum_at_risk=SUM_AT_RISK.simpleString()).filter(F.col("policy_no").isNotNull())
    df = keep_one(df, ["policy_no"], [F.col("submitted_date").desc_nulls_last()])
    cols = _cols("application")
    out = []
    for c in cols:
        out.append(F.col(c))
        if c == "sum_at_risk":
            out.append(sar_band(F.col("sum_at_risk")).alias("sar_band"))
    return df.select(*out)


def band_sum_at_risk(application: DataFrame) -> DataFrame:
    """Each conformed application's amount and band."""
    return application.select("policy_no", "sum_at_risk", sar_band(F.col("sum_at_risk")).alias("sar_band"))


def conform_uw_life(raw: DataFrame) -> DataFrame:
    """One life per application; with no stated preference, all columns decide."""
    df = _typed(raw, "uw_life").filter(F.col("policy_no").isNotNull())
    return keep_one(df, ["policy_no"])


def conform_uw_passthrough(raw: DataFrame, table: str) -> DataFrame:
    """Copy an underwriting table under its declared schema: no filter, no dedup."""
    casts = {"sum_at_risk": SUM_AT_RISK.simpleString()} if table == "ntu" else {}
    return _typed(raw, table, **casts)


def derive_task_sla(tasks: DataFrame, as_of, sla_days: int = 15) -> DataFrame:
    """Status, cycle days and breach per workflow task as of a report date.

    A task is closed exactly when it has a close date; open tasks run to `as_of`.
    """
    closed = F.col("closed_ts").isNotNull()
    cycle = days_between(F.col("opened_ts"), F.coalesce(F.col("closed_ts"), as_date(as_of)))
    return tasks.select(
        "policy_no", "assignee", "opened_ts", "closed_ts",
        F.when(closed, "closed").otherwise("open").alias("status"),
        cycle.alias("cycle_days"),
        F.lit(sla_days).cast("int").alias("sla_days"),
        (cycle > F.lit(sla_days)).alias("sla_breach"),
    )


def mask_identity(df: DataFrame, column: str = "id_number_masked", key: str = "life_id") -> DataFrame:
    """Mask a 13-digit identity number to 6 digits, 7 stars and the last digit; anything else unchanged."""
    c = F.col(column)
    masked = F.when(c.rlike("^[0-9]{13}$"), F.concat(F.substring(c, 1, 6), F.lit("*******"), F.substring(c, 13, 1)))
    return df.select(key, masked.otherwise(c).alias(column))


def flagged_claims(cases: DataFrame, flag: str) -> DataFrame:
    """Claims with an occupation mismatch (`flag='occupation_mismatch'`) or risk above 0.6 (`'high_risk'`)."""
    if flag == "occupation_mismatch":
        return cases.filter(F.col("occupation_mismatch")).select(
            "claim_no", "claim_type", "state", "occupation_at_inception", "occupation_at_claim"
        )
    if flag == "high_risk":
        return cases.filter(F.col("risk_score") > 0.6).select(
            "claim_no", "claim_type", "state", "assessor", "risk_score")
    raise ValueError(f"unknown flag {flag!r}")


def merge_claim_snapshots(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch of raw claim snapshots into a stored conformed claim table.

    Keeps, per claim, the row conforming would choose among the stored row and the batch
    rows (the preference is a total order, so merging in any grouping gives the same
    table).  `action` is 'inserted' for a claim not stored before, 'updated' when its kept
    row changed, else 'unchanged'.  Only claims in the batch are re-ranked; the others
    pass through.
    """
    cols = _cols("claim")
    incoming = _typed(batch, "claim").filter(F.col("claim_no").isNotNull())
    touched = stored.join(incoming.select("claim_no").distinct(), "claim_no", "left_semi")
    untouched = stored.join(incoming.select("claim_no").distinct(), "claim_no", "left_anti")
    best = keep_one(touched.select(*cols).unionByName(incoming), ["claim_no"], claim_preference())
    prior = touched.select("claim_no", F.struct(*[F.col(c) for c in cols]).alias("_prior"))
    j = best.join(prior, "claim_no", "left")
    action = (
        F.when(F.col("_prior").isNull(), "inserted")
        .when(F.col("_prior") == F.struct(*[F.col(c) for c in cols]), "unchanged")
        .otherwise("updated")
    )
    changed = j.select(*cols, action.alias("action"))
    return untouched.select(*cols, F.lit("unchanged").alias("action")).unionByName(changed)
