"""Case documents: one row per key holding typed nested columns (and JSON at the edge).

Each child table is aggregated to one row per key (sorted lists of structs) and then
left-joined from the parent, so a key with no children gets an empty list or zero counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _or_empty(c: str, dtype: str) -> Column:
    return F.coalesce(F.col(c), F.array().cast(dtype)).alias(c)


def _sorted_structs(sort_fields: list[str], out_fields: list[str]) -> Column:
    """collect_list of structs sorted ascending by `sort_fields` (NULLs first), reshaped to `out_fields`."""
    keyed = F.sort_array(F.collect_list(F.struct(*sort_fields, *[f for f in out_fields if f not in sort_fields])))
    return F.transform(keyed, lambda x: F.struct(*[x[f].alias(f) for f in out_fields]))


def _desc_then_asc(first_desc: str, *rest: str):
    """Comparator for array_sort: `first_desc` descending, then `rest` ascending (NULLs first)."""

    def cmp(left: Column, right: Column) -> Column:
        expr = F.lit(0)
        for f in reversed(rest):
            lf, rf = left[f], right[f]
            expr = (
                F.when(lf.isNull() & rf.isNotNull(), -1).when(lf.isNotNull() & rf.isNull(), 1)
                .when(lf < rf, -1).when(lf > rf, 1).otherwise(expr)
            )
        lf, rf = left[first_desc], right[first_desc]
        return (
            F.when(lf.isNull() & rf.isNotNull(), 1).when(lf.isNotNull() & rf.isNull(), -1)
            .when(lf > rf, -1).when(lf < rf, 1).otherwise(expr)
        )

    return cmp


# JSON output: dates as YYYY-MM-DD (the default), timestamps ISO 8601 in UTC whatever the session zone.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def to_json_object(cols: list[str]) -> Column:
    """JSON object of the named columns (dates as YYYY-MM-DD, timestamps ISO 8601 in UTC)."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)


def claim_context(cases: DataFrame) -> DataFrame:
    """The whole case row of each claim as one JSON object."""
    return cases.select("claim_no", to_json_object(cases.columns).alias("context_json"))


BENEFIT_TYPE = ("array<struct<benefit_id:string,benefit_type:string,sum_assured:decimal(12,2),"
                "benefit_status:string,loadings:string,exclusions:string>>")


def policy_benefits(policy: DataFrame, benefit: DataFrame) -> DataFrame:
    """Each policy's benefits as a list sorted by benefit id; [] when none."""
    fields = ["benefit_id", "benefit_type", "sum_assured", "benefit_status", "loadings", "exclusions"]
    lists = benefit.filter(F.col("policy_no").isNotNull()).withColumnRenamed("status", "benefit_status").groupBy("policy_no").agg(
        _sorted_structs(["benefit_id"], fields).alias("benefits")
    )
    return policy.select("policy_no").join(lists, "policy_no", "left").select(
        "policy_no", _or_empty("benefits", BENEFIT_TYPE))


ITEM_TYPE = "array<struct<code:string,description:string>>"


def requirement_checklist(claim: DataFrame, requirement: DataFrame) -> DataFrame:
    """Per claim: requirement counts and the outstanding and received items sorted by code."""
    st = F.col("status")

    def items(cond: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(cond, F.struct("code", "description"))))

    agg = requirement.groupBy("claim_no").agg(
        F.count(F.lit(1)).alias("reqs_total"),
        F.count_if(st == "received").alias("reqs_received"),
        F.count_if(st == "outstanding").alias("reqs_outstanding"),
        items(st == "outstanding").alias("outstanding"),
        items(st == "received").alias("received"),
    )
    j = claim.select("claim_no").join(agg, "claim_no", "left")
    return j.select(
        "claim_no",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("reqs_total", "reqs_received", "reqs_outstanding")],
        _or_empty("outstanding", ITEM_TYPE), _or_empty("received", ITEM_TYPE),
    )


VERIFICATION_TYPE = "array<struct<source:string,result_summary:string,checked_ts:timestamp>>"


def claim_verifications(claim: DataFrame, tp_verification: DataFrame) -> DataFrame:
    """Per claim: its third-party checks as {source, result_summary, checked_ts} sorted by source."""
    lists = tp_verification.groupBy("claim_no").agg(
        _sorted_structs(["source", "checked_ts"], ["source", "result_summary", "checked_ts"]).alias("verifications")
    )
    return claim.select("claim_no").join(lists, "claim_no", "left").select(
        "claim_no", _or_empty("verifications", VERIFICATION_TYPE)
    )


def search_claim_documents(claim: DataFrame, document: DataFrame, query: str | None) -> DataFrame:
    """All documents of known claims, flagged where the text matches `%query%` ignoring case.

    `%` and `_` in the query act as LIKE wildcards.  Nothing is filtered or ranked.
    """
    docs = document.join(claim.select("claim_no"), "claim_no", "left_semi")
    if query is None or query == "":
        matched = F.lit(True)
    else:
        matched = F.col("parsed_text").ilike(f"%{query}%")
    return docs.select("claim_no", "doc_id", "doc_type", "parsed_text", matched.alias("matched_query"))


def uw_case_context(uw_cases: DataFrame) -> DataFrame:
    """Each underwriting case row as one JSON object (duplicate rows kept)."""
    return uw_cases.select("policy_no", to_json_object(uw_cases.columns).alias("context_json"))


UW_REQ_FIELDS = ["code", "description", "status", "requested_ts", "returned_ts"]
UW_REQ_TYPE = ("array<struct<code:string,description:string,status:string,requested_ts:date,"
               "returned_ts:date>>")


def uw_requirement_list(application: DataFrame, uw_requirement: DataFrame) -> DataFrame:
    """Per application: its requirements sorted by code, request date and status; [] when none."""
    lists = uw_requirement.groupBy("policy_no").agg(
        _sorted_structs(["code", "requested_ts", "status"], UW_REQ_FIELDS).alias("requirements")
    )
    return application.select("policy_no").join(lists, "policy_no", "left").select(
        "policy_no", _or_empty("requirements", UW_REQ_TYPE)
    )


NOTE_TYPE = "array<struct<author:string,note_ts:date,note_text:string>>"


def uw_note_list(application: DataFrame, uw_case_note: DataFrame) -> DataFrame:
    """Per application: its case notes in time order; [] when none."""
    lists = uw_case_note.groupBy("policy_no").agg(
        _sorted_structs(["note_ts", "author", "note_text"], ["author", "note_ts", "note_text"]).alias("notes")
    )
    return application.select("policy_no").join(lists, "policy_no", "left").select(
        "policy_no", _or_empty("notes", NOTE_TYPE))


NTU_REASON_COLUMNS = ["policy_no", "ntu_propensity", "reqs_outstanding", "days_req_outstanding", "sar_band",
                      "risk_score", "journey_type", "is_ntu", "ntu_bucket"]


def uw_ntu_reason(uw_cases: DataFrame) -> DataFrame:
    """The facts behind each case's drop-off score (distinct combinations)."""
    return uw_cases.select(*NTU_REASON_COLUMNS).distinct()


REQ_DETAIL_TYPE = ("array<struct<code:string,description:string,status:string,requested_ts:timestamp,"
                   "received_ts:timestamp>>")
DOC_TYPE = "array<struct<doc_id:string,doc_type:string>>"
TIMELINE_TYPE = "array<struct<event:string,event_ts:timestamp>>"


def claim_detail(cases: DataFrame, requirement: DataFrame, document: DataFrame, claim_event: DataFrame,
                 verification: DataFrame | None = None) -> DataFrame:
    """Per claim: requirements (status descending, then code), documents and the event timeline,
    and, given conformed third-party checks, the checks sorted by source."""
    reqs = requirement.groupBy("claim_no").agg(
        F.array_sort(
            F.collect_list(F.struct("code", "description", "status", "requested_ts", "received_ts")),
            _desc_then_asc("status", "code", "requested_ts", "received_ts", "description"),
        ).alias("requirements")
    )
    docs = document.filter(F.col("claim_no").isNotNull()).groupBy("claim_no").agg(
        _sorted_structs(["doc_id"], ["doc_id", "doc_type"]).alias("documents")
    )
    events = claim_event.groupBy("claim_no").agg(
        _sorted_structs(["event_ts", "event"], ["event", "event_ts"]).alias("timeline"))
    j = (cases.select("claim_no").join(reqs, "claim_no", "left").join(docs, "claim_no", "left")
         .join(events, "claim_no", "left"))
    extra = []
    if verification is not None:
        checks = verification.groupBy("claim_no").agg(
            _sorted_structs(["source", "checked_ts"], ["source", "result_summary", "checked_ts"]).alias("checks"))
        j = j.join(checks, "claim_no", "left")
        extra = [_or_empty("checks", VERIFICATION_TYPE)]
    return j.select(
        "claim_no", _or_empty("requirements", REQ_DETAIL_TYPE), _or_empty("documents", DOC_TYPE),
        _or_empty("timeline", TIMELINE_TYPE), *extra,
    )


def uw_case_detail(uw_cases: DataFrame, uw_requirement: DataFrame, uw_case_note: DataFrame | None = None) -> DataFrame:
    """Per case: its requirements sorted by status descending, then code and request date, and,
    given case notes, the notes in time order."""
    reqs = uw_requirement.groupBy("policy_no").agg(
        F.array_sort(
            F.collect_list(F.struct(*UW_REQ_FIELDS)),
            _desc_then_asc("status", "code", "requested_ts", "description", "returned_ts"),
        ).alias("requirements")
    )
    keys = uw_cases.select("policy_no").distinct()
    j = keys.join(reqs, "policy_no", "left")
    extra = []
    if uw_case_note is not None:
        notes = uw_case_note.groupBy("policy_no").agg(
            _sorted_structs(["note_ts", "author", "note_text"], ["author", "note_ts", "note_text"]).alias("notes"))
        j = j.join(notes, "policy_no", "left")
        extra = [_or_empty("notes", NOTE_TYPE)]
    return j.select("policy_no", _or_empty("requirements", UW_REQ_TYPE), *extra)


SEARCH_DOC_TYPE = "array<struct<doc_id:string,doc_type:string,parsed_text:string,matched_query:boolean>>"


def claim_bundle(keys: DataFrame, cases: DataFrame, benefits: DataFrame, checklist: DataFrame,
                 claimable: DataFrame, documents: DataFrame, verifications: DataFrame | None = None) -> DataFrame:
    """Per requested claim: `found` and one JSON bundle of everything an assistant needs.

    `benefits` is policy_benefits, `checklist` requirement_checklist, `claimable`
    claimability, `documents` search_claim_documents with an empty query and, if given,
    `verifications` claim_verifications.
    """
    ctx = cases.select("claim_no", "policy_no", F.struct(*[F.col(c) for c in cases.columns]).alias("context"))
    docs = documents.groupBy("claim_no").agg(
        _sorted_structs(["doc_id"], ["doc_id", "doc_type", "parsed_text", "matched_query"]).alias("documents")
    )
    chk = checklist.select(
        "claim_no",
        F.struct("claim_no", "reqs_total", "reqs_received", "reqs_outstanding", "outstanding", "received")
        .alias("checklist")
    )
    clm = claimable.select(
        "claim_no", F.struct("claimable", "failed_hard_rules", "soft_warnings", "missing_docs").alias("claimability")
    )
    j = (
        keys.select("claim_no").distinct()
        .join(ctx, "claim_no", "left")
        .join(benefits, "policy_no", "left")
        .join(chk, "claim_no", "left")
        .join(clm, "claim_no", "left")
        .join(docs, "claim_no", "left")
    )
    extra = []
    if verifications is not None:
        j = j.join(verifications.select("claim_no", "verifications"), "claim_no", "left")
        extra = [F.coalesce(F.col("verifications"), F.array().cast(VERIFICATION_TYPE)).alias("verifications")]
    found = F.col("context").isNotNull()
    bundle = F.struct(
        F.col("context"),
        F.coalesce(F.col("benefits"), F.array().cast(BENEFIT_TYPE)).alias("benefits"),
        F.col("checklist"), F.col("claimability"),
        F.coalesce(F.col("documents"), F.array().cast(SEARCH_DOC_TYPE)).alias("documents"),
        *extra,
    )
    return j.select(
        "claim_no", found.alias("found"),
        F.when(found, F.to_json(bundle, JSON_OPTIONS)).alias("bundle_json"),
    )

