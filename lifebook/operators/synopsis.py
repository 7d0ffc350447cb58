"""Advisory case summaries: templated text per case, optional model replies, prompts and parsing.

The template path is pure column expressions.  A model is a caller-supplied function
applied per partition (`batch_complete`); its replies are parsed as a table.  Summaries
are advisory: they never state a final approval, decline or binding of cover.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifebook.functions.columns import string_list


def _rand(amount: Column) -> Column:
    """Whole-rand amount with thousands separators, 'unknown' when NULL."""
    return F.coalesce(F.concat(F.lit("R"), F.format_number(amount.cast("double"), 0)), F.lit("unknown"))


def _text(c: Column, default: str = "unknown") -> Column:
    return F.coalesce(c.cast("string"), F.lit(default))


def _similar_list(similar: DataFrame | None, key: str, other: str) -> DataFrame | None:
    if similar is None:
        return None
    return similar.groupBy(key).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", other))), lambda x: x[other]).alias("similar_cases")
    )


def _fact(label: str, *values: Column) -> Column:
    """'label: a, b' from the values that are known; NULL if none is."""
    joined = F.concat_ws(", ", *values)
    return F.when(joined != "", F.concat(F.lit(f"{label}: "), joined))


def _progress(done: Column, total: Column) -> Column:
    return F.concat(done.cast("string"), F.lit("/"), total.cast("string"), F.lit(" in"))


def claim_template_text() -> Column:
    """What an assessor looks up first on a claim, as labelled facts; points to check come before the score."""
    waiting = F.when(F.coalesce(F.col("outstanding_codes"), F.lit("")) != "", F.concat(F.lit("waiting for "), F.col("outstanding_codes")))
    job = F.when(F.col("occupation_mismatch"), F.concat(
        F.lit("occupation changed from "), _text(F.col("occupation_at_inception")), F.lit(" to "), _text(F.col("occupation_at_claim"))))
    early = F.when(F.col("early_claim_flag"), F.lit("early claim, so soon after inception that disclosure matters"))
    return F.concat_ws(
        "; ",
        _fact("Cover", F.col("benefit_type"), _rand(F.col("sum_assured")), F.concat(F.lit("benefit "), F.col("benefit_status"))),
        _fact("Policy", _text(F.col("policy_status"))),
        _fact("Evidence", _progress(F.col("reqs_received"), F.col("reqs_total")), waiting),
        _fact("To check", job, early),
        _fact("Risk score", F.format_number(F.coalesce(F.col("risk_score"), F.lit(0.0)), 2)),
    )


def claim_synopsis(cases: DataFrame, triage: DataFrame, similar: DataFrame | None = None,
                   replies: DataFrame | None = None) -> DataFrame:
    """Per claim: text, discrepancies, recommendation, citations, similar claims and source.

    `similar` is similar_claims; `replies` has (claim_no, reply) from a model.  A reply
    replaces the text and, through `reply_recommendations`, the recommendation.
    """
    j = cases.join(triage, "claim_no", "left")
    sim = _similar_list(similar, "claim_no", "similar_claim_no")
    if sim is not None:
        j = j.join(sim, "claim_no", "left")
    else:
        j = j.withColumn("similar_cases", F.lit(None).cast("array<string>"))
    sims = F.coalesce(F.col("similar_cases"), string_list([]))
    text = claim_template_text()
    rec = F.col("recommendation")
    source = F.lit("template")
    if replies is not None:
        recs = reply_recommendations(replies, triage)
        j = j.join(replies.select("claim_no", "reply"), "claim_no", "left").join(
            recs.select("claim_no", F.col("recommendation").alias("_reply_rec")), "claim_no", "left")
        has = F.col("reply").isNotNull()
        text = F.when(has, F.col("reply")).otherwise(text)
        rec = F.when(has, F.col("_reply_rec")).otherwise(rec)
        source = F.when(has, F.lit("model")).otherwise(source)
    citations = F.when(F.size(sims) > 0, F.concat(F.col("citations"), string_list(["VS:docs"]))).otherwise(
        F.col("citations"))
    return j.select(
        "claim_no", text.alias("synopsis_text"), "discrepancies", rec.alias("recommendation"),
        citations.alias("citations"), sims.alias("similar_cases"), source.alias("source"),
    )


def uw_template_text() -> Column:
    """What an underwriter looks up first on an application, as labelled facts."""
    smoking = F.when(F.col("smoker_flag"), "smoker").when(~F.col("smoker_flag"), "does not smoke").otherwise("smoking not stated")
    return F.concat_ws(
        "; ",
        _fact("Life", F.concat(F.lit("age "), _text(F.col("age"))), F.concat(F.lit("class "), _text(F.col("occupation_class"))), smoking),
        _fact("Amount at risk", _rand(F.col("sum_at_risk"))),
        _fact("Journey", _text(F.col("journey_type"))),
        _fact("Evidence", _progress(F.col("reqs_returned"), F.col("reqs_total")),
              F.when(F.col("reqs_outstanding") > 0, F.concat(F.col("reqs_outstanding").cast("string"), F.lit(" outstanding")))),
        _fact("Chance of drop-off", F.format_number(F.col("ntu_propensity"), 3)),
    )


def uw_synopsis(uw_cases: DataFrame, triage: DataFrame, similar: DataFrame | None = None,
                replies: DataFrame | None = None) -> DataFrame:
    """Per application: text, flags, recommendation, citations, similar cases and source.

    A model reply replaces only the text; `similar` (similar_uw_cases) adds 'VS:notes'.
    """
    one = uw_cases.dropDuplicates(["policy_no"])
    j = one.join(triage, "policy_no", "left")
    sim = _similar_list(similar, "policy_no", "similar_policy_no")
    if sim is not None:
        j = j.join(sim, "policy_no", "left")
    else:
        j = j.withColumn("similar_cases", F.lit(None).cast("array<string>"))
    sims = F.coalesce(F.col("similar_cases"), string_list([]))
    text, source = uw_template_text(), F.lit("template")
    if replies is not None:
        j = j.join(replies.select("policy_no", "reply"), "policy_no", "left")
        text = F.when(F.col("reply").isNotNull(), F.col("reply")).otherwise(text)
        source = F.when(F.col("reply").isNotNull(), F.lit("model")).otherwise(source)
    citations = F.when(F.size(sims) > 0, F.concat(F.col("citations"), string_list(["VS:notes"]))).otherwise(
        F.col("citations"))
    return j.select(
        "policy_no", text.alias("synopsis_text"), "flags", "recommendation", citations.alias("citations"),
        sims.alias("similar_cases"), source.alias("source"),
    )


# ------------------------------------------------------------------ prompts

PROMPT_KINDS = ("claim", "uw", "question", "bundle")


def facts_json(df: DataFrame, columns: list[str]) -> Column:
    """Case facts as a JSON object that keeps NULL fields."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def build_prompts(df: DataFrame, kind: str, instructions: str, key: str = "claim_no",
                  notes_col: str = "notes_text", question_col: str = "question", bundle_col: str = "bundle_json") -> DataFrame:
    """A prompt per row in one of four forms (`kind`): case facts, underwriting facts with
    all notes, facts with a user question, or a claim bundle."""
    if kind not in PROMPT_KINDS:
        raise ValueError(f"kind must be one of {PROMPT_KINDS}")
    fact_cols = [c for c in df.columns if c not in (notes_col, question_col, bundle_col)]
    head = F.lit(instructions)
    if kind == "claim":
        body = F.concat(head, F.lit("\n\nCASE FACTS: "), facts_json(df, fact_cols))
    elif kind == "uw":
        body = F.concat(head, F.lit("\n\nCASE FACTS: "), facts_json(df, fact_cols), F.lit("\n\nNOTES: "),
                        F.coalesce(F.col(notes_col), F.lit("")))
    elif kind == "question":
        body = F.concat(head, F.lit("\n\nCASE FACTS: "), facts_json(df, fact_cols), F.lit("\n\nQUESTION: "),
                        F.coalesce(F.col(question_col), F.lit("")))
    else:
        body = F.concat(head, F.lit("\n\nCASE BUNDLE: "), F.coalesce(F.col(bundle_col), F.lit("{}")))
    return df.select(key, body.alias("prompt"))


def batch_complete(prompts: DataFrame, model_factory: Callable[[], Callable[[str], str]], key: str = "claim_no",
                   prompt_col: str = "prompt") -> DataFrame:
    """Apply a caller's model to every prompt: one client per partition, NULL for a failed call.

    Spark may retry a task, so a model can see a prompt more than once.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        complete = model_factory()
        for pdf in batches:
            replies = []
            for p in pdf[prompt_col]:
                try:
                    r = complete(p)
                    replies.append(None if r is None else str(r))
                except Exception:
                    replies.append(None)
            yield pd.DataFrame({key: pdf[key], "reply": pd.Series(replies, dtype=object)})

    ktype = prompts.schema[key].dataType.simpleString()
    return prompts.select(key, prompt_col).mapInPandas(run, f"{key} {ktype}, reply string")


# Recommendations a model may give; anything else is read as REFER.
MODEL_RECOMMENDATIONS = ("PAY", "REFER", "REQUEST INFO", "INVESTIGATE")

REPLY_SCHEMA = ("synopsis_markdown string, discrepancies array<string>, recommendation string, "
                "citations array<string>, _corrupt string")


def structure_replies(replies: DataFrame, known: DataFrame | None = None, key: str = "claim_no") -> DataFrame:
    """Parse replies (key, reply) into text, discrepancies, recommendation and citations.

    JSON is taken from a fenced block, else from the first '{' to the last '}'.  Broken
    JSON keeps the raw text with REFER.  With `known` (a table of keys), an unknown key
    gets a note that says so and REQUEST INFO.
    """
    fenced = F.regexp_extract(F.col("reply"), r"(?s)```(?:json)?\s*(\{.*\})\s*```", 1)
    braces = F.regexp_extract(F.col("reply"), r"(?s)(\{.*\})", 1)
    body = F.when(fenced != "", fenced).otherwise(braces)
    parsed = F.from_json(body, REPLY_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    df = replies.select(key, "reply", body.alias("_body"), parsed.alias("p"))
    ok = (F.col("_body") != "") & F.col("p").isNotNull() & F.col("p._corrupt").isNull()
    rec = F.upper(F.trim(F.coalesce(F.col("p.recommendation"), F.lit(""))))
    rec = F.when(rec.isin(*MODEL_RECOMMENDATIONS), rec).otherwise(F.lit("REFER"))
    empty = string_list([])
    out = df.select(
        key,
        F.when(ok, F.coalesce(F.col("p.synopsis_markdown"), F.lit(""))).otherwise(F.coalesce(F.col("reply"), F.lit("")))
        .alias("synopsis_text"),
        F.when(ok, F.coalesce(F.col("p.discrepancies"), empty)).otherwise(empty).alias("discrepancies"),
        F.when(ok, rec).otherwise(F.lit("REFER")).alias("recommendation"),
        F.when(ok, F.coalesce(F.col("p.citations"), empty)).otherwise(empty).alias("citations"),
    )
    if known is None:
        return out
    marked = out.join(known.select(key).distinct().withColumn("_known", F.lit(True)), key, "left")
    unknown = F.col("_known").isNull()
    return marked.select(
        key,
        F.when(unknown, F.concat(F.col(key), F.lit(" is not in the book, so this reply has nothing to rest on.")))
        .otherwise(F.col("synopsis_text")).alias("synopsis_text"),
        F.when(unknown, empty).otherwise(F.col("discrepancies")).alias("discrepancies"),
        F.when(unknown, F.lit("REQUEST INFO")).otherwise(F.col("recommendation")).alias("recommendation"),
        F.when(unknown, empty).otherwise(F.col("citations")).alias("citations"),
    )


def stated_recommendation(reply: Column) -> Column:
    """What a reply says after its last 'recommendation:' (any case); NULL without one.

    White space after the marker, line ends included, is skipped.  Of the first line that follows,
    spaces, dots and stars at both ends don't count.
    """
    tail = F.regexp_extract(reply, r"(?is).*recommendation:(.*)$", 1)
    line = F.btrim(F.regexp_extract(tail, r"^\s*([^\r\n]*)", 1), F.lit(" .*"))
    return F.when(line != "", line)


def reply_recommendations(replies: DataFrame, triage: DataFrame, key: str = "claim_no") -> DataFrame:
    """The recommendation that each reply states, else the rule-based one, and where it comes from."""
    j = replies.select(key, "reply").join(triage.select(key, F.col("recommendation").alias("_rule")), key, "left")
    said = stated_recommendation(F.col("reply"))
    return j.select(key, F.coalesce(said, "_rule").alias("recommendation"),
                    F.when(said.isNotNull(), F.lit("reply")).otherwise(F.lit("rules")).alias("recommendation_source"))
