"""Ready-made jobs of (spark, path) over third-party checks, underwriting decisions, notes and assistants' replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifebook.operators import cases as C
from lifebook.operators import conform as K
from lifebook.operators import documents as T
from lifebook.operators import reports as A
from lifebook.operators import retrieval as V
from lifebook.operators import synopsis as N
from lifebook.plans import claims, underwriting
from lifebook.plans.books import ClaimsBook, UnderwritingBook
from lifebook.sources.raw import read_raw


def conform_verification(spark: SparkSession, path: str) -> DataFrame:
    """Third-party checks: one row per claim and source, the latest."""
    return K.conform_verification(read_raw(spark, path, "tp_verification"))


def verification_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Each claim's checks in one line of text."""
    return C.verification_rollup(conform_verification(spark, path))


def claim_verifications(spark: SparkSession, path: str) -> DataFrame:
    """Each claim's checks as a sorted list."""
    return T.claim_verifications(ClaimsBook(spark, path).claim, conform_verification(spark, path))


def conform_uw_decision(spark: SparkSession, path: str) -> DataFrame:
    """Underwriting decisions under their declared schema, all rows."""
    return K.conform_uw_passthrough(read_raw(spark, path, "uw_decision"), "uw_decision")


def uw_latest_decision(spark: SparkSession, path: str) -> DataFrame:
    """The latest decision of each application."""
    return C.uw_latest_decision(conform_uw_decision(spark, path))


def uw_decision_split(spark: SparkSession, path: str) -> DataFrame:
    """Decisions by outcome, with loadings and exclusions counted."""
    return A.uw_decision_split(conform_uw_decision(spark, path))


def conform_uw_case_note(spark: SparkSession, path: str) -> DataFrame:
    """Underwriters' notes under their declared schema, all rows."""
    return K.conform_uw_passthrough(read_raw(spark, path, "uw_case_note"), "uw_case_note")


def uw_note_list(spark: SparkSession, path: str) -> DataFrame:
    """Each application's notes as a list in time order."""
    return T.uw_note_list(UnderwritingBook(spark, path).application, conform_uw_case_note(spark, path))


def note_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Notes as chunks for search, numbered within their case."""
    return V.note_chunks(conform_uw_case_note(spark, path))


def similar_uw_cases(spark: SparkSession, path: str) -> DataFrame:
    """Up to three other cases for each one whose notes read most alike."""
    return V.similar_uw_cases(V.embed_chunks(note_chunks(spark, path)))


def model_case_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Summaries of both domains: a model's latest reply where there is one, the drafted text elsewhere.

    A claim's reply may also change its recommendation; an underwriting reply changes the text only.
    """
    log = spark.read.parquet(f"{path}/assistant_log.parquet").filter(
        F.col("kind").isin("claim_facts", "uw_facts") & F.col("entry_text").rlike(r"\S") & F.col("case_no").isNotNull())
    newest = Window.partitionBy("kind", "case_no").orderBy(F.col("logged_ts").desc(), F.col("entry_id").desc())
    latest = log.withColumn("_n", F.row_number().over(newest)).filter("_n = 1").select(
        F.split("kind", "_")[0].alias("domain"), "case_no", F.col("entry_id").alias("reply_id"), F.col("entry_text").alias("reply"))
    drafted = [claims.claim_synopsis(spark, path).withColumnRenamed("claim_no", "case_no").withColumn("domain", F.lit("claim")),
               underwriting.uw_synopsis(spark, path).withColumnRenamed("policy_no", "case_no").withColumn("domain", F.lit("uw"))]
    columns = ["domain", "case_no", "synopsis_text", "recommendation", "citations"]
    both = drafted[0].select(*columns).unionByName(drafted[1].select(*columns)).join(latest, ["domain", "case_no"], "left")
    said = F.when(F.col("domain") == "claim", N.stated_recommendation(F.col("reply")))
    return both.select(
        "domain", "case_no", "reply_id", F.coalesce("reply", "synopsis_text").alias("summary_text"),
        F.coalesce(said, "recommendation").alias("recommendation"), "citations",
        F.when(F.col("reply").isNotNull(), "model").otherwise("template").alias("source"))
