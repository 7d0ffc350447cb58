"""A learned, stored model of which applications are not taken up.

The model is a Spark ML pipeline: categories and banded numbers in indicator columns, then a regularised logistic
regression.  It is fitted on part of the applications, saved, and read back for scoring, now or later.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifebook.functions.columns import as_date, days_between
from lifebook.operators.cases import uw_requirement_rollup

CATEGORIES = ["channel", "benefit_type", "sar_band", "province", "journey_type", "occupation_class", "smoker", "task_status"]
# Edges of the bands that numbers are put in; a missing number is a band of its own.
BANDS = {
    "age": [0, 25, 35, 45, 55, 65, 120],
    "risk_score": [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1],
    "reqs_total": [0, 1, 2, 3, 4, 6, 1e9],
    "reqs_outstanding": [0, 1, 2, 3, 4, 1e9],
    "days_outstanding": [0, 7, 14, 21, 30, 45, 60, 90, 180, 1e9],
    "days_submitted": [0, 15, 30, 60, 90, 180, 365, 1e9],
    "task_days": [0, 5, 10, 15, 20, 30, 60, 1e9],
}


def application_features(application: DataFrame, uw_life: DataFrame, uw_requirement: DataFrame, bpm_task: DataFrame, as_of) -> DataFrame:
    """One row per application with what is known of it: missing numbers are NaN, missing categories '?'."""
    end = as_date(as_of)
    tasks = bpm_task.groupBy("policy_no").agg(F.max(F.lower("status")).alias("task_status"), F.max(
        days_between(F.col("opened_ts"), F.coalesce("closed_ts", end))).alias("task_days"))
    joined = application.join(uw_life.select("policy_no", "age", "smoker_flag", "occupation_class", "risk_score"), "policy_no", "left").join(
        uw_requirement_rollup(uw_requirement), "policy_no", "left").join(tasks, "policy_no", "left")
    numbers = {
        "reqs_total": F.coalesce("reqs_total", F.lit(0)), "reqs_outstanding": F.coalesce("reqs_outstanding", F.lit(0)),
        "days_outstanding": days_between(F.col("oldest_outstanding_req"), end), "days_submitted": days_between(F.col("submitted_date"), end),
    }
    within = {c: F.when(numbers.get(c, F.col(c)).between(edges[0], edges[-1]), numbers.get(c, F.col(c))) for c, edges in BANDS.items()}
    banded = [F.coalesce(v.cast("double"), F.lit(float("nan"))).alias(c) for c, v in within.items()]
    return joined.withColumn("smoker", F.col("smoker_flag").cast("string")).select(
        "policy_no", *(F.coalesce(c, F.lit("?")).alias(c) for c in CATEGORIES), *banded)


def train(features: DataFrame, label: str = "label") -> PipelineModel:
    """Fit the pipeline on rows with a 0/1 label."""
    banded, coded = [f"{c}_band" for c in BANDS], [f"{c}_code" for c in CATEGORIES]
    stages = [
        Bucketizer(splitsArray=[[float(e) for e in edges] for edges in BANDS.values()], inputCols=list(BANDS), outputCols=banded, handleInvalid="keep"),
        StringIndexer(inputCols=CATEGORIES, outputCols=coded, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[*banded, *coded], outputCols=[f"{c}_in" for c in [*banded, *coded]], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_in" for c in [*banded, *coded]], outputCol="features"),
        LogisticRegression(labelCol=label, regParam=0.01, maxIter=200, tol=1e-10),
    ]
    return Pipeline(stages=stages).fit(features)


def score(features: DataFrame, folder: str) -> DataFrame:
    """(policy_no, probability) by the model stored in `folder`."""
    scored = PipelineModel.load(folder).transform(features)
    return scored.select("policy_no", vector_to_array("probability")[1].alias("probability"))


def train_ntu_model(features: DataFrame, ntu: DataFrame, folder: str) -> DataFrame:
    """Learn from the applications outside the holdout which ones are not taken up, store the model and score all.

    A policy number that ends in 0, 1 or 2 is held out.  With one outcome only, everything gets its share.
    """
    lost = ntu.select("policy_no").filter(F.col("policy_no").isNotNull()).distinct().withColumn("_lost", F.lit(True))
    known = features.join(lost, "policy_no", "left").withColumn("is_ntu", F.coalesce("_lost", F.lit(False))).drop("_lost").withColumn(
        "split", F.when(F.col("policy_no").rlike("[012]$"), "holdout").otherwise("train")).checkpoint()
    train(known.filter("split = 'train'").withColumn("label", F.col("is_ntu").cast("double"))).write().overwrite().save(folder)
    return known.select("policy_no", "is_ntu", "split").join(score(known, folder), "policy_no")
