"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes (spark, docs, path) and returns a DataFrame, which is written as Parquet and read
again as the next stage's documents.  `path` is the folder of the raw tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.llm import decontaminate, language_id, line_dedup, ngram_join, sentencepieces
from lifebook.session import work_dir


def known_language(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents whose language is clear."""
    found = language_id.identify(docs, language_id.learn_dictionaries(docs))
    return found.filter("accepted").select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """All documents, without the lines that ten of them share."""
    kept = line_dedup.drop_shared_lines(docs, min_docs=10)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.keep_first(docs, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that don't quote the benchmark."""
    return decontaminate.remove_quoting(docs, spark.read.parquet(f"{path}/benchmark.parquet"))


def as_pieces(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """SentencePiece ids of each document in place of its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepieces.encode(docs, model).drop("text")


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_shared_lines),
    ("n-gram Jaccard join", without_copies),
    ("benchmark decontamination", without_benchmarks),
    ("SentencePiece encoding", as_pieces),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """All stages over the documents under `path`, stored one by one in a new shared folder."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, path).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
