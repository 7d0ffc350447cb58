"""Ready-made jobs over a folder of Parquet tables: documents, labels, conversations, embeddings, benchmark."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.llm import (
    decontaminate, embedding_dedup, language_id, line_dedup, ngram_join, personal_data, prefix_trie, quality, sentencepieces,
    token_alignment, token_files, toxicity,
)
from lifebook.session import work_dir


def read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{table}.parquet")


def held_out() -> Column:
    """Whether a document is kept from all training: a third of them, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Token ids of every document, written to bit-packed files and read back: place, length and checksum."""
    folder = work_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(read(spark, path, "documents"), tokenizer, folder, end_id=2)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def sentence_pieces(spark: SparkSession, path: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentencepieces.encode(read(spark, path, "documents").select("doc_id", "text"), model)
    decoded = sentencepieces.decode(encoded, model)
    return decoded.select(
        "doc_id", F.size("ids").alias("n_ids"), "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def shared_lines_dropped(spark: SparkSession, path: str) -> DataFrame:
    """Line counts of every document and a digest of what is left without lines that 10 documents share."""
    kept = line_dedup.drop_shared_lines(read(spark, path, "documents").select("doc_id", "text"), min_docs=10)
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = read(spark, path, "documents")
    known = language_id.learn_dictionaries(docs.filter(~held_out()))
    found = language_id.identify(docs.select("doc_id", "text"), known)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Every document that quotes a benchmark item, with the item and the changes in the closest passage."""
    return decontaminate.find_quotes(read(spark, path, "documents"), read(spark, path, "benchmark"))


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled ones that are not held out."""
    docs = read(spark, path, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, read(spark, path, "labels").filter(~held_out()))
    return _judged(toxicity.score(docs, model), 0.7)


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """How likely each document is of good quality, learnt from the labelled ones that are not held out."""
    docs = read(spark, path, "documents").select("doc_id", "text")
    model = quality.learn(docs, read(spark, path, "labels").filter(~held_out()))
    return _judged(quality.score(docs, model), 0.5)


def _judged(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def embedding_links(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate vectors with equal labels: number of links, component and which one to keep."""
    return embedding_dedup.link(read(spark, path, "embeddings"), min_cosine=0.98)


def similar_documents(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of five words."""
    return ngram_join.group(read(spark, path, "documents"), percent=80)


def personal_spans(spark: SparkSession, path: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what fixed patterns find, and all spans."""
    found = personal_data.find(read(spark, path, "documents").select("doc_id", "text"), personal_data.learn())
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    others = lambda kind: F.size(F.array_remove(F.transform("base", lambda s: s["kind"]), kind))
    counts = [(F.size("base") - others(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def aligned_tokens(spark: SparkSession, path: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer meet in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    found = token_alignment.align(read(spark, path, "documents").select("doc_id", "text"),
                                  os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def conversation_trie(spark: SparkSession, path: str) -> DataFrame:
    """The prefix trie of all conversations, each begun with up to eight turns of the first one of its five."""
    nodes = prefix_trie.build(read(spark, path, "conversations"), "conv_id - conv_id % 5", "crc32(string(conv_id)) % 9")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        F.col("saved_bytes").alias("saved_tokens"), "ends_sha256")
