"""Drop lines that many documents share.

Lines are compared by key: without white space (space, tab, line feed to carriage return) at both
ends and with A-Z in lower case.  Every text is split into lines, the keys are hashed to 64 bits,
each document counts once per hash, and lines whose hash reaches `min_docs` documents go from all
documents.  What stays is joined again in its old order.

A row is a document, whatever its doc_id, so repeated rows count each.  Lines with an empty key
always stay.  A NULL text has one empty line and stays NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lifebook.llm.textunits import small_batches, string_array
from lifebook.session import checkpoint_base

BLANK = " \t\n\x0b\x0c\r"
# Up to so many shared lines (8 bytes each) are sent to every task; more are joined to the documents.
BROADCAST_LINES = 2_000_000
EMPTY = np.int64(0)


def line_hashes(texts: pa.StringArray) -> tuple[pa.ListArray, np.ndarray]:
    """The lines of each text, and the hash of every line's key in order; 0 for an empty key."""
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), characters=BLANK)).dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(k) or 1 if k else 0 for k in keys.dictionary.to_pylist()], np.uint64)
    return lines, hashes.view(np.int64)[keys.indices.to_numpy(zero_copy_only=False)]


def _distinct_per_text(lines: pa.ListArray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct lines with a key in each text."""
    rows = np.repeat(np.arange(len(lines)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])) if len(rows) else np.zeros(0, bool)
    new &= hashes != EMPTY
    return rows[new], hashes[new]


def shared_lines(docs: DataFrame, min_docs: int) -> DataFrame:
    """Hashes of the lines found in at least `min_docs` documents, with that number."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            _, hashes = _distinct_per_text(*line_hashes(string_array(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([pa.array(hashes)], ["line"])

    counts = docs.select("text").mapInArrow(explode, "line long").groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"))
    return counts.filter(F.col("n_docs") >= min_docs)


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, broadcast_lines: int = BROADCAST_LINES) -> DataFrame:
    """`docs` without the lines shared by `min_docs` documents, plus `n_lines` and `n_dropped`.

    Columns of these names that `docs` already has are replaced; `_row` and `_shared` are used inside and dropped.
    """
    spark = docs.sparkSession
    checkpoint_base(spark)
    docs = docs.drop("n_lines", "n_dropped", "_row", "_shared")
    columns = docs.columns
    shared = shared_lines(docs, min_docs).select("line").checkpoint()
    few = shared.limit(broadcast_lines + 1).count() <= broadcast_lines
    sent = spark.sparkContext.broadcast(
        np.sort(shared.toPandas()["line"].to_numpy(np.int64)) if few else np.zeros(0, np.int64))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column("text")
            lines, hashes = line_hashes(string_array(texts))
            sizes = pc.list_value_length(lines).to_numpy(zero_copy_only=False)
            # All hashes in `_shared` belong to shared lines, whichever row of the batch they came with.
            own = sent.value if few else np.unique(batch.column("_shared").flatten().to_numpy(zero_copy_only=False))
            gone = np.isin(hashes, own) & (hashes != EMPTY)
            ends = np.append(0, np.cumsum(sizes))
            before = np.append(0, np.cumsum(gone))
            dropped = before[ends[1:]] - before[ends[:-1]]
            offsets = np.append(0, np.cumsum(sizes - dropped)).astype(np.int32)
            kept = pa.ListArray.from_arrays(pa.array(offsets), lines.flatten().filter(pa.array(~gone)))
            joined = pc.if_else(texts.is_valid(), pc.binary_join(kept, "\n"), pa.scalar(None, pa.string()))
            own_columns = [joined if c == "text" else batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*own_columns, pa.array(sizes.astype(np.int64)), pa.array(dropped.astype(np.int64))],
                [*columns, "n_lines", "n_dropped"])

    if not few:
        # Rows are numbered, so that many rows of one doc_id (or of none) don't come together.
        docs = _with_shared(docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint(), shared)
    fields = [f for f in docs.schema.fields if f.name in columns]
    return docs.mapInArrow(drop, StructType([*fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())]))


def _with_shared(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Add to each document, numbered by `_row`, its own shared lines as hashes in `_shared`."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows, hashes = _distinct_per_text(*line_hashes(string_array(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("_row").take(pa.array(rows)), pa.array(hashes)], ["_row", "line"])

    found = docs.select("_row", "text").mapInArrow(explode, "_row long, line long").join(shared, "line")
    joined = docs.join(found.groupBy("_row").agg(F.collect_set("line").alias("_shared")), "_row", "left")
    return joined.withColumn("_shared", F.coalesce("_shared", F.array().cast("array<long>")))
