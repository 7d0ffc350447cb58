"""Tokenise documents and store their token ids in fixed-width, bit-packed blocks.

`write_token_files` puts all documents in ascending doc_id order, ends each with `end_id`, and
stores every id in the fewest bits that hold the vocabulary's largest id.  Files are Parquet; a
row is one block:

    shard long        place of the block's file in document order
    first long        ids stored before the block in its shard
    width int         bits per id
    doc_ids array     ids of the documents in the block, in order
    n_tokens array    ids stored for each of them, the end id included
    packed binary     all ids, `width` bits each, lowest bit first, without gaps

Since the width is fixed, id number k starts at bit k * width, so `unpack` reads any document,
or any part of one, without touching the rest of its block.

A NULL text is an empty one: only its end id is stored.  A NULL doc_id comes first, and repeated
doc_ids keep one entry each, in order of their text.  Other columns are ignored.  No documents give no blocks.
Texts that hold the string of a special token get that token's id there, as the tokenizers library has it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifebook.llm.textunits import MARK, UnitEncoder, small_batches, string_array

# Unicode white space, as the tokenizer's split pattern understands it.
SPACE = "\t-\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
# Ids packed or unpacked at a time; a multiple of 8, so that each step starts on a whole byte.
STEP = 1 << 20
BLOCK_SCHEMA = "shard long, first long, width int, doc_ids array<long>, n_tokens array<long>, packed binary"


def pack(ids: np.ndarray, width: int) -> bytes:
    """The lowest `width` bits (1 to 32) of each id, one after the other, lowest bit first."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    parts = []
    for lo in range(0, len(ids), STEP):
        part = ids[lo:lo + STEP]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
        parts.append(np.packbits(bits[:, :width].ravel(), bitorder="little").tobytes())
    return b"".join(parts)


def unpack(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """Ids number `start` to `start + count - 1` of a packed block."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}", count, start * width // 8).astype("<u4")
    out = np.zeros(count, dtype="<u4")
    for lo in range(0, count, STEP):
        n = min(STEP, count - lo)
        first = (start + lo) * width
        raw = np.frombuffer(packed, np.uint8, (first % 8 + n * width + 7) // 8, first // 8)
        bits = np.unpackbits(raw, bitorder="little")[first % 8:first % 8 + n * width].reshape(n, width)
        wide = np.zeros((n, 32), dtype=np.uint8)
        wide[:, :width] = bits
        out[lo:lo + n] = np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()
    return out


def split_before_spaces(texts: pa.StringArray) -> pa.ListArray:
    """Cut each text where white space follows something else, and between letters and most signs.

    A byte-level tokenizer's split pattern always cuts there, so the parts can be encoded on
    their own.
    """
    if pc.any(pc.match_substring(texts, MARK)).as_py():
        cut = re.compile("(?<=[^{0}])(?=[{0}])".format(re.sub(r"\\x\{(\w+)\}", lambda m: chr(int(m[1], 16)), SPACE)))
        return pa.array([cut.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
    marked = pc.replace_substring(pc.replace_substring(texts, " ", MARK + " "), "\n", MARK + "\n" + MARK)
    runs = pc.match_substring_regex(texts, f"[{SPACE}][{SPACE}]")
    if pc.any(runs).as_py():
        slow = pc.replace_substring_regex(texts.filter(runs), f"([^{SPACE}])([{SPACE}])", "\\1" + MARK + "\\2")
        marked = pc.replace_with_mask(marked, runs, slow)
    # Letters end a word at any sign but an apostrophe.
    marked = pc.replace_substring_regex(marked, r"(\pL)([!-&(-/:-@\[-`{-~])", "\\1" + MARK + "\\2")
    return pc.split_pattern(marked, MARK)


def _splits_at_spaces(tokenizer) -> bool:
    """Whether the tokenizer is a plain byte-level one, whose words can be encoded on their own."""
    spec = json.loads(tokenizer.to_str())
    pre = spec.get("pre_tokenizer") or {}
    return (not spec.get("normalizer") and pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space")
            and pre.get("use_regex", True))


def load_tokenizer(path: str, plain_specials: bool = False):
    """The tokenizer as the library loads it; with `plain_specials`, strings of special tokens are ordinary text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


class TextSplitter:
    """Cuts texts into parts that a tokenizer encodes the same on their own."""

    def __init__(self, tokenizer):
        self.by_word = _splits_at_spaces(tokenizer)
        # Special tokens are found anywhere in a text, so texts that hold one stay whole.
        self.specials = [] if tokenizer.encode_special_tokens else [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        if not self.by_word:
            return pa.array([[t] for t in texts.to_pylist()], pa.list_(pa.string()))
        whole = np.zeros(len(texts), bool)
        for special in self.specials:
            whole |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        if not whole.any():
            return split_before_spaces(texts)
        parts = split_before_spaces(texts).to_pylist()
        for i in np.flatnonzero(whole):
            parts[i] = [texts[int(i)].as_py()]
        return pa.array(parts, pa.list_(pa.string()))


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[UnitEncoder, TextSplitter]:
    """An encoder whose cache lives as long as the Python worker, and how to split texts for it."""
    tokenizer = load_tokenizer(path)
    encode = lambda units: [e.ids for e in tokenizer.encode_batch_fast(units, add_special_tokens=False)]
    return UnitEncoder(encode), TextSplitter(tokenizer)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int,
                      block_tokens: int = 1 << 20) -> None:
    """Encode `docs` (doc_id, text) and write blocks of at least `block_tokens` ids under `folder`.

    A document is never split over blocks.  Every executor must find the tokenizer's file.
    """
    largest = max(load_tokenizer(tokenizer_path).get_vocab_size() - 1, end_id)
    width = max(1, int(largest).bit_length())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, splitter = _encoder(tokenizer_path)
        shard, first = TaskContext.get().partitionId(), 0
        ids, lengths, tokens, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int64()), "first": pa.array([first], pa.int64()),
                "width": pa.array([width], pa.int32()), "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "n_tokens": pa.array([lengths], pa.list_(pa.int64())),
                "packed": pa.array([pack(np.concatenate(tokens), width)], pa.binary()),
            })

        for batch in small_batches(batches):
            texts = string_array(batch.column("text"))
            codes, ends = encoder.encode(splitter.split(texts))
            for doc_id, lo, hi in zip(batch.column("doc_id").to_pylist(), [0, *ends[:-1]], ends):
                ids.append(doc_id)
                lengths.append(int(hi - lo) + 1)
                tokens += [codes[lo:hi], np.array([end_id], np.uint32)]
                held += lengths[-1]
                if held >= block_tokens:
                    yield row()
                    first, ids, lengths, tokens, held = first + held, [], [], [], 0
        if ids:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.substring("text", 1, 100)).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.mode("errorifexists").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids.

    `start` counts the ids of all documents before it over all files; `ids` are its token ids as
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    shards = blocks.groupBy("shard").agg(F.sum(size).alias("size"))
    before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    # One row per file written, so it is small whatever the files hold.
    starts = F.broadcast(shards.select("shard", before.alias("shard_start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                lengths = np.array(r["n_tokens"], np.int64)
                ends = np.cumsum(lengths)
                for lo in range(0, len(lengths), 1000):
                    part = slice(lo, lo + 1000)
                    begins = ends[part] - lengths[part]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(r["doc_ids"][part], pa.int64()),
                        "start": pa.array(begins + r["shard_start"] + r["first"]),
                        "n_tokens": pa.array(lengths[part]),
                        "ids": pa.array([unpack(r["packed"], r["width"], int(b), int(n)).tobytes()
                                         for b, n in zip(begins, lengths[part])], pa.binary()),
                    })

    return blocks.join(starts, "shard").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
