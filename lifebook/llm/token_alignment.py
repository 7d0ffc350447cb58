"""Align the tokens of two tokenizers over the same texts, and count which ids meet.

Texts are encoded with a byte-level BPE tokenizer (A, over a space and the text) and with the pieces of a
SentencePiece model (B, which puts the space there itself).  Both sequences then cover the same bytes.

The sequences of a batch are merged in lockstep.  One NumPy vector holds a pointer into A and one into B for
every document of the batch; a step links the two tokens pointed at in all documents at once, notes a cut
where both end at the same byte, and moves on whichever ends first, or both.  Finished documents leave the
vectors.  Long documents are several entries of the vectors, divided at cuts, so a step is always wide.

A link is a pair of tokens that share a byte.  A group is what lies between two cuts: the shortest runs of A
and B tokens that cover the same bytes.  The strings of special tokens are plain text here.

Texts that are NULL or empty, and texts that one of the tokenizers doesn't give back byte by byte (U+2581 is
a space to SentencePiece), have no tokens.  Rows are kept apart whatever their doc_id, so repeated rows have a
row each; columns of the names added here are replaced.  No documents give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from lifebook.llm import token_files
from lifebook.llm.sentencepieces import written_pieces
from lifebook.llm.textunits import UnitEncoder, small_batches, string_array
from lifebook.session import checkpoint_base

# Texts are encoded and merged in slices of about so many bytes.
SLICE_BYTES = 1 << 20
# Tokens of A after which a long document is continued as another entry of the state vectors.
LANE = 256
# So many counted id pairs (16 bytes each) are sent to the tasks at once; more take another pass each.
PAIRS_AT_ONCE = 4_000_000
ADDED = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


def byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes in order for the characters from 256.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Vocabularies:
    """What a task needs of both tokenizers: how to encode, and the bytes each id stands for."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor

        tokenizer, to_byte = token_files.load_tokenizer(byte_path, plain_specials=True), byte_values()
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        written_a = [bytes(to_byte.get(c, 63) for c in tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]
        self.bytes_a, self.bytes_b = pa.array(written_a, pa.binary()), written_pieces(piece_path)
        self.count_b = len(self.bytes_b)
        self.size_a, self.size_b = (pc.binary_length(w).to_numpy().astype(np.int64) for w in (self.bytes_a, self.bytes_b))
        self.encoder_a = UnitEncoder(lambda units: [e.ids for e in tokenizer.encode_batch_fast(units, add_special_tokens=False)],
                                     np.int32, limit=200_000)
        # Decimal ids followed by each of the signs that may come after one.
        self.labels = pa.array([f"{i}{sign}" for i in range(max(len(written_a), self.count_b)) for sign in ",|;"], pa.string())

    def encode(self, texts: pa.StringArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of A and B for each text; none for texts that either of them doesn't give back."""
        spaced = pc.binary_join_element_wise("", texts, " ")
        a = _lists(*self.encoder_a.encode(token_files.split_before_spaces(spaced)))
        found = self.pieces.encode(texts.to_pylist(), num_threads=1)
        b = _lists(np.fromiter(chain.from_iterable(found), np.int32), np.cumsum([len(ids) for ids in found], dtype=np.int64))
        same = pc.not_equal(texts, "")
        for ids, written in ((a, self.bytes_a), (b, self.bytes_b)):
            joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, written.take(ids.flatten())), b"")
            same = pc.and_(same, pc.equal(joined, spaced.cast(pa.binary())))
        none = pa.scalar([], pa.list_(pa.int32()))
        return pc.if_else(same, a, none), pc.if_else(same, b, none)


def _lists(codes: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(codes, pa.int32()))


@lru_cache(maxsize=1)
def load_vocabularies(byte_path: str, piece_path: str) -> Vocabularies:
    return Vocabularies(byte_path, piece_path)


def lanes(ends_a: np.ndarray, ends_b: np.ndarray, firsts: np.ndarray, length: int = LANE) -> np.ndarray:
    """Tokens of A at which an entry of the state vectors begins: each document's first, and cuts inside long ones."""
    at = np.arange(length, len(ends_a), length)
    looking = np.arange(len(at))
    while len(looking):
        place = ends_a[at[looking] - 1]
        looking = looking[ends_b[np.searchsorted(ends_b, place)] != place]
        at[looking] += 1
    return np.unique(np.concatenate([firsts, at[at < len(ends_a)]]))


def merge(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links (place in A, place in B, whether both tokens end there), merged in lockstep from `starts`.

    `ends_a` and `ends_b` are the byte positions at which the tokens of the joined documents end.
    """
    i, stop = starts, np.append(starts[1:], len(ends_a))
    j = np.searchsorted(ends_b, np.append(0, ends_a)[starts], side="right")
    linked_a, linked_b, cuts = [i[:0]], [j[:0]], [np.zeros(0, bool)]
    while len(i):
        end_a, end_b = ends_a[i], ends_b[j]
        linked_a.append(i)
        linked_b.append(j)
        cuts.append(end_a == end_b)
        i = i + (end_a <= end_b)
        j = j + (end_b <= end_a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    return np.concatenate(linked_a), np.concatenate(linked_b), np.concatenate(cuts)


class Aligned:
    """The links of a batch of encoded documents."""

    def __init__(self, known: Vocabularies, a: pa.ListArray, b: pa.ListArray):
        self.known, self.rows = known, len(a)
        self.n_a, self.n_b = (pc.list_value_length(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (a, b))
        self.a, self.b = (x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in (a, b))
        ends_a, ends_b = np.cumsum(known.size_a[self.a]), np.cumsum(known.size_b[self.b])
        firsts = (np.cumsum(self.n_a) - self.n_a)[self.n_a > 0]
        self.at_a, self.at_b, self.cut = merge(ends_a, ends_b, lanes(ends_a, ends_b, firsts))
        self.pair = self.a[self.at_a] * known.count_b + self.b[self.at_b]
        self.row = np.repeat(np.arange(self.rows), self.n_a)[self.at_a]

    def per_row(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Links of each document, or the sum of whole numbers given for the links."""
        if weights is None:
            return np.bincount(self.row, minlength=self.rows)
        total = np.zeros(self.rows, np.int64)
        np.add.at(total, self.row, weights)
        return total

    def groups(self) -> pa.StringArray:
        """Groups of each document, `a1,a2|b1;a3|b2,b3`: the ids of A, then those of B."""
        last_a, last_b = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        last_a[self.at_a[self.cut]] = last_b[self.at_b[self.cut]] = True
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        first_b = np.append(0, np.flatnonzero(last_b) + 1)
        until_a = np.flatnonzero(last_a) + 1
        items = np.empty(len(self.a) + len(self.b), np.int64)
        items[np.arange(len(self.a)) + first_b[group_a]] = self.a * 3 + last_a
        items[np.arange(len(self.b)) + until_a[group_b]] = self.b * 3 + 2 * last_b
        ends = np.append(0, np.cumsum(self.n_a + self.n_b)).astype(np.int32)
        written = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), self.known.labels.take(pa.array(items))), "")
        return pc.utf8_rtrim(written, characters=";")


def encode_both(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """`docs` with the ids of both tokenizers in `_a` and `_b` in place of the text, stored once, and a `_row` number."""
    keep = [c for c in docs.columns if c not in {"text", "_a", "_b", "_row", *ADDED}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_vocabularies(byte_path, piece_path)
        for batch in small_batches(batches, size=SLICE_BYTES):
            a, b = known.encode(string_array(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), a, b], [*keep, "_a", "_b"])

    ids = ArrayType(IntegerType())
    schema = StructType([*(docs.schema[c] for c in keep), StructField("_a", ids), StructField("_b", ids)])
    checkpoint_base(docs.sparkSession)
    encoded = docs.select(*keep, "text").mapInArrow(run, schema)
    return encoded.withColumn("_row", F.monotonically_increasing_id()).checkpoint()


def _slices(batches: Iterator[pa.RecordBatch], tokens: int = 400_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about so many tokens."""
    for batch in batches:
        part = np.cumsum(pc.list_value_length(batch.column("_a")).to_numpy(zero_copy_only=False), dtype=np.int64) // tokens
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        yield from (batch.slice(lo, hi - lo) for lo, hi in zip(cuts, cuts[1:]) if hi > lo)


def pair_counts(encoded: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """(pair, n): how many links hold each pair of ids; `pair` is the A id times B's vocabulary size plus the B id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_vocabularies(byte_path, piece_path)
        for batch in _slices(batches):
            pairs, n = np.unique(Aligned(known, batch.column("_a"), batch.column("_b")).pair, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return encoded.select("_a", "_b").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align(docs: DataFrame, byte_path: str, piece_path: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """`docs` without their text, plus what their two token sequences have in common.

    n_a, n_b        tokens of A and B
    n_groups        runs of tokens that cover the same bytes
    n_links         pairs of tokens that share a byte
    n_best          links whose pair of ids is the one most often linked, over all documents, for its B id
    count_sum       over the links, how often their pair of ids is linked in all documents
    groups          the groups' ids, `a1,a2|b1;a3|b2,b3`

    Every executor must find both tokenizers' files.
    """
    spark = docs.sparkSession
    encoded = encode_both(docs, byte_path, piece_path)
    counts = pair_counts(encoded, byte_path, piece_path).checkpoint()
    size_b = load_vocabularies(byte_path, piece_path).count_b
    # One number for each id of B, so its size is the vocabulary's.
    highest = np.zeros(size_b, np.int64)
    for r in counts.groupBy((F.col("pair") % size_b).alias("b")).agg(F.max("n").alias("n")).collect():
        highest[r["b"]] = r["n"]
    passes = max(1, -(-counts.count() // pairs_at_once))
    keep = [c for c in encoded.columns if c not in ("_a", "_b")]

    def measure(part: int) -> DataFrame:
        own = counts.filter(F.pmod(F.xxhash64("pair"), F.lit(passes)) == part).toPandas().sort_values("pair")
        sent = spark.sparkContext.broadcast((own["pair"].to_numpy(np.int64), own["n"].to_numpy(np.int64), highest))
        columns = keep if part == 0 else ["_row"]
        new = ADDED if part == 0 else ["n_best", "count_sum"]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, (pairs, n, top) = load_vocabularies(byte_path, piece_path), sent.value
            pairs, n = np.append(pairs, np.iinfo(np.int64).max), np.append(n, 0)
            for batch in _slices(batches):
                found = Aligned(known, batch.column("_a"), batch.column("_b"))
                place = np.searchsorted(pairs, found.pair)
                times = np.where(pairs[place] == found.pair, n[place], 0)
                values = {"n_best": found.per_row((times > 0) & (times == top[found.pair % size_b])), "count_sum": found.per_row(times)}
                if part == 0:
                    values |= {"n_a": found.n_a, "n_b": found.n_b, "n_groups": found.per_row(found.cut),
                               "n_links": found.per_row(), "groups": found.groups()}
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *(pa.array(values[c]) for c in new)],
                                                 [*columns, *new])

        added = [StructField(c, StringType() if c == "groups" else LongType()) for c in new]
        return encoded.mapInArrow(run, StructType([*(encoded.schema[c] for c in columns), *added]))

    first = measure(0)
    if passes > 1:
        more = measure(1)
        for part in range(2, passes):
            more = more.union(measure(part))
        more = more.groupBy("_row").agg(F.sum("n_best").alias("_best"), F.sum("count_sum").alias("_sum"))
        first = first.join(more, "_row").withColumn("n_best", F.col("n_best") + F.col("_best")).withColumn(
            "count_sum", F.col("count_sum") + F.col("_sum"))
    return first.select(*(c for c in keep if c != "_row"), *ADDED)
