"""Encode documents into the pieces of a SentencePiece BPE model, and decode them again.

A BPE encoding is the one path through the lattice of vocabulary pieces on which every two
neighbours are *stable*: merging their joined text gives the same two pieces back.  So encoding
is a best-path problem in the max-plus algebra whose steps weigh 0 (stable) or minus infinity,
and it can be cut anywhere.  A giant document is dealt out in chunks.  Each chunk yields a matrix
from the pieces that may cover its left edge to those that may cover its right edge; max-plus
products of the matrices are associative, and the product over all chunks tells which piece
really covers each edge.  From there every chunk is traced back on its own.  Shorter documents
are one chunk each.

A NULL text is encoded like an empty one, to no ids.  Repeated documents keep a row each.  The
character U+2581 stands for a space in every such model, so it is decoded as a space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from lifebook.llm.textunits import MARK, UnitEncoder, small_batches, string_array
from lifebook.session import checkpoint_base

SPACE = "▁"
NEVER = -np.inf
# Documents of more characters than this are dealt out in chunks of this length.
CHUNK_CHARS = 1 << 16
# Texts are encoded in slices of about so many bytes, ids are decoded so many documents at a time.
SLICE_BYTES, SLICE_ROWS = 1 << 20, 200


def maxplus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product with + for * and max for +: weights of the best two-step paths."""
    if a.shape[1] == 0:
        return np.full((a.shape[0], b.shape[1]), NEVER)
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


class Pieces:
    """The lattice of a BPE vocabulary: which pieces exist and which may stand side by side."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_file=model_path)
        if sp.normalize("a  b") != f"{SPACE}a{SPACE}{SPACE}b":
            raise ValueError("only models that keep white space and add a leading space are supported")
        every = range(sp.get_piece_size())
        plain = [i for i in every if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.rank = {sp.id_to_piece(i): -sp.get_score(i) for i in plain}
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.bytes = {int(sp.id_to_piece(i)[1:-1], 16): i for i in every if sp.is_byte(i)}
        self.unknown = sp.unk_id()
        self.longest = max(map(len, self.ids))
        self.crossing = any(re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", p) for p in self.ids)
        # How each piece grows at its two ends while it is merged; pieces that merging never makes are left out.
        self.grown = {p: g for p in self.ids if (g := self._growth(p))}
        self._stable: dict[tuple[str, str], bool] = {}
        # Length of the longest piece that begins with three characters; with others, no piece is longer than two.
        self.reach: dict[str, int] = {}
        for p in self.grown:
            if len(p) > self.reach.get(p[:3], 2):
                self.reach[p[:3]] = len(p)

    def _growth(self, piece: str) -> tuple[list[str], list[str]] | None:
        parts = list(piece)
        left, right = [parts[0]], [parts[-1]]
        while len(parts) > 1:
            joined = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            at = int(np.argmin(joined)) if len(joined) > 1 else 0
            if joined[at] == np.inf:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                left.append(parts[0])
            if at == len(parts) - 1:
                right.append(parts[-1])
        return left, right

    def stable(self, a: str, b: str) -> bool:
        """Whether merging the text of two pieces gives these two pieces back."""
        known = self._stable.get((a, b))
        if known is None:
            if len(self._stable) > 2_000_000:
                self._stable.clear()
            known = self._stable[a, b] = a not in self.grown or b not in self.grown or self._meet(a, b)
        return known

    def _meet(self, a: str, b: str) -> bool:
        ends, starts, rank = self.grown[a][1], self.grown[b][0], self.rank
        i = j = 0
        while True:
            left = rank[ends[i + 1]] if i + 1 < len(ends) else np.inf
            right = rank[starts[j + 1]] if j + 1 < len(starts) else np.inf
            across = rank.get(ends[i] + starts[j], np.inf)
            if across < left and across <= right and across < np.inf:
                return False
            if left == right == np.inf:
                return True
            if left <= right:
                i += 1
            else:
                j += 1

    def follow(self, text: str, start: int, piece: str | None) -> dict[int, str]:
        """For each position that a stable path from `piece`, which ends at `start`, can reach: its last piece."""
        last, grown, known, stable, longest = {start: piece}, self.grown, self._stable, self.stable, self.longest
        latest = start
        for end in range(start + 1, len(text) + 1):
            if end - latest > longest:
                break  # no path leads on from here
            for begin in range(end - 1, max(start, end - longest) - 1, -1):
                before = last.get(begin, self)
                if before is self:
                    continue
                p = text[begin:end]
                # A character that the vocabulary lacks is a piece of its own, and merges with nothing.
                if p in grown or begin == end - 1:
                    if before is not None:
                        ok = known.get((before, p))
                        if not (stable(before, p) if ok is None else ok):
                            continue
                    last[end] = p
                    latest = end
                    break
        return last

    def encode_unit(self, unit: str) -> list[int]:
        """Ids of a text: follows its only stable path, trying longer pieces first.

        A text has one stable encoding, so a position that leads nowhere once never does.
        """
        n, at, found, dead = len(unit), 0, [], set()
        grown, known, stable, reach = self.grown, self._stable, self.stable, self.reach
        while at < n:
            before = found[-1] if found else None
            for end in range(min(n, at + reach.get(unit[at:at + 3], 2)), at, -1):
                p = unit[at:end]
                if (p in grown or end == at + 1) and end not in dead:
                    if before is None or (ok := known.get((before, p))) or ok is None and stable(before, p):
                        found.append(p)
                        at = end
                        break
            else:
                dead.add(at)
                at -= len(found.pop())
        out = []
        for p in found:
            if p in self.ids:
                out.append(self.ids[p])
            else:
                out += [self.bytes[b] for b in p.encode()] if self.bytes else [self.unknown]
        return out

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        """Cut texts where no piece can reach across: before spaces and around line ends."""
        if self.crossing:
            return pa.array([[t] for t in texts.to_pylist()], pa.list_(pa.string()))
        if pc.any(pc.match_substring(texts, MARK)).as_py():
            cut = re.compile(f"(?<=[^{SPACE}])(?={SPACE})|(?<=\n)|(?=\n)")
            return pa.array([cut.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        marked = pc.replace_substring(texts, SPACE, MARK + SPACE)
        marked = pc.replace_substring(marked, SPACE + MARK, SPACE)
        return pc.split_pattern(pc.replace_substring(marked, "\n", f"{MARK}\n{MARK}"), MARK)

    def covering(self, text: str, edge: int) -> list[tuple[int, int]]:
        """(start, end) of every piece that may cover the character before `edge`."""
        return [(s, e) for s in range(max(0, edge - self.longest), edge)
                for e in range(edge, min(len(text), s + self.longest) + 1)
                if text[s:e] in self.grown or e - s == 1]


@lru_cache(maxsize=2)
def load_pieces(model_path: str) -> Pieces:
    return Pieces(model_path)


@lru_cache(maxsize=2)
def written_pieces(model_path: str) -> pa.Array:
    """The bytes that each id stands for."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=model_path)

    def written(i: int) -> bytes:
        if sp.is_byte(i):
            return bytes([int(sp.id_to_piece(i)[1:-1], 16)])
        return b"" if sp.is_control(i) or sp.is_unused(i) else sp.id_to_piece(i).replace(SPACE, " ").encode()

    return pa.array([" \u2047 ".encode() if sp.is_unknown(i) else written(i) for i in range(sp.get_piece_size())], pa.binary())


@lru_cache(maxsize=2)
def _encoder(model_path: str) -> UnitEncoder:
    pieces = load_pieces(model_path)
    return UnitEncoder(lambda units: [pieces.encode_unit(u) for u in units], np.int32, limit=300_000)


def transfer(pieces: Pieces, text: str, left: int, right: int) -> tuple[list, list, np.ndarray]:
    """A chunk's matrix between the pieces over its edges; `text` has context on both sides.

    The entry for (u, v) is 0 if a stable path leads from u over the left edge to v over the right
    edge, and minus infinity otherwise.  At `left` = 0 the text begins: the only state is (0, 0).
    """
    into = pieces.covering(text, left) if left else [(0, 0)]
    out = pieces.covering(text, right)
    matrix = np.full((len(into), len(out)), NEVER)
    # Where no piece can reach across, all paths meet; what follows is the same for all of them.
    inside = [] if pieces.crossing else [m.start() for m in re.finditer(f"(?<=[^{SPACE}\n])[{SPACE}\n]", text[left:right])]
    meet = next((left + m for m in inside if m > pieces.longest), None)
    rest = pieces.follow(text, left + inside[-1], None) if meet is not None else {}
    for i, (s, e) in enumerate(into):
        last = pieces.follow(text[:meet], e, text[s:e] or None)
        if meet is not None:
            last = rest if meet in last else {}
        for j, (a, b) in enumerate(out):
            if (a, b) == (s, e) or a in last and (last[a] is None or pieces.stable(last[a], text[a:b])):
                matrix[i, j] = 0.0
    return into, out, matrix


def cut_points(chunks: list[tuple[list, list, np.ndarray]]) -> list[int]:
    """Which state holds at each chunk's right edge, from the chunks' matrices in order."""
    ahead = [np.zeros((chunks[-1][2].shape[1], 1))]
    last_states = chunks[-1][1]
    end = max(e for _, e in last_states)
    ahead[0][[i for i, (_, e) in enumerate(last_states) if e != end]] = NEVER
    for _, _, matrix in reversed(chunks[1:]):
        ahead.append(maxplus(matrix, ahead[-1]))
    ahead.reverse()
    state, found = np.zeros((1, 1)), []
    for (_, _, matrix), onward in zip(chunks, ahead):
        state = maxplus(state, matrix)
        best = int(np.argmax(state[0] + onward[:, 0]))
        found.append(best)
        state = np.full_like(state, NEVER)
        state[0, best] = 0.0
    return found


def _cut_giants(giants: DataFrame, model_path: str, chunk_chars: int) -> DataFrame:
    """(_row, _part, _piece): giant texts cut at true piece boundaries, about `chunk_chars` apart."""
    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reach = load_pieces(model_path).longest
        for f in frames:
            for row, text in zip(f["_row"], f["_text"]):
                for k, lo in enumerate(range(0, len(text), chunk_chars)):
                    begin = max(0, lo - reach)
                    yield pd.DataFrame({"_row": [row], "_part": [k], "_lo": [lo], "_begin": [begin],
                                        "_window": [text[begin:lo + chunk_chars + reach]]})

    def matrices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = load_pieces(model_path)
        for f in frames:
            for r in f.itertuples(index=False):
                row, part, lo, begin, window = r
                into, out, m = transfer(pieces, window, lo - begin, min(len(window), lo - begin + chunk_chars))
                where = lambda states: [x + begin for s in states for x in s]
                yield pd.DataFrame({"_row": [row], "_part": [part], "_in": [where(into)], "_out": [where(out)],
                                    "_open": [np.flatnonzero(m == 0).tolist()]})

    def scan(f: pd.DataFrame) -> pd.DataFrame:
        f = f.sort_values("_part")
        chunks = []
        for into, out, opened in zip(f["_in"], f["_out"], f["_open"]):
            m = np.full((len(into) // 2, len(out) // 2), NEVER)
            m.ravel()[np.asarray(opened, int)] = 0.0
            chunks.append((into, [(int(a), int(b)) for a, b in zip(out[::2], out[1::2])], m))
        ends = [c[1][i][1] for c, i in zip(chunks, cut_points(chunks))]
        return pd.DataFrame({"_row": f["_row"], "_part": f["_part"], "_from": [0, *ends[:-1]], "_to": ends})

    windows = giants.mapInPandas(deal, "_row long, _part long, _lo long, _begin long, _window string")
    windows = windows.repartition("_row", "_part")
    states = windows.mapInPandas(matrices, "_row long, _part long, _in array<long>, _out array<long>, _open array<long>")
    cuts = states.groupBy("_row").applyInPandas(scan, "_row long, _part long, _from long, _to long")
    own = F.substring("_window", F.col("_from") - F.col("_begin") + 1, F.col("_to") - F.col("_from"))
    return windows.join(cuts, ["_row", "_part"]).select("_row", "_part", own.alias("_piece"))


def encode(docs: DataFrame, model_path: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Add `ids array<int>` to documents with a `text`; an earlier column of that name is replaced."""
    def run(text_column: str, keep: list[str]):
        def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces, encoder = load_pieces(model_path), _encoder(model_path)
            for batch in small_batches(batches, text_column, SLICE_BYTES):
                units = pieces.split(string_array(batch.column(text_column)))
                codes, ends = encoder.encode(units)
                ids = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(codes))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), ids], [*keep, "ids"])
        return encode_batches

    docs = docs.drop("ids")
    prefixed = F.when(F.length("text") > 0, F.concat(F.lit(SPACE), F.replace("text", F.lit(" "), F.lit(SPACE))))
    giant = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    schema = StructType([*docs.schema.fields, StructField("ids", ArrayType(IntegerType()))])
    short = docs.filter(~giant).withColumn("_text", prefixed).mapInArrow(run("_text", docs.columns), schema)

    checkpoint_base(docs.sparkSession)
    # Row numbers must not change if a part is computed again, so the giants are stored with them.
    giants = docs.filter(giant).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    parts = _cut_giants(giants.select("_row", prefixed.alias("_text")), model_path, chunk_chars)
    encoded = parts.mapInArrow(run("_piece", ["_row", "_part"]), "_row long, _part long, ids array<int>")
    whole = encoded.groupBy("_row").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("_part", "ids"))), lambda x: x["ids"])).alias("ids"))
    return short.unionByName(giants.join(whole, "_row").drop("_row"))


def decode(encoded: DataFrame, model_path: str, into: str = "decoded") -> DataFrame:
    """Add the text that `ids` stand for; NULL ids give NULL."""
    encoded = encoded.drop(into)
    keep = encoded.columns

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = written_pieces(model_path)
        for batch in (b.slice(lo, SLICE_ROWS) for b in batches for lo in range(0, max(b.num_rows, 1), SLICE_ROWS)):
            ids = batch.column("ids")
            flat = written.take(ids.flatten())
            sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), flat)
            joined = pc.binary_join(lists, b"")
            try:
                texts = joined.cast(pa.string())
            except pa.ArrowInvalid:  # ids that end inside a character
                texts = pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.string())
            texts = pc.utf8_slice_codeunits(texts, 1)  # without the space that encoding puts before a text
            texts = pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), texts], [*keep, into])

    return encoded.mapInArrow(decode_batches, StructType([*encoded.schema.fields, StructField(into, StringType())]))
