"""Find documents that quote benchmark items, even with small changes.

Benchmark texts are cut into overlapping passages, one from every eighth byte, so a verbatim excerpt
of a passage's length or more holds one within the allowed edits wherever it begins.  By the q-gram
lemma, a text region within k edits of a passage of length m shares at least m - q + 1 - k * q of its
q-grams, all near one diagonal (position in the text less position in the benchmark).  So shared
q-grams are counted in overlapping bands of diagonals, passages that reach the bound in a band are
kept, and a banded alignment of the passage with that region tells the true number of edits.

Texts are compared in lower case, with anything but letters and digits as single spaces, as UTF-8
bytes.  Whole texts are searched.  NULL and empty texts quote nothing.  Items shorter than q
bytes after this are ignored, and items shorter than a passage are one passage.

Items under 50 bytes, such as a name that answers a question, occur in many texts that don't quote them.
So they count only where they are a whole line or sentence of the document, or several in a row, again
with a share of edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifebook.llm.textunits import small_batches, string_array

Q = 8
PASSAGE, STRIDE = 96, 8
MAX_EDITS = 0.08
# Items with fewer bytes must be whole lines or sentences.
SHORT = 50
BAND = 16
# Passages that are aligned with their regions at once.
ALIGNED = 20_000
FILTER_BITS = 22
# Benchmark text of one pass over the documents; a larger benchmark takes several passes.
PASS_BYTES = 32 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def plain(texts: pa.StringArray) -> pa.StringArray:
    return pc.ascii_trim(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+", " "), characters=" ")


def sentences(texts: pa.StringArray) -> pa.StringArray:
    """Plain texts with a line feed in place of the space where a line or sentence ends."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), r"[.!?…]+\pP*\s|[。！？؟।\r\x{2028}\x{2029}]", "\n")
    texts = pc.replace_substring_regex(texts, r"[^\pL\pM\pN\n]+", " ")
    return pc.ascii_trim(pc.replace_substring_regex(texts, r" ?\n[ \n]*", "\n"), characters=" \n")


def grams(data: np.ndarray) -> np.ndarray:
    """Every run of 8 bytes as one number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(data) - Q + 1, "<u8", np.ascontiguousarray(data), strides=(1,))


def _slot(values: np.ndarray) -> np.ndarray:
    return ((values * _MIX) >> np.uint64(64 - FILTER_BITS)).astype(np.int32)


@dataclass
class ShortItems:
    """Items that are looked for as whole lines or sentences.

    An item with k edits allowed is cut into k + 1 pieces, one of which a quote leaves as it is and moves by k
    bytes at most.  So the first 6 bytes of each piece, with the places where they may stand, lead to the item.
    """

    text: np.ndarray      # a row per item, between END marks
    size: np.ndarray
    item: np.ndarray      # number of each one's item
    key: np.ndarray       # sorted: 6 bytes and their place in a sentence; the row in `text` stands beside them
    owner: np.ndarray

    END, MARKS, MOST = 10, 4, int(MAX_EDITS * (SHORT - 1))

    @classmethod
    def build(cls, parts: list[bytes], numbers: list[int]) -> ShortItems:
        keys = []
        for n, part in enumerate(parts):
            edits = int(MAX_EDITS * len(part))
            for piece in range(edits + 1):
                at = piece * len(part) // (edits + 1)
                keys += [(int.from_bytes(part[at:at + 6], "little") | to << 48, n) for to in range(max(0, at - edits), at + edits + 1)]
        keys.sort()
        return cls(cls.framed(parts), np.array([len(p) for p in parts], np.int64), np.array(numbers, np.int64),
                   np.array([k for k, _ in keys], np.uint64), np.array([n for _, n in keys], np.int64))

    @classmethod
    def framed(cls, parts: list[bytes]) -> np.ndarray:
        mark = bytes([cls.END]) * cls.MARKS
        width = SHORT + cls.MOST + 2 * cls.MARKS
        return np.frombuffer(b"".join((mark + p + mark).ljust(width, b"\0") for p in parts), np.uint8).reshape(len(parts), width)

    def find(self, texts: pa.StringArray) -> Iterator[tuple[int, int, int, int]]:
        """(row, item number, start in the plain text, edits) of every quote."""
        if not len(self.size):
            return
        texts = sentences(texts)
        data = b"\n".join(texts.cast(pa.binary()).to_pylist())
        codes = np.frombuffer(data + bytes(Q), np.uint8)
        breaks = np.flatnonzero(codes[:len(data)] == self.END)
        starts, stops = np.append(0, breaks + 1), np.append(breaks, len(data))
        spans, sizes, longest = [], [], int(self.size.max()) + self.MOST
        for more in range(longest + 1):  # one sentence, two in a row, and so on
            size = stops[more:] - starts[:len(starts) - more]
            fits = size <= longest
            if not fits.any():
                break
            spans.append(starts[:len(starts) - more][fits])
            sizes.append(size[fits])
        if not spans:
            return
        span, size = np.concatenate(spans), np.concatenate(sizes)
        every = grams(codes) & np.uint64((1 << 48) - 1)
        pairs = []
        for at in range(longest - 5):
            reach = np.flatnonzero(size >= at + 6)
            keys = every[span[reach] + at] | np.uint64(at << 48)
            lo, hi = (np.searchsorted(self.key, keys, side) for side in ("left", "right"))
            count = hi - lo
            owner = self.owner[np.repeat(lo - np.cumsum(count) + count, count) + np.arange(count.sum())]
            place = np.repeat(reach, count)
            near = np.abs(size[place] - self.size[owner]) <= (MAX_EDITS * self.size[owner]).astype(np.int64)
            pairs.append(place[near] * len(self.size) + owner[near])
        place, owner = np.divmod(np.unique(np.concatenate(pairs)), len(self.size))
        lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(lengths + 1)
        row = np.searchsorted(ends, span[place], "right")
        inside = span[place] + size[place] < ends[row]
        place, owner, row = place[inside], owner[inside], row[inside]
        for lo in range(0, len(place), ALIGNED):
            p, o = place[lo:lo + ALIGNED], owner[lo:lo + ALIGNED]
            found = self.framed([data[a:a + n].replace(b"\n", b" ") for a, n in zip(span[p].tolist(), size[p].tolist())])
            regions = np.pad(found.astype(np.int16), ((0, 0), (self.MOST, self.MOST + 1)), constant_values=-1)
            changes = banded_edits(self.text[o].astype(np.int16), self.size[o] + 2 * self.MARKS, regions)
            for k in np.flatnonzero(changes <= (MAX_EDITS * self.size[o]).astype(np.int64)).tolist():
                r = int(row[lo + k])
                yield r, int(self.item[o[k]]), int(span[p[k]] - ends[r] + lengths[r] + 1), int(changes[k])


@dataclass
class Passages:
    """Benchmark passages with an index of the q-grams of the texts that they are cut from."""

    items: list
    data: np.ndarray      # all texts joined
    gram: np.ndarray      # sorted q-grams; their places in `data` stand beside them
    place: np.ndarray
    seen: np.ndarray      # a quick filter: False means that no text has the q-gram
    start: np.ndarray     # of each passage: place in `data`, length, and number of its item
    size: np.ndarray
    item: np.ndarray
    short: ShortItems

    @classmethod
    def build(cls, items: list, texts: list[str | None]) -> Passages:
        numbers: dict[object, int] = {}
        parts, found, places, starts, sizes, owners = [], [], [], [], [], []
        short, short_items, end = [], [], 0
        for item, text in zip(items, plain(string_array(pa.array(texts, pa.string()))).to_pylist()):
            data = np.frombuffer(text.encode(), np.uint8)
            if len(data) < Q:
                continue
            number = numbers.setdefault(item, len(numbers))
            if len(data) < SHORT:
                short.append(data.tobytes())
                short_items.append(number)
                continue
            last = max(0, len(data) - PASSAGE)
            cut = np.append(np.arange(0, last, STRIDE), last)
            parts.append(data)
            found.append(grams(data))
            places.append(end + np.arange(len(found[-1])))
            starts.append(end + cut)
            sizes.append(np.full(len(cut), min(len(data), PASSAGE)))
            owners.append(np.full(len(cut), number))
            end += len(data)
        join = lambda arrays, kind: np.concatenate(arrays) if arrays else np.zeros(0, kind)
        gram = join(found, np.uint64)
        order = np.argsort(gram, kind="stable")
        seen = np.zeros(1 << FILTER_BITS, bool)
        seen[_slot(gram)] = True
        return cls(list(numbers), join(parts, np.uint8), gram[order], join(places, np.int64)[order], seen,
                   join(starts, np.int64), join(sizes, np.int64), join(owners, np.int64), ShortItems.build(short, short_items))

    @cached_property
    def edits(self) -> np.ndarray:
        return (MAX_EDITS * self.size).astype(np.int64)

    @cached_property
    def needed(self) -> np.ndarray:
        return self.size - Q + 1 - self.edits * Q


def banded_edits(passages: np.ndarray, sizes: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """For each row, the fewest edits that turn the first `sizes` bytes of a passage into some part of its region.

    Only as many diagonals are looked at as a region is longer than a passage.
    """
    width = regions.shape[1] - passages.shape[1]
    steps = np.arange(width, dtype=np.int16)
    row = np.zeros((len(passages), width), np.int16)
    for i in range(passages.shape[1]):
        best = row + (regions[:, i:i + width] != passages[:, i:i + 1])
        best[:, :-1] = np.minimum(best[:, :-1], row[:, 1:] + 1)
        row = np.where((i < sizes)[:, None], np.minimum.accumulate(best - steps, axis=1) + steps, row)
    return row.min(axis=1).astype(np.int64)


def _dense(at: np.ndarray, least: int, span: int) -> np.ndarray:
    """Which of the sorted positions lie in some stretch of `span` that holds at least `least` of them."""
    mark = np.zeros(len(at) + 1, np.int64)
    if len(at) >= least:
        first = np.flatnonzero(at[least - 1:] - at[:len(at) - least + 1] <= span)
        np.add.at(mark, first, 1)
        np.add.at(mark, first + least, -1)
    return np.cumsum(mark[:-1]) > 0


def _candidates(keys: np.ndarray, index: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(band, passage, shared q-grams) where a band shares enough; `keys` are sorted, band * benchmark size + place."""
    keys = keys[_dense(keys, int(index.needed.min()), PASSAGE - Q)]
    band, place = np.divmod(keys, len(index.data))
    # Each shared q-gram lies in a run of passages; those that an earlier one of the band lies in are known.
    low = np.searchsorted(index.start + index.size - Q, place, "left")
    high = np.searchsorted(index.start, place, "right")
    follows = np.append(False, band[1:] == band[:-1])[:len(band)]
    low = np.where(follows, np.maximum(low, np.roll(high, 1)), low)
    count = np.maximum(high - low, 0)
    passage = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    band = np.repeat(band, count)
    first = band * len(index.data) + index.start[passage]
    shared = np.searchsorted(keys, first + index.size[passage] - Q, "right") - np.searchsorted(keys, first, "left")
    enough = shared >= index.needed[passage]
    return band[enough], passage[enough], shared[enough]


def find(texts: pa.StringArray, index: Passages) -> list[tuple[int, int, int, int]]:
    """(row, item number, start in the plain text, edits) of the quotes: the closest one per row and item."""
    closest: dict[tuple[int, int], tuple[int, int]] = {}
    for row, item, start, edits in chain(_find_passages(texts, index), index.short.find(texts)):
        closest[row, item] = min(closest.get((row, item), (edits, start)), (edits, start))
    return [(row, item, start, edits) for (row, item), (edits, start) in closest.items()]


def _find_passages(texts: pa.StringArray, index: Passages) -> list[tuple[int, int, int, int]]:
    if not len(index.gram) or not len(texts):
        return []
    texts = plain(texts)
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    data = np.frombuffer(pc.binary_join(pa.array([texts.cast(pa.binary()).to_pylist()], pa.list_(pa.binary())), b"")[0].as_py(), np.uint8)
    every = grams(data)
    hits = np.concatenate([lo + np.flatnonzero(index.seen[_slot(every[lo:lo + (1 << 20)])])
                           for lo in range(0, max(len(every), 1), 1 << 20)])
    hits = hits[_dense(hits, int(index.needed.min()), PASSAGE + int(index.edits.max()))]
    lo, hi = (np.searchsorted(index.gram, every[hits], side) for side in ("left", "right"))
    count = hi - lo
    position = np.repeat(hits, count)
    place = index.place[np.repeat(lo - np.cumsum(count) + count, count) + np.arange(count.sum())]
    row = np.searchsorted(ends, position, "right")
    inside = position + Q <= ends[row]
    position, place, row = position[inside], place[inside], row[inside]
    # Rows are set apart, so that a passage's place on a diagonal tells the row too; no diagonal is negative.
    gaps = (np.arange(len(ends)) + 1) * (PASSAGE + 2 * BAND)
    diagonal = position + gaps[row] - place + len(index.data)
    # Bands overlap by half, so that any BAND / 2 neighbouring diagonals lie together in one of them.
    likely = []
    for shift in (0, BAND // 2):
        band, passage, shared = _candidates(np.sort((diagonal + shift) // BAND * len(index.data) + place), index)
        likely.append((band * BAND - shift - len(index.data) + index.start[passage], passage, shared))
    start, passage, shared = (np.concatenate(x) for x in zip(*likely))
    row = np.searchsorted(ends - lengths + gaps, start + PASSAGE + BAND, "right") - 1
    start -= gaps[row]
    # Every edit costs at most Q shared q-grams.
    least = np.maximum(0, -(-(index.size[passage] - Q + 1 - shared) // Q))
    own = row * len(index.items) + index.item[passage]
    order = np.lexsort((start, least, own))
    row, start, passage, least, own = (x[order] for x in (row, start, passage, least, own))
    pairs, first, pair = np.unique(own, return_index=True, return_inverse=True)
    rank = np.arange(len(own)) - first[pair]
    closest, where = np.full(len(pairs), PASSAGE), np.zeros(len(pairs), np.int64)
    done, step = 0, 1
    while True:  # the likeliest passages first; the others only if they may be closer
        left = np.flatnonzero((rank >= done) & (least < closest[pair]))
        if not len(left):
            break
        now = left[rank[left] < done + step]
        for lo in range(0, len(now), ALIGNED):
            part = now[lo:lo + ALIGNED]
            changes = _aligned(data, (ends - lengths)[row[part]], ends[row[part]], start[part], passage[part], index)
            good = changes <= index.edits[passage[part]]
            for k, n in zip(part[good].tolist(), changes[good].tolist()):
                if n < closest[pair[k]]:
                    closest[pair[k]], where[pair[k]] = n, max(0, start[k] - (ends - lengths)[row[k]] - index.edits[passage[k]])
        done, step = done + step, 2 * step
    found = np.flatnonzero(closest < PASSAGE)
    return list(zip((pairs[found] // len(index.items)).tolist(), (pairs[found] % len(index.items)).tolist(),
                    where[found].tolist(), closest[found].tolist()))


def _aligned(data: np.ndarray, low: np.ndarray, high: np.ndarray, start: np.ndarray, passage: np.ndarray, index: Passages) -> np.ndarray:
    """Edits between passages and the texts, from `low` to `high` in `data`, around the places where bands meet them."""
    reach = int(index.edits.max())
    at = (start - reach)[:, None] + np.arange(PASSAGE + BAND + 2 * reach)
    regions = np.where((at >= low[:, None]) & (at < high[:, None]), data[np.clip(at, 0, len(data) - 1)], np.int16(-1))
    at = index.start[passage][:, None] + np.arange(PASSAGE)
    return banded_edits(index.data[np.minimum(at, len(index.data) - 1)].astype(np.int16), index.size[passage], regions)


def _passes(docs: DataFrame, benchmark: DataFrame, item: str):
    """The benchmark's passages, broadcast part by part so that each part has a bounded size."""
    items = benchmark.filter(F.length("text") > 0).select(F.col(item).alias("item"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // PASS_BYTES
    for k in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).collect()
        rows.sort(key=lambda r: (r["item"] is not None, r["item"], r["text"]))
        yield docs.sparkSession.sparkContext.broadcast(Passages.build([r["item"] for r in rows], [r["text"] for r in rows]))


def find_quotes(docs: DataFrame, benchmark: DataFrame, item: str = "item_id") -> DataFrame:
    """(doc_id, item, start, edits): one row for each document and benchmark item that it quotes.

    `start` is near the quote's place in the document's plain text, `edits` the passage's changes.
    """
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {item} {benchmark.schema[item].dataType.simpleString()}"

    def over(sent):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                found = find(string_array(batch.column("text")), sent.value)
                rows = pa.array([f[0] for f in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), pa.array([sent.value.items[f[1]] for f in found]).cast(kind),
                     pa.array([f[2] for f in found], pa.int64()), pa.array([f[3] for f in found], pa.int32())],
                    ["doc_id", item, "start", "edits"])
        return run

    from pyspark.sql.pandas.types import to_arrow_type
    kind = to_arrow_type(benchmark.schema[item].dataType)
    parts = [docs.select("doc_id", "text").mapInArrow(over(sent), f"{kinds}, start long, edits int")
             for sent in _passes(docs, benchmark, item)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def remove_quoting(docs: DataFrame, benchmark: DataFrame, item: str = "item_id") -> DataFrame:
    """The documents that quote no benchmark item, unchanged."""
    def without(sent):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[f[0] for f in find(string_array(batch.column("text")), sent.value)]] = False
                yield batch.filter(pa.array(keep))
        return run

    for sent in _passes(docs, benchmark, item):
        docs = docs.mapInArrow(without(sent), docs.schema)
    return docs
