"""Link documents whose sets of word n-grams are nearly the same, and group them.

Words are what stands between white space (space, tab, line feed to carriage return), with A-Z in lower
case.  A document's set holds its distinct runs of five words; a shorter document is one run.  Two
documents link if 100 * |intersection| >= `percent` * |union|.

Work goes in three steps.
1. Documents with equal sets become one entry.
2. Min-hash bands put entries that may link into one neighbourhood.  Two entries at a similarity of 0.8
   miss each other in all bands less than once in a million times.
3. In each neighbourhood a signature tree finds the links.  A node holds the combined bitmap of the
   documents under it and the range of their set sizes; two nodes are compared further only if sizes
   and shared bits leave room for a link.  Sets themselves decide at the end.

A neighbourhood of any size is dealt out in groups of bounded size, see `_linked`.  NULL and empty texts
have an empty set and link with nothing, and so does a NULL doc_id.  Every row is compared by itself, known
by a number, so a doc_id may have several texts; in groups of doc_ids these count as linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifebook.functions.graph import connected_components
from lifebook.llm.textunits import UnitEncoder, small_batches, string_array
from lifebook.session import checkpoint_base

WORDS = 5
BANDS, PER_BAND = 27, 4
# Documents of a neighbourhood that are compared with each other in one group.
GROUP = 1_000
# Documents, about, that one task takes at once.
TASK_DOCS = 2_000
LEAF, FANOUT = 16, 8
_ODD = np.random.default_rng(5).integers(1, 1 << 62, BANDS * PER_BAND + 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_encoder() -> UnitEncoder:
    return UnitEncoder(lambda words: [[xxhash.xxh3_64_intdigest(w)] if w else [] for w in words], np.uint64)


def shingle_sets(texts: pa.StringArray, encoder: UnitEncoder) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, ends): the distinct n-grams of every text, ascending, and where each text's end."""
    codes, ends = encoder.encode(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    sets, lo = [], 0
    for hi in ends:
        words = codes[lo:hi]
        n = min(WORDS, len(words))
        runs = np.full(len(words) - n + 1 if n else 0, n, np.uint64)
        for k in range(n):
            runs = (runs ^ words[k:len(words) - n + 1 + k]) * _STEP
            runs ^= runs >> np.uint64(29)
        sets.append(np.unique(runs))
        lo = hi
    return np.concatenate(sets) if sets else codes, np.cumsum([len(s) for s in sets], dtype=np.int64)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, identity and band keys of each document's set."""
    encoder = word_encoder()
    for batch in small_batches(batches):
        flat, ends = shingle_sets(string_array(batch.column("text")), encoder)
        sizes = np.diff(ends, prepend=0)
        full = np.flatnonzero(sizes)
        starts = (ends - sizes)[full]
        out = np.zeros((len(sizes), 2), np.uint64)
        bands = np.zeros((len(full), BANDS), np.uint64)
        if len(full):
            for k in range(2):
                mixed = flat * _ODD[-1 - k]
                out[full, k] = np.add.reduceat(mixed ^ mixed >> np.uint64(31), starts)
            for k in range(BANDS * PER_BAND):
                least = np.minimum.reduceat(flat * _ODD[k], starts)
                bands[:, k // PER_BAND] = (bands[:, k // PER_BAND] ^ least) * _STEP + np.uint64(k // PER_BAND)
        offsets = np.append(0, np.cumsum((sizes > 0) * BANDS)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("_row"), pa.array(sizes), *(pa.array(out[:, k].view(np.int64)) for k in range(2)),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64)))],
            ["doc_id", "_row", "n_shingles", "_key1", "_key2", "_bands"])


def _first_of_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From rows sorted by band: links of each entry with the first one of its band."""
    band, first = None, None
    for f in frames:
        bands, entries = f["band"].to_numpy(), f["entry"].to_numpy()
        if not len(f):
            continue
        new = np.append(bands[0] != band, bands[1:] != bands[:-1])
        at = np.maximum.accumulate(np.where(new, np.arange(len(f)), -1))
        heads = np.where(at >= 0, entries[at], first if first is not None else 0)
        band, first = bands[-1], heads[-1]
        linked = pd.DataFrame({"a": heads, "b": entries})
        yield linked[linked["a"] != linked["b"]].drop_duplicates()


class SignatureTree:
    """Bitmaps and size ranges over documents in order of set size."""

    def __init__(self, sets: list[np.ndarray]):
        self.order = np.argsort([len(s) for s in sets], kind="stable")
        self.sets = [sets[i] for i in self.order]
        sizes = np.array([len(s) for s in self.sets])
        bits = int(np.clip(2 ** np.ceil(np.log2(4 * sizes.max())), 256, 1 << 17))
        maps = np.zeros((len(sizes), bits), bool)
        for row, s in zip(maps, self.sets):
            row[(s & np.uint64(bits - 1)).astype(np.int64)] = True
        # N-grams that share a bit with another one of their document may be shared without showing.
        hidden = sizes - maps.sum(axis=1)
        self.levels = [(np.packbits(maps, axis=1), sizes, sizes, hidden)]
        for width in self._widths():
            maps_, low, high, hidden = self.levels[-1]
            cut = np.arange(0, len(low), width)
            self.levels.append((np.bitwise_or.reduceat(maps_, cut), np.minimum.reduceat(low, cut),
                                np.maximum.reduceat(high, cut), np.maximum.reduceat(hidden, cut)))

    def _widths(self) -> Iterator[int]:
        n, width = len(self.sets), LEAF
        while n > 1:
            yield width
            n, width = -(-n // width), FANOUT

    def roomy(self, level: int, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
        """Which pairs of nodes could hold a link, by their sizes and the most that they can share."""
        maps, low, high, hidden = self.levels[level]
        shared = np.bitwise_count(maps[x] & maps[y]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[x], hidden[y])
        sizes = (100 * high[x] >= percent * low[y]) & (100 * high[y] >= percent * low[x])
        return sizes & ((100 + percent) * shared >= percent * (low[x] + low[y]))

    def components(self, percent: int) -> np.ndarray:
        """For each document the first one, in the order given, that links lead to."""
        root = np.arange(len(self.sets))
        pairs = [(len(self.levels) - 1, np.zeros(1, int), np.zeros(1, int))]
        while pairs:
            level, x, y = pairs.pop()
            keep = self.roomy(level, x, y, percent)
            x, y = x[keep], y[keep]
            if not level:
                for i, j in zip(x.tolist(), y.tolist()):
                    if root[i] != root[j] and self._linked(i, j, percent):
                        root[root == max(root[i], root[j])] = min(root[i], root[j])
                continue
            width, below = (LEAF if level == 1 else FANOUT), len(self.levels[level - 1][1])
            for i, j in zip(x.tolist(), y.tolist()):
                a = np.arange(i * width, min(below, (i + 1) * width))
                b = np.arange(j * width, min(below, (j + 1) * width))
                p, q = (m.ravel() for m in np.meshgrid(a, b, indexing="ij"))
                new = p < q if level == 1 else p <= q
                if level == 1:  # documents that are linked already needn't be compared
                    new &= root[p] != root[q]
                if new.any():
                    pairs.append((level - 1, p[new], q[new]))
        first = np.full(len(root), len(root))
        np.minimum.at(first, root, self.order)
        out = np.empty(len(root), int)
        out[self.order] = first[root]
        return out

    def _linked(self, i: int, j: int, percent: int) -> bool:
        a, b = self.sets[i], self.sets[j]
        at = np.searchsorted(b, a)
        shared = int((b[np.minimum(at, len(b) - 1)] == a).sum())
        return 100 * shared >= percent * (len(a) + len(b) - shared)


def _linked(dealt: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that join the documents of each `place` as all their links would."""
    def compare(f: pd.DataFrame) -> pd.DataFrame:
        out, encoder = [], word_encoder()
        for _, g in f.groupby("place", sort=False):
            g = g.sort_values("entry")
            if len(g) > 1:
                flat, ends = shingle_sets(pa.array(g["text"], pa.string()), encoder)
                ids = g["entry"].to_numpy()
                root = SignatureTree(np.split(flat, ends[:-1])).components(percent)
                out.append(pd.DataFrame({"a": ids, "b": ids[root]}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    shards = F.lit(max(1, dealt.count() // TASK_DOCS))
    return dealt.groupBy(F.pmod(F.xxhash64("place"), shards).alias("shard")).applyInPandas(compare, "a long, b long").filter("a != b")


def _numbered(docs: DataFrame) -> DataFrame:
    """`docs` with a number for each row, stored so that it stays the same."""
    checkpoint_base(docs.sparkSession)
    return docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()


def group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of `docs` (doc_id, text).

    `component_id` is the smallest doc_id that links lead to.
    """
    profiles, member, links = _row_links(_numbered(docs.select("doc_id", "text")), percent)
    # From rows to doc_ids: rows with equal sets, linked rows, and the texts that a repeated doc_id has.
    first = member.groupBy("entry").agg(F.min("doc_id").alias("first")).checkpoint()
    across = links.join(first.select(F.col("entry").alias("a"), F.col("first").alias("x")), "a").join(
        first.select(F.col("entry").alias("b"), F.col("first").alias("y")), "b").select("x", "y")
    own = member.join(first, "entry").filter("doc_id != first").select("doc_id", "first")
    linked = connected_components(across.union(own).toDF("a", "b"))
    out = profiles.select("doc_id", "n_shingles").join(linked, profiles["doc_id"] == linked["node"], "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _row_links(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Profiles of all rows, the entry (first row with an equal set) of each filled row, and links (a, b) of entries."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "_row", "text")
    profiles = docs.mapInArrow(
        _profiles, "doc_id long, _row long, n_shingles long, _key1 long, _key2 long, _bands array<long>").checkpoint()
    same = ["_key1", "_key2", "n_shingles"]
    filled = profiles.filter("n_shingles > 0 and doc_id is not null")
    entries = filled.groupBy(*same).agg(F.min("_row").alias("entry"), F.first("_bands").alias("_bands")).checkpoint()

    bands = entries.select("entry", F.explode("_bands").alias("band"))
    near = bands.repartition("band").sortWithinPartitions("band", "entry").mapInPandas(_first_of_runs, "a long, b long")
    # An entry is linked to the lowest of its bands' first ones only, and those to each other, which joins the same.
    lowest = near.groupBy("b").agg(F.min("a").alias("low"), F.collect_set("a").alias("firsts")).checkpoint()
    near = lowest.select(F.col("low").alias("a"), "b").union(lowest.select(F.col("low").alias("a"), F.explode("firsts").alias("b")).distinct())
    hoods = connected_components(near).withColumnRenamed("node", "entry").withColumnRenamed("component", "hood")
    texts = docs.join(hoods, docs["_row"] == hoods["entry"]).select("entry", "hood", "text").checkpoint()

    # Each group of a neighbourhood also gets the neighbourhood's first document.  What is linked with that
    # one needs no more comparing; every other document then meets all groups of its neighbourhood.
    sizes = texts.groupBy("hood").agg(F.ceil(F.count(F.lit(1)) / GROUP).cast("int").alias("groups")).checkpoint()
    dealt = texts.join(sizes, "hood").withColumn("own", F.pmod(F.xxhash64("entry"), "groups").cast("int"))
    every = F.sequence(F.lit(0), F.col("groups") - 1)
    where = F.explode(F.when(F.col("entry") == F.col("hood"), every).otherwise(F.array("own")))
    place = F.struct("hood", "group", F.lit(-1).alias("with"))
    links = _linked(dealt.withColumn("group", where).select(F.xxhash64(place).alias("place"), "entry", "text"), percent).checkpoint()
    if not sizes.filter("groups > 1").isEmpty():
        links = links.union(_across(dealt.filter("groups > 1"), links, percent))

    member = filled.join(entries.select(*same, "entry"), same).select("doc_id", "_row", "entry").checkpoint()
    return profiles, member, links


def _across(dealt: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links of split neighbourhoods that their groups alone don't show."""
    groups = connected_components(links)
    known = dealt.join(groups, dealt["entry"] == groups["node"], "left")
    rest = known.withColumn("loose", F.coalesce(F.col("component") != F.col("hood"), F.col("entry") != F.col("hood"))).drop("node")
    rest = rest.select("hood", "entry", "text", "groups", "own", "loose").checkpoint()
    loose = rest.filter("loose").groupBy("hood").agg(F.ceil(F.count(F.lit(1)) / GROUP).cast("int").alias("parts"))
    rest = rest.join(loose, "hood").withColumn("part", F.pmod(F.xxhash64("entry", F.lit(1)), "parts").cast("int"))
    # A part of the loose documents meets each group: it goes to all groups, and each group to all parts.
    to_groups = rest.filter("loose").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    to_parts = rest.withColumn("group", F.col("own")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    columns = [F.xxhash64("hood", "group", "part").alias("place"), "entry", "text"]
    return _linked(to_groups.select(*columns).union(to_parts.select(*columns)), percent)


def keep_first(docs: DataFrame, percent: int = 80) -> DataFrame:
    """`docs` without the rows that another one of their group stands for: the one with the smallest doc_id stays.

    Rows without a doc_id stay.  Different texts of one doc_id stay or go each by itself.
    """
    docs = _numbered(docs)
    _, member, links = _row_links(docs, percent)
    linked = connected_components(links)
    grouped = member.join(linked, member["entry"] == linked["node"], "left").select(
        "doc_id", "_row", F.coalesce("component", "entry").alias("component")).checkpoint()
    first = grouped.groupBy("component").agg(F.min(F.struct("doc_id", "_row"))["_row"].alias("first")).checkpoint()
    gone = grouped.join(first, "component").filter("_row != first").select(F.col("_row").alias("_gone"))
    return docs.join(gone, docs["_row"] == gone["_gone"], "left_anti").drop("_row")
