"""Link embeddings with the same label that point almost the same way.

Iterative quantisation learns, from a bounded sample, rotations after which the signs of a vector's
coordinates make a balanced binary code.  The code is cut into parts; each part is the key of a hash
table.  Two close vectors differ in few bits, so they nearly always share a whole part and meet in
some table, where the original vectors decide in double precision.  A pair counts in the first table
in which it meets.  Codes are taken around the vectors' mean, which sets close vectors apart the more,
the more all of them share a direction; so the number of tables is measured on the sample.

Equal vectors with equal labels are one entry with a number of copies.  Tables' buckets are dealt out
in blocks, so none of them has to fit in one task.  Vectors that are NULL, zero or hold a NULL or
non-finite component, and vectors without a label, link with nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifebook.functions.graph import connected_components
from lifebook.session import checkpoint_base

# Vectors that the rotations are learnt from.
SAMPLE = 10_000
# Chance that a pair just at the threshold meets in no table.
MISS = 0.001
# Tables above which codes get shorter instead.
MOST_TABLES = 64
# Vectors of a bucket that one task compares with as many others.
BLOCK = 2_000
# Rows, about, that one task takes at once.
TASK_ROWS = 20_000


def quantise(sample: np.ndarray, bits: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection) of a code with at least `bits` bits: repeated rotations of the principal axes."""
    dim = sample.shape[1]
    mean = sample.mean(axis=0) if len(sample) else np.zeros(dim)
    axes = np.linalg.eigh((sample - mean).T @ (sample - mean))[1]
    points, parts = (sample - mean) @ axes, []
    for seed in range(-(-bits // dim)):
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(points @ rotation >= 0, 1.0, -1.0).T @ points)
            rotation = (u @ v).T
        parts.append(axes @ rotation)
    return mean, np.hstack(parts)[:, :bits]


def table_shape(vectors: int, min_cosine: float) -> tuple[int, int]:
    """(tables, bits of each) if the mean is zero: buckets get narrower as vectors get more, and tables more in turn.

    A few vectors share one bucket.
    """
    if vectors <= 250:
        return 1, 0
    width = int(np.clip(np.ceil(np.log2(max(vectors, 1) / 250)), 8, 24))
    meet = (1 - np.arccos(min_cosine) / np.pi) ** width
    return int(np.ceil(np.log(MISS) / np.log(1 - meet))), width


def fitted_tables(sample: np.ndarray, vectors: int, min_cosine: float) -> tuple[int, int, np.ndarray, np.ndarray]:
    """(tables, bits of each, mean, projection) with which pairs just at the threshold are missed less than MISS.

    Each vector of the sample gets a partner at exactly that cosine, and what counts is how many of them meet.
    """
    tables, width = table_shape(vectors, min_cosine)
    aside = np.random.default_rng(0).normal(size=sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    partners = min_cosine * sample + np.sqrt(1 - min_cosine ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    mean, axes = quantise(sample, max(1, tables * width))
    while width:
        if axes.shape[1] < tables * width:
            axes = quantise(sample, tables * width)[1]
        missed = np.ones(len(sample), bool)
        for lo in range(0, tables * width, width):
            part = axes[:, lo:lo + width]
            missed &= (((sample - mean) @ part >= 0) != ((partners - mean) @ part >= 0)).any(axis=1)
        if missed.mean() < MISS:
            break
        if tables < MOST_TABLES:
            tables = min(MOST_TABLES, tables + max(1, tables // 2))
        else:
            width -= 1
    return tables if width else 1, width, mean, axes[:, :tables * width]


def _unit(vectors) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def links_in_bucket(x: np.ndarray, y: np.ndarray, cx: np.ndarray, cy: np.ndarray, table: int, least: float) -> np.ndarray:
    """Which pairs of unit vectors of x and y are close enough and didn't meet in an earlier table."""
    close = x @ y.T >= least
    i, j = np.nonzero(close)
    earlier = (cx[i, :table] == cy[j, :table]).any(axis=1)
    close[i[earlier], j[earlier]] = False
    return close


def link(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """One row per row of `vectors` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    `n_links` counts the other vectors within `min_cosine`, `component_id` is the smallest vec_id that
    links lead to, and a vector is kept if that is itself.
    """
    spark = vectors.sparkSession
    checkpoint_base(spark)
    numbers = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & F.forall(numbers, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
              & F.exists(numbers, lambda v: v != 0))
    rows = vectors.select("vec_id", "label", numbers.alias("_vector"), F.coalesce(usable, F.lit(False)).alias("_usable"))
    key = F.when(F.col("_usable"), F.struct(F.xxhash64("label", "_vector").alias("h"), F.hash("_vector", "label").alias("g")))
    rows = rows.withColumn("_key", key)
    entries = rows.filter("_usable").groupBy("_key").agg(
        F.min("vec_id").alias("entry"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("_vector").alias("_vector")).checkpoint()
    sizes = entries.groupBy(F.size("_vector").alias("dim")).count().collect()

    found = []
    for size in sizes:  # vectors of different length can't be compared
        found.append(_links(entries.filter(F.size("_vector") == size["dim"]), size["count"], min_cosine))
    if not found:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = links.checkpoint()
    groups = connected_components(links.filter("entry != root").select(F.col("entry").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("entry").agg(F.sum("n").alias("n"))
    known = entries.select("_key", "entry", "copies").join(counted, "entry", "left").join(
        groups.withColumnRenamed("node", "entry"), "entry", "left")
    known = known.select("_key", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"),
                         F.coalesce("component", "entry").alias("component")).checkpoint()
    out = rows.select("vec_id", "_key").join(known, "_key", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def _links(entries: DataFrame, count: int, min_cosine: float) -> DataFrame:
    """(entry, n, root): links of an entry to others found in one bucket, and the smallest entry they lead to there."""
    spark = entries.sparkSession
    sample = entries.orderBy(F.xxhash64("entry"), "entry").limit(SAMPLE).select("_vector").collect()
    tables, width, *code = fitted_tables(_unit([r[0] for r in sample]), count, min_cosine)
    sent = spark.sparkContext.broadcast(code)

    def encode(frames):
        mean, axes = sent.value
        for f in frames:
            if len(f):
                bits = ((_unit(f["_vector"]) - mean) @ axes >= 0).reshape(len(f), tables, width)
                f["codes"] = list((bits @ (1 << np.arange(width))).astype(np.int32))
                yield f

    label = entries.schema["label"].dataType.simpleString()
    coded = entries.select("entry", "copies", "label", "_vector").mapInPandas(
        encode, f"entry long, copies long, label {label}, _vector array<double>, codes array<int>").checkpoint()
    buckets = coded.select("entry", "label", F.posexplode("codes").alias("table", "part"))
    large = buckets.groupBy("label", "table", "part").count().filter(F.col("count") > BLOCK)
    large = large.withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).checkpoint()
    # Vectors of a divided bucket are dealt once for each of its blocks.
    repeated = large.agg(F.sum(F.col("count") * (F.col("blocks") - 1))).first()[0] or 0
    large = large.drop("count")
    dealt = coded.select("*", F.posexplode("codes").alias("table", "part")).join(large, ["label", "table", "part"], "left")
    blocks = F.coalesce("blocks", F.lit(1))
    # Every two blocks of a bucket meet in one place, and each block meets itself.
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("entry"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    dealt = dealt.withColumn("place", F.xxhash64("label", "table", "part", low, high)).withColumn("single", low == high)
    shards = max(1, (count * tables + repeated) // TASK_ROWS)

    def compare(f: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, g in f.groupby(["place", "label", "table", "part"], sort=False):
            if len(g) > 1:
                g = g.sort_values("entry")
                x, codes, table = _unit(g["_vector"]), np.stack(g["codes"]), int(g["table"].iloc[0])
                close = links_in_bucket(x, x, codes, codes, table, min_cosine)
                np.fill_diagonal(close, False)
                if not g["single"].iloc[0]:
                    own = g["own"].to_numpy()
                    close &= own[:, None] != own[None, :]
                linked = np.flatnonzero(close.any(axis=1))
                if len(linked):
                    close = close[np.ix_(linked, linked)]
                    root = np.arange(len(linked))
                    while True:
                        near = np.minimum(root, np.where(close, root[None, :], len(linked)).min(axis=1))
                        near = near[near]
                        if (near == root).all():
                            break
                        root = near
                    ids = g["entry"].to_numpy()[linked]
                    out.append(pd.DataFrame({"entry": ids, "n": close @ g["copies"].to_numpy()[linked], "root": ids[root]}))
        return pd.concat(out) if out else pd.DataFrame({"entry": [], "n": [], "root": []}, dtype="int64")

    shard = F.pmod("place", F.lit(shards)).alias("shard")
    return dealt.groupBy(shard).applyInPandas(compare, "entry long, n long, root long")
