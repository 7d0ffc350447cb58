"""Text retrieval: chunks, the vector index, exact top-k search and similar cases.

Exact search is a blocked similarity join.  Vectors travel in compressed packs, dealt into index
blocks and query blocks, the grid chosen from their counts; each (index block, query block) pair
is one cogroup task that unpacks a few packs at a time and keeps the best k per query.  Products of
shorter vectors, which are never too low, rule out most pairs; the rest are scored exactly.  Only
k rows per query leave a task, so the final merge handles (blocks x k) rows per query.
No block goes to one task or the driver whole, and the work is spread evenly however
the chunks or queries are distributed.

Ranking uses the score rounded to 6 decimals, descending, then `doc_id` ascending, so
near-equal scores tie-break the same way everywhere.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from lifebook.functions.columns import row_number_within
from lifebook.session import checkpoint_base
from lifebook.functions.text import DIM, HashedTF, clean_query, embed_partitions, model_partitions, tokens

CHUNK_COLUMNS = ["doc_id", "claim_no", "doc_type", "chunk_text"]


# --------------------------------------------------------------------- chunks


def document_chunks(document: DataFrame) -> DataFrame:
    """One chunk per conformed document with an id and text; the text is kept whole."""
    return document.filter(F.col("doc_id").isNotNull() & F.col("parsed_text").isNotNull()).withColumnRenamed(
        "parsed_text", "chunk_text").select(*CHUNK_COLUMNS)


def email_chunks(email: DataFrame) -> DataFrame:
    """Conformed emails with a text as chunks with doc_type 'email'."""
    return email.filter(F.col("email_id").isNotNull() & F.col("body").isNotNull()).select(
        F.col("email_id").alias("doc_id"), "claim_no", F.lit("email").alias("doc_type"), F.col("body").alias("chunk_text"))


def note_chunks(uw_case_note: DataFrame) -> DataFrame:
    """Underwriter notes as chunks keyed by policy and note number (1.. in time order).

    Numbering is range-partitioned, so a policy with very many notes is spread over tasks.
    """
    order = [F.col("note_ts").asc_nulls_first(), F.col("author").asc_nulls_first(),
             F.col("note_text").asc_nulls_first()]
    notes = uw_case_note.filter(F.col("policy_no").isNotNull() & F.col("note_text").isNotNull()).select(
        "policy_no", "note_ts", "author", "note_text")
    numbered = row_number_within(notes, "policy_no", order, "_n")
    return numbered.select(F.concat(F.col("policy_no"), F.lit("-N"), F.col("_n").cast("string")).alias("chunk_id"),
                           "policy_no", F.col("note_text").alias("chunk_text"))


# --------------------------------------------------------------------- index


def embed_chunks(chunks: DataFrame, text_col: str = "chunk_text", dim: int = DIM, encoder_factory=None) -> DataFrame:
    """Add a unit `embedding` per chunk; chunks without tokens drop out.

    The default is hashed term frequency; `encoder_factory` supplies a model instead.
    Runs per partition with no shuffle.
    """
    schema = StructType(chunks.schema.fields + [StructField("embedding", ArrayType(FloatType()), True)])
    fn = embed_partitions(text_col, dim=dim) if encoder_factory is None else model_partitions(text_col, encoder_factory)
    return chunks.mapInArrow(fn, schema)


def embed_texts(texts: DataFrame, key: str, text_col: str, dim: int = DIM) -> DataFrame:
    """(key, embedding) for a table of query texts."""
    return embed_chunks(texts.select(key, text_col), text_col, dim).select(key, "embedding")


def refresh_embeddings(embedded: DataFrame, chunks: DataFrame, key: str = "doc_id", dim: int = DIM) -> DataFrame:
    """Bring an index up to date with the current chunks, embedding only what changed.

    New keys are 'added', keys whose text changed are 'changed' (both embedded now), the
    rest are 'kept' with their stored vectors; keys no longer present are dropped.
    """
    text_hash = F.xxhash64("chunk_text")
    old = embedded.select(F.col(key), F.col("chunk_text").alias("_old_text"), F.col("embedding").alias("_old_vec"))
    j = chunks.join(old, key, "left")
    status = (
        F.when(F.col("_old_text").isNull(), "added")
        .when((F.xxhash64("_old_text") != text_hash) | (F.col("_old_text") != F.col("chunk_text")), "changed")
        .otherwise("kept")
    )
    tagged = j.withColumn("action", status)
    kept = (tagged.filter(F.col("action") == "kept").withColumn("embedding", F.col("_old_vec"))
            .drop("_old_text", "_old_vec"))
    fresh = embed_chunks(tagged.filter(F.col("action") != "kept").drop("_old_text", "_old_vec"), dim=dim)
    cols = chunks.columns + ["embedding", "action"]
    # Columns of a union's first part keep names of their own, down to the scan.  With the embedded rows first, both
    # parts read the chunks by the same plan, and Spark reads and shuffles them once.
    return fresh.select(*cols).unionByName(kept.select(*cols))


# --------------------------------------------------------------------- search


def rank_order(score: str = "score", tie: str = "doc_id") -> list[Column]:
    return [F.round(F.col(score), 6).desc(), F.col(tie).asc()]


# Vectors packed into one row; also the queries and index rows scored together, so that a score matrix stays small.
PACK_ROWS = 2_000
# Query packs compared with one unpacked index pack.
PACKS_AT_ONCE = 8
# Above this share of possible hits, looking at them singly costs more than the next, closer step: all products, or ranking all scores.
FEW, FEW_SCORED = 0.02, 0.1
# Rows of a block that are ranked in full at first; what they leave as best rules out most of the others.
FIRST_ROWS = 250


def pack_vectors(rows: DataFrame, pack_rows: int = PACK_ROWS) -> DataFrame:
    """Rows with an `embedding` in packs: an array of each other column, `_vectors` (compressed) and `_n`, their number."""
    columns = [c for c in rows.columns if c != "embedding"]

    def run(batches):
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            while n >= pack_rows:
                table = pa.Table.from_batches(held)
                yield pack(table.slice(0, pack_rows))
                held, n = table.slice(pack_rows).to_batches(), n - pack_rows
        if n:
            yield pack(pa.Table.from_batches(held))

    def pack(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        own = [pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), pa.concat_arrays(table[c].chunks)) for c in columns]
        return pa.RecordBatch.from_arrays([*own, pa.array([zlib.compress(flat.astype("<f4").tobytes(), 1)], pa.binary()),
                                           pa.array([len(table)], pa.int64())], names=[*columns, "_vectors", "_n"])

    kinds = "".join(f"`{c}` array<{rows.schema[c].dataType.simpleString()}>, " for c in columns)
    return rows.select(*columns, F.col("embedding").cast("array<float>").alias("embedding")).mapInArrow(
        run, f"{kinds}_vectors binary, _n long")


def _unpack(packs: pd.DataFrame) -> np.ndarray:
    return np.concatenate([np.frombuffer(zlib.decompress(v), "<f4").reshape(n, -1) for v, n in zip(packs["_vectors"], packs["_n"])])


class _Bound:
    """Short vectors whose product is never below that of the long ones: the main directions and the length of the rest."""

    def __init__(self, sample: np.ndarray):
        values = sample.astype(np.float64)
        self.directions = np.linalg.eigh(values.T @ values)[1][:, -(3 * sample.shape[1] // 8):].astype(np.float32)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        main = vectors @ self.directions
        rest = np.sqrt(np.maximum(0, (vectors ** 2).sum(axis=1) - (main ** 2).sum(axis=1)))
        return np.column_stack([main, rest])


class _Best:
    """The best k index rows so far of each query in a chunk, by rounded score and then by key."""

    def __init__(self, k: int, n: int, tie: np.ndarray):
        self.k, self.tie = k, tie
        self.rows, self.at, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self.least = np.full(n, -np.inf)

    def add(self, rows: np.ndarray, at: np.ndarray, scores: np.ndarray) -> None:
        good = np.round(scores, 6) >= self.least[rows]
        if not good.any():
            return
        rows, at, scores = rows[good], at[good], scores[good]
        changed = np.zeros(len(self.least), bool)
        changed[rows] = True
        old = changed[self.rows]
        rows, at, scores = (np.concatenate([x, y[old]]) for x, y in ((rows, self.rows), (at, self.at), (scores, self.scores)))
        rounded = np.round(scores, 6)
        order = np.lexsort((self.tie[at], -rounded, rows))
        place = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        last = order[place == self.k - 1]
        self.least[rows[last]] = rounded[last]
        order = order[place < self.k]
        self.rows, self.at, self.scores = (np.concatenate([y[~old], x[order]]) for x, y in (
            (rows, self.rows), (at, self.at), (scores, self.scores)))


def _blocked_topk_fn(k: int, qkey: str, dkey: str, meta: list[str], exclude: tuple[str, str] | None, only: list[tuple[str, str]]):
    pairs = [*([exclude] if exclude else []), *only]

    def run(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if q.empty or d.empty:
            return _frame({qkey: [], dkey: [], **{m: [] for m in meta}}, [])
        held = {c: np.concatenate([np.asarray(v, dtype=object) for v in d[c]]) for c in {dkey, *meta, *[dcol for _, dcol in pairs]}}
        asked = {c: np.concatenate([np.asarray(v, dtype=object) for v in q[c]]) for c in {qkey, *[qcol for qcol, _ in pairs]}}
        tie = np.unique(held[dkey].astype(str), return_inverse=True)[1]

        def codes(pair):
            both = pd.factorize(np.concatenate([asked[pair[0]], held[pair[1]]]))[0]
            return both[:len(asked[qkey])], both[len(asked[qkey]):]

        barred, wanted = codes(exclude) if exclude else None, [codes(pair) for pair in only]

        def admitted(rows, cols):
            """Whether each query may get each index row; a missing wish is -1 and admits all."""
            ok = np.ones(np.broadcast_shapes(rows.shape, cols.shape), bool)
            if barred:
                ok &= (barred[0][rows] != barred[1][cols]) & (barred[1][cols] >= 0)
            for wish, value in wanted:
                ok &= (wish[rows] < 0) | (wish[rows] == value[cols])
            return ok

        bound = None
        found = []
        first = 0
        for lo in range(0, len(q), PACKS_AT_ONCE):
            qm = _unpack(q.iloc[lo:lo + PACKS_AT_ONCE])
            # Short texts fill few places of a vector; the others add nothing to any product.
            used = np.flatnonzero(qm.any(axis=0))
            sparse = len(used) <= 3 * qm.shape[1] // 8
            if sparse:
                qm = np.ascontiguousarray(qm[:, used])
            elif len(d) > 1:
                bound = bound or _Bound(_unpack(d.iloc[:1]))
                qs = bound.of(qm)
            best = _Best(k, len(qm), tie)
            start, bounded_from = 0, len(d) if sparse else 1
            for i, dm in _steps(d):
                if sparse:
                    dm = np.ascontiguousarray(dm[:, used])
                ds = bound.of(dm) if i >= bounded_from else None
                # What single precision may be off by.
                slack = 1e-5 * max(1.0, float(np.sqrt((dm ** 2).sum(axis=1).max())))
                for at in range(0, len(qm), PACK_ROWS):
                    part = slice(at, at + PACK_ROWS)
                    least = best.least[part]
                    few = None
                    if np.isfinite(least).all():
                        level = (least - slack).astype(np.float32)[:, None]
                        if i >= bounded_from:
                            few = _few(qs[part] @ ds.T >= level)
                            # Try again once the best found so far have got better.
                            bounded_from = 2 * i if few is None else bounded_from
                        if few is None:
                            few = _few(qm[part] @ dm.T >= level, FEW_SCORED)
                    if few is None:
                        rows, cols, scores = _dense(qm[part], dm, k, admitted(
                            first + at + np.arange(len(least))[:, None], start + np.arange(len(dm))[None, :]))
                    else:
                        rows, cols = few
                        ok = admitted(first + at + rows, start + cols)
                        rows, cols = rows[ok], cols[ok]
                        scores = _products(qm[part], dm, rows, cols)
                    best.add(at + rows, start + cols, scores)
                start += len(dm)
            found.append((first + best.rows, best.at, best.scores))
            first += len(qm)
        rows, at, scores = (np.concatenate(x) for x in zip(*found))
        return _frame({qkey: asked[qkey][rows], dkey: held[dkey][at], **{m: held[m][at] for m in meta}}, scores)

    return run


def _steps(packs: pd.DataFrame):
    """(place of the pack, its vectors) for each pack; the first comes in parts, each as long as all before it."""
    for i in range(len(packs)):
        vectors = _unpack(packs.iloc[i:i + 1])
        at, end = 0, len(vectors) if i else FIRST_ROWS
        while at < len(vectors):
            yield i, vectors[at:end]
            at, end = end, 2 * end


def _few(hits: np.ndarray, share: float = FEW) -> tuple[np.ndarray, np.ndarray] | None:
    """Rows and columns of the hits, or None if there are too many to look at singly."""
    if np.count_nonzero(hits) > max(share * hits.size, 1000):
        return None
    return np.divmod(np.flatnonzero(hits), hits.shape[1])


def _products(qm: np.ndarray, dm: np.ndarray, rows: np.ndarray, cols: np.ndarray, step: int = 20_000) -> np.ndarray:
    """Scores of single pairs in double precision."""
    return np.concatenate([np.empty(0), *[np.einsum("ij,ij->i", qm[rows[lo:lo + step]].astype(np.float64), dm[cols[lo:lo + step]].astype(np.float64))
                                          for lo in range(0, len(rows), step)]])


def _dense(qm: np.ndarray, dm: np.ndarray, k: int, ok: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every admitted pair that reaches its query's k-th best rounded score (ties kept), from all scores."""
    scores = qm.astype(np.float64) @ dm.astype(np.float64).T
    rounded = np.where(ok, np.round(scores, 6), -np.inf)
    k = min(k, len(dm))
    kth = np.partition(rounded, len(dm) - k, axis=1)[:, len(dm) - k]
    rows, cols = np.nonzero((rounded >= kth[:, None]) & ok)
    return rows, cols, scores[rows, cols]


def block_grid(n_queries: int, n_index: int, tasks: int, query_block_rows: int,
               index_block_rows: int) -> tuple[int, int]:
    """(query blocks, index blocks) for about `tasks` block pairs, within the block size limits.

    Shipping cost is queries x index blocks + index rows x query blocks, smallest when the
    index blocks number about sqrt(tasks * n_index / n_queries).
    """
    nq_min = max(1, math.ceil(n_queries / query_block_rows))
    nd_min = max(1, math.ceil(n_index / index_block_rows))
    nd = round(math.sqrt(tasks * max(n_index, 1) / max(n_queries, 1)))
    nd = max(nd_min, min(max(nd, 1), tasks, max(n_index, 1)))
    nq = max(nq_min, min(math.ceil(tasks / nd), max(n_queries, 1)))
    return nq, nd


def _frame(columns: dict[str, list], scores: list[float]) -> pd.DataFrame:
    """Result frame with object columns and a float score, also when empty."""
    out = pd.DataFrame({c: pd.Series(v, dtype=object) for c, v in columns.items()})
    out["score"] = pd.Series(scores, dtype="float64")
    return out


def top_k_similar(queries: DataFrame, index: DataFrame, k: int, qkey: str = "query_id", dkey: str = "doc_id",
                  meta: list[str] | None = None, tasks: int | None = None, query_block_rows: int = 250_000,
                  index_block_rows: int = 250_000, exclude: tuple[str, str] | None = None,
                  only: list[tuple[str, str]] | None = None) -> DataFrame:
    """Exact best-k index rows per query by dot product: (qkey, dkey, *meta, score, rank).

    `queries` has (qkey, embedding); `index` has (dkey, *meta, embedding), in single precision.  Both are
    packed, checkpointed to the shared checkpoint folder and counted, and the block grid is chosen
    from the counts (`block_grid`): about `tasks` block pairs (default: the session's shuffle
    partitions), about `query_block_rows` queries and `index_block_rows` index rows per
    block at most.  With `exclude=(qcol, dcol)` an index row whose `dcol` is NULL or equals the
    query's `qcol` is never returned.  With `only=[(qcol, dcol), ...]` a query gets the best of those rows whose
    `dcol` equals its `qcol`; a query whose `qcol` is NULL takes any.
    """
    spark = index.sparkSession
    meta = list(meta or [])
    checkpoint_base(spark)
    only = list(only or [])
    pairs = [*([exclude] if exclude else []), *only]
    qcols = [qkey, *[c for c in dict.fromkeys(qcol for qcol, _ in pairs) if c != qkey]]
    dcols = [dkey, *[c for c in dict.fromkeys([*meta, *[dcol for _, dcol in pairs]]) if c != dkey]]
    q = pack_vectors(queries.select(*qcols, "embedding"), min(PACK_ROWS, query_block_rows)).checkpoint()
    d = pack_vectors(index.select(*dcols, "embedding"), min(PACK_ROWS, index_block_rows)).checkpoint()
    sizes = [x.agg(F.count(F.lit(1)).alias("packs"), F.coalesce(F.sum("_n"), F.lit(0)).alias("rows")).first() for x in (q, d)]
    nq, nd = block_grid(sizes[0]["rows"], sizes[1]["rows"], tasks or int(spark.conf.get("spark.sql.shuffle.partitions")),
                        query_block_rows, index_block_rows)
    nq, nd = (max(1, min(n, size["packs"])) for n, size in zip((nq, nd), sizes))
    # Block keys are ints on both sides (cogroup pairs keys by value and type); each side
    # names them differently since both may come from the same DataFrame.
    d = d.withColumn("_d_db", _dealt(d, sizes[1]["packs"], nd)).withColumn("_d_qb", F.explode(F.sequence(F.lit(0), F.lit(nq - 1))))
    q = q.withColumn("_q_qb", _dealt(q, sizes[0]["packs"], nq)).withColumn("_q_db", F.explode(F.sequence(F.lit(0), F.lit(nd - 1))))
    kinds = {f.name: f.dataType.simpleString() for f in index.schema.fields}
    schema = ", ".join([f"{qkey} {queries.schema[qkey].dataType.simpleString()}", *[f"{c} {kinds[c]}" for c in [dkey, *meta]], "score double"])
    partial = q.groupBy("_q_db", "_q_qb").cogroup(d.groupBy("_d_db", "_d_qb")).applyInPandas(
        _blocked_topk_fn(k, qkey, dkey, meta, exclude, only), schema
    )
    w = Window.partitionBy(qkey).orderBy(*rank_order("score", dkey))
    return partial.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def _dealt(packs: DataFrame, n_packs: int, blocks: int) -> Column:
    """A block for each stored pack, dealt in turn within and across partitions."""
    each = math.ceil(n_packs / max(1, packs.rdd.getNumPartitions()))
    at = F.monotonically_increasing_id()
    # The upper bits of the id are the partition, the lower 33 the row in it.
    return F.pmod(F.shiftright(at, 33) * each + at.bitwiseAND((1 << 33) - 1), F.lit(blocks)).cast("int")


def search(queries: DataFrame, index: DataFrame, k: int = 5, meta: list[str] | None = None,
           qkey: str = "query_id", text_col: str = "query_text", dkey: str = "doc_id") -> DataFrame:
    """Best k index rows for each query text (embedded like the index)."""
    qv = embed_texts(queries, qkey, text_col)
    return top_k_similar(qv, index, k, qkey, dkey, meta)


def search_documents(queries: DataFrame, embedded: DataFrame, k: int = 5) -> DataFrame:
    """Best k document chunks per query: query_id, rank, doc_id, claim_no, doc_type, score."""
    hits = search(queries, embedded, k, ["claim_no", "doc_type"])
    return hits.select("query_id", "rank", "doc_id", "claim_no", "doc_type", "score")


def search_notes(queries: DataFrame, embedded_notes: DataFrame, k: int = 5) -> DataFrame:
    """Best k note chunks per query: query_id, rank, chunk_id, policy_no, chunk_text, score."""
    hits = search(queries, embedded_notes, k, ["policy_no"], dkey="chunk_id").join(
        embedded_notes.select("chunk_id", "chunk_text"), "chunk_id")
    return hits.select("query_id", "rank", "chunk_id", "policy_no", "chunk_text", "score")


def _dot_with(vec: list[float]) -> Column:
    lit = F.array(*[F.lit(float(x)) for x in vec])
    return F.aggregate(F.zip_with(F.col("embedding"), lit, lambda a, b: a.cast("double") * b), F.lit(0.0),
                       lambda acc, x: acc + x)


def search_within_case(question: str, embedded: DataFrame, on: str = "claim_no", k: int = 5,
                       dkey: str = "doc_id", meta: list[str] | None = None) -> DataFrame:
    """For one question, the best k chunks within each value of `on` (the restriction comes first).

    One query vector is a literal in the plan; each chunk is scored in place and ranked
    within its group, with a partial per-partition limit before the shuffle.
    """
    vec = HashedTF().vector(question)
    meta = meta if meta is not None else ["doc_type"]
    score = _dot_with(vec.tolist()) if vec is not None else F.lit(0.0)
    scored = embedded.filter(F.col(on).isNotNull()).select(on, dkey, *meta, score.alias("score"))
    w = Window.partitionBy(on).orderBy(*rank_order("score", dkey))
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(on, "rank", dkey, *meta, "score")


# --------------------------------------------------------------------- similar cases


def similar_claim_query(cases: DataFrame) -> Column:
    """'<type> claim occupation <occupation> <outstanding codes>', cleaned for search."""
    raw = F.concat(
        F.coalesce(F.col("claim_type"), F.lit("")), F.lit(" claim occupation "),
        F.coalesce(F.col("occupation_at_claim"), F.lit("")), F.lit(" "),
        F.coalesce(F.col("outstanding_codes"), F.lit("")),
    )
    return clean_query(raw)


def similar_claims(cases: DataFrame, embedded: DataFrame, fetch: int = 5, keep: int = 3) -> DataFrame:
    """Per claim: up to `keep` chunks of other claims among the best `fetch` for its query.

    Each claim's query text is checkpointed once; distinct texts are searched once, then
    joined back to the claims that ask them.
    """
    checkpoint_base(cases.sparkSession)
    asks = cases.select("claim_no", similar_claim_query(cases).alias("query_text")).withColumn(
        "query_id", F.sha2("query_text", 256)).checkpoint()
    distinct = asks.select("query_id", "query_text").distinct()
    hits = search(distinct, embedded, fetch, ["claim_no", "doc_type"]).withColumnRenamed("claim_no", "similar_claim_no")
    j = asks.join(hits, "query_id")
    others = j.filter(F.col("similar_claim_no").isNotNull() & (F.col("similar_claim_no") != F.col("claim_no")))
    w = Window.partitionBy("claim_no").orderBy(F.col("rank").asc())
    kept = others.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= keep)
    return kept.select("claim_no", F.col("_r").cast("int").alias("rank"), "doc_id", "similar_claim_no", "doc_type",
                       "score")


def _directions(frames):
    """Each embedding at length 1."""
    for f in frames:
        if len(f):
            sums = np.stack(f["embedding"].to_numpy())
            f["embedding"] = list((sums / np.linalg.norm(sums, axis=1)[:, None]).astype(np.float32))
        yield f


def similar_uw_cases(embedded_notes: DataFrame, keep: int = 3) -> DataFrame:
    """Per case with notes: the `keep` other cases whose notes, all of them, read most alike.

    A case is the direction of the sum of its notes' vectors, so every note counts the same and no
    case's texts have to be brought together.
    """
    checkpoint_base(embedded_notes.sparkSession)
    sums = embedded_notes.groupBy("policy_no").agg(*[F.sum(F.col("embedding")[i].cast("double")).alias(f"_{i}") for i in range(DIM)])
    total = F.array(*[F.col(f"_{i}") for i in range(DIM)])
    cases = sums.select("policy_no", total.alias("embedding")).mapInPandas(
        _directions, f"policy_no {sums.schema['policy_no'].dataType.simpleString()}, embedding array<float>").checkpoint()
    others = cases.withColumnRenamed("policy_no", "similar_policy_no")
    hits = top_k_similar(cases.withColumn("_own", F.col("policy_no")), others, keep, "policy_no", "similar_policy_no",
                         exclude=("_own", "similar_policy_no"))
    return hits.select("policy_no", "rank", "similar_policy_no", "score")


def approx_similar_documents(embedded: DataFrame, k: int = 3, min_score: float = 0.5) -> DataFrame:
    """Up to k most similar chunks of other claims for every chunk with a claim, score >= min_score.

    Served by the exact blocked similarity join with the own-claim exclusion applied inside
    each block, so every returned pair carries its exact score and nothing is missed.
    """
    docs = embedded.filter(F.col("claim_no").isNotNull()).select("doc_id", "claim_no", "embedding")
    queries = docs.select(F.col("doc_id").alias("query_doc_id"), F.col("claim_no").alias("query_claim_no"), "embedding")
    hits = top_k_similar(queries, docs, k, qkey="query_doc_id", dkey="doc_id", exclude=("query_claim_no", "claim_no"))
    return hits.filter(F.col("score") >= min_score).select(
        F.col("query_doc_id").alias("doc_id"), F.col("doc_id").alias("neighbour_doc_id"), "score"
    )


def search_documents_filtered(queries: DataFrame, embedded: DataFrame, k: int = 5) -> DataFrame:
    """Best k document chunks for each query among those of its own claim and document type; NULL admits any.

    `queries` has query_id, query_text, claim_no and doc_type.
    """
    asked = embed_chunks(queries.select("query_id", "query_text", F.col("claim_no").alias("_claim"), F.col("doc_type").alias("_type")), "query_text")
    hits = top_k_similar(asked, embedded, k, meta=["claim_no", "doc_type"], only=[("_claim", "claim_no"), ("_type", "doc_type")])
    return hits.select("query_id", "rank", "doc_id", "claim_no", "doc_type", "score")


# --------------------------------------------------------------------- word search

# Words are kept in so many folders of the word index; a search opens only those of its own words.
WORD_SHARDS = 64
# The folder of the rows that describe chunks.
CHUNKS = -1
# Most chunks, and about the most places of words, that are listed together.
SEGMENT_CHUNKS, SEGMENT_WORDS = 4_000, 1_000_000
# Queries that meet a block of segments together, and the words of those that are scored at once.
QUERIES_AT_ONCE, WORDS_AT_ONCE = 20_000, 1_000
# Most different words of all queries that are sent to every task.
WORDS_SENT = 200_000


def word_counts(texts: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """(*keep, word, n, length): how often each word is in each text, and the text's number of words."""
    def run(frames):
        for f in frames:
            counted = [Counter(tokens(t)) for t in f[text_col]]
            sizes = [len(c) for c in counted]
            out = f[keep].astype(object).loc[f.index.repeat(sizes)].reset_index(drop=True)
            out["word"] = pd.Series([w for c in counted for w in c], dtype=object)
            out["n"] = [n for c in counted for n in c.values()]
            out["length"] = np.repeat([sum(c.values()) for c in counted], sizes)
            yield out

    kinds = "".join(f"{c} {texts.schema[c].dataType.simpleString()}, " for c in keep)
    return texts.select(*keep, text_col).mapInPandas(run, f"{kinds}word string, n long, length long")


def word_index(chunks: DataFrame) -> DataFrame:
    """Which chunks each word is in and how often, to be stored partitioned by `shard`.

    Chunks are listed in segments, so that a row holds a word's places in thousands of chunks and nothing is shuffled.
    One row of each segment, in shard CHUNKS and for the word '', describes its chunks in the order of their places.
    """
    kept = ["doc_id", "claim_no", "doc_type"]

    def run(batches):
        first = TaskContext.get().partitionId() << 33
        segment, n = _Segment(), 0
        for batch in batches:
            for *own, text in zip(*(batch[c].to_pylist() for c in [*kept, "chunk_text"])):
                segment.add(own, Counter(tokens(text)))
                if len(segment.chunks) == SEGMENT_CHUNKS or len(segment.words) > SEGMENT_WORDS:
                    yield segment.rows(first + n, kinds)
                    segment, n = _Segment(), n + 1
        if segment.chunks:
            yield segment.rows(first + n, kinds)

    kinds = to_arrow_schema(chunks.select(*kept).schema).types
    described = "".join(f"{c} array<{chunks.schema[c].dataType.simpleString()}>, " for c in kept)
    listed = chunks.select(*kept, "chunk_text").mapInArrow(
        run, f"segment long, word string, at array<short>, n array<int>, {described}length array<int>")
    return listed.withColumn("shard", F.when(F.col("word") == "", CHUNKS).otherwise(_shard("word")))


class _Segment:
    """Chunks with words and the words' places in them."""

    def __init__(self):
        self.chunks, self.lengths, self.sizes = [], [], []
        self.codes: dict[str, int] = {}
        self.words, self.counts = [], []

    def add(self, chunk: list, counted: Counter) -> None:
        if counted:
            self.chunks.append(chunk)
            self.lengths.append(counted.total())
            self.sizes.append(len(counted))
            self.words.extend([self.codes.setdefault(w, len(self.codes)) for w in counted])
            self.counts.extend(counted.values())

    def rows(self, number: int, kinds: list[pa.DataType]) -> pa.RecordBatch:
        order = np.argsort(self.words, kind="stable")
        at = np.repeat(np.arange(len(self.sizes), dtype=np.int16), self.sizes)[order]
        ends = np.cumsum(np.bincount(self.words))
        # The last row describes the chunks; its lists of places are empty, and so are the other rows' lists of chunks.
        words = np.array([0, *ends, ends[-1]], np.int32)
        last = np.array([0] * (len(ends) + 1) + [len(self.chunks)], np.int32)
        described = [pa.array(column, kind) for column, kind in zip(zip(*self.chunks), kinds)]
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(ends) + 1, number)), pa.array([*self.codes, ""], pa.string()),
            pa.ListArray.from_arrays(words, pa.array(at)), pa.ListArray.from_arrays(words, pa.array(np.array(self.counts, np.int32)[order])),
            *[pa.ListArray.from_arrays(last, column) for column in [*described, pa.array(self.lengths, pa.int32())]],
        ], names=["segment", "word", "at", "n", "doc_id", "claim_no", "doc_type", "length"])


def _shard(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_SHARDS)).cast("int").alias("shard")


def lexical_search(queries: DataFrame, index: DataFrame, k: int = 5) -> DataFrame:
    """Best k chunks for each query by the words they share, rare words counting more (BM25, k1 = 1.2 and b = 0.75).

    `queries` has query_id, query_text, claim_no and doc_type; the last two restrict it unless NULL.  `index` is a
    stored `word_index`.  Blocks of queries meet blocks of segments, and k rows per query leave each block.
    """
    spark = queries.sparkSession
    checkpoint_base(spark)
    asked = word_counts(queries.select("query_id", "query_text", F.col("claim_no").alias("_claim"), F.col("doc_type").alias("_type")),
                        "query_text", ["query_id", "_claim", "_type"]).select("query_id", "_claim", "_type", "word", _shard("word"))
    asked = asked.checkpoint()
    # At most WORD_SHARDS numbers: the folders to open.
    opened = [r.shard for r in asked.select("shard").distinct().collect()]
    listed = index.filter(F.col("shard").isNotNull() & F.col("shard").isin([CHUNKS, *opened]))
    words = asked.select("shard", "word").distinct()
    if words.count() <= WORDS_SENT:
        words = words.union(spark.range(1).select(F.lit(CHUNKS), F.lit("")))
        listed = listed.join(F.broadcast(words), ["shard", "word"])
    step = F.col("segment").bitwiseAND((1 << 33) - 1)
    # One row: number of segments and chunks, the chunks' words, and the most segments of one task.
    every = index.filter(F.col("shard") == CHUNKS).agg(
        F.count(F.lit(1)).alias("segments"), F.coalesce(F.sum(F.size("length")), F.lit(0)).alias("N"),
        F.sum(F.aggregate("length", F.lit(0).cast("long"), lambda total, n: total + n)).alias("words"),
        F.coalesce(F.max(step) + 1, F.lit(1)).alias("each")).first()
    held = listed.groupBy("shard", "word").agg(F.sum(F.size("at")).alias("held"))
    idf = F.log(1 + (every["N"] - F.col("held") + 0.5) / (F.col("held") + 0.5))
    asks = asked.join(held, ["shard", "word"]).withColumn("_idf", idf).groupBy("query_id", "_claim", "_type").agg(
        F.collect_list(F.struct("word", "_idf")).alias("_asked")).select(
        "query_id", "_claim", "_type", F.col("_asked.word").alias("_words"), F.col("_asked._idf").alias("_idfs")).checkpoint()
    nd = max(1, min(every["segments"], int(spark.conf.get("spark.sql.shuffle.partitions"))))
    nq = max(1, math.ceil(asks.count() / QUERIES_AT_ONCE))
    q = asks.withColumn("_q_qb", F.pmod(F.xxhash64("query_id"), F.lit(nq)).cast("int")).withColumn(
        "_q_db", F.explode(F.sequence(F.lit(0), F.lit(nd - 1))))
    block = F.pmod(F.shiftright("segment", 33) * every["each"] + step, F.lit(nd)).cast("int")
    columns = ["segment", "word", "at", "n", "doc_id", "claim_no", "doc_type", "length"]
    d = listed.select(*columns).withColumn("_d_db", block).withColumn(
        "_d_qb", F.explode(F.sequence(F.lit(0), F.lit(nq - 1))))
    kinds = "".join(f"{c} {index.schema[c].dataType.elementType.simpleString()}, " for c in ["doc_id", "claim_no", "doc_type"])
    scored = q.groupBy("_q_db", "_q_qb").cogroup(d.groupBy("_d_db", "_d_qb")).applyInPandas(
        _word_scores(k, (every["words"] or 0) / max(1, every["N"])), f"query_id {asks.schema['query_id'].dataType.simpleString()}, {kinds}score double")
    best = Window.partitionBy("query_id").orderBy(*rank_order())
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "doc_id", "claim_no", "doc_type", "score")


def _word_scores(k: int, mean: float):
    """Function of a block of queries and a block of segments that gives each query's best k chunks there."""
    names = ["doc_id", "claim_no", "doc_type"]

    def run(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if q.empty or d.empty:
            return _frame({c: [] for c in ["query_id", *names]}, [])
        chunks = d[d["word"] == ""]
        held = {c: np.concatenate([np.asarray(v, dtype=object) for v in chunks[c]]) for c in names}
        tie = np.unique(held["doc_id"].astype(str), return_inverse=True)[1]
        places = {segment: dict(zip(rows["word"], zip(rows["at"], rows["n"]))) for segment, rows in d[d["word"] != ""].groupby("segment")}
        found = []
        for _, part in q.groupby(np.cumsum(q["_words"].str.len()) // WORDS_AT_ONCE):
            codes, words = pd.factorize(np.concatenate(list(part["_words"])))
            idf = np.zeros((len(part), len(words)))
            np.add.at(idf, (np.repeat(np.arange(len(part)), part["_words"].str.len()), codes), np.concatenate(list(part["_idfs"])))
            wishes = []
            for wish, c in (("_claim", "claim_no"), ("_type", "doc_type")):
                both = pd.factorize(np.concatenate([part[wish].to_numpy(dtype=object), held[c]]))[0]
                wishes.append((both[:len(part), None], both[len(part):]))
            best, start = _Best(k, len(part), tie), 0
            for segment, length in zip(chunks["segment"], chunks["length"]):
                own, damp = places.get(segment, {}), 1.2 * (0.25 + 0.75 * length / mean)
                weights = np.zeros((len(words), len(length)))
                for i, w in enumerate(words):
                    if w in own:
                        at, n = own[w]
                        weights[i, at] = 2.2 * n / (n + damp[at])
                scores = idf @ weights
                hits = scores > np.maximum(best.least - 2e-6, 0)[:, None]
                for wish, value in wishes:
                    hits &= (wish < 0) | (wish == value[start:start + len(length)])
                # Of many hits only the best k in this segment count, ties kept.
                many = np.flatnonzero(hits.sum(axis=1) > k)
                rounded = np.where(hits[many], np.round(scores[many], 6), 0)
                hits[many] &= rounded >= np.partition(rounded, -min(k, len(length)), axis=1)[:, -min(k, len(length)), None]
                rows, cols = np.nonzero(hits)
                best.add(rows, start + cols, scores[rows, cols])
                start += len(length)
            found.append((part["query_id"].to_numpy(dtype=object)[best.rows], best.at, best.scores))
        keys, at, scores = (np.concatenate(x) for x in zip(*found))
        return _frame({"query_id": keys, **{c: held[c][at] for c in names}}, scores)

    return run
