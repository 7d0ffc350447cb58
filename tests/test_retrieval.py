"""Retrieval against brute force: embeddings, exact top-k, within-case search and neighbours."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lifebook.functions import text
from lifebook.functions.text import HashedTF
from lifebook.operators import retrieval as V
from lifebook.plans.books import ClaimsBook

_SPLIT = re.compile(r"[\W_]+", re.UNICODE)


def reference_vector(text: str) -> np.ndarray | None:
    """Hashed term frequency computed directly: lower-case, split, MD5 bucket, L2-normalise."""
    toks = [t for t in _SPLIT.split(text.lower()) if t]
    if not toks:
        return None
    v = np.zeros(256)
    for t in toks:
        v[int(hashlib.md5(t.encode("utf-8")).hexdigest()[:8], 16) % 256] += 1
    return v / np.linalg.norm(v)


@pytest.fixture(scope="module")
def index(spark, sf001):
    b = ClaimsBook(spark, sf001)
    rows = V.embed_chunks(V.document_chunks(b.document)).collect()
    return rows


def test_embeddings_match_direct_computation(index):
    assert len(index) > 1000
    for r in index[:300]:
        ref = reference_vector(r.chunk_text)
        assert ref is not None
        assert np.allclose(np.array(r.embedding, dtype=np.float64), ref, atol=1e-6)
        assert abs(np.linalg.norm(np.array(r.embedding, dtype=np.float64)) - 1) < 1e-6


def test_empty_and_symbol_texts_have_no_vector(spark):
    df = spark.createDataFrame([("a", "C", "t", "  ...  "), ("b", "C", "t", "Word word WORD")],
                               "doc_id string, claim_no string, doc_type string, chunk_text string")
    rows = V.embed_chunks(df).collect()
    assert [r.doc_id for r in rows] == ["b"]
    assert max(rows[0].embedding) == pytest.approx(1.0)


def _brute_top(qv: np.ndarray, index, k: int, keep=lambda r: True):
    scored = [(round(float(np.dot(qv, np.array(r.embedding, dtype=np.float64))), 6), r.doc_id) for r in index if keep(r)]
    scored.sort(key=lambda x: (-x[0], x[1]))
    return [d for _, d in scored[:k]]


def test_search_matches_brute_force(spark, index):
    texts = {"death": "death claim", "income": "income claim", "odd": "specialist report diagnosis 2024"}
    queries = spark.createDataFrame(list(texts.items()), "query_id string, query_text string")
    embedded = spark.createDataFrame(index)
    got = V.search_documents(queries, embedded, k=5).collect()
    for qid, text in texts.items():
        mine = [r.doc_id for r in sorted((r for r in got if r.query_id == qid), key=lambda r: r.rank)]
        assert mine == _brute_top(reference_vector(text), index, 5)


def test_search_within_case_ranks_only_own_chunks(spark, index):
    embedded = spark.createDataFrame(index)
    got = V.search_within_case("specialist medical report diagnosis", embedded).collect()
    qv = reference_vector("specialist medical report diagnosis")
    claims = sorted({r.claim_no for r in index if r.claim_no})[:25]
    for c in claims:
        mine = [r.doc_id for r in sorted((r for r in got if r.claim_no == c), key=lambda r: r.rank)]
        assert mine == _brute_top(qv, index, 5, keep=lambda r, c=c: r.claim_no == c)
    assert {r.claim_no for r in got} == {r.claim_no for r in index if r.claim_no}


def test_all_pairs_neighbours_are_exact(spark, index):
    embedded = spark.createDataFrame(index)
    got = {(r.doc_id, r.neighbour_doc_id): r.score for r in V.approx_similar_documents(embedded).collect()}
    docs = [r for r in index if r.claim_no]
    m = np.array([r.embedding for r in docs], dtype=np.float64)
    s = m @ m.T
    cl = np.array([r.claim_no for r in docs])
    s[cl[:, None] == cl[None, :]] = -9
    ids = [r.doc_id for r in docs]
    expected = set()
    for i in range(len(docs)):
        order = sorted(range(len(docs)), key=lambda j: (-round(s[i, j], 6), ids[j]))[:3]
        expected |= {(ids[i], ids[j]) for j in order if s[i, j] >= 0.5}
    assert set(got) == expected
    for (a, b), score in list(got.items())[:200]:
        assert score == pytest.approx(s[ids.index(a), ids.index(b)], abs=1e-6)


def test_refresh_equals_full_rebuild(spark, sf001):
    b = ClaimsBook(spark, sf001)
    chunks = V.document_chunks(b.document)
    earlier = chunks.filter(F.col("doc_id").rlike("[0-4]$")).withColumn(
        "chunk_text", F.when(F.col("doc_id").endswith("4"), F.lit("stale text")).otherwise(F.col("chunk_text")))
    refreshed = V.refresh_embeddings(V.embed_chunks(earlier), chunks)
    actions = {r.doc_id: r.action for r in refreshed.select("doc_id", "action").collect()}
    assert all(actions[d] == "changed" for d in actions if d.endswith("4"))
    assert all(actions[d] == "added" for d in actions if d[-1] in "56789")
    assert all(actions[d] == "kept" for d in actions if d[-1] in "0123")
    full = {r.doc_id: r.embedding for r in V.embed_chunks(chunks).collect()}
    mine = {r.doc_id: r.embedding for r in refreshed.collect()}
    assert full.keys() == mine.keys()
    assert all(np.allclose(full[d], mine[d], atol=1e-6) for d in full)


def test_refresh_embeds_only_new_texts(spark):
    # Made-up chunks; the stored vectors are no real ones, so that a kept one can be told from a new one.
    kind = "doc_id string, claim_no string, doc_type string, chunk_text string"
    chunks = spark.createDataFrame([("same", "C1", "letter", "as before"), ("moved", "C9", None, "as before"), ("other", None, "letter", "now new"),
                                    ("new", "C2", "letter", "first text"), ("blank", "C2", "letter", "..."), ("bare", "C3", "letter", "no vector")], kind)
    index = spark.createDataFrame([("same", "C1", "letter", "as before", [7.0]), ("moved", "C1", "letter", "as before", [8.0]),
                                   ("other", None, "letter", "was old", [9.0]), ("blank", "C2", "letter", "had words", [9.0]),
                                   ("bare", "C3", "letter", "no vector", None), ("gone", "C4", "letter", "was here", [9.0])],
                                  f"{kind}, embedding array<float>")
    rows = {r.doc_id: r for r in V.refresh_embeddings(index, chunks).collect()}
    assert {k: r.action for k, r in rows.items()} == {"same": "kept", "moved": "kept", "bare": "kept", "other": "changed", "new": "added"}
    assert (rows["same"].embedding, rows["moved"].embedding, rows["bare"].embedding) == ([7.0], [8.0], None)
    assert (rows["moved"].claim_no, rows["moved"].doc_type) == ("C9", None)
    assert all(np.allclose(rows[k].embedding, reference_vector(rows[k].chunk_text), atol=1e-6) for k in ("other", "new"))


def test_refresh_shuffles_chunks_once(spark, sf0001):
    chunks = V.document_chunks(ClaimsBook(spark, sf0001).document)
    index = spark.createDataFrame([("DOC", "was here", [1.0])], "doc_id string, chunk_text string, embedding array<float>")
    refreshed = V.refresh_embeddings(index, chunks)
    assert len(refreshed.collect()) > 0
    assert "ReusedExchange [doc_id" in refreshed._jdf.queryExecution().executedPlan().toString()


def test_similar_claims_match_brute_force(spark, sf001, index):
    b = ClaimsBook(spark, sf001)
    embedded = spark.createDataFrame(index)
    got = V.similar_claims(b.cases, embedded).collect()
    cases = {r.claim_no: r for r in b.cases.select("claim_no", "claim_type", "occupation_at_claim",
                                                   "outstanding_codes").collect()}
    for claim_no in sorted(cases)[:60]:
        c = cases[claim_no]
        raw = f"{c.claim_type or ''} claim occupation {c.occupation_at_claim or ''} {c.outstanding_codes or ''}"
        query = re.sub(r"[^A-Za-z0-9 ]", " ", raw)[:200].strip()
        qv = reference_vector(query)
        top5 = _brute_top(qv, index, 5)
        owner = {r.doc_id: r.claim_no for r in index}
        expected = [d for d in top5 if owner[d] is not None and owner[d] != claim_no][:3]
        mine = [r.doc_id for r in sorted((r for r in got if r.claim_no == claim_no), key=lambda r: r.rank)]
        assert mine == expected


def test_results_do_not_depend_on_the_block_grid(spark, index):
    embedded = spark.createDataFrame(index).filter(F.col("claim_no").isNotNull())
    queries = embedded.select(F.col("doc_id").alias("query_id"), "embedding").limit(300)
    a = {(r.query_id, r.rank, r.doc_id) for r in V.top_k_similar(queries, embedded, 4, tasks=1).collect()}
    b = {(r.query_id, r.rank, r.doc_id) for r in V.top_k_similar(queries, embedded, 4, tasks=37,
                                                                   index_block_rows=100).collect()}
    assert a == b and len(a) == 1200


def test_vectors_travel_compressed_and_whole(spark, index):
    embedded = spark.createDataFrame(index).select("doc_id", "embedding")
    packs = V.pack_vectors(embedded, 100).toPandas()
    assert sum(packs["_n"]) == len(index) and max(packs["_n"]) == 100
    unpacked = dict(zip(np.concatenate(list(packs["doc_id"])), V._unpack(packs)))
    assert all(np.array_equal(unpacked[r.doc_id], np.array(r.embedding, dtype=np.float32)) for r in index)
    assert sum(map(len, packs["_vectors"])) < 0.4 * sum(v.nbytes for v in unpacked.values())


def test_short_vectors_never_score_too_low(index):
    vectors = np.array([r.embedding for r in index], dtype=np.float32)
    bound = V._Bound(vectors[:200]).of(vectors)
    assert bound.shape[1] < vectors.shape[1] / 2
    assert (bound[:300] @ bound.T >= vectors[:300] @ vectors.T - 1e-5).all()


def test_short_queries_rank_few_chunks_in_full(spark, index, monkeypatch):
    chunks = spark.createDataFrame(index).select("doc_id", "embedding")
    texts = spark.createDataFrame([(i, f"{word} claim") for i, word in enumerate(("death", "disability", "medical report", "income"))],
                                  "query_id long, query_text string")
    queries = V.embed_texts(texts, "query_id", "query_text")
    ranked, dense = [], V._dense
    monkeypatch.setattr(V, "_dense", lambda qm, dm, *rest: ranked.append(dm.shape) or dense(qm, dm, *rest))
    found = V._blocked_topk_fn(5, "query_id", "doc_id", [], None, [])(V.pack_vectors(queries).toPandas(), V.pack_vectors(chunks).toPandas())
    assert len(index) > V.FIRST_ROWS >= sum(rows for rows, _ in ranked) and all(places < 20 for _, places in ranked)
    for q in queries.collect():
        own = found[found["query_id"] == q.query_id].assign(rounded=lambda f: f["score"].round(6)).sort_values(
            ["rounded", "doc_id"], ascending=[False, True])
        assert own["doc_id"].tolist() == _brute_top(np.array(q.embedding, float), index, 5)


def test_remembered_tokens_are_bounded():
    hashed = HashedTF()
    for start in range(0, 300_000, 1_000):
        hashed.vectors([" ".join(map(str, range(start, start + 1_000)))])
    assert len(hashed._memo) < 100_000


def test_texts_are_vectorised_a_few_hundred_at_once():
    texts = pa.record_batch({"t": ["Word 1, word", "...", None, "Straße K"] * 1_000})
    made = list(text.embed_partitions("t")(iter([texts])))
    assert sum(map(len, made)) == 2_000 and max(map(len, made)) <= text.CHUNK_DOCS
    assert made[0].schema.field("embedding").type == pa.list_(pa.float32())
    for t, vector in zip(*(made[0][c].to_pylist()[:2] for c in ("t", "embedding"))):
        assert np.allclose(vector, reference_vector(t), atol=1e-6)


def test_a_model_gets_a_few_hundred_texts_at_once():
    asked = []

    def encoder():
        def encode(texts):
            asked.append(len(texts))
            return [None if t is None else [3.0, 4.0] if t else [0.0, 0.0] for t in texts]
        return encode

    made = list(text.model_partitions("t", encoder)(iter([pa.record_batch({"t": ["a", None, ""] * 1_000})])))
    assert sum(asked) == 3_000 and max(asked) <= text.CHUNK_DOCS
    vectors = np.array([v for part in made for v in part["embedding"].to_pylist()])
    assert vectors.shape == (1_000, 2) and np.allclose(vectors, [0.6, 0.8])
