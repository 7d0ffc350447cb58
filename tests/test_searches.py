"""Searches restricted to a claim or document type, and word search, against plain scoring of every chunk."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from lifebook.operators import retrieval as V
from lifebook.plans import pipelines


def best_five(query, chunks, score):
    """Ranked (doc_id, score) of the chunks that the query admits and `score` doesn't refuse."""
    admitted = [c for c in chunks if query.claim_no in (None, c.claim_no) and query.doc_type in (None, c.doc_type)]
    scored = [(-round(s, 6), c.doc_id) for c in admitted if (s := score(c)) is not None]
    return [(doc, -s) for s, doc in sorted(scored)[:5]]


def compare(rows, want):
    found: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.doc_id, r.score))
        assert r.rank == len(found[r.query_id])
    want = {q: hits for q, hits in want.items() if hits}
    assert {q: [d for d, _ in hits] for q, hits in found.items()} == {q: [d for d, _ in hits] for q, hits in want.items()}
    for q, hits in want.items():
        assert [s for _, s in found[q]] == pytest.approx([s for _, s in hits], abs=2e-6)


def test_word_index_lists_a_word_once_for_many_chunks(spark):
    chunks = spark.createDataFrame([(f"d{i}", "c", "t", f"report number {i}") for i in range(500)],
                                   "doc_id string, claim_no string, doc_type string, chunk_text string").coalesce(1)
    index = V.word_index(chunks)
    assert index.filter("word = 'report'").count() == 1
    # 502 words, and the row that describes the chunks.
    assert index.count() == 503


def test_nightly_refresh_ends_the_same_when_run_again(spark, sf0001, tmp_path):
    runs = [{r.object_name: (r.layer, r.n_rows, r.healthy) for r in pipelines.nightly_refresh(spark, sf0001, str(tmp_path / "night")).collect()}
            for _ in range(2)]
    assert runs[0] == runs[1] and Counter(layer for layer, *_ in runs[0].values()) == {"silver": 15, "gold": 13}
    for name, (_, n, healthy) in runs[0].items():
        assert spark.table(name).count() == n and healthy == (n > 0)
