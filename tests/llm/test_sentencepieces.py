"""SentencePiece encoding against the library's own encoder, in one piece and in chunks."""

from __future__ import annotations

import os
import random

import pytest

from lifebook.llm import sentencepieces as S

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=MODEL)


def odd_texts() -> list[str | None]:
    """Invented texts: empty, long without spaces, runs of spaces, unknown characters, zero bytes."""
    rnd = random.Random(7)
    made = ["".join(rnd.choice("abeinrst h.,!?\n  01éß漢\x00") for _ in range(rnd.randint(1, 60))) for _ in range(200)]
    return [None, "", " ", "   ", "a", "one  two\n\nthree ", "x" * 700,
            "".join(rnd.choice("abcdeinrstth") for _ in range(900)), *made]


@pytest.mark.parametrize("chunk_chars", [40, S.CHUNK_CHARS])
def test_ids_equal_the_library_and_decode_back(spark, library, chunk_chars):
    texts = odd_texts()
    docs = spark.createDataFrame([(i % 150, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = S.decode(S.encode(docs, MODEL, chunk_chars), MODEL).collect()
    want = sorted((i % 150, t or "", library.encode(t or "")) for i, t in enumerate(texts))
    assert sorted((r.doc_id, r.text or "", r.ids) for r in rows) == want
    assert all(r.decoded == (r.text or "") for r in rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert S.decode(S.encode(docs, MODEL), MODEL).collect() == []


def test_maxplus_is_associative():
    import numpy as np

    rnd = np.random.default_rng(3)
    a, b, c = (np.where(rnd.random((4, 4)) < 0.5, S.NEVER, rnd.integers(0, 9, (4, 4)).astype(float)) for _ in range(3))
    assert (S.maxplus(S.maxplus(a, b), c) == S.maxplus(a, S.maxplus(b, c))).all()
