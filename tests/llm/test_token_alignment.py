"""Token alignment against a plain version that compares the byte ranges of all tokens."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from lifebook.llm import token_alignment as T

BYTES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def plain(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_lib, b_lib, of = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES), T.byte_values()
    a_lib.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        whole = (" " + text).encode() if text else b""
        sides = []
        a = a_lib.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_lib.encode(text) if text else []
        written_a = [bytes(of[c] for c in a_lib.id_to_token(i)) for i in a]
        written_b = [bytes([int(p[3:5], 16)]) if b_lib.is_byte(i) else p.replace("▁", " ").encode()
                     for i in b for p in [b_lib.id_to_piece(i)]]
        if b"".join(written_a) != whole or b"".join(written_b) != whole:
            a, b, written_a, written_b = [], [], [], []
        for ids, written in ((a, written_a), (b, written_b)):
            ends = [sum(map(len, written[:k + 1])) for k in range(len(ids))]
            sides.append([(i, end - len(w), end) for i, w, end in zip(ids, written, ends)])
        links = [(i, j) for i, s, e in sides[0] for j, t, f in sides[1] if s < f and t < e]
        cuts = sorted({e for *_, e in sides[0]} & {e for *_, e in sides[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if lo < e <= hi) for side in sides) for lo, hi in zip([0, *cuts], cuts)]
        counts.update(links)
        rows.append((len(a), len(b), len(cuts), links, ";".join(groups)))
    top: dict[int, int] = {}
    for (_, j), n in counts.items():
        top[j] = max(top.get(j, 0), n)
    return [(na, nb, ng, len(links), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for na, nb, ng, links, groups in rows]


# Invented texts: control strings, a space sign of the piece model, zero bytes, characters outside both vocabularies.
TEXTS = [None, "", " ", "the cat sat on the mat", "the cat sat on the mat", "</s> and <|endoftext|> are <0x41> text", "a▁b",
         "unbelievably 12,345.67 naïve façades", "漢字 🙂🙂 x\x00y", "  two  spaces\n\n\tand lines \n", "word " * 400, "x" * 3000,
         "Donaudampfschifffahrt " * 90 + "é" * 50]


@pytest.mark.parametrize("pairs_at_once", [T.PAIRS_AT_ONCE, 20])
def test_equals_comparing_all_ranges(spark, pairs_at_once):
    docs = spark.createDataFrame([(i % 9 or None, t, i, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, number int, groups string")
    found = T.align(docs, BYTES, PIECES, pairs_at_once)
    assert found.columns == ["doc_id", "number", *T.ADDED]
    rows = sorted(found.collect(), key=lambda r: r["number"])
    assert [tuple(r[c] for c in T.ADDED) for r in rows] == plain(TEXTS)
    assert [r.doc_id for r in rows] == [i % 9 or None for i in range(len(TEXTS))]


def test_no_documents(spark):
    assert T.align(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES).collect() == []
