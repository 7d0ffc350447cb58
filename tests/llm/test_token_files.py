"""Token files: exact round trips against the tokenizer itself."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from lifebook.llm import token_files as T
from lifebook.session import work_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 24, 31, 32])
def test_any_part_unpacks(width):
    ids = np.random.default_rng(width).integers(0, 2 ** width, 1003, dtype=np.uint64).astype("<u4")
    packed = T.pack(ids, width)
    assert len(packed) == (1003 * width + 7) // 8
    for start, count in [(0, 1003), (1, 1), (501, 77), (1002, 1), (3, 0)]:
        assert (T.unpack(packed, width, start, count) == ids[start:start + count]).all()


def test_files_hold_every_document_in_order(spark):
    # Invented texts with odd white space, control strings and zero bytes.
    texts = ["It's  here.\n\nNow", None, "", "a\tb \n c ", "x\x00y z", "<|endoftext|> end", "x<|endoftext|>y  z", "word " * 30_000, "é ü  ñ", "plain words here",
             "plain words here", " lead", "trail \n", "don't stop... it's 12,5 %"] * 3
    docs = spark.createDataFrame([(None if i == 5 else 100 - i // 2, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, start int")
    folder = work_dir(spark, "token-test")
    T.write_token_files(docs, TOKENIZER, folder, end_id=2, block_tokens=20)
    rows = sorted(T.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    tokenizer, at = Tokenizer.from_file(TOKENIZER), 0
    ordered = sorted(((d.doc_id is not None, d.doc_id or 0, d.text is not None, d.text or "") for d in docs.collect()))
    for row, (known, doc_id, _, text) in zip(rows, ordered, strict=True):
        want = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id if known else None, at, len(want))
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        at += len(want)


def test_no_documents(spark):
    folder = work_dir(spark, "token-test")
    T.write_token_files(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, folder, end_id=2)
    assert T.read_token_files(spark, folder).count() == 0
