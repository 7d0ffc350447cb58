"""Text helpers for retrieval: tokens, hashed term-frequency vectors and query cleaning.

The vectorizer is hashed term frequency (Weinberger et al., 2009): each token falls in
one of `dim` buckets by the MD5 digest of its UTF-8 bytes, counts are L2-normalised.  It
is lexical, not semantic, and needs no model.  It runs on a few hundred texts at once inside
`mapInArrow`, with a memo of token buckets since vocabularies repeat heavily.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

DIM = 256
# Documents vectorised together; bounds the token lists held at once for long texts.
CHUNK_DOCS = 500
# Token buckets remembered per task; the cache is cleared beyond this many tokens.  Texts are full of numbers seen once.
MEMO_LIMIT = 50_000
# Runs of Unicode letters and digits (a word character that is not an underscore).
_TOKEN = re.compile(r"[^\W_]+")


def tokens(text: str | None) -> list[str]:
    """Lower-cased pieces between characters that are not Unicode letters or digits."""
    if not text:
        return []
    return _TOKEN.findall(text.lower())


# For ASCII texts: upper case to lower case, and all but letters and digits to spaces.
_PLAIN = bytes(ord(chr(i).lower()) if i < 128 and chr(i).isalnum() else 32 for i in range(256))


def _encoded_tokens(text: str | None) -> list[bytes]:
    """The `tokens` of a text in UTF-8; ASCII texts take a shorter way to the same."""
    if text and text.isascii():
        return text.encode().translate(_PLAIN).split()
    return [w.encode("utf-8") for w in tokens(text)]


class _Buckets(dict):
    """Buckets by token: the first 8 hex digits of the MD5 of its UTF-8 bytes, as an integer, modulo `dim`."""

    def __init__(self, dim: int):
        super().__init__()
        self.dim = dim

    def __missing__(self, token: bytes) -> int:
        found = self[token] = int.from_bytes(hashlib.md5(token).digest()[:4], "big") % self.dim
        return found


class HashedTF:
    """Unit hashed term-frequency vectors, memoising token buckets."""

    def __init__(self, dim: int = DIM):
        self.dim = dim
        self._memo = _Buckets(dim)

    def matrix(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """Which texts have tokens, and the vectors of those, one a row."""
        if len(self._memo) > MEMO_LIMIT:
            self._memo.clear()
        held = [_encoded_tokens(t) for t in texts]
        sizes = np.fromiter(map(len, held), np.int64, len(held))
        buckets = np.fromiter(map(self._memo.__getitem__, chain.from_iterable(held)), np.int64, sizes.sum())
        known = sizes > 0
        sizes = sizes[known]
        rows = np.repeat(np.arange(len(sizes)), sizes)
        counts = np.bincount(rows * self.dim + buckets, minlength=len(sizes) * self.dim).reshape(-1, self.dim).astype(np.float64)
        return known, (counts / np.sqrt((counts * counts).sum(axis=1))[:, None]).astype(np.float32)

    def vectors(self, texts) -> list[np.ndarray | None]:
        """A vector for each text, None for one without tokens."""
        known, found = self.matrix(texts)
        each = iter(found)
        return [next(each) if k else None for k in known]

    def vector(self, text: str | None) -> np.ndarray | None:
        return self.vectors([text])[0]


def embed_partitions(text_col: str, out_col: str = "embedding", dim: int = DIM):
    """mapInArrow function adding a unit vector column; rows with no token are dropped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tf = HashedTF(dim)
        for batch in batches:
            for lo in range(0, len(batch), CHUNK_DOCS):
                part = batch.slice(lo, CHUNK_DOCS)
                known, found = tf.matrix(part[text_col].to_pylist())
                yield _with_vectors(part, known, np.full(len(found), dim), found.ravel(), out_col)

    return run


def _with_vectors(batch: pa.RecordBatch, keep: np.ndarray, sizes: np.ndarray, flat: np.ndarray, out_col: str) -> pa.RecordBatch:
    """The rows to keep, with their vectors, which lie one after another in `flat`, as a column of lists."""
    rows = batch.filter(pa.array(keep))
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(flat, pa.float32()))
    return pa.RecordBatch.from_arrays([*rows.columns, lists], names=[*rows.schema.names, out_col])


def model_partitions(text_col: str, encoder_factory, out_col: str = "embedding"):
    """mapInArrow function applying a caller's encoder; one encoder is built per partition.

    `encoder_factory()` returns a function from a list of texts to a list of vectors (or
    None for a text it cannot encode).  Vectors are L2-normalised.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_factory()
        for batch in batches:
            for lo in range(0, len(batch), CHUNK_DOCS):
                part = batch.slice(lo, CHUNK_DOCS)
                found = [np.asarray([] if v is None else v, dtype=np.float64) for v in encode(part[text_col].to_pylist())]
                sizes = np.array([len(v) for v in found], np.int64)
                flat, rows = np.concatenate([np.empty(0), *found]), np.repeat(np.arange(len(found)), sizes)
                norms = np.sqrt(np.bincount(rows, flat * flat, len(found)))
                keep = norms > 0
                kept = keep[rows]
                yield _with_vectors(part, keep, sizes[keep], (flat[kept] / norms[rows[kept]]).astype(np.float32), out_col)

    return run


def clean_query(text: Column, max_chars: int = 200) -> Column:
    """Anything but ASCII letters, digits and spaces becomes a space; first `max_chars`; trimmed."""
    return F.trim(F.substring(F.regexp_replace(text, "[^A-Za-z0-9 ]", " "), 1, max_chars))
