"""Score text quality from random-indexing word vectors and a small neural network.

Every term gets a random sparse vector of a few +1 and -1; its word vector is the sum of the random
vectors of the terms around it, so terms used alike get similar vectors without any matrix being
factorised.  A document is the mean of its terms' word vectors.  A network with one hidden layer turns it into a
probability, which a temperature, fitted on texts that the network hasn't seen, brings in line with
how often it is right.

Signs are terms of their own.  Words that the sample lacks get the mean vector of their shape (upper
case, title, lower case, mixed, with digits) and a random part by their hash.  Two
figures tell the network how much a text repeats itself: the mean's length, and the share of terms
said again within two terms.  NULL and empty texts get the score of the mean of no terms, zero.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from lifebook.llm.textunits import UnitEncoder, small_batches, string_array
from lifebook.llm.training import collect_sample, descend, labelled_sample, sigmoid, split_words

# Bounds of the labelled sample that the model is fitted on.
SAMPLE_ROWS, SAMPLE_CHARS = 6_000, 8_000
DIMENSIONS, NONZERO, REACH, MIN_COUNT = 64, 6, 2, 8
INPUTS = DIMENSIONS + 2
HIDDEN, STEPS, BATCH = 32, 1500, 256
SHAPES = ("", "upper", "title", "lower", "mixed", "digits", "sign")
# Random parts of unknown words, by shape.
BUCKETS = 512
UNKNOWN = len(SHAPES) * BUCKETS


def terms_apart(texts: pa.StringArray) -> pa.ListArray:
    """Words and signs of each text."""
    return split_words(pc.replace_substring_regex(pc.replace_substring_regex(texts, r"\s", " "), r"([^\pL\pM\pN ])", r" \1 "))


def shape(word: str) -> int:
    """Number of the word's shape in SHAPES."""
    if not word:
        return 0
    if not any(c.isalnum() for c in word):
        return 6
    if not word.isalpha():
        return 5
    return 1 if word.isupper() and len(word) > 1 else 2 if word.istitle() else 3 if word.islower() else 4


@dataclass
class Model:
    known: dict[str, int]
    vectors: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def term(self, word: str) -> int:
        """Number of a word's vector; those under UNKNOWN are shared by unknown words."""
        return self.known.get(word) or shape(word) * BUCKETS + zlib.crc32(word.encode()) % BUCKETS

    def encoder(self) -> UnitEncoder:
        return UnitEncoder(lambda words: [[self.term(w)] if w else [] for w in words], np.int32)

    def pool(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The mean word vector of each text, that mean's length, and the share of terms said again at once."""
        total = np.zeros((len(ends), self.vectors.shape[1]))
        rows = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        for lo in range(0, len(codes), 1 << 18):
            own = rows[lo:lo + (1 << 18)]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            total[own[first]] += np.add.reduceat(self.vectors[codes[lo:lo + (1 << 18)]], first, axis=0)
        again = np.zeros(len(codes), bool)
        for step in (1, 2):
            again[step:] |= (codes[step:] == codes[:-step]) & (rows[step:] == rows[:-step])
        size = np.maximum(np.diff(ends, prepend=0), 1)
        mean = total / size[:, None]
        return np.column_stack([mean, np.linalg.norm(mean, axis=1), np.bincount(rows, again, len(ends)) / size])

    def hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled * self.scale @ self.layers[0] + self.layers[1])

    def logit(self, pooled: np.ndarray) -> np.ndarray:
        return self.hidden(pooled) @ self.layers[2] + self.layers[3][0]


def word_vectors(codes: np.ndarray, ends: np.ndarray, terms: int) -> np.ndarray:
    """Unit vectors of terms, summed from the random vectors of their neighbours in the same text."""
    rnd = np.random.default_rng(0)
    index = np.zeros((terms, DIMENSIONS), np.float32)
    for row in index:
        row[rnd.choice(DIMENSIONS, NONZERO, replace=False)] = rnd.choice([-1, 1], NONZERO)
    rows = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    out = np.zeros((terms, DIMENSIONS), np.float32)
    for lo in range(0, len(codes), 1 << 17):
        at = np.arange(lo, min(len(codes), lo + (1 << 17)))
        around = index[codes[at]] * 0.5  # a little of the term itself keeps rare neighbours from blurring it
        for step in (s for s in range(-REACH, REACH + 1) if s):
            near = np.clip(at + step, 0, len(codes) - 1)
            around += index[codes[near]] * ((rows[near] == rows[at]) & (near == at + step))[:, None]
        order = np.argsort(codes[at], kind="stable")
        own = codes[at][order]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        out[own[first]] += np.add.reduceat(around[order], first, axis=0)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit(texts: pa.StringArray, labels: np.ndarray) -> Model:
    units = terms_apart(texts)
    counts = Counter(units.flatten().to_pylist())
    words = sorted(w for w, n in counts.items() if w and n >= MIN_COUNT)
    known = {w: i for i, w in enumerate(words, UNKNOWN)}
    model = Model(known, np.zeros((0, DIMENSIONS)), np.ones(INPUTS), [])
    codes, ends = model.encoder().encode(units)
    model.vectors = word_vectors(codes, ends, UNKNOWN + len(words))
    shapes = np.array([shape(w) for w in words], int)
    random = np.random.default_rng(2).normal(0, DIMENSIONS ** -0.5, (BUCKETS, DIMENSIONS))
    for s in range(len(SHAPES)):
        usual = model.vectors[UNKNOWN:][shapes == s]
        centre = usual.mean(axis=0) if len(usual) else np.zeros(DIMENSIONS)
        model.vectors[s * BUCKETS:(s + 1) * BUCKETS] = 0.7 * centre / max(np.linalg.norm(centre), 1e-9) + 0.7 * random
    x = model.pool(codes, ends)
    model.scale = 1 / (x.std(axis=0) + 1e-3) if len(x) else model.scale
    rnd = np.random.default_rng(1)
    model.layers = [rnd.normal(0, DIMENSIONS ** -0.5, (INPUTS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    if not len(x):
        return model
    aside = rnd.random(len(x)) < 0.2
    train, y = x[~aside], labels[~aside]

    def gradients(_: int) -> list[np.ndarray]:
        pick = rnd.integers(0, len(train), BATCH)
        hidden = model.hidden(train[pick])
        error = (sigmoid(hidden @ model.layers[2] + model.layers[3][0]) - y[pick]) / BATCH
        back = error[:, None] * model.layers[2] * (1 - hidden ** 2)
        return [(train[pick] * model.scale).T @ back + 1e-4 * model.layers[0], back.sum(axis=0),
                hidden.T @ error + 1e-4 * model.layers[2], np.array([error.sum()])]

    if len(train):
        descend(model.layers, gradients, STEPS, 0.01)
    if aside.any():
        logit, sign = model.logit(x[aside]), 2 * labels[aside] - 1
        loss = {t: -np.log(sigmoid(sign * logit / t) + 1e-12).mean() for t in np.geomspace(0.25, 8, 41)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Model:
    """Fit on a bounded sample of the labelled documents."""
    return fit(*collect_sample(labelled_sample(docs, labels, label, SAMPLE_ROWS, SAMPLE_CHARS)))


def score(docs: DataFrame, model: Model, into: str = "score") -> DataFrame:
    """Add the probability that a document's whole text is good; an earlier column of that name is replaced."""
    docs = docs.drop(into)
    columns, sent = docs.columns, docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        encoder = model.encoder()
        for batch in small_batches(batches):
            pooled = model.pool(*encoder.encode(terms_apart(string_array(batch.column("text")))))
            found = sigmoid(model.logit(pooled) / model.temperature)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(found)], [*columns, into])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(into, DoubleType())]))
