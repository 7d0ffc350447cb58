"""Score toxicity with a factorisation machine over hashed words.

Each distinct word of a text is a term, known by a hash.  Every term has a weight, as in a linear
model, and a short vector; the product of two terms' vectors is the weight of their meeting in one
text.  So an insult near a group's name can count for more than both do alone.

The training sample holds as many toxic as clean texts where there are enough, so that words which are toxic only
beside each other stand out too; the terms that do so most clearly take part.  Training stops when texts set aside
for that purpose are no longer scored better.  Both labels weigh the same, so a score is the probability in an even
mix.

NULL and empty texts and those without known terms get the score of a text without terms.  Repeated rows have a row
each.  A text is scored whole, whatever its length.  No documents give no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from lifebook.llm.language_id import letters_only
from lifebook.llm.textunits import UnitEncoder, small_batches, string_array
from lifebook.llm.training import Descent, collect_sample, labelled_sample, sigmoid, split_words

HASH_BITS = 20
# Bounds of the labelled sample that the model is fitted on.
SAMPLE_ROWS, SAMPLE_CHARS = 8_000, 12_000
# A term must be in so many of these texts, and more often in toxic ones by so many standard errors; the clearest are kept.
LEAST_TEXTS, LEAST_SURPRISE, TERMS = 3, 2, 512
FACTORS, EPOCHS, BATCH = 8, 60, 256
# Steps of Adam, what pulls weights and vectors to 0, epochs without gain before the end, first size of the vectors.
RATE, DECAY, PAIR_DECAY, PATIENCE, START = 0.05, 1e-5, 1e-4, 8, 0.2


def hashed_terms() -> UnitEncoder:
    return UnitEncoder(lambda words: [[zlib.crc32(w.encode()) >> (32 - HASH_BITS)] if w else [] for w in words], np.int32)


@dataclass
class Machine:
    place: np.ndarray    # number of each hash among the kept terms, or -1
    bias: np.ndarray
    weight: np.ndarray
    factor: np.ndarray

    def active(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, term) of the distinct kept terms in each text."""
        rows = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        terms = self.place[codes]
        kept = terms >= 0
        both = np.unique(rows[kept] * len(self.weight) + terms[kept])
        return both // len(self.weight), both % len(self.weight)

    def score(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        rows, terms = self.active(codes, ends)
        return self.meet(rows, terms, len(ends))[1]

    def meet(self, rows: np.ndarray, terms: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(sum of the terms' vectors, score) of `count` texts, given (row, term) in order of rows."""
        total, alone = np.zeros((count, self.factor.shape[1]), np.float32), np.full(count, self.bias[0], np.float64)
        if len(rows):
            starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            total[rows[starts]] = np.add.reduceat(self.factor[terms], starts, axis=0)
            alone[rows[starts]] += np.add.reduceat(self.weight[terms] - 0.5 * self.squared[terms], starts)
        return total, sigmoid(alone + 0.5 * (total ** 2).sum(axis=1))

    @property
    def squared(self) -> np.ndarray:
        return (self.factor ** 2).sum(axis=1)


def fit(texts: pa.StringArray, labels: np.ndarray, factors: int = FACTORS, epochs: int = EPOCHS) -> Machine:
    codes, ends = hashed_terms().encode(split_words(letters_only(texts)))
    rows = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    found = np.unique(rows.astype(np.int64) << HASH_BITS | codes)
    at, size = found & ((1 << HASH_BITS) - 1), 1 << HASH_BITS
    seen, toxic = np.bincount(at, minlength=size), np.bincount(at, labels[found >> HASH_BITS], size)
    share = labels.mean() if len(labels) else 0.0
    # How far a term's share of toxic texts is above the usual one, in standard errors.
    surprise = (toxic - seen * share) / np.sqrt(seen * max(share * (1 - share), 1e-9) + 1)
    kept = np.sort(np.argsort(-surprise, kind="stable")[:TERMS])
    kept = kept[(seen[kept] >= LEAST_TEXTS) & (surprise[kept] > LEAST_SURPRISE)]
    place = np.full(len(seen), -1, np.int32)
    place[kept] = np.arange(len(kept))
    rnd = np.random.default_rng(0)
    model = Machine(place, np.zeros(1), np.zeros(len(kept), np.float32), np.zeros((len(kept), factors), np.float32))
    if not len(kept):
        return model
    rows, terms = model.active(codes, ends)
    first = np.searchsorted(rows, np.arange(len(labels) + 1))
    even = np.where(labels == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
    order = rnd.permutation(len(labels))
    aside, used = order[:len(order) // 5], order[len(order) // 5:]

    def some(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = first[texts + 1] - first[texts]
        at = np.repeat(first[texts] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
        return np.repeat(np.arange(len(texts)), sizes), terms[at]

    def loss(texts: np.ndarray) -> float:
        found = np.clip(model.meet(*some(texts), len(texts))[1], 1e-6, 1 - 1e-6)
        return -(even[texts] * np.where(labels[texts] == 1, np.log(found), np.log(1 - found))).mean()

    def gradients(texts: np.ndarray) -> list[np.ndarray]:
        own, met = some(texts)
        total, found = model.meet(own, met, len(texts))
        error = ((found - labels[texts]) * even[texts] / len(texts)).astype(np.float32)
        slopes = [np.array([error.sum()]), np.bincount(met, error[own], len(kept)) + DECAY * model.weight]
        if model.factor.any():
            by_pair = error[own, None] * (total[own] - model.factor[met])
            slopes.append(np.stack([np.bincount(met, by_pair[:, f], len(kept)) for f in range(factors)], axis=1) + PAIR_DECAY * model.factor)
        return slopes

    def train(parts: list[str]) -> None:
        """Change the named parts of the model until texts set aside gain no more, and keep the best state."""
        steps, best, since = Descent([getattr(model, p) for p in parts], RATE), loss(aside), 0
        state = [getattr(model, p).copy() for p in parts]
        for _ in range(epochs):
            for some_texts in np.array_split(rnd.permutation(used), max(1, len(used) // BATCH)):
                steps.step(gradients(some_texts))
            now = loss(aside)
            if now < best:
                best, state, since = now, [getattr(model, p).copy() for p in parts], 0
            elif (since := since + 1) > PATIENCE:
                break
        for p, values in zip(parts, state):
            setattr(model, p, values)

    # What words say alone comes first; vectors then only have to add what their meeting says.
    train(["bias", "weight"])
    model.factor = rnd.normal(0, START, model.factor.shape).astype(np.float32)
    train(["bias", "weight", "factor"])
    return model


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Machine:
    """Fit on a bounded sample of the labelled documents."""
    return fit(*collect_sample(labelled_sample(docs, labels, label, SAMPLE_ROWS, SAMPLE_CHARS, by_label=True)))


def score(docs: DataFrame, model: Machine, into: str = "score") -> DataFrame:
    """Add the probability that a document's whole text is toxic; an earlier column of that name is replaced."""
    docs = docs.drop(into)
    columns, sent = docs.columns, docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = hashed_terms()
        for batch in small_batches(batches):
            found = sent.value.score(*encoder.encode(split_words(letters_only(string_array(batch.column("text"))))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(found)], [*columns, into])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(into, DoubleType())]))
