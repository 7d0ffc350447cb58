"""What the text classifiers share: a bounded labelled sample, words as numbers, and gradient descent."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int, by_label: bool = False) -> DataFrame:
    """(text, label) of at most `rows` labelled documents, each of at most `max_chars` characters.

    The choice is fixed by a hash of doc_id.  So few labels can be sent to every task.  With `by_label`, half of the
    rows are kept for each label, so that a rare one is well represented.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    ordered = known.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = ordered.filter("label = 1").limit(rows // 2).union(ordered.filter("label = 0").limit(rows // 2)) if by_label else ordered.limit(rows)
    texts = docs.select("doc_id", "text").filter(F.length("text") <= max_chars)
    return texts.join(F.broadcast(picked), "doc_id").select("text", "label")


def collect_sample(sample: DataFrame) -> tuple[pa.StringArray, np.ndarray]:
    rows = sorted((r["text"], r["label"]) for r in sample.collect())
    return pa.array([t for t, _ in rows], pa.string()), np.array([y for _, y in rows], float)


def split_words(texts: pa.StringArray) -> pa.ListArray:
    """Words of texts whose white space is single spaces."""
    return pc.split_pattern(texts, " ")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Descent:
    """Changes parameters in place by steps of Adam."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self.parameters, self.rate, self.count = parameters, rate, 0
        self.mean, self.square = ([np.zeros_like(p) for p in parameters] for _ in range(2))

    def step(self, gradients: list[np.ndarray]) -> None:
        self.count += 1
        for p, g, m, s in zip(self.parameters, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= self.rate * (m / (1 - 0.9 ** self.count)) / (np.sqrt(s / (1 - 0.999 ** self.count)) + 1e-8)


def descend(parameters: list[np.ndarray], gradients: Callable[[int], list[np.ndarray]], steps: int, rate: float) -> None:
    """Take `steps` steps; `gradients(step)` gives one array for each parameter."""
    descent = Descent(parameters, rate)
    for step in range(1, steps + 1):
        descent.step(gradients(step))
