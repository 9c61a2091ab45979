"""Text quality by ordinal regression on graded ratings.

One weight per hashed text feature gives a document's place on a scale, and
ordered thresholds cut the scale into grades: the probability of a grade above
``k`` is the logistic function of the place minus threshold ``k``.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.linear import SparseRows, labelled_sample, minimize, sigmoid

FEATURES = 1 << 16
REPEATED = 0                 # feature for words that follow themselves
CACHED_WORDS = 400_000
SHAPE = bytes(ord("x") if chr(c).islower() or c > 0x7F else ord("X") if chr(c).isupper() else ord("9") if 48 <= c <= 57 else c
              for c in range(256))
RUN = re.compile(rb"(.)\1+", re.DOTALL)


class WordFeatures(dict):
    """Two feature numbers a word, in one integer: its hash and that of its shape, such as ``Xx,`` for ``Word,``."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        shape = RUN.sub(rb"\1", word.translate(SHAPE)) + b" "
        found = self[word] = (1 + zlib.crc32(word) % (FEATURES - 1)) * FEATURES + 1 + zlib.crc32(shape) % (FEATURES - 1)
        return found


def features(text: bytes | None, known: WordFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text and the square roots of their shares; none for a text without words."""
    found = (text or b"").split()
    if not found:
        return np.empty(0, np.int64), np.empty(0)
    packed = np.fromiter(map(known.__getitem__, found), np.int64, len(found))
    repeats = np.full(sum(map(eq, found, found[1:])), REPEATED)
    columns, counts = np.unique(np.concatenate([packed // FEATURES, packed % FEATURES, repeats]), return_counts=True)
    return columns, np.sqrt(counts / len(found))


@dataclass
class QualityModel:
    """Grades in ascending order, the thresholds between them, and the feature weights."""

    grades: list[float]
    thresholds: list[float]
    weights: np.ndarray

    def place(self, texts: Column) -> Column:
        """Where each text lies on the scale; 0 for null and empty ones."""
        weights = self.weights.astype(np.float32)

        @F.pandas_udf("double")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = WordFeatures()
            for batch in batches:
                yield pd.Series([float(weights[c] @ v) for c, v in (features(t, known) for t in batch)], dtype=float)

        return run(texts.cast("binary"))

    def above(self, place: Column, grade: float) -> Column:
        """Probability of a grade higher than ``grade``, for texts at ``place``."""
        k = sum(g <= grade for g in self.grades)
        if k in (0, len(self.grades)):
            return F.lit(float(k == 0))
        return 1 / (1 + F.exp(self.thresholds[k - 1] - place))

    def expected(self, place: Column) -> Column:
        """Mean grade to expect at ``place``."""
        steps = [(b - a) * self.above(place, a) for a, b in zip(self.grades, self.grades[1:])]
        return sum(steps, F.lit(float(self.grades[0])))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 4_000, shrinkage: float = 1e-5,
        doc_id: str = "doc_id", text: str = "text") -> QualityModel:
    """Learn from up to ``max_rows`` rated documents; any number of distinct numeric ratings are the grades.

    Without any, grades are 0 and 1, and every text has the same chance of both.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordFeatures()
        for batch in batches:
            found = [features(t.as_py(), known) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c for c, _ in found], pa.list_(pa.int64())),
                                              pa.array([v for _, v in found], pa.list_(pa.float64()))], ["label", "columns", "values"])

    sample = labelled_sample(docs, labels, label, max_rows, doc_id, text).withColumn("label", F.col("label").cast("double"))
    rows = sample.mapInArrow(run, "label double, columns array<long>, values array<double>").toPandas()
    if rows.empty:
        return QualityModel([0.0, 1.0], [0.0], np.zeros(FEATURES))
    grades, grade = np.unique(rows["label"].to_numpy(), return_inverse=True)
    x = SparseRows.of(list(rows["columns"]), list(rows["values"]), FEATURES)
    cuts, n = len(grades) - 1, len(rows)

    def thresholds(free: np.ndarray) -> np.ndarray:
        """Ordered for any values: the first one, then positive steps."""
        return np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))

    def gradient(w: np.ndarray) -> np.ndarray:
        weights, free = w[:FEATURES], w[FEATURES:]
        bounds = np.concatenate([[-np.inf], thresholds(free), [np.inf]])
        place = x.times(weights)
        # Derivative of log(P(above lower bound) - P(above upper bound)) by the place and by both bounds.
        low, high = sigmoid(place - bounds[grade]), sigmoid(place - bounds[grade + 1])
        chance = np.maximum(low - high, 1e-12)
        by_low, by_high = low * (1 - low) / chance, high * (1 - high) / chance
        by_bound = (np.bincount(grade, by_low, cuts + 1)[1:] - np.bincount(grade, by_high, cuts + 1)[:-1]) / n
        by_free = np.cumsum(by_bound[::-1])[::-1] * np.concatenate([[1.0], np.exp(free[1:])])
        return np.concatenate([x.summed(by_high - by_low) / n + shrinkage * weights, by_free])

    if not cuts:
        return QualityModel(grades.tolist(), [], np.zeros(FEATURES))
    w = minimize(gradient, np.zeros(FEATURES + cuts), steps=200)
    return QualityModel(grades.tolist(), thresholds(w[FEATURES:]).tolist(), w[:FEATURES])
