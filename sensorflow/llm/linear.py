"""Small sparse linear models, fitted on a bounded sample of labelled rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.tables import join_side


@dataclass
class SparseRows:
    """Rows of a wide matrix, given by the columns and values of their entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, columns: list[np.ndarray], values: list[np.ndarray] | None, width: int) -> SparseRows:
        lengths = [len(c) for c in columns]
        flat = np.concatenate([np.empty(0, np.int64), *columns]).astype(np.int64)
        numbers = np.ones(len(flat)) if values is None else np.concatenate([np.empty(0), *values])
        return cls(np.repeat(np.arange(len(columns)), lengths), flat, numbers, (len(columns), width))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.shape[0])

    def summed(self, by_row: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * by_row[self.rows], self.shape[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def minimize(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 300, rate: float = 0.1) -> np.ndarray:
    """Gradient descent with per-weight step sizes (Adam) that shrink to zero over ``steps``."""
    x, mean, square = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        x = x - rate * (1 - t / steps) * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)
    return x


def held_out(doc_id: str | Column) -> Column:
    """A third of all ids, by their hash; a null id is never held out."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``label, text`` (binary) of up to ``max_rows`` documents with a label, chosen by the hash of their ids.

    ``labels`` has ``doc_id`` and the column ``label``; rows with a null in either are no labels.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).alias("_label")).dropna()
    chosen = join_side(known.orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows))
    return docs.join(chosen, docs[doc_id] == chosen["_id"]).select(
        chosen["_label"].alias("label"), docs[text].cast("binary").alias("text"))
