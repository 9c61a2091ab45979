"""Extension points for user callbacks, for logic that column expressions cannot state.

Built-in expressions are always preferred; these run Python over Arrow batches.

- :func:`map_values`: a scalar map over one or more columns (vectorized UDF).
- :func:`keep_where`: a predicate written in Python.
- :class:`Accumulator` with :func:`aggregate_by_key`: a user aggregate with
  ``create``/``add``/``merge``/``result``. Each task folds its rows into one
  accumulator per key (the partial step), and only those partials are shuffled
  and merged per key, so a hot key contributes one partial per task, never all
  of its rows to one task.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_values(fn: Callable[..., pd.Series], return_type: str, *cols: str | Column) -> Column:
    """Column from a vectorized Python function of pandas Series."""
    return F.pandas_udf(fn, return_type)(*cols)


def keep_where(df: DataFrame, predicate: Callable[..., pd.Series], *cols: str | Column) -> DataFrame:
    """Rows for which a vectorized Python predicate is true."""
    return df.where(map_values(predicate, "boolean", *cols))


class Accumulator:
    """A mergeable aggregate. Subclasses override all four methods."""

    def create(self):
        raise NotImplementedError

    def add(self, acc, row: dict):
        raise NotImplementedError

    def merge(self, a, b):
        raise NotImplementedError

    def result(self, acc):
        raise NotImplementedError


class MeanAccumulator(Accumulator):
    """``(sum, count)`` accumulator of a numeric field; the result is the mean."""

    def __init__(self, field: str = "temperature"):
        self.field = field

    def create(self):
        return (0.0, 0)

    def add(self, acc, row):
        v = row[self.field]
        return acc if v is None else (acc[0] + v, acc[1] + 1)

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        return acc[0] / acc[1] if acc[1] else None


def aggregate_by_key(df: DataFrame, key: str, make: Callable[[], Accumulator], result_type: str,
                     result_name: str = "result") -> DataFrame:
    """Per key, the accumulator's result over the key's rows: partials per task, merged per key."""

    key_type = dict(df.dtypes)[key]
    out_schema = f"{key} {key_type}, _acc binary"

    def partials(batches):
        # Arrow rows keep null (None) and NaN apart, which pandas would not.
        import pyarrow as pa
        agg = make()
        accs: dict = {}
        key_type = None
        for b in batches:
            key_type = b.schema.field(key).type
            for row in b.to_pylist():
                k = row[key]
                accs[k] = agg.add(accs[k] if k in accs else agg.create(), row)
        if accs:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(accs.keys()), type=key_type),
                 pa.array([pickle.dumps(a) for a in accs.values()], type=pa.binary())], names=[key, "_acc"])

    part = df.mapInArrow(partials, out_schema)

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        agg = make()
        acc = agg.create()
        for blob in pdf["_acc"]:
            acc = agg.merge(acc, pickle.loads(blob))
        return pd.DataFrame({key: [pdf[key].iloc[0]], result_name: [agg.result(acc)]})

    return part.groupBy(key).applyInPandas(final, f"{key} {key_type}, {result_name} {result_type}")
