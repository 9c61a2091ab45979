"""Running computations in which the order of the rows matters, over keys of any size.

A stretch of rows changes the state before it in a way that a few numbers describe,
its *effect*. Keys are cut into stretches; their effects, applied one after the
other, give the state each stretch starts from, and then all stretches run at once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.keys import KEY_COLS, with_key
from sensorflow.operators.scan import BUCKET, add_order_bucket

PARTS = 16      # groups of keys in an order bucket; many small keys share one
NONE = math.nan


class Fold:
    """A state that every value may change. States are numbers, NaN before the first; missing values are NaN."""

    def run(self, values: np.ndarray, state: float) -> np.ndarray:
        """The state after each value."""
        raise NotImplementedError

    def effect(self, values: np.ndarray) -> list[float]:
        """What all values together do to any state."""
        raise NotImplementedError

    def apply(self, effect: list[float], state: float) -> float:
        raise NotImplementedError


@dataclass(frozen=True)
class Smoothing(Fold):
    """The first value, then ``weight`` times each further one plus the rest of the state before."""

    weight: float = 0.2

    def run(self, values: np.ndarray, state: float) -> np.ndarray:
        return pd.Series(np.append(state, values)).ewm(alpha=self.weight, adjust=False, ignore_na=True).mean().to_numpy()[1:]

    def effect(self, values: np.ndarray) -> list[float]:
        values = values[~np.isnan(values)]
        if not len(values):
            return []
        kept = (1 - self.weight) ** len(values)
        return [kept, self.run(values, values[0])[-1] - kept * values[0], values[0]]

    def apply(self, effect: list[float], state: float) -> float:
        if not effect:
            return state
        kept, added, first = effect
        return kept * (first if math.isnan(state) else state) + added


@dataclass(frozen=True)
class Latch(Fold):
    """Becomes 1 at a value above ``on`` and 0 at one below ``off``; other values leave it as it is, 0 at first."""

    on: float = 30.0
    off: float = 28.0

    def run(self, values: np.ndarray, state: float) -> np.ndarray:
        told = np.where(values > self.on, 1.0, np.where(values < self.off, 0.0, NONE))
        told = np.append(0.0 if math.isnan(state) else state, told)
        return told[np.maximum.accumulate(np.where(np.isnan(told), 0, np.arange(len(told))))][1:]

    def effect(self, values: np.ndarray) -> list[float]:
        told = values[(values > self.on) | (values < self.off)]
        return [float(told[-1] > self.on)] if len(told) else []

    def apply(self, effect: list[float], state: float) -> float:
        return effect[0] if effect else state


def running_folds(df: DataFrame, folds: dict[str, Fold], value: Column, key: str = "id", order: str = "seq",
                  buckets: int | None = None) -> DataFrame:
    """``df`` with the state of every fold after each row of its ``key`` in ``order``; null while there is none.

    ``value`` is a double; null, NaN and infinite ones are missing. A null key is a key of its own.
    """
    columns, names = df.columns, list(folds)
    usable = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < math.inf)
    d = add_order_bucket(with_key(df, key).withColumn("_value", F.when(usable, value).otherwise(NONE)), order, buckets)
    part = F.pmod(F.xxhash64(*KEY_COLS), F.lit(PARTS)).alias("_part")

    def stretches(table: pa.Table) -> tuple[pa.Table, list[tuple[int, int]]]:
        table = table.sort_by([(c, "ascending") for c in [*KEY_COLS, order]]).combine_chunks()
        changed = np.zeros(max(0, len(table) - 1), bool)
        for c in KEY_COLS:
            codes = table[c].combine_chunks().dictionary_encode().indices.to_numpy()
            changed |= codes[1:] != codes[:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), len(table)]
        return table, list(zip(cuts, cuts[1:]))

    def effects(table: pa.Table) -> pa.Table:
        table, parts = stretches(table)
        values = table["_value"].to_numpy()
        found = [[fold.effect(values[a:b]) for fold in folds.values()] for a, b in parts]
        return table.take([a for a, _ in parts]).select([*KEY_COLS, BUCKET]).append_column(
            "_effects", pa.array(found, pa.list_(pa.list_(pa.float64()))))

    def starts(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in [*KEY_COLS, BUCKET]])
        states, before, last = [], [], None
        for *owner, effect in zip(*[table[c].to_pylist() for c in [*KEY_COLS, "_effects"]]):
            if owner != last:
                states, last = [NONE] * len(names), owner
            before.append(states)
            states = [fold.apply(e, s) for fold, e, s in zip(folds.values(), effect, states)]
        return table.select([*KEY_COLS, BUCKET]).append_column("_start", pa.array(before, pa.list_(pa.float64())))

    def run(table: pa.Table) -> pa.Table:
        table, parts = stretches(table)
        values, start = table["_value"].to_numpy(), table["_start"].combine_chunks()
        states = np.empty((len(folds), len(table)))
        for a, b in parts:
            for i, (fold, state) in enumerate(zip(folds.values(), start[a].as_py())):
                states[i, a:b] = fold.run(values[a:b], state)
        for name, found in zip(names, states):
            table = table.append_column(name, pa.array(found, from_pandas=True))
        return table.select([*columns, *names])

    owner = "_key string, _key_null boolean, _bucket int"
    summary = d.select(*KEY_COLS, BUCKET, order, "_value").groupBy(BUCKET, part).applyInArrow(effects, f"{owner}, _effects array<array<double>>")
    share = F.pmod(F.xxhash64(*KEY_COLS), F.lit(1 + d.agg(F.max(BUCKET)).first()[0])) if not d.isEmpty() else F.lit(0)
    first = summary.groupBy(share.alias("_share")).applyInArrow(starts, f"{owner}, _start array<double>")
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema] + [f"`{name}` double" for name in names])
    return d.join(first, [*KEY_COLS, BUCKET]).groupBy(BUCKET, part).applyInArrow(run, fields)
