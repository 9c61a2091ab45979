"""Running (per-arrival) aggregates keyed by sensor, and their final forms.

The per-row forms emit one row per input row: the aggregate over the key's rows
up to and including this one in arrival order. They are computed as bucketed
prefix scans (see :mod:`sensorflow.operators.scan`): rows of a hot key are
spread over many ``(key, bucket)`` partitions and each bucket starts from a
carry-in row summarising the earlier buckets. The final forms (one row per key)
are plain grouped aggregates with map-side partial aggregation.

Ordering conventions (Spark's): NaN ranks above every number, and ``max``
skips nulls, so a NaN maximum stays NaN from its arrival on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.keys import KEY_COLS, with_key
from sensorflow.operators.scan import BUCKET, add_order_bucket, buckets_in, deal

_POS = "_pos"      # 0 for the carry-in row of a bucket, 1 for data rows
UNBOUNDED = Window.unboundedPreceding
BEFORE_ALL = -1    # bucket of what came before the table
Aggregates = dict[str, tuple[Column, Callable[[Column], Column]]]


def best_reading(seq: Column, timestamp: Column, temperature: Column) -> Column:
    """Orderable struct: highest temperature, then earliest arrival (``~seq`` reverses order)."""
    return F.when(temperature.isNotNull(), F.struct(
        temperature.alias("t"), F.bitwise_not(seq).alias("rev_seq"),
        seq.alias("best_seq"), timestamp.alias("ts")))


def running_aggregate(df: DataFrame, aggregates: Aggregates,
                      key: str | Column = "id", order: str | list[str] = "seq", include_current: bool = True,
                      buckets: int | None = None, start: DataFrame | None = None) -> DataFrame:
    """Add, per row, aggregates over its key's rows up to it in ``order``, or before it without ``include_current``.

    ``aggregates`` gives each new column a pair: what one row contributes, and an
    aggregate function that combines contributions as well as combined ones, such
    as ``F.sum``, ``F.min`` or ``F.max``. A count sums ones, a mean divides two
    sums, and the previous row is the maximum of structs that begin with the order.
    ``key`` is a column or any expression. The first of the ``order`` columns, a
    number or timestamp that is never null, cuts the buckets, unless ``df`` has them.
    ``start`` holds what :func:`running_state` gave for rows that came before ``df``.
    """
    order = [order] if isinstance(order, str) else order
    parts = {name: f"_part_{i}" for i, name in enumerate(aggregates)}
    merge = {parts[name]: fn for name, (_, fn) in aggregates.items()}
    d = with_key(df, key)
    if BUCKET not in df.columns:
        d = add_order_bucket(d, order[0], buckets)
    n = buckets_in(d)
    data = d.withColumns({parts[name]: value for name, (value, _) in aggregates.items()} | {_POS: F.lit(1)})
    summary = data.groupBy(*KEY_COLS, BUCKET).agg(*[fn(F.col(c)).alias(c) for c, fn in merge.items()])
    if start is not None:
        summary = summary.unionByName(start.select(
            *KEY_COLS, F.lit(BEFORE_ALL).alias(BUCKET), *[F.col(name).alias(c) for name, c in parts.items()]))
    earlier = Window.partitionBy(*KEY_COLS).orderBy(BUCKET).rowsBetween(UNBOUNDED, -1)
    carry = deal(summary, KEY_COLS, n).withColumns({c: fn(F.col(c)).over(earlier) for c, fn in merge.items()} | {_POS: F.lit(0)})
    w = (Window.partitionBy(*KEY_COLS, BUCKET).orderBy(_POS, *order)
         .rowsBetween(UNBOUNDED, 0 if include_current else -1))
    res = (deal(data.unionByName(carry, allowMissingColumns=True), [*KEY_COLS, BUCKET], n)
           .withColumns({name: merge[c](F.col(c)).over(w) for name, c in parts.items()}))
    return res.where(F.col(_POS) == 1).drop(*merge, _POS, BUCKET, *KEY_COLS)


def running_state(df: DataFrame, aggregates: Aggregates, key: str | Column = "id", start: DataFrame | None = None) -> DataFrame:
    """One row per key with its aggregates over ``start`` and all rows of ``df``, from which later rows go on."""
    rows = with_key(df, key).select(*KEY_COLS, *[value.alias(name) for name, (value, _) in aggregates.items()])
    if start is not None:
        rows = rows.unionByName(start)
    return rows.groupBy(*KEY_COLS).agg(*[fn(F.col(name)).alias(name) for name, (_, fn) in aggregates.items()])


def running_max_temperature(df: DataFrame, key: str = "id", order: str = "seq",
                            timestamp: str = "timestamp", value: str = "temperature",
                            buckets: int | None = None) -> DataFrame:
    """Per row: its own timestamp and the key's highest value so far.

    Nulls are skipped (null until a non-null value arrives); after a NaN the
    maximum stays NaN.
    """
    out = running_aggregate(df, {"max_temperature": (F.col(value), F.max)}, key, order, buckets=buckets)
    return out.select(order, key, timestamp, "max_temperature")


def running_max_reading(df: DataFrame, key: str = "id", order: str = "seq",
                        timestamp: str = "timestamp", value: str = "temperature",
                        buckets: int | None = None) -> DataFrame:
    """Per row: the key's reading with the highest value so far.

    Earliest arrival wins ties, so an equal later value never replaces the
    best. Best columns are null while the key has only null values.
    """
    best = best_reading(F.col(order), F.col(timestamp), F.col(value))
    out = running_aggregate(df, {"_best": (best, F.max)}, key, order, buckets=buckets)
    return out.select(order, key, F.col("_best.best_seq").alias("best_seq"),
                      F.col("_best.ts").alias(timestamp), F.col("_best.t").alias(value))


def timestamp_regressions(df: DataFrame, key: str = "id", order: str = "seq",
                          timestamp: str = "timestamp", buckets: int | None = None) -> DataFrame:
    """Rows whose timestamp is below the largest timestamp their key sent earlier.

    Null timestamps and a key's first row never regress; equal ones do not.
    """
    base = df.select(order, key, timestamp)
    res = running_aggregate(base, {"prior_max_timestamp": (F.col(timestamp), F.max)}, key, order,
                            include_current=False, buckets=buckets)
    return (res.where(F.col(timestamp) < F.col("prior_max_timestamp"))
            .select(order, key, timestamp, "prior_max_timestamp"))


# ---------------------------------------------------------------- final forms

def latest_per_key(df: DataFrame, key: str = "id", order: str = "seq",
                   columns: tuple[str, ...] = ("timestamp", "temperature")) -> DataFrame:
    """One row per key: the whole row with the greatest ``order`` (last arrival wins)."""
    # One value per column keeps this a hash aggregate; the maximum of whole rows would sort them all first.
    return df.groupBy(key).agg(F.max(order).alias(order), *[F.max_by(c, order).alias(c) for c in columns])


def max_reading_per_key(df: DataFrame, key: str = "id", order: str = "seq",
                        timestamp: str = "timestamp", value: str = "temperature") -> DataFrame:
    """One row per key with its highest-value reading, earliest arrival winning ties."""
    best = F.max(best_reading(F.col(order), F.col(timestamp), F.col(value)))
    res = df.groupBy(key).agg(best.alias("_best"))
    return res.select(key, F.col("_best.best_seq").alias("best_seq"),
                      F.col("_best.ts").alias(timestamp), F.col("_best.t").alias(value))


def max_value_per_key(df: DataFrame, key: str = "id", order: str = "seq",
                      timestamp: str = "timestamp", value: str = "temperature") -> DataFrame:
    """Per key: the timestamp of its last arrival and its maximum value."""
    return df.groupBy(key).agg(F.max_by(timestamp, order).alias("last_timestamp"), F.max(value).alias("max_temperature"))
