"""Order-range buckets for running (prefix) computations over keyed rows.

A running aggregate over ``Window.partitionBy(key).orderBy(order)`` puts every
row of a key into one task; a key holding a third of the table would then be
processed by a single task. Instead rows are cut into *order buckets*: ranges of
the order column with about equal row counts, taken from approximate quantiles.
Work is partitioned by ``(key, bucket)``, and each bucket receives a *carry-in*
row holding the aggregate of all earlier buckets of its key. The carry-in comes
from a per-``(key, bucket)`` summary, which is tiny (one row per key and
bucket), so a hot key costs as many tasks as it has buckets.

Only the summary window runs per key, over at most ``buckets`` rows each. Rows are
dealt over a number of partitions that grows with the buckets, so a task has about
as many rows, and needs as much memory, for any size of the table.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "_bucket"
ROWS_PER_BUCKET = 1_000_000
PARTITIONS_PER_BUCKET = 2
SAMPLE_PER_BUCKET = 64
SAMPLE_SEED = 17


def bucket_count(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Number of order buckets for so many rows; it grows with them without end, so buckets do not."""
    return max(1, math.ceil(rows / rows_per_bucket))


def add_order_bucket(df: DataFrame, order: str | Column, buckets: int | None = None,
                     rows_per_bucket: int = ROWS_PER_BUCKET, weight: Column | None = None) -> DataFrame:
    """Add ``_bucket``: a non-decreasing function of ``order`` with about equal rows per value.

    ``order`` must be numeric (or a timestamp) and never null. With ``weight``, a
    whole number, a row counts as so many. Spark counts the rows and takes
    quantiles of a sample of that single column before this returns; only the
    boundaries reach the driver, one number for each bucket. Equal order values
    always share a bucket. The sample has a fixed seed, so a recomputed plan cuts
    the same buckets.
    """
    o = F.col(order) if isinstance(order, str) else order
    probe = df.select(_as_double(o).alias("_o"), (F.lit(1) if weight is None else weight).alias("_w"))
    n = buckets if buckets == 1 else probe.agg(F.coalesce(F.sum("_w"), F.lit(0))).first()[0]
    b = buckets or bucket_count(n, rows_per_bucket)
    cuts = _quantiles(probe, b, n) if b > 1 and n else []
    splits = [-math.inf, *sorted({c for c in cuts if c is not None and math.isfinite(c)}), math.inf]
    if len(splits) == 2:
        return df.withColumn(BUCKET, F.lit(0))
    tmp = "_order_as_double"
    bucketizer = Bucketizer(splits=splits, inputCol=tmp, outputCol=BUCKET, handleInvalid="keep")
    out = bucketizer.transform(df.withColumn(tmp, _as_double(o)))
    return out.withColumn(BUCKET, F.col(BUCKET).cast("int").alias(BUCKET, metadata={"buckets": len(splits) - 1})).drop(tmp)


def buckets_in(df: DataFrame) -> int:
    """Into how many buckets :func:`add_order_bucket` has cut ``df``."""
    return df.schema[BUCKET].metadata.get("buckets", 1)


def deal(df: DataFrame, columns: list[str], buckets: int) -> DataFrame:
    """``df`` partitioned by ``columns`` if so many buckets need more partitions than the session uses by default."""
    partitions = PARTITIONS_PER_BUCKET * buckets
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *columns) if partitions > usual else df


def _quantiles(probe: DataFrame, buckets: int, total: int) -> list[float]:
    """Boundaries of ``buckets`` about equal parts, from some ``SAMPLE_PER_BUCKET`` sampled values for each.

    A row is drawn as often as its share of the sample says, rounded at random.
    """
    share = F.col("_w") * min(1.0, SAMPLE_PER_BUCKET * buckets / total)
    copies = F.floor(share + F.rand(SAMPLE_SEED)).cast("int")
    sample = probe.select(F.explode(F.array_repeat("_o", copies)).alias("_o"))
    parts = [i / buckets for i in range(1, buckets)]
    return sample.agg(F.percentile_approx("_o", parts, SAMPLE_PER_BUCKET * buckets)).first()[0] or []


def _as_double(o: Column) -> Column:
    """Order value as a double (timestamps become epoch seconds with fraction).

    Monotone, which is all a bucket boundary needs; precision loss only merges
    neighbouring values into the same bucket.
    """
    return o.cast("double")
