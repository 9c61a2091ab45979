"""Count windows: per key, every ``slide`` rows, aggregate the last ``size`` rows.

Rows of a key are numbered ``n = 1, 2, ...`` in arrival order. A window fires
at every ``n`` divisible by ``slide`` and covers rows ``max(1, n - size + 1)``
to ``n``, so a key fires early, before it has ``size`` rows (the tumbling form
keeps only full windows).

Scale: rows are cut into order buckets per key (see
:mod:`sensorflow.operators.scan`). ``n`` is the carry-in count of earlier
buckets plus the local row number. Firings at least ``size`` rows into their
bucket are computed inside the bucket. The first ``size - 1`` rows of a bucket
need rows of earlier buckets; every such row lies among the last ``size - 1``
rows of some earlier bucket, so an *edge table* of the first and last
``size - 1`` rows of every bucket (at most ``2 (size - 1)`` rows per key and
bucket) holds everything those firings need, and a range frame on ``n``
computes them exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.keys import KEY_COLS, with_key
from sensorflow.operators.scan import BUCKET, add_order_bucket, buckets_in, deal

UNBOUNDED = Window.unboundedPreceding
_POS = "_pos"


def count_window_mean(df: DataFrame, size: int = 10, slide: int = 2, key: str = "id",
                      order: str = "seq", value: str = "temperature", full_only: bool = False,
                      buckets: int | None = None) -> DataFrame:
    """Mean of the last up to ``size`` values, emitted at every ``slide``-th row of a key.

    Rows with a null value are dropped first. Output: ``key, order, n,
    window_rows, mean_temperature`` (NaN if any covered value is NaN).
    With ``full_only`` only windows holding ``size`` rows fire.
    """
    if size < 1 or slide < 1:
        raise ValueError("size and slide must be positive")
    d = df.where(F.col(value).isNotNull()).select(key, order, value)
    d = add_order_bucket(with_key(d, key), order, buckets)

    parts = buckets_in(d)
    summary = deal(d.groupBy(*KEY_COLS, BUCKET).agg(F.count("*").alias("_bn")), KEY_COLS, parts)
    earlier = Window.partitionBy(*KEY_COLS).orderBy(BUCKET).rowsBetween(UNBOUNDED, -1)
    # The carry row holds (rows in earlier buckets, rows in this bucket) as one
    # struct, so both branches below read the same columns and share one shuffle.
    carry = summary.select(*KEY_COLS, BUCKET, F.struct(
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("before"), F.col("_bn").alias("rows")
    ).alias("_carry"), F.lit(0).alias(_POS))
    data = d.withColumn(_POS, F.lit(1))
    u = deal(data.unionByName(carry, allowMissingColumns=True), [*KEY_COLS, BUCKET], parts)

    # Every window below uses this one ordering: the carry row comes first.
    run = Window.partitionBy(*KEY_COLS, BUCKET).orderBy(_POS, order)
    u = (u.withColumn("_c", F.first("_carry", ignorenulls=True).over(run.rowsBetween(UNBOUNDED, 0)))
         .withColumn("_lrn", F.sum(_POS).over(run.rowsBetween(UNBOUNDED, 0)))
         .withColumn("n", (F.col("_c.before") + F.col("_lrn")).cast("long")))

    fires = (F.col("n") % slide) == 0
    if full_only:
        fires = fires & (F.col("n") >= size)

    inner = (u.withColumn("mean_temperature", F.avg(value).over(run.rowsBetween(-(size - 1), 0)))
             .where((F.col(_POS) == 1) & (F.col("_lrn") >= size) & fires)
             .select(key, order, "n", "mean_temperature"))

    head = F.col("_lrn") < size
    tail = F.col("_lrn") > F.col("_c.rows") - (size - 1)
    edge = deal(u.where((F.col(_POS) == 1) & (head | tail))
                .select(*KEY_COLS, key, order, value, "n", head.alias("_head")), KEY_COLS, parts)
    frame = Window.partitionBy(*KEY_COLS).orderBy("n").rangeBetween(-(size - 1), 0)
    edge_fires = (edge.withColumn("mean_temperature", F.avg(value).over(frame))
                  .where(F.col("_head") & fires)
                  .select(key, order, "n", "mean_temperature"))

    out = inner.unionByName(edge_fires)
    return out.select(key, order, "n", F.least(F.col("n"), F.lit(size)).cast("int").alias("window_rows"),
                      "mean_temperature")


def count_window_alarms(df: DataFrame, threshold: float = 30.0, size: int = 10, slide: int = 2,
                        key: str = "id", order: str = "seq", value: str = "temperature",
                        buckets: int | None = None) -> DataFrame:
    """Firings of the sliding count window whose mean is above the threshold (NaN never)."""
    w = count_window_mean(df, size, slide, key, order, value, buckets=buckets)
    m = F.col("mean_temperature")
    return w.where((m > threshold) & ~F.isnan(m)).select(key, order, "n", "mean_temperature")
