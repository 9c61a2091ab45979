"""Gap sessions: per key, rows sorted by time; a gap longer than ``gap`` starts a new session.

Exactly ``gap`` apart stays in the session. A session spans
``[first time, last time + gap)``.

Scale: a key's rows are cut into time buckets of about equal row counts.
Sessions are found inside each ``(key, bucket)`` and aggregated there (the
shuffle for the window also serves the aggregate). Only the first and last
local session of each bucket can continue across a bucket edge, so the merge
runs over at most two rows per key and bucket, so a week-long session of a hot
key is never gathered row by row in one task. Interior sessions are final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.keys import KEY_COLS, with_key
from sensorflow.operators.scan import BUCKET, add_order_bucket, buckets_in, deal

UNBOUNDED = Window.unboundedPreceding


def gap_sessions(df: DataFrame, key: str = "id", time: str = "received_at", gap_seconds: int = 60,
                 order: str = "seq", value: str = "temperature",
                 buckets: int | None = None) -> DataFrame:
    """One row per session with its span, row count, arrival range and value summary.

    Output: ``key, session_start, session_end, count, first_seq, last_seq,
    max_temperature, mean_temperature``. The value summary is over non-null
    values: NaN ranks above every number and makes the mean NaN; both are null
    when the session has no non-null value.
    """
    gap_us = int(gap_seconds) * 1_000_000
    t_us = F.unix_micros(F.col(time))
    d = df.select(key, order, value, t_us.alias("_t"))
    d = add_order_bucket(with_key(d, key), "_t", buckets)
    n = buckets_in(d)
    d = deal(d, [*KEY_COLS, BUCKET], n)

    ordered = Window.partitionBy(*KEY_COLS, BUCKET).orderBy("_t", order)
    prev = F.lag("_t").over(ordered)
    new = F.when(prev.isNull() | (F.col("_t") - prev > gap_us), 1).otherwise(0)
    d = d.withColumn("_lsid", F.sum(new).over(ordered.rowsBetween(UNBOUNDED, 0)))
    # Number of local sessions in the bucket, on the same ordering (no new sort).
    d = d.withColumn("_nsess", F.max("_lsid").over(ordered.rowsBetween(UNBOUNDED, Window.unboundedFollowing)))

    v = F.col(value)
    local = d.groupBy(*KEY_COLS, key, BUCKET, "_lsid").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_last"),
        F.count("*").alias("count"), F.min(order).alias("first_seq"), F.max(order).alias("last_seq"),
        F.max(v).alias("max_temperature"), F.sum(v).alias("_sum"), F.count(v).alias("_n"),
        F.max("_nsess").alias("_nsess"))

    is_edge = (F.col("_lsid") == 1) | (F.col("_lsid") == F.col("_nsess"))
    interior = local.where(~is_edge).withColumn("_gstart", F.col("_start"))

    edges = deal(local.where(is_edge), KEY_COLS, n)
    by_key = Window.partitionBy(*KEY_COLS).orderBy(BUCKET, "_lsid")
    prev_last = F.lag("_last").over(by_key)
    starts_new = (F.col("_lsid") > 1) | prev_last.isNull() | (F.col("_start") - prev_last > gap_us)
    edges = edges.withColumn("_new", starts_new).withColumn(
        "_gstart", F.max(F.when(F.col("_new"), F.col("_start"))).over(by_key.rowsBetween(UNBOUNDED, 0)))
    merged = edges.groupBy(*KEY_COLS, key, "_gstart").agg(
        F.max("_last").alias("_last"), F.sum("count").alias("count"),
        F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"),
        F.max("max_temperature").alias("max_temperature"),
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    sessions = merged.unionByName(interior.select(*merged.columns))
    return sessions.select(
        key,
        F.timestamp_micros(F.col("_gstart")).alias("session_start"),
        F.timestamp_micros(F.col("_last") + gap_us).alias("session_end"),
        F.col("count").cast("long").alias("count"),
        "first_seq", "last_seq", "max_temperature",
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("mean_temperature"))
