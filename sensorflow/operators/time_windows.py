"""Time windows: tumbling (with offset), sliding, global, and event-time summaries.

Windows are half-open ``[start, end)`` and aligned to the epoch in UTC; empty
windows produce no row. The time column is a parameter, so one operator serves
processing time (``received_at``) and event time. Counting is a grouped
aggregate with partial aggregation; a sliding window expands each row into
``size / slide`` windows before the partial aggregate.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def window_count(df: DataFrame, size: str, slide: str | None = None, offset: str | None = None,
                 key: str | None = "id", time: str = "received_at") -> DataFrame:
    """``[key,] window_start, window_end, count`` per window holding at least one row."""
    w = F.window(F.col(time), size, slide or size, offset) if offset else F.window(F.col(time), size, slide or size)
    groups = ([key] if key else []) + [w.alias("w")]
    res = df.groupBy(*groups).agg(F.count("*").alias("count"))
    keep = [key] if key else []
    return res.select(*keep, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "count")


def window_end_count(df: DataFrame, size: str, key: str = "id", time: str = "received_at") -> DataFrame:
    """``key, window_end_ms, count``: the window end in epoch milliseconds."""
    res = window_count(df, size, key=key, time=time)
    return res.select(key, F.unix_millis("window_end").alias("window_end_ms"), "count")


def event_time_stats(df: DataFrame, size: str = "1 minute", key: str = "id",
                     timestamp: str = "timestamp", value: str = "temperature") -> DataFrame:
    """Per key and event-time window: rows, non-null values, min, max and mean.

    Event time is ``timestamp`` as epoch milliseconds; rows without one are
    left out. NaN ranks above every number, so it wins the max and makes the
    mean NaN.
    """
    d = df.where(F.col(timestamp).isNotNull()).withColumn("_et", F.timestamp_millis(F.col(timestamp)))
    v = F.col(value)
    res = d.groupBy(key, F.window("_et", size).alias("w")).agg(
        F.count("*").alias("rows"), F.count(v).alias("count"), F.min(v).alias("min_temperature"),
        F.max(v).alias("max_temperature"), F.avg(v).alias("mean_temperature"))
    return res.select(key, F.col("w.start").alias("window_start"), "rows", "count",
                      "min_temperature", "max_temperature", "mean_temperature")


def rolling_statistics(df: DataFrame, length: str = "24 hours", step: str = "15 minutes", threshold: float = 30.0) -> DataFrame:
    """``id, window_end, readings, high, lowest, highest, mean`` of the ``length`` before every ``step`` that holds readings.

    ``length`` is a whole number of steps. Readings are summed up once per step, and
    windows combine those sums, so a long window costs as little as a short one. Null
    and NaN temperatures only count as readings.
    """
    t = F.col("temperature")
    known = F.when(~F.isnan(t), t)
    panes = df.groupBy("id", F.window("received_at", step).end.alias("pane")).agg(
        F.count("*").alias("readings"), F.count_if((t > threshold) & ~F.isnan(t)).alias("high"), F.min(known).alias("lowest"),
        F.max(known).alias("highest"), F.sum(known).alias("total"), F.count(known).alias("known"))
    last = F.col("pane") + F.expr(f"INTERVAL {length}") - F.expr(f"INTERVAL {step}")
    following = F.lead("pane").over(Window.partitionBy("id").orderBy("pane"))
    # Steps without readings follow the last pane that their window holds.
    ends = panes.withColumn("_until", F.least(last, following - F.expr(f"INTERVAL {step}"))).withColumn(
        "window_end", F.explode(F.sequence("pane", "_until", F.expr(f"INTERVAL {step}"))))
    own = lambda c: F.when(F.col("window_end") == F.col("pane"), F.col(c))
    seconds = F.unix_seconds("window_end")
    held = (Window.partitionBy("id").orderBy(seconds)
            .rangeBetween(1 - int(pd.Timedelta(length).total_seconds()), Window.currentRow))
    over = lambda fn, c: fn(own(c)).over(held)
    return ends.select("id", "window_end", over(F.sum, "readings").alias("readings"), over(F.sum, "high").alias("high"),
                       over(F.min, "lowest").alias("lowest"), over(F.max, "highest").alias("highest"),
                       (over(F.sum, "total") / F.nullif(over(F.sum, "known"), F.lit(0))).alias("mean"))
