"""Per-sensor and per-hour grouped aggregates over readings.

All are single grouped aggregates: partial aggregation on the map side keeps
the shuffle to one row per group and task, however hot a key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.readings import DEFAULT_THRESHOLD, is_high
from sensorflow.operators.running import best_reading

HOUR_US = 3_600_000_000


def utc_hour(ts):
    """Start of the UTC clock hour of a timestamp, whatever the session time zone."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(HOUR_US)))


def reading_count(df: DataFrame, key: str = "id") -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias("readings"))


def mean_value(df: DataFrame, key: str = "id", value: str = "temperature") -> DataFrame:
    """``n`` non-null values and their mean (NaN if any is NaN, null if none)."""
    return df.groupBy(key).agg(F.count(value).alias("n"), F.avg(value).alias("mean_temperature"))


def high_share(df: DataFrame, key: str = "id", time: str = "received_at",
               value: str = "temperature", threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per key and clock hour of ``time``: rows, rows above the threshold, and their share."""
    hour = utc_hour(F.col(time)).alias("hour_start")
    res = df.groupBy(key, hour).agg(
        F.count("*").alias("readings"),
        F.sum(is_high(value, threshold).cast("long")).alias("high"))
    return res.withColumn("share", F.col("high") / F.col("readings"))


def event_time(timestamp: str = "timestamp"):
    """Event time from epoch milliseconds, taken as given."""
    return F.timestamp_millis(F.col(timestamp))


def hourly_peak(df: DataFrame, key: str = "id", order: str = "seq",
                timestamp: str = "timestamp", value: str = "temperature") -> DataFrame:
    """Per key and event-time hour: the reading with the highest value, earliest arrival on ties."""
    d = df.where(F.col(timestamp).isNotNull() & F.col(value).isNotNull())
    hour = utc_hour(event_time(timestamp)).alias("hour_start")
    best = F.max(best_reading(F.col(order), F.col(timestamp), F.col(value)))
    res = d.groupBy(key, hour).agg(best.alias("_b"))
    return res.select(key, "hour_start", F.col("_b.best_seq").alias("best_seq"),
                      F.col("_b.ts").alias(timestamp), F.col("_b.t").alias(value))


def late_arrivals(df: DataFrame, key: str = "id", time: str = "received_at",
                  timestamp: str = "timestamp", bound_ms: int = 3000) -> DataFrame:
    """Per key and arrival hour: rows, rows delayed beyond ``bound_ms``, and the largest delay."""
    delay = F.unix_millis(F.col(time)) - F.col(timestamp)
    hour = utc_hour(F.col(time)).alias("hour_start")
    return df.groupBy(key, hour).agg(
        F.count("*").alias("readings"),
        F.count(F.when(delay > bound_ms, 1)).alias("late"),
        F.max(delay).alias("max_delay_ms"))


def repeated_readings(df: DataFrame, key: str = "id", order: str = "seq",
                      timestamp: str = "timestamp", value: str = "temperature") -> DataFrame:
    """Groups of identical ``(key, timestamp, value)`` seen more than once.

    Nulls group with nulls and NaN with NaN.
    """
    res = df.groupBy(key, timestamp, value).agg(
        F.count("*").alias("copies"), F.min(order).alias("first_seq"), F.max(order).alias("last_seq"))
    return res.where(F.col("copies") > 1)


def distinct_keys_per_hour(df: DataFrame, key: str = "id", time: str = "received_at",
                           rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null keys per arrival hour (HyperLogLog++, relative sd ``rsd``)."""
    hour = utc_hour(F.col(time)).alias("hour_start")
    return df.groupBy(hour).agg(F.approx_count_distinct(key, rsd).cast("double").alias("approx_sensors"))
