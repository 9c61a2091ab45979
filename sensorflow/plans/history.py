"""One history of readings from the three ways they arrive: typed rows, landing lines and topic messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.readings import is_utf8
from sensorflow.operators.ingest import parse_lines
from sensorflow.sinks.versions import Versions
from sensorflow.sources.tables import reading_lines, readings, topic_records

SOURCES = ["readings", "lines", "topic"]
SECONDS_BELOW = 100_000_000_000  # smaller timestamps are seconds, larger ones milliseconds


def _milliseconds(timestamp: str) -> Column:
    t = F.col(timestamp)
    return F.when(t.between(1 - SECONDS_BELOW, SECONDS_BELOW - 1), t * 1000).otherwise(t)


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and messages with their position and, where valid, their reading; ``value`` holds the bytes as they came."""
    lines = reading_lines(spark, base_dir).select(
        F.lit("lines").alias("origin"), "line_id", "source_file", "line_no", F.col("value").cast("binary").alias("value"))
    messages = topic_records(spark, base_dir).where(F.col("value").isNotNull()).select(
        F.lit("topic").alias("origin"), "topic", "partition", "offset", "value")
    both = lines.unionByName(messages, allowMissingColumns=True)
    return parse_lines(both.withColumn("_text", F.when(is_utf8("value"), F.col("value").cast("string"))), "_text")


def merged_history(typed: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row for each distinct reading, with the number of rows of every source that hold it."""
    valid = parsed.where("_ok").select("origin", *[F.col(f"_p_{c}").alias(c) for c in ("id", "timestamp", "temperature")])
    rows = typed.select(F.lit("readings").alias("origin"), "id", "timestamp", "temperature").unionByName(valid)
    return rows.groupBy("id", _milliseconds("timestamp").alias("timestamp"), "temperature").agg(
        *[F.count_if(F.col("origin") == s).alias(f"from_{s}") for s in SOURCES])


def reading_history_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of all three sources, each once, with how many rows of every source hold it."""
    return merged_history(readings(spark, base_dir), _parsed(spark, base_dir))


def write_reading_history(spark: SparkSession, base_dir: str, path: str) -> None:
    """Publish the merged history (table ``history``) and invalid lines and messages, unchanged with their position (``quarantine``).

    Both appear together in the :class:`~sensorflow.sinks.versions.Versions` at ``path``,
    so a run that breaks off can be repeated, and one on the same input gives the same tables.
    """
    parsed = _parsed(spark, base_dir)
    invalid = parsed.where("NOT _ok").select("origin", "line_id", "source_file", "line_no", "topic", "partition", "offset", "value")
    Versions(path).write(history=merged_history(readings(spark, base_dir), parsed), quarantine=invalid)
