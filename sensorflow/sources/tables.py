"""Readers of the sensor tables.

Each table is one Parquet dataset named after the table under a base folder.
Readers select only the columns an operator needs, so the scan reads no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = ["seq", "id", "timestamp", "temperature", "received_at"]
READING_LINES = ["line_id", "source_file", "line_no", "value"]
TOPIC_RECORDS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
TEXT_LINES = ["line_id", "source_file", "line_no", "value"]
KV_SNAPSHOT = ["field", "value", "stored_at"]

READINGS_SCHEMA = ("seq long, id string, timestamp long, temperature double, "
                   "received_at timestamp")
READING_LINES_SCHEMA = "line_id long, source_file string, line_no int, value string"
TOPIC_RECORDS_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
                        "timestamp timestamp, timestampType int")
TEXT_LINES_SCHEMA = "line_id long, source_file string, line_no int, value string"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """``seq, id, timestamp (ms), temperature, received_at``; ``seq`` orders arrival."""
    return read_table(spark, base_dir, "readings", READINGS)


def reading_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reading_lines", READING_LINES)


def topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """A capture of the input topic in the message-source frame."""
    return read_table(spark, base_dir, "topic_records", TOPIC_RECORDS)


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines", TEXT_LINES)


def kv_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contents of the key-value hash before a run: ``field, value, stored_at``."""
    return read_table(spark, base_dir, "kv_snapshot", KV_SNAPSHOT)
