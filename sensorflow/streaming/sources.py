"""Streaming inputs: readings, text lines and topic captures landing as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.sources.tables import READINGS_SCHEMA, TEXT_LINES_SCHEMA, TOPIC_RECORDS_SCHEMA


def _parquet_stream(spark: SparkSession, path: str, schema: str,
                    max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_readings(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings landing as Parquet files, oldest file first."""
    return _parquet_stream(spark, path, READINGS_SCHEMA, max_files_per_trigger)


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text lines (``line_id, source_file, line_no, value``) landing as Parquet files."""
    return _parquet_stream(spark, path, TEXT_LINES_SCHEMA, max_files_per_trigger)


def stream_topic_capture(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """Topic records in the message-source frame, landing as Parquet files.

    Interchangeable with a live subscription
    (:func:`sensorflow.sources.topic.read_topic_stream`).
    """
    return _parquet_stream(spark, path, TOPIC_RECORDS_SCHEMA, max_files_per_trigger)
