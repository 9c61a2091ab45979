"""Stateless maps over raw lines and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.readings import split_fields

DEFAULT_PREFIX = "sensor_1"


def line_lengths(lines: DataFrame, value: str = "value", line_id: str = "line_id") -> DataFrame:
    """``line_id, length`` in code points."""
    return lines.select(line_id, F.length(value).cast("int").alias("length"))


def line_fields(lines: DataFrame, value: str = "value", line_id: str = "line_id") -> DataFrame:
    """One row per comma field: ``line_id, pos, field``; trailing empty fields dropped."""
    return lines.select(line_id, F.posexplode(split_fields(value)).alias("pos", "field")).select(
        line_id, F.col("pos").cast("int").alias("pos"), "field")


def prefix_lines(lines: DataFrame, prefix: str = DEFAULT_PREFIX, value: str = "value",
                 line_id: str = "line_id") -> DataFrame:
    """Lines whose text starts with exactly ``prefix`` (a prefix test, not key equality)."""
    return lines.where(F.col(value).startswith(prefix)).select(line_id, value)


def project_id_temperature(df: DataFrame) -> DataFrame:
    return df.select("seq", "id", "temperature")


def id_lengths(df: DataFrame) -> DataFrame:
    """``seq, id, id_length`` in code points (null for a null id)."""
    return df.select("seq", "id", F.length("id").cast("int").alias("id_length"))
