"""In-memory inputs: records and scalar elements, with their list position as arrival order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

READING_SCHEMA = "seq long, id string, timestamp long, temperature double"


def records(spark: SparkSession, rows: Iterable[Sequence], schema: str = READING_SCHEMA.split(", ", 1)[1]
            ) -> DataFrame:
    """A bounded frame of records; ``seq`` (1-based list position) is added first."""
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], f"seq long, {schema}")


def elements(spark: SparkSession, values: Iterable, type_name: str = "int") -> DataFrame:
    """A one-column frame ``seq, value`` of scalar literals."""
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], f"seq long, value {type_name}")
