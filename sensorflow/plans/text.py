"""Jobs over the ``text_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import characters
from sensorflow.sources.tables import text_lines


def _lines(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return text_lines(spark, base_dir).select(*cols)


def character_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each character over all text lines."""
    return characters.character_count(_lines(spark, base_dir, "value"))


def character_count_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each character in each source file."""
    return characters.character_count_per_file(_lines(spark, base_dir, "source_file", "value"))


def whitespace_token_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each whitespace-separated word over all text lines."""
    return characters.whitespace_token_count(_lines(spark, base_dir, "value"))


def top_characters(spark: SparkSession, base_dir: str, k: int = characters.DEFAULT_TOP_K) -> DataFrame:
    """The k most frequent characters with their rank and count."""
    return characters.top_characters(_lines(spark, base_dir, "value"), k)


def approx_top_characters(spark: SparkSession, base_dir: str, k: int = characters.DEFAULT_TOP_K
                          ) -> DataFrame:
    """Estimated k most frequent characters from one pass with bounded memory."""
    return characters.approx_top_characters(_lines(spark, base_dir, "value"), k)


def running_character_count(spark: SparkSession, base_dir: str, buckets: int | None = None) -> DataFrame:
    """Per character occurrence in line order, how often it has been seen so far."""
    return characters.running_character_count(_lines(spark, base_dir, "line_id", "value"), buckets=buckets)
