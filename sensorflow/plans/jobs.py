"""End-to-end batch jobs: read inputs, run operators, write outputs.

Input and output locations are arguments; an existing output is never
replaced (the write fails instead). Writes go through Spark's file committer,
so a failed job leaves no partial output behind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorflow.functions.readings import DEFAULT_THRESHOLD
from sensorflow.operators import characters, ingest, routing
from sensorflow.plans.keyvalue import upsert_latest_readings_into, upsert_strict_lines_into
from sensorflow.sinks.keyvalue import DEFAULT_TTL_SECONDS, HashClient, RedisHashClient
from sensorflow.sources.tables import reading_lines, readings
from sensorflow.sources.text import read_landing_files, read_lines


def character_count_files(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count characters of every line of the text files under ``input_path``; write ``token, count``."""
    counts = characters.character_count(read_lines(spark, input_path))
    counts.write.parquet(output_path)


def strict_ingest_files(spark: SparkSession, landing: str, output_path: str) -> None:
    """Parse every landing line strictly and write typed readings; any malformed line fails the job
    and nothing is written."""
    parsed = ingest.strict_readings(read_landing_files(spark, landing), line_id=["source_file", "line_no"])
    parsed.write.parquet(output_path)


def quarantine_ingest(spark: SparkSession, base_dir: str, valid_path: str, quarantine_path: str
                      ) -> dict[str, int]:
    """Write typed readings of valid lines and the invalid lines (with ``line_id, source_file``)
    to separate tables; return the counts of both."""
    valid, invalid = ingest.quarantine_split(reading_lines(spark, base_dir))
    valid.write.parquet(valid_path)
    invalid.write.parquet(quarantine_path)
    return {"valid": spark.read.parquet(valid_path).count(),
            "invalid": spark.read.parquet(quarantine_path).count()}


def threshold_split_outputs(spark: SparkSession, base_dir: str, output_path: str,
                            threshold: float = DEFAULT_THRESHOLD) -> tuple[str, str]:
    """Deliver high readings to ``route=high`` (main output) and low ones to ``route=low``
    (side output) in one pass; return both folders."""
    routed = routing.with_route(readings(spark, base_dir).select("seq", "id", "timestamp", "temperature"),
                                threshold)
    routed.write.partitionBy("route").parquet(output_path)
    return f"{output_path}/route=high", f"{output_path}/route=low"


def keyvalue_upsert_into(spark: SparkSession, base_dir: str, make_client: Callable[[], HashClient],
                         hash_name: str, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> None:
    """Write each sensor's last-arrived reading into the hash, then renew its expiry."""
    upsert_latest_readings_into(readings(spark, base_dir), make_client, hash_name, ttl_seconds)


def keyvalue_upsert_redis(spark: SparkSession, base_dir: str, host: str, port: int, hash_name: str,
                          ttl_seconds: int = DEFAULT_TTL_SECONDS) -> None:
    """The same upsert into a Redis-protocol store at ``host:port``."""
    keyvalue_upsert_into(spark, base_dir, lambda: RedisHashClient(host, port), hash_name, ttl_seconds)


def strict_lines_upsert_into(spark: SparkSession, landing: str, make_client: Callable[[], HashClient],
                             hash_name: str, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> None:
    """Strictly parse landing files and upsert the last line per sensor; any invalid line fails
    the job before the first write."""
    lines = read_landing_files(spark, landing)
    numbered = lines.withColumn("line_id", _file_line_order(lines))
    upsert_strict_lines_into(numbered.select("line_id", "value"), make_client, hash_name, ttl_seconds)


def _file_line_order(lines: DataFrame):
    """A sortable line position: files in path order, then line number."""
    from pyspark.sql import functions as F
    return F.struct(F.col("source_file"), F.col("line_no"))
