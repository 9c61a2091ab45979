"""Stream sinks with checkpoints.

A file sink commits each micro-batch atomically through its checkpoint, so a
restart neither loses nor repeats output. The changelog sink appends each
batch's updated aggregate rows tagged with the batch id; a replayed batch can
only add identical rows under the same id, and readers take one row per key
from the highest batch, so the result is the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.sinks.topic import topic_sink_options

Sink = Callable[[DataFrame], StreamingQuery]

AVAILABLE_NOW = {"availableNow": True}


def file_sink(path: str, checkpoint: str, fmt: str = "parquet", partition_by: list[str] | None = None,
              trigger: dict | None = None, output_mode: str = "append") -> Sink:
    def start(df: DataFrame) -> StreamingQuery:
        writer = (df.writeStream.format(fmt).outputMode(output_mode)
                  .option("checkpointLocation", checkpoint).option("path", path))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return writer.trigger(**(trigger or AVAILABLE_NOW)).start()
    return start


def topic_sink(servers: str, topic: str, checkpoint: str, trigger: dict | None = None) -> Sink:
    """Publish column ``value`` (string, no key) to a topic; at least once."""
    def start(df: DataFrame) -> StreamingQuery:
        writer = (df.select("value").writeStream.format("kafka")
                  .options(**topic_sink_options(servers, topic, checkpoint)))
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()
    return start


def changelog_sink(path: str, checkpoint: str, trigger: dict | None = None) -> Sink:
    """Append each batch's updated rows under ``path/batch=<id>`` (update output mode)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/batch={batch_id}")

    def start(df: DataFrame) -> StreamingQuery:
        return (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .foreachBatch(write_batch).trigger(**(trigger or AVAILABLE_NOW)).start())
    return start


def latest_from_changelog(spark, path: str, keys: list[str]) -> DataFrame:
    """Current rows of a changelog: per key, the row from the highest batch id."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch")


def run_to_end(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination(timeout_seconds)
    if query.exception():
        raise RuntimeError(str(query.exception()))
