"""Streaming jobs. Each takes a streaming DataFrame (or a landing folder) and a sink.

Sinks come from :mod:`sensorflow.streaming.sinks`; each carries its own
checkpoint location, which is what lets a stopped job resume where it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.functions.readings import DEFAULT_THRESHOLD, fence_flag, reading_json, route, with_parsed_reading
from sensorflow.operators import topic
from sensorflow.operators.characters import character_tokens
from sensorflow.sinks.files import labelled
from sensorflow.sinks.keyvalue import DEFAULT_TTL_SECONDS, HashClient, upsert_fields
from sensorflow.sources.text import stream_landing_files
from sensorflow.streaming.sinks import AVAILABLE_NOW, Sink, file_sink


def labelled_lines(spark: SparkSession, landing: str, sink: Sink, label: str = "file",
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Every line of every landing file, unparsed, with a constant label. No watermark: nothing is late."""
    lines = stream_landing_files(spark, landing, max_files_per_trigger)
    return sink(labelled(lines, label))


def ingest_with_quarantine(spark: SparkSession, landing: str, valid_path: str, quarantine_path: str,
                           checkpoint: str, max_files_per_trigger: int | None = None,
                           trigger: dict | None = None, line_ids: DataFrame | None = None
                           ) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse landing lines; valid readings and invalid lines go to separate folders.

    Lines are known by ``source_file, line_no``; with a table ``line_ids`` of these
    and ``line_id``, both outputs carry that id too.

    Two file-sink queries over the same landing folder, each with its own
    checkpoint under ``checkpoint``: each output is committed exactly once per
    micro-batch, so a restart neither loses nor repeats rows. Returns both queries.
    """
    lines = stream_landing_files(spark, landing, max_files_per_trigger)
    position = ["source_file", "line_no"]
    if line_ids is not None:
        lines = lines.join(line_ids.select(*position, "line_id"), position, "left")
        position = ["line_id", *position]
    parsed = fence_flag(with_parsed_reading(lines, "value"), "_p_valid")
    valid = parsed.where(F.col("_ok")).select(
        *position, F.col("_p_id").alias("id"), F.col("_p_timestamp").alias("timestamp"),
        F.col("_p_temperature").alias("temperature"))
    invalid = parsed.where(~F.col("_ok")).select(*position, "value")
    q_valid = file_sink(valid_path, f"{checkpoint}/valid", trigger=trigger)(valid)
    q_invalid = file_sink(quarantine_path, f"{checkpoint}/quarantine", trigger=trigger)(invalid)
    return q_valid, q_invalid


def threshold_routes(readings: DataFrame, path: str, checkpoint: str,
                     threshold: float = DEFAULT_THRESHOLD, trigger: dict | None = None) -> StreamingQuery:
    """Route readings into ``route=high`` and ``route=low`` folders under ``path``."""
    routed = readings.select("seq", "id", "timestamp", "temperature",
                             route("temperature", threshold).alias("route"))
    return (routed.writeStream.format("parquet").partitionBy("route")
            .option("checkpointLocation", checkpoint).option("path", path)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def character_totals(lines: DataFrame, changelog: Sink) -> StreamingQuery:
    """Per character, the total so far; each batch publishes the totals it changed."""
    totals = character_tokens(lines).groupBy("token").agg(F.count("*").alias("count"))
    return changelog(totals)


def watermarked_window_count(readings: DataFrame, sink: Sink, size: str = "15 seconds",
                             delay: str = "3 seconds") -> StreamingQuery:
    """Event-time windows per sensor; rows later than the watermark are dropped.

    Event time is ``timestamp`` in epoch milliseconds. Windows are emitted once,
    when the watermark passes their end (append mode).
    """
    timed = readings.where(F.col("timestamp").isNotNull()).withColumn(
        "event_time", F.timestamp_millis("timestamp"))
    counts = (timed.withWatermark("event_time", delay)
              .groupBy("id", F.window("event_time", size).alias("w")).agg(F.count("*").alias("count")))
    return sink(counts.select("id", F.col("w.start").alias("window_start"),
                              F.col("w.end").alias("window_end"), "count"))


def session_windows(readings: DataFrame, sink: Sink, gap: str = "1 minute",
                    delay: str = "3 seconds") -> StreamingQuery:
    """Event-time sessions per sensor, emitted once the watermark closes them."""
    timed = readings.where(F.col("timestamp").isNotNull()).withColumn(
        "event_time", F.timestamp_millis("timestamp"))
    sessions = (timed.withWatermark("event_time", delay)
                .groupBy("id", F.session_window("event_time", gap).alias("s"))
                .agg(F.count("*").alias("count"), F.min("seq").alias("first_seq"),
                     F.max("seq").alias("last_seq"), F.max("temperature").alias("max_temperature")))
    return sink(sessions.select("id", F.col("s.start").alias("session_start"),
                                F.col("s.end").alias("session_end"), "count", "first_seq", "last_seq",
                                "max_temperature"))


def processing_time_window_count(readings: DataFrame, changelog: Sink, size: str = "15 seconds"
                                 ) -> StreamingQuery:
    """Per sensor, rows per window of the time they are processed; totals published per batch."""
    timed = readings.withColumn("processed_at", F.current_timestamp())
    counts = timed.groupBy("id", F.window("processed_at", size).alias("w")).agg(F.count("*").alias("count"))
    return changelog(counts.select("id", F.col("w.start").alias("window_start"),
                                   F.col("w.end").alias("window_end"), "count"))


# -- topic jobs --------------------------------------------------------------------

def topic_print(frame: DataFrame, sink: Sink, label: str = "kafka") -> StreamingQuery:
    return sink(topic.labelled_messages(frame, label))


def topic_relay(frame: DataFrame, sink: Sink) -> StreamingQuery:
    """Rewrite valid readings to record text, pass other payloads unchanged."""
    return sink(topic.reformatted(frame))


def topic_alarms(frame: DataFrame, sink: Sink) -> StreamingQuery:
    """Alarm or normal record per valid reading, with its message text in ``value``."""
    return sink(topic.alarm_messages(frame).withColumn("value", topic.alarm_text()))


def topic_to_hash(frame: DataFrame, make_client: Callable[[], HashClient], hash_name: str,
                  checkpoint: str, ttl_seconds: int = DEFAULT_TTL_SECONDS,
                  trigger: dict | None = None) -> StreamingQuery:
    """Keep the hash current: per sensor its newest valid reading, written once per batch.

    A streaming aggregate keeps each sensor's newest ``(timestamp, partition,
    offset)`` as state; update mode hands every batch only the sensors that
    changed, with their newest reading overall, so a late, older record never
    overwrites a newer one and a replayed batch writes the same values.
    """
    newest = topic.parsed_readings(frame).groupBy("id").agg(
        F.max(F.struct("timestamp", "partition", "offset", "temperature")).alias("b"))
    return _newest_to_hash(newest, make_client, hash_name, checkpoint, ttl_seconds, trigger)


def readings_to_hash(readings: DataFrame, make_client: Callable[[], HashClient], hash_name: str,
                     checkpoint: str, ttl_seconds: int = DEFAULT_TTL_SECONDS,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep the hash current: per sensor its last-arrived reading, written once per batch. Null ids are left out.

    The last reading is kept across batches as in :func:`topic_to_hash`.
    """
    newest = readings.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.struct("seq", "timestamp", "temperature")).alias("b"))
    return _newest_to_hash(newest, make_client, hash_name, checkpoint, ttl_seconds, trigger)


def _newest_to_hash(newest: DataFrame, make_client: Callable[[], HashClient], hash_name: str, checkpoint: str,
                    ttl_seconds: int, trigger: dict | None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        fields = batch.select(F.col("id").alias("field"),
                              reading_json("id", "b.timestamp", "b.temperature").alias("value"))
        upsert_fields(fields, _with_generation(make_client, batch_id), hash_name, ttl_seconds)

    return (newest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**(trigger or AVAILABLE_NOW)).start())


def _with_generation(make_client: Callable[[], HashClient], batch_id: int) -> Callable[[], HashClient]:
    def make() -> HashClient:
        client = make_client()
        if hasattr(client, "generation"):
            client.generation = batch_id + 1
        return client
    return make
