"""Jobs that compare readings with other times, other sensors and the sensor topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.readings import is_utf8
from sensorflow.operators import changes, summaries, time_windows
from sensorflow.operators.asof import latest_before
from sensorflow.operators.folds import Latch, Smoothing, running_folds
from sensorflow.operators.ingest import parse_lines
from sensorflow.operators.packing import pack_keys
from sensorflow.session import scratch_path
from sensorflow.sinks.versions import Versions
from sensorflow.sources.tables import READINGS, readings, topic_records

DAY = 86_400


def reading_topic_match(spark: SparkSession, base_dir: str, buckets: int | None = None) -> DataFrame:
    """Every reading beside the newest valid topic message of its sensor at the time it arrived."""
    text = F.when(is_utf8("value"), F.col("value").cast("string"))
    parsed = parse_lines(topic_records(spark, base_dir).withColumn("_text", text), "_text").where("_ok")
    messages = parsed.select(F.col("_p_id").alias("id"), F.col("timestamp").alias("sent_at"), "topic", "partition", "offset",
                             F.col("_p_temperature").alias("message_temperature"))
    asking = readings(spark, base_dir).select("seq", "id", "temperature", "received_at")
    return latest_before(asking, messages, ["partition", "offset", "message_temperature"], "received_at", "sent_at",
                         ["topic", "partition", "offset"], buckets=buckets).drop("received_at")


def sensor_condition_log(spark: SparkSession, base_dir: str, weight: float = 0.2, on: float = 30.0, off: float = 28.0,
                         buckets: int | None = None) -> DataFrame:
    """Every reading with its sensor's smoothed temperature and an alarm that starts above ``on`` and ends below ``off``."""
    d = readings(spark, base_dir).select("seq", "id", "temperature")
    states = running_folds(d, {"smoothed": Smoothing(weight), "_alarm": Latch(on, off)}, F.col("temperature"), buckets=buckets)
    return states.select("seq", "id", "temperature", "smoothed", (F.col("_alarm") == 1).alias("in_alarm"))


def rolling_day_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and quarter of an hour: readings, high readings and temperature range of the last 24 hours."""
    return time_windows.rolling_statistics(readings(spark, base_dir).select("id", "received_at", "temperature"))


def daily_temperature_quantiles(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Per sensor and day, estimated quantiles from hourly summaries, which stay in the folder ``store`` for other periods."""
    store = store or scratch_path(spark, "hourly-temperatures")
    summaries.hourly_temperatures(readings(spark, base_dir).select("id", "received_at", "temperature")).write.parquet(store)
    day = F.timestamp_seconds(F.floor(F.unix_seconds("hour_start") / DAY) * DAY)
    found = summaries.temperature_quantiles(spark.read.parquet(store), day, {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return found.withColumnRenamed("period", "day_start")


def sensor_turnover_approx(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Per hour, about how many sensors reported in the day before, how many of them are silent now, and how many are new.

    The sets of sensors of each hour stay in the folder ``store`` for other comparisons.
    """
    store = store or scratch_path(spark, "hourly-sensors")
    summaries.hourly_sensors(readings(spark, base_dir).select("id", "received_at")).write.parquet(store)
    hours = spark.read.parquet(store)
    periods = hours.select("hour_start", F.col("sensors").alias("now"),
                           (F.col("hour_start") - F.expr("INTERVAL 24 HOURS")).alias("start"), F.col("hour_start").alias("end"))
    both = summaries.sensors_between(hours, periods, "before")
    return both.select("hour_start", F.coalesce(F.theta_sketch_estimate("before"), F.lit(0)).cast("double").alias("recent"),
                       summaries.only_in("before", "now").alias("silent"), summaries.only_in("now", "before").alias("appeared"))


def fleet_alarm_level(spark: SparkSession, base_dir: str, threshold: float = 30.0, buckets: int | None = None) -> DataFrame:
    """The number of sensors in the high-temperature alarm, at every moment it changes."""
    return changes.alarm_level(readings(spark, base_dir).select("seq", "id", "temperature", "received_at"), threshold, buckets)


def unusual_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings far from what their sensor usually shows at that hour of the day."""
    return changes.unusual_values(readings(spark, base_dir).select("seq", "id", "temperature", "received_at"))


def reading_archive_export(spark: SparkSession, base_dir: str, path: str | None = None, p: int = 32) -> DataFrame:
    """Write all readings to ``p`` files of about equal size, every sensor's in one, and read back what is published.

    A new export takes the place of the last one as a whole. Files are ordered by id, then ``seq``.
    """
    archive = Versions(path or scratch_path(spark, "archive"))
    packed = pack_keys(readings(spark, base_dir), p)
    ordered = packed.repartition(p, "file").sortWithinPartitions("file", "id", "seq")
    archive.write(readings=ordered, partition_by={"readings": "file"})
    return archive.read(spark, "readings").select(*READINGS, "file")
