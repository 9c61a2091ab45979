"""Jobs over the ``readings`` table.

Arrival order is ``seq``; ids compare exactly and a null id is a key of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.functions.readings import DEFAULT_THRESHOLD, sensor_key
from sensorflow.operators import aggregates, changes, count_windows, lines, routing, running, sessions, time_windows
from sensorflow.operators.tasks import partition_tags
from sensorflow.sources.tables import readings

READING_COLUMNS = ["seq", "id", "timestamp", "temperature"]


def _readings(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    df = readings(spark, base_dir)
    return df.select(*cols) if cols else df


# -- maps and routes -----------------------------------------------------------

def project_id_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading reduced to ``seq, id, temperature``."""
    return lines.project_id_temperature(_readings(spark, base_dir, "seq", "id", "temperature"))


def id_length_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading's id and the id's length in code points."""
    return lines.id_lengths(_readings(spark, base_dir, "seq", "id"))


def partition_tag_map(spark: SparkSession, base_dir: str, p: int = 4) -> DataFrame:
    """Each reading's id tagged with the task (of ``p``) that mapped it."""
    return partition_tags(_readings(spark, base_dir, "seq", "id"), p)


def threshold_split(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every reading with ``route``: the high main output and the low side output in one frame."""
    return routing.with_route(_readings(spark, base_dir, *READING_COLUMNS), threshold)


def threshold_outputs(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_THRESHOLD
                      ) -> tuple[DataFrame, DataFrame]:
    """The high main output and the low side output as two frames."""
    return routing.split_routes(_readings(spark, base_dir, *READING_COLUMNS), threshold)


def alarm_comap(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Alarm records (with temperature) for high readings, normal records (without) for low ones."""
    return routing.alarm_records(_readings(spark, base_dir, "seq", "id", "temperature"), threshold)


def alarm_union(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Split by threshold, then the union of both routes: the input bag again."""
    high, low = threshold_outputs(spark, base_dir, threshold)
    return routing.union_all(high, low)


# -- running and final per-sensor aggregates -----------------------------------

def running_max_reading(spark: SparkSession, base_dir: str, buckets: int | None = None) -> DataFrame:
    """Per arrival: the sensor's highest-temperature reading so far (first wins ties)."""
    return running.running_max_reading(_readings(spark, base_dir, *READING_COLUMNS), buckets=buckets)


def running_max_temperature(spark: SparkSession, base_dir: str, buckets: int | None = None) -> DataFrame:
    """Per arrival: own timestamp and the sensor's maximum temperature so far."""
    return running.running_max_temperature(_readings(spark, base_dir, *READING_COLUMNS), buckets=buckets)


def max_reading_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, its highest-temperature reading (NaN highest, nulls skipped), earliest arrival winning ties."""
    return running.max_reading_per_key(_readings(spark, base_dir, *READING_COLUMNS))


def max_temperature_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the timestamp of its last-arrived reading and its highest temperature."""
    return running.max_value_per_key(_readings(spark, base_dir, *READING_COLUMNS))


def latest_reading_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per sensor with its last-arrived reading."""
    return running.latest_per_key(_readings(spark, base_dir, *READING_COLUMNS))


def reading_count_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, how many readings arrived, replays and incomplete rows included."""
    return aggregates.reading_count(_readings(spark, base_dir, "id"))


def mean_temperature_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the number of non-null temperatures and their mean."""
    return aggregates.mean_value(_readings(spark, base_dir, "id", "temperature"))


def timestamp_regressions(spark: SparkSession, base_dir: str, buckets: int | None = None) -> DataFrame:
    """Readings whose timestamp is below one their sensor already sent."""
    return running.timestamp_regressions(_readings(spark, base_dir, "seq", "id", "timestamp"),
                                         buckets=buckets)


def repeated_reading_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that arrived more than once with the same sensor, timestamp and temperature."""
    return aggregates.repeated_readings(_readings(spark, base_dir, *READING_COLUMNS))


# -- count windows -------------------------------------------------------------

def count_window_mean(spark: SparkSession, base_dir: str, size: int = 10, slide: int = 2,
                      buckets: int | None = None) -> DataFrame:
    """After every ``slide``-th reading of a sensor, the mean of its last up to ``size``."""
    return count_windows.count_window_mean(_readings(spark, base_dir, "seq", "id", "temperature"),
                                           size, slide, buckets=buckets)


def count_window_mean_5_3(spark: SparkSession, base_dir: str, buckets: int | None = None) -> DataFrame:
    """After every third reading of a sensor, the mean of its last up to five."""
    return count_window_mean(spark, base_dir, 5, 3, buckets)


def tumbling_count_window_mean(spark: SparkSession, base_dir: str, size: int = 5,
                               buckets: int | None = None) -> DataFrame:
    """Mean of each full block of ``size`` consecutive readings of a sensor."""
    res = count_windows.count_window_mean(_readings(spark, base_dir, "seq", "id", "temperature"),
                                          size, size, full_only=True, buckets=buckets)
    return res.select("id", "seq", "n", "mean_temperature")


def count_window_alarms(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_THRESHOLD,
                        buckets: int | None = None) -> DataFrame:
    """Firings of the sliding count window whose mean is above the threshold."""
    return count_windows.count_window_alarms(_readings(spark, base_dir, "seq", "id", "temperature"),
                                             threshold, buckets=buckets)


# -- time windows and sessions -------------------------------------------------

def tumbling_offset_minute_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, readings per arrival minute with boundaries at second 15."""
    return time_windows.window_count(_readings(spark, base_dir, "id", "received_at"),
                                      "1 minute", offset="15 seconds")


def tumbling_window_end_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, readings per 15-second arrival window, keyed by the window end in ms."""
    return time_windows.window_end_count(_readings(spark, base_dir, "id", "received_at"), "15 seconds")


def sliding_time_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, readings in 30-second arrival windows starting every 15 seconds."""
    return time_windows.window_count(_readings(spark, base_dir, "id", "received_at"),
                                     "30 seconds", "15 seconds")


def global_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of all sensors per one-minute arrival window."""
    return time_windows.window_count(_readings(spark, base_dir, "received_at"), "1 minute", key=None)


def event_time_minute_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and event-time minute: rows, non-null values, min, max and mean."""
    return time_windows.event_time_stats(_readings(spark, base_dir, "id", "timestamp", "temperature"))


def session_window_count(spark: SparkSession, base_dir: str, gap_seconds: int = 60,
                         buckets: int | None = None) -> DataFrame:
    """Per sensor, arrival-time sessions closed by a gap of more than ``gap_seconds``."""
    s = sessions.gap_sessions(_readings(spark, base_dir, "seq", "id", "temperature", "received_at"),
                              gap_seconds=gap_seconds, buckets=buckets)
    return s.select("id", "session_start", "session_end", "count")


def session_summary(spark: SparkSession, base_dir: str, gap_seconds: int = 60,
                    buckets: int | None = None) -> DataFrame:
    """Per sensor, arrival-time sessions with span, readings, arrival range and temperatures."""
    s = sessions.gap_sessions(_readings(spark, base_dir, "seq", "id", "temperature", "received_at"),
                              gap_seconds=gap_seconds, buckets=buckets)
    return s.select("id", "session_start", "session_end", F.col("count").alias("readings"),
                    "first_seq", "last_seq", "max_temperature", "mean_temperature")


# -- hourly reports ------------------------------------------------------------

def high_temperature_share(spark: SparkSession, base_dir: str,
                           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per sensor and arrival hour, the share of readings above the threshold."""
    return aggregates.high_share(_readings(spark, base_dir, "id", "temperature", "received_at"),
                                 threshold=threshold)


def hourly_peak_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and event-time hour, the highest-temperature reading, earliest arrival on ties."""
    return aggregates.hourly_peak(_readings(spark, base_dir, *READING_COLUMNS))


def late_arrival_report(spark: SparkSession, base_dir: str, bound_ms: int = 3000) -> DataFrame:
    """Per sensor and arrival hour, readings delayed beyond the bound and the largest delay."""
    return aggregates.late_arrivals(_readings(spark, base_dir, "id", "timestamp", "received_at"),
                                    bound_ms=bound_ms)


def active_sensors_per_hour_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct sensors reporting in each arrival hour."""
    return aggregates.distinct_keys_per_hour(_readings(spark, base_dir, "id", "received_at"))


# -- changes from one reading to the next ----------------------------------------

def sensor_drift_report(spark: SparkSession, base_dir: str, bound: float = 5.0, buckets: int | None = None) -> DataFrame:
    """Readings more than ``bound`` away from their sensor's previous temperature, with the hour's number of them."""
    return changes.temperature_jumps(_readings(spark, base_dir, "seq", "id", "temperature", "received_at"), bound, buckets)


def silent_sensor_report(spark: SparkSession, base_dir: str, threshold_seconds: float = 600,
                         buckets: int | None = None) -> DataFrame:
    """Per sensor, pauses in arrival longer than the threshold, with the last reading before each."""
    return changes.silences(_readings(spark, base_dir), threshold_seconds, buckets)


def alarm_episodes(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_THRESHOLD,
                   buckets: int | None = None) -> DataFrame:
    """Per sensor, runs of readings above the threshold with start, end, length and peak."""
    return changes.alarm_episodes(_readings(spark, base_dir, "seq", "id", "temperature", "received_at"), threshold, buckets)


def hourly_temperature_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, every hour from its first to its last reading, the last known temperature carried over silent ones."""
    return changes.hourly_series(_readings(spark, base_dir, "seq", "id", "temperature", "received_at"))


def reading_against_history(spark: SparkSession, base_dir: str, buckets: int | None = None) -> DataFrame:
    """Every reading beside the earlier temperatures of its sensor, however the id is spelled."""
    d = _readings(spark, base_dir, "seq", "id", "temperature").withColumn("sensor_key", sensor_key("id"))
    return changes.against_history(d, "sensor_key", buckets).select(
        "seq", "sensor_key", "temperature", "earlier", "lowest", "highest", "mean")


def sensor_id_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids that are only other spellings of the same sensor, with the readings under each."""
    ids = (_readings(spark, base_dir, "seq", "id").where(F.col("id").isNotNull()).groupBy("id")
           .agg(F.count("*").alias("readings"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
           .withColumn("sensor_key", sensor_key("id")))
    spellings = F.count("*").over(Window.partitionBy("sensor_key"))
    return (ids.withColumn("_spellings", spellings).where(F.col("_spellings") > 1)
            .select("sensor_key", "id", "readings", "first_seq", "last_seq"))
