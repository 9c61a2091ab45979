"""Operators over message-topic records (``key, value, topic, partition, offset, ...``).

Payloads are bytes; they are decoded as UTF-8 with each maximal invalid
sequence replaced by U+FFFD, then parsed by the strict reading grammar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.readings import (ALARM_LABEL, DEFAULT_THRESHOLD, NORMAL_LABEL, is_high,
                                           fence_flag, is_utf8, record_text, utf8_text,
                                           with_parsed_reading)


def decoded(records: DataFrame) -> DataFrame:
    """Records with a non-null value, ``value`` as text."""
    return records.where(F.col("value").isNotNull()).withColumn("value", utf8_text("value"))


def labelled_messages(records: DataFrame, label: str = "kafka") -> DataFrame:
    """``label, partition, offset, value`` for every record with a value."""
    return decoded(records).select(F.lit(label).alias("label"), "partition", "offset", "value")


def reformatted(records: DataFrame) -> DataFrame:
    """Valid payloads rewritten to record text; others unchanged. ``partition, offset, value``."""
    d = with_parsed_reading(decoded(records), "value")
    text = F.when(F.col("_p_valid"), record_text("_p_id", "_p_timestamp", "_p_temperature"))
    return d.select("partition", "offset", text.otherwise(F.col("value")).alias("value"))


def parsed_readings(records: DataFrame) -> DataFrame:
    """Valid payloads as ``partition, offset, id, timestamp, temperature``."""
    d = fence_flag(with_parsed_reading(decoded(records), "value"), "_p_valid").where(F.col("_ok"))
    return d.select("partition", "offset", F.col("_p_id").alias("id"),
                    F.col("_p_timestamp").alias("timestamp"), F.col("_p_temperature").alias("temperature"))


def alarm_messages(records: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                   alarm_label: str = ALARM_LABEL, normal_label: str = NORMAL_LABEL) -> DataFrame:
    """Per valid record: alarm with temperature when high, else normal without it."""
    r = parsed_readings(records)
    high = is_high("temperature", threshold)
    return r.select("partition", "offset", "id", F.when(high, F.col("temperature")).alias("temperature"),
                    F.when(high, F.lit(alarm_label)).otherwise(F.lit(normal_label)).alias("status"))


def alarm_text():
    """Outgoing message text of an alarm record: ``id,status[,temperature]``."""
    return F.concat_ws(",", "id", "status", F.col("temperature").cast("string"))


def payload_validation(records: DataFrame) -> DataFrame:
    """Per partition: records, null values, valid readings, invalid payloads, invalid UTF-8.

    A payload that is not valid UTF-8 is invalid, whatever its replaced text
    would parse as; ``records = null_values + valid + invalid``.
    """
    v = F.col("value")
    parsed = with_parsed_reading(records.withColumn("_text", utf8_text(v)), "_text")
    utf8 = F.coalesce(is_utf8(v), F.lit(False))
    valid = utf8 & F.col("_p_valid")
    return parsed.groupBy("partition").agg(
        F.count("*").alias("records"),
        F.count(F.when(v.isNull(), 1)).alias("null_values"),
        F.count(F.when(v.isNotNull() & valid, 1)).alias("valid"),
        F.count(F.when(v.isNotNull() & ~valid, 1)).alias("invalid"),
        F.count(F.when(v.isNotNull() & ~utf8, 1)).alias("bad_utf8"))


def newest_valid_per_id(records: DataFrame) -> DataFrame:
    """Per id: the valid reading with the greatest ``(timestamp, partition, offset)``."""
    r = parsed_readings(records)
    best = F.max(F.struct("timestamp", "partition", "offset", "temperature"))
    return r.groupBy("id").agg(best.alias("_b")).select(
        "id", F.col("_b.timestamp").alias("timestamp"), F.col("_b.temperature").alias("temperature"))
