"""Jobs over a capture of the sensor topic (``topic_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import topic
from sensorflow.sources.tables import topic_records


def kafka_stream_print(spark: SparkSession, base_dir: str, label: str = "kafka") -> DataFrame:
    """Every topic message with a value, decoded, with a label."""
    return topic.labelled_messages(topic_records(spark, base_dir), label)


def kafka_reformat_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic messages with valid readings rewritten to record text, others unchanged."""
    return topic.reformatted(topic_records(spark, base_dir))


def kafka_alarm_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarm or normal record per valid reading on the topic."""
    return topic.alarm_messages(topic_records(spark, base_dir))


def topic_payload_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, null values, valid readings, invalid payloads, bad UTF-8."""
    return topic.payload_validation(topic_records(spark, base_dir))
