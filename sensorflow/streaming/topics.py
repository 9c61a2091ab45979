"""Complete jobs between message topics: subscribe, transform, publish.

Each takes the servers, the topic names and a checkpoint folder, from which a
restarted job resumes. They need the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorflow.sources.topic import read_topic_stream
from sensorflow.streaming import jobs
from sensorflow.streaming.sinks import file_sink, topic_sink


def relay_readings(spark: SparkSession, servers: str, source: str, target: str, checkpoint: str,
                   starting_offsets: str = "latest", trigger: dict | None = None) -> StreamingQuery:
    """Publish every message of ``source`` to ``target``, valid reading lines in record text form."""
    return jobs.topic_relay(read_topic_stream(spark, servers, source, starting_offsets),
                            topic_sink(servers, target, checkpoint, trigger))


def publish_alarms(spark: SparkSession, servers: str, source: str, target: str, checkpoint: str,
                   starting_offsets: str = "latest", trigger: dict | None = None) -> StreamingQuery:
    """Publish an alarm or normal message to ``target`` for every valid reading on ``source``."""
    return jobs.topic_alarms(read_topic_stream(spark, servers, source, starting_offsets),
                             topic_sink(servers, target, checkpoint, trigger))


def label_messages(spark: SparkSession, servers: str, source: str, path: str, checkpoint: str,
                   starting_offsets: str = "latest", trigger: dict | None = None) -> StreamingQuery:
    """Write every message of ``source`` as labelled text to files under ``path``."""
    return jobs.topic_print(read_topic_stream(spark, servers, source, starting_offsets),
                            file_sink(path, checkpoint, trigger=trigger))
