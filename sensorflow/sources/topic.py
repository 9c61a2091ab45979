"""Message-topic input in Spark's source frame.

The frame is ``key binary, value binary, topic, partition, offset, timestamp,
timestampType``; operators only rely on that shape, so a captured table of
records and a live subscription are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def topic_source_options(servers: str, topic: str, starting_offsets: str = "latest",
                         extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of a one-topic subscription; starts from the latest offsets unless told otherwise.

    Records that expire before they are read fail the job, Spark's default, so no loss goes unseen.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting_offsets}
    opts.update(extra or {})
    return opts


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "latest") -> DataFrame:
    """Streaming subscription to one topic (needs the Spark Kafka connector)."""
    return (spark.readStream.format("kafka")
            .options(**topic_source_options(servers, topic, starting_offsets)).load())
