"""Connector contracts that need no live service: option building and frame shapes."""

from __future__ import annotations

from sensorflow.sinks.topic import topic_sink_options
from sensorflow.sources.topic import topic_source_options


def test_topic_source_defaults_to_latest_offsets():
    opts = topic_source_options("broker:9092", "sensor-in")
    assert opts["subscribe"] == "sensor-in" and opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["startingOffsets"] == "latest"
    assert topic_source_options("b", "t", starting_offsets="earliest")["startingOffsets"] == "earliest"


def test_topic_sink_needs_a_checkpoint():
    opts = topic_sink_options("broker:9092", "sensor-out", "/shared/ckpt/relay")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "topic": "sensor-out",
                    "checkpointLocation": "/shared/ckpt/relay"}


def test_topic_operators_take_the_source_frame(spark):
    from sensorflow.operators.topic import labelled_messages, payload_validation
    # Made-up messages in the message-source frame, including a null value and invalid UTF-8.
    rows = [(None, b"s1,1,2.5", "sensor-in", 0, 10, None, 0), (b"s2", None, "sensor-in", 1, 11, None, 0),
            (None, b"\xffs3,1,2", "sensor-in", 1, 12, None, 0)]
    frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                        "timestamp timestamp, timestampType int")
    printed = sorted((r["offset"], r["value"]) for r in labelled_messages(frame).collect())
    assert printed == [(10, "s1,1,2.5"), (12, "�s3,1,2")]
    report = {r["partition"]: (r["records"], r["null_values"], r["valid"], r["invalid"], r["bad_utf8"])
              for r in payload_validation(frame).collect()}
    assert report == {0: (1, 0, 1, 0, 0), 1: (2, 1, 0, 1, 1)}


def test_topic_jobs_pass_servers_topics_and_checkpoint(spark, scratch, monkeypatch):
    """Reader and writer are replaced, so that the options can be seen without a broker."""
    import pytest
    from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
    from sensorflow.sources.tables import TOPIC_RECORDS_SCHEMA
    from sensorflow.streaming import topics
    seen = {}
    monkeypatch.setattr(DataStreamReader, "options", lambda self, **o: seen.update(read=o) or self)
    monkeypatch.setattr(DataStreamReader, "load", lambda self: spark.readStream.schema(TOPIC_RECORDS_SCHEMA).parquet(scratch))
    monkeypatch.setattr(DataStreamWriter, "options", lambda self, **o: seen.update(write=o) or self)
    monkeypatch.setattr(DataStreamWriter, "start", lambda self: "started")
    for job in (topics.relay_readings, topics.publish_alarms):
        seen.clear()
        assert job(spark, "broker:9092", "sensor-in", "sensor-out", "/shared/ckpt") == "started"
        assert seen["read"] == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "sensor-in", "startingOffsets": "latest"}
        assert seen["write"] == topic_sink_options("broker:9092", "sensor-out", "/shared/ckpt")
    seen.clear()
    assert topics.label_messages(spark, "broker:9092", "sensor-in", f"{scratch}/out", f"{scratch}/ck") == "started"
    assert seen["read"]["subscribe"] == "sensor-in" and "failOnDataLoss" not in seen["read"]


def test_landing_files_keep_a_last_line_without_terminator(spark, scratch):
    import os
    from sensorflow.sources.text import read_landing_files, stream_landing_files
    # Made-up files: with and without a final newline, empty, and with names that need encoding.
    files = {"a b.txt": "1\n2\n3", "c+d.txt": "1\n\n", "empty.txt": "", "é%.txt": "x\r\ny\n"}
    os.makedirs(f"{scratch}/in")
    for name, text in files.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    want = [("a b.txt", 1, "1"), ("a b.txt", 2, "2"), ("a b.txt", 3, "3"), ("c+d.txt", 1, "1"), ("c+d.txt", 2, ""),
            ("é%.txt", 1, "x\r"), ("é%.txt", 2, "y")]
    assert sorted(map(tuple, read_landing_files(spark, f"{scratch}/in").collect())) == want
    query = (stream_landing_files(spark, f"{scratch}/in").writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect())) == want


def test_last_reading_per_sensor_needs_no_sort(spark, sf0001):
    from sensorflow.plans import readings
    for query in (readings.latest_reading_per_sensor, readings.max_temperature_per_sensor):
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "Sort" not in plan
