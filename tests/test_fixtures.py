"""Hand-checked cases: the seven-reading sample, ties, NaN, nulls and parsing edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import count_windows, running, sessions, time_windows
from sensorflow.operators.characters import character_count, running_character_count
from sensorflow.operators.lines import line_fields, line_lengths, prefix_lines
from sensorflow.operators.routing import alarm_records, split_routes, union_all, with_route

SCHEMA = "seq long, id string, timestamp long, temperature double"

SAMPLE = [
    (1, "sensor_1", 1547718199, 35.8),
    (2, "sensor_2", 1547718201, 15.4),
    (3, "sensor_3", 1547718202, 6.7),
    (4, "sensor_4", 1547718205, 38.1),
    (5, "sensor_1", 1547718191, 58.8),
    (6, "sensor_1", 1547714191, 40.8),
    (7, "sensor_3", 1547718202, 6.7),
]


@pytest.fixture()
def sample(spark):
    return spark.createDataFrame(SAMPLE, SCHEMA)


def by_seq(df, *cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize("buckets", [1, 3, 7])
def test_running_max_reading_and_reduce(sample, buckets):
    best = by_seq(running.running_max_reading(sample, buckets=buckets), "timestamp", "temperature")
    assert best[6] == (1547718191, 58.8)
    assert best[1] == (1547718199, 35.8)
    red = by_seq(running.running_max_temperature(sample, buckets=buckets), "timestamp", "max_temperature")
    assert red[6] == (1547714191, 58.8)
    assert red[7] == (1547718202, 6.7)


@pytest.mark.parametrize("buckets", [1, 2])
def test_tie_keeps_first_and_reduce_keeps_current_timestamp(spark, buckets):
    df = spark.createDataFrame([(1, "a", 10, 5.0), (2, "a", 20, 5.0)], SCHEMA)
    assert [r["timestamp"] for r in running.running_max_reading(df, buckets=buckets).orderBy("seq").collect()] \
        == [10, 10]
    assert [r["timestamp"] for r in running.running_max_temperature(df, buckets=buckets).orderBy("seq").collect()] \
        == [10, 20]


def test_nan_and_null_in_running_max(spark):
    rows = [(1, "a", 1, None), (2, "a", 2, 3.0), (3, "a", 3, float("nan")), (4, "a", 4, 9.0),
            (5, None, 5, 1.0), (6, None, None, 2.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    red = by_seq(running.running_max_temperature(df, buckets=3), "max_temperature", "timestamp")
    assert red[1][0] is None and red[2][0] == 3.0 and math.isnan(red[3][0]) and math.isnan(red[4][0])
    assert red[6] == (2.0, None)
    best = by_seq(running.running_max_reading(df, buckets=3), "best_seq", "temperature")
    assert best[1] == (None, None) and best[2] == (2, 3.0) and best[4][0] == 3


def test_final_forms(sample):
    latest = {r["id"]: r["seq"] for r in running.latest_per_key(sample).collect()}
    assert latest == {"sensor_1": 6, "sensor_2": 2, "sensor_3": 7, "sensor_4": 4}
    mx = {r["id"]: r["best_seq"] for r in running.max_reading_per_key(sample).collect()}
    assert mx == {"sensor_1": 5, "sensor_2": 2, "sensor_3": 3, "sensor_4": 4}


def test_routes_and_alarms(spark, sample):
    routes = by_seq(with_route(sample), "route")
    assert [routes[i][0] for i in range(1, 8)] == ["high", "low", "low", "high", "high", "high", "low"]
    high, low = split_routes(sample)
    assert union_all(high, low).count() == 7
    alarms = alarm_records(sample).collect()
    assert sum(r["temperature"] is not None for r in alarms) == 4
    edge = spark.createDataFrame([(1, "a", 1, 30.0), (2, "a", 1, 30.01), (3, "a", 1, float("nan")),
                                  (4, "a", 1, None)], SCHEMA)
    assert [r["route"] for r in with_route(edge).orderBy("seq").collect()] == ["low", "high", "low", "low"]


@pytest.mark.parametrize("buckets", [1, 4])
def test_count_window_sample(sample, buckets):
    res = {(r["id"], r["seq"]): round(r["mean_temperature"], 9)
           for r in count_windows.count_window_mean(sample, 10, 2, buckets=buckets).collect()}
    assert res == {("sensor_1", 5): 47.3, ("sensor_3", 7): 6.7}
    assert count_windows.count_window_mean(sample, 5, 5, full_only=True, buckets=buckets).count() == 0


@pytest.mark.parametrize("size,slide,fires,means", [
    (10, 2, [2, 4, 6, 8, 10, 12], [1.5, 2.5, 3.5, 4.5, 5.5, 7.5]),
    (5, 3, [3, 6, 9, 12], [2.0, 4.0, 7.0, 10.0]),
    (5, 5, [5, 10], [3.0, 8.0]),
])
@pytest.mark.parametrize("buckets", [1, 3, 13])
def test_count_window_ramp(spark, size, slide, fires, means, buckets):
    df = spark.createDataFrame([(i, "k", i, float(i)) for i in range(1, 14)], SCHEMA)
    res = count_windows.count_window_mean(df, size, slide, full_only=(size == slide), buckets=buckets)
    got = [(r["n"], r["mean_temperature"]) for r in res.orderBy("n").collect()]
    assert got == list(zip(fires, means))


def test_time_windows_for_sensor_1(spark, sample):
    df = sample.where("id = 'sensor_1'").withColumn("ts", F.timestamp_seconds("timestamp"))

    def spans(res, start="window_start", end="window_end"):
        return sorted((int(r[start].timestamp()), int(r[end].timestamp()), r["count"]) for r in res.collect())

    assert spans(time_windows.window_count(df, "1 minute", offset="15 seconds", time="ts")) == [
        (1547714175, 1547714235, 1), (1547718135, 1547718195, 1), (1547718195, 1547718255, 1)]
    assert spans(time_windows.window_count(df, "15 seconds", time="ts")) == [
        (1547714190, 1547714205, 1), (1547718180, 1547718195, 1), (1547718195, 1547718210, 1)]
    assert spans(time_windows.window_count(df, "30 seconds", "15 seconds", time="ts")) == [
        (1547714175, 1547714205, 1), (1547714190, 1547714220, 1), (1547718165, 1547718195, 1),
        (1547718180, 1547718210, 2), (1547718195, 1547718225, 1)]
    s = sessions.gap_sessions(df, time="ts", gap_seconds=60, buckets=2)
    assert spans(s, "session_start", "session_end") == [(1547714191, 1547714251, 1),
                                                        (1547718191, 1547718259, 2)]


@pytest.mark.parametrize("buckets", [1, 2, 3])
def test_session_edge_exactly_one_gap(spark, buckets):
    df = spark.createDataFrame([(1, "a", 0, 1.0), (2, "a", 60, 2.0), (3, "a", 121, 3.0)], SCHEMA)
    df = df.withColumn("ts", F.timestamp_seconds("timestamp"))
    s = sessions.gap_sessions(df, time="ts", gap_seconds=60, buckets=buckets)
    got = sorted((int(r["session_start"].timestamp()), int(r["session_end"].timestamp()), r["count"])
                 for r in s.collect())
    assert got == [(0, 120, 2), (121, 181, 1)]


def test_character_counts(spark):
    lines = spark.createDataFrame([(1, "山水，山"), (2, "a a"), (3, ""), (4, "a😀")], "line_id long, value string")
    counts = {r["token"]: r["count"] for r in character_count(lines).collect()}
    assert counts == {"山": 2, "水": 1, "，": 1, "a": 3, " ": 1, "": 1, "😀": 1}
    run = running_character_count(lines.where("line_id <= 2"), buckets=2).orderBy("line_id", "pos").collect()
    assert [r["running_count"] for r in run] == [1, 1, 1, 2, 1, 1, 2]


def test_line_maps(spark):
    lines = spark.createDataFrame([(1, "a,,b,,"), (2, ",,"), (3, ""), (4, " "), (5, "a😀"),
                                   (6, "sensor_10,1,2"), (7, "sensor_2,1,2"), (8, " sensor_1,1,2")],
                                  "line_id long, value string")
    fields = {}
    for r in line_fields(lines).collect():
        fields.setdefault(r["line_id"], []).append((r["pos"], r["field"]))
    assert sorted(fields[1]) == [(0, "a"), (1, ""), (2, "b")]
    assert 2 not in fields and fields[3] == [(0, "")] and fields[4] == [(0, " ")]
    lengths = {r["line_id"]: r["length"] for r in line_lengths(lines).collect()}
    assert lengths[5] == 2 and lengths[3] == 0
    assert sorted(r["line_id"] for r in prefix_lines(lines).collect()) == [6]


PARSE_CASES = [
    ("a,1,30", ("a", 1, 30.0), "SensorReadingEntity(id=a, timestamp=1, temperature=30.0)"),
    ("a,1,2.5,extra", ("a", 1, 2.5), "SensorReadingEntity(id=a, timestamp=1, temperature=2.5)"),
    ("a,+1, 1e7", ("a", 1, 1e7), "SensorReadingEntity(id=a, timestamp=1, temperature=1.0E7)"),
    ("a,007,-0.0005\r", ("a", 7, -0.0005), "SensorReadingEntity(id=a, timestamp=7, temperature=-5.0E-4)"),
    ("a,1,1e23", ("a", 1, 1e23), "SensorReadingEntity(id=a, timestamp=1, temperature=1.0E23)"),
    ("a,1,NaN", ("a", 1, "nan"), "SensorReadingEntity(id=a, timestamp=1, temperature=NaN)"),
    ("a,1,-Infinity", ("a", 1, float("-inf")), "SensorReadingEntity(id=a, timestamp=1, temperature=-Infinity)"),
    ("a,1,.5,,", ("a", 1, 0.5), "SensorReadingEntity(id=a, timestamp=1, temperature=0.5)"),
    ("a, 1,2.5", None, None), ("a,1.5,2.5", None, None), ("a,1,inf", None, None), ("a,1", None, None),
    ('"a,b",1,2.5', None, None), ("", None, None), ("a,1\r,2", None, None),
    ("a,99999999999999999999,1", None, None), ("a,1,1d", None, None), ("a,1,0x10", None, None),
]
