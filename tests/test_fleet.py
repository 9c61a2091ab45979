"""Jobs across sensors, times and the topic, against plain Python over the same rows."""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sensorflow.operators.folds import Latch, Smoothing
from sensorflow.operators import summaries
from sensorflow.plans import fleet
from sensorflow.sinks.versions import Versions
from tests.compare import assert_same_rows, spark_rows
from tests.plain import parse

HOUR = timedelta(hours=1)


@pytest.fixture(params=["odd", "sf0.001"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows(spark, base, table, *columns):
    return spark_rows(spark.read.parquet(f"{base}/{table}.parquet"), list(columns))


@pytest.mark.parametrize("buckets", [None, 9])
def test_newest_message_of_each_reading(spark, base, buckets):
    messages = defaultdict(list)
    for value, topic, partition, offset, sent in rows(spark, base, "topic_records", "value", "topic", "partition", "offset", "timestamp"):
        try:
            found = value is not None and parse(bytes(value).decode())
        except UnicodeDecodeError:
            continue
        if found:
            messages[found[0]].append((sent, topic, partition, offset, found[2]))
    for sent in messages.values():
        sent.sort(key=lambda m: m[:4])
    expected = []
    for seq, i, t, at in rows(spark, base, "readings", "seq", "id", "temperature", "received_at"):
        known = [] if i is None else messages[i]
        n = bisect_right([m[0] for m in known], at)
        match = known[n - 1][2:] if n else (None,) * 3
        expected.append((seq, i, t, *match[:2], "NaN" if match[2] is not None and match[2] != "NaN" and math.isnan(match[2]) else match[2]))
    assert sum(e[3] is not None for e in expected) > 20
    assert_same_rows(spark_rows(fleet.reading_topic_match(spark, base, buckets)), expected)


@pytest.mark.parametrize("buckets", [1, 7, 50])
def test_condition_of_each_sensor(spark, base, buckets):
    state, expected = defaultdict(lambda: (None, False)), []
    for seq, i, t in sorted(rows(spark, base, "readings", "seq", "id", "temperature"), key=lambda r: r[0]):
        smoothed, alarm = state[i]
        if t is not None and t != "NaN" and math.isfinite(t):
            smoothed = t if smoothed is None else 0.2 * t + 0.8 * smoothed
            alarm = t > 30 or (alarm and t >= 28)
        state[i] = smoothed, alarm
        expected.append((seq, i, t, smoothed, alarm))
    assert_same_rows(spark_rows(fleet.sensor_condition_log(spark, base, buckets=buckets)), expected)


@pytest.mark.parametrize("fold", [Smoothing(0.3), Smoothing(1.0), Latch(5, 2)])
def test_effects_equal_running_on(fold):
    import numpy as np
    values = np.random.default_rng(8).integers(0, 8, 60).astype(float)
    values[::7] = math.nan
    for cut in (0, 1, 30, 59):
        before = fold.run(values[:cut], math.nan)[-1] if cut else math.nan
        assert math.isclose(fold.apply(fold.effect(values[cut:]), before), fold.run(values, math.nan)[-1])


def test_quantiles_of_days_and_other_periods(spark, base, scratch):
    found = fleet.daily_temperature_quantiles(spark, base, f"{scratch}/hours").collect()
    values = defaultdict(list)
    for i, t, at in rows(spark, base, "readings", "id", "temperature", "received_at"):
        if t is not None and t != "NaN":
            values[i, at.date()].append(t)
            values[i, "all"].append(t)
    in_day = {(r.id, r.day_start.astimezone(timezone.utc).date()): r for r in found}
    whole = summaries.temperature_quantiles(spark.read.parquet(f"{scratch}/hours"), F.lit("all"), {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    in_day |= {(r.id, "all"): r for r in whole.collect()}
    assert in_day.keys() == values.keys()
    for key, r in in_day.items():
        known = sorted(values[key])
        assert r.readings == len(known) and r.p50 <= r.p95 <= r.p99
        for q, x in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert bisect_left(known, x) / len(known) <= q + 0.005 and bisect_right(known, x) / len(known) >= q - 0.005


def test_quantiles_of_more_values_than_a_summary_keeps(spark):
    d = spark.range(400_000).select(F.lit("a").alias("id"), F.timestamp_seconds(F.col("id") % 90_000).alias("received_at"),
                                    (F.col("id") * 7919 % 400_000).cast("double").alias("temperature"))
    r = summaries.temperature_quantiles(summaries.hourly_temperatures(d), F.lit(0), {"low": 0.01, "high": 0.95}).first()
    assert r.readings == 400_000 and abs(r.low / 400_000 - 0.01) < 0.005 and abs(r.high / 400_000 - 0.95) < 0.005


def test_sensors_coming_and_going(spark, base):
    heard = defaultdict(set)
    for i, at in rows(spark, base, "readings", "id", "received_at"):
        if i is not None:
            heard[at.replace(minute=0, second=0, microsecond=0)].add(i)
    found = {r.hour_start.astimezone(timezone.utc).replace(tzinfo=None): r for r in fleet.sensor_turnover_approx(spark, base).collect()}
    assert found.keys() == heard.keys()
    for hour, r in found.items():
        day = set().union(*(heard.get(hour - n * HOUR, set()) for n in range(1, 25)))
        allowed = 0.05 * len(day | heard[hour])
        for estimate, exact in ((r.recent, day), (r.silent, day - heard[hour]), (r.appeared, heard[hour] - day)):
            assert estimate >= 0 and abs(estimate - len(exact)) <= allowed


def test_large_sets_of_sensors(spark):
    """Far more sensors than a summary keeps: 60,000 in one hour, 80,000 in the next, 40,000 of them in both."""
    d = spark.range(140_000).select(F.when(F.col("id") < 60_000, F.col("id")).otherwise(F.col("id") - 40_000).cast("string").alias("id"),
                                    F.timestamp_seconds(F.when(F.col("id") < 60_000, 0).otherwise(3600)).alias("received_at"))
    first, second = summaries.hourly_sensors(d).orderBy("hour_start").collect()
    both = spark.createDataFrame([(first.sensors, second.sensors)], "a binary, b binary")
    silent, appeared = both.select(summaries.only_in("a", "b"), summaries.only_in("b", "a")).first()
    assert abs(silent - 20_000) < 5_000 and abs(appeared - 40_000) < 5_000


@pytest.mark.parametrize("p", [4, 32])
def test_archive_files_are_even(spark, base, scratch, p):
    table = spark.read.parquet(f"{base}/readings.parquet")
    for _ in range(2):
        found = fleet.reading_archive_export(spark, base, f"{scratch}/archive", p)
    assert_same_rows(spark_rows(found.drop("file")), spark_rows(table, found.columns[:-1]))
    counts = {(r.file, r.id): r["count"] for r in found.groupBy("file", "id").count().collect()}
    assert len({i for _, i in counts}) == len(counts) and {f for f, _ in counts} <= set(range(p))
    for file in {f for f, _ in counts}:
        ids = [n for (f, _), n in counts.items() if f == file]
        assert len(ids) == 1 or sum(ids) <= 1.1 * table.count() / p + min(ids)
    for folder, _, names in os.walk(f"{scratch}/archive/runs"):
        for name in names:
            if name.endswith(".parquet"):
                order = [(r.id or "", r.seq) for r in spark.read.parquet(f"{folder}/{name}").collect()]
                assert order == sorted(order)


def test_readers_keep_the_last_whole_version(spark, scratch):
    store, one = Versions(scratch), spark.range(3)
    assert store.read(spark, "a") is None
    store.write(a=one, b=one)
    broken = spark.range(5).select(F.when(F.col("id") < 9, F.raise_error(F.lit("stopped"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.write(a=spark.range(9), b=broken)
    assert store.read(spark, "a").count() == 3
    assert Versions(scratch).write(a=spark.range(9), b=one) == 1
    assert store.read(spark, "a").count() == 9 and store.read(spark, "a", before=1).count() == 3
    assert store.read_all(spark, "a").count() == 12
