"""Stream jobs with tables as state, over several batch splits, a restart and a repeated batch."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import running, scan
from sensorflow.sinks.versions import Versions
from sensorflow.streaming import batches
from sensorflow.streaming.sinks import run_to_end
from sensorflow.streaming.sources import stream_readings
from tests.compare import assert_same_rows, spark_rows

COLUMNS = ["seq", "id", "timestamp", "temperature", "received_at"]


def land(table, folder, cuts):
    """One folder of files for each stretch of ``seq``."""
    os.makedirs(folder, exist_ok=True)
    for low, high in zip([-1, *cuts], [*cuts, 1 << 60]):
        table.where((F.col("seq") > low) & (F.col("seq") <= high)).coalesce(1).write.parquet(f"{folder}/{high:020d}")


def in_two_runs(spark, table, scratch, job, cuts):
    """Run over the first files, stop, and go on with the rest; then run the last batch once more."""
    half = len(cuts) // 2
    land(table.where(F.col("seq") <= cuts[half]), f"{scratch}/in", cuts[:half])
    run_to_end(job(stream_readings(spark, f"{scratch}/in", 1), f"{scratch}/out", f"{scratch}/ckpt"))
    land(table.where(F.col("seq") > cuts[half]), f"{scratch}/in/more", cuts[half + 1:])
    run_to_end(job(stream_readings(spark, f"{scratch}/in", 1), f"{scratch}/out", f"{scratch}/ckpt"))
    last = max(int(name) for name in os.listdir(f"{scratch}/ckpt/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{scratch}/ckpt/commits/{name}")
    run_to_end(job(stream_readings(spark, f"{scratch}/in", 1), f"{scratch}/out", f"{scratch}/ckpt"))
    return Versions(f"{scratch}/out")


def cuts_of(table, n):
    return sorted(set(table.agg(F.percentile("seq", [(i + 1) / (n + 1) for i in range(n)])).first()[0]))


@pytest.mark.parametrize("n_cuts", [1, 4])
def test_replays_are_dropped(spark, odd, scratch, n_cuts):
    table = spark.read.parquet(f"{odd}/readings.parquet").where("seq % 5 = 0").select(COLUMNS)
    # Made-up replays around the horizon of three hours: within it, exactly at it, renewed by a dropped one, and after a pause.
    hours = [0, 2.5, 5.5, 8.5 + 1e-6, 8.6, 12]
    equal = [("stuck", 1, -0.0 if n % 2 else 0.0, h) for n, h in enumerate(hours)] + [(None, None, math.nan, h) for h in (1, 2, 6)]
    first = table.agg(F.min("received_at")).first()[0]
    extra = [(i, ts, t, first + timedelta(hours=h)) for i, ts, t, h in equal]
    more = spark.createDataFrame(extra, "id string, timestamp long, temperature double, received_at timestamp")
    table = table.drop("seq").unionByName(more).selectExpr("row_number() OVER (ORDER BY received_at, id, timestamp, temperature) AS seq", *COLUMNS[1:])
    table.withColumn("seq", F.col("seq").cast("long")).write.parquet(f"{scratch}/all")
    table = spark.read.parquet(f"{scratch}/all")

    last, expected = {}, []
    for row in sorted(spark_rows(table), key=lambda r: r[0]):
        _, i, ts, t, at = row
        key = i, ts, 0.0 if t == 0 else t
        if key not in last or at - last[key] > timedelta(hours=3):
            expected.append(row)
        last[key] = at
    out = in_two_runs(spark, table, scratch, batches.replay_filter, [int(c) for c in cuts_of(table, n_cuts)])
    assert_same_rows(spark_rows(out.read_all(spark, "passed")), expected)
    assert len(expected) < table.count()
    end = table.agg(F.max("received_at")).first()[0]
    assert out.read(spark, "state").where(F.col("received_at") < F.lit(end) - F.expr("INTERVAL 3 HOURS")).isEmpty()


@pytest.mark.parametrize("n_cuts", [1, 5])
def test_hours_are_corrected_by_late_readings(spark, odd, scratch, n_cuts):
    table = spark.read.parquet(f"{odd}/readings.parquet").select(COLUMNS)
    hours = defaultdict(list)
    for _, i, ts, t, at in spark_rows(table):
        if ts is not None:
            hours[i, ts // 3_600_000].append((t, at))
    expected = []
    for (i, hour), found in hours.items():
        start = datetime(1970, 1, 1) + timedelta(hours=hour)
        known = [t for t, _ in found if t is not None and t != "NaN"]
        late = sum(at > start + timedelta(hours=1, seconds=3) for _, at in found)
        expected.append((i, start, len(found), late, *((min(known), max(known), sum(known) / len(known)) if known else (None,) * 3)))
    out = in_two_runs(spark, table, scratch, batches.hourly_rollup, [int(c) for c in cuts_of(table, n_cuts)])
    assert_same_rows(spark_rows(batches.hourly_table(out.read_all(spark, "hours"))), expected)


def test_a_sensor_with_much_of_a_batch_runs_in_several_tasks(spark, scratch, monkeypatch):
    """Work is split by key and order bucket; the state has one row per sensor, and a repeated batch leaves it as it was."""
    small = partial(scan.add_order_bucket, rows_per_bucket=500)
    monkeypatch.setattr(running, "add_order_bucket", small)
    table = spark.range(6000).select(F.col("id").alias("seq"), F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("id"),
                                     F.col("id").alias("timestamp"), (F.col("id") * 37 % 1000).cast("double").alias("temperature"),
                                     F.timestamp_seconds("id").alias("received_at"))
    buckets = small(table.where("id = 'hot'"), "seq").groupBy(scan.BUCKET).count().collect()
    assert len(buckets) >= 7 and max(r["count"] for r in buckets) < 1000
    out = in_two_runs(spark, table, scratch, batches.running_max_temperature, [2000, 4000])
    assert_same_rows(spark_rows(out.read_all(spark, "rows")), spark_rows(running.running_max_temperature(table, buckets=1)))
    assert out.read(spark, "state").count() == 2001
