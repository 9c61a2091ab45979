"""Stream equals batch: every streaming job, fed in several batches and restarted
from its checkpoint midway, produces the batch operator's rows."""

from __future__ import annotations

import math
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import count_windows, running
from sensorflow.operators.characters import character_count, running_character_count
from sensorflow.sinks.keyvalue import FolderHashClient, read_folder_hash
from sensorflow.sinks.versions import Versions
from sensorflow.streaming import batches, jobs
from sensorflow.streaming.sinks import changelog_sink, file_sink, latest_from_changelog, run_to_end
from sensorflow.streaming.sources import stream_readings, stream_text_lines, stream_topic_capture
from tests.compare import assert_same_rows, spark_rows

SCHEMA = "seq long, id string, timestamp long, temperature double, received_at timestamp"


def made_up_readings(n: int = 400, seed: int = 5):
    """Made-up readings with a hot key, null ids, nulls, NaN, ties and out-of-order timestamps."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["hot"] * 5 + ["a", "b", None])
        t = rnd.choice([None, float("nan"), 30.0, 31.5, 12.0, 12.0, 45.1, -3.0, rnd.uniform(0, 60)])
        ts = None if rnd.random() < 0.05 else 1_700_000_000_000 + rnd.randint(-5000, 5000) + i * 1000
        rows.append((i * 10 + 7, key, ts, t, None))
    return rows


def land(spark, rows, schema, folder, order, chunks):
    """Write rows as ``chunks`` files ordered by ``order``, with increasing modification times."""
    df = spark.createDataFrame(rows, schema).withColumn("received_at", F.current_timestamp()) \
        if "received_at" in schema else spark.createDataFrame(rows, schema)
    ordered = sorted(rows, key=lambda r: r[0])
    step = math.ceil(len(ordered) / chunks)
    paths = []
    for i in range(chunks):
        lo, hi = ordered[i * step][0] if i * step < len(ordered) else None, None
        part = ordered[i * step:(i + 1) * step]
        if not part:
            continue
        lo, hi = part[0][0], part[-1][0]
        target = os.path.join(folder, f"chunk-{i:04d}")
        df.where((F.col(order) >= lo) & (F.col(order) <= hi)).coalesce(1).write.parquet(target)
        stamp = time.time() - 10_000 + i
        for f in os.listdir(target):
            os.utime(os.path.join(target, f), (stamp, stamp))
        paths.append(target)
    return paths


def run_in_two_waves(spark, rows, schema, order, ws, start, chunks=4):
    """Land half the chunks, run to the end, land the rest, resume from the checkpoint."""
    src = os.path.join(ws, "in")
    half = sorted(rows, key=lambda r: r[0])
    cut = len(half) // 2
    land(spark, half[:cut], schema, src, order, chunks // 2)
    run_to_end(start(src))
    land(spark, half[cut:], schema, os.path.join(src, "wave2"), order, chunks - chunks // 2)
    run_to_end(start(src))


@pytest.mark.parametrize("op", ["running_max_reading", "running_max_temperature", "count_window_mean"])
def test_stateful_reading_jobs_equal_batch(spark, scratch, op):
    rows = made_up_readings()
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    job = getattr(batches, op)
    run_in_two_waves(spark, rows, SCHEMA, "seq", scratch,
                     lambda src: job(stream_readings(spark, src, 1), out, ckpt))
    batch_df = spark.createDataFrame(rows, SCHEMA)
    expected = (count_windows.count_window_mean(batch_df, 10, 2, buckets=3) if op == "count_window_mean"
                else getattr(running, op)(batch_df, buckets=3))
    got = Versions(out).read_all(spark, "rows")
    assert_same_rows(spark_rows(got, expected.columns), spark_rows(expected))


def test_threshold_routes_keep_the_bag(spark, scratch):
    rows = made_up_readings(200)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_in_two_waves(spark, rows, SCHEMA, "seq", scratch,
                     lambda src: jobs.threshold_routes(stream_readings(spark, src, 1), out, ckpt))
    got = spark.read.parquet(out)
    assert got.count() == len(rows)
    assert {r["route"] for r in got.collect()} == {"high", "low"}
    assert os.path.isdir(os.path.join(out, "route=high")) and os.path.isdir(os.path.join(out, "route=low"))


TEXT_SCHEMA = "line_id long, source_file string, line_no int, value string"


def made_up_lines():
    return [(i, "f", i, v) for i, v in enumerate(["山水，山", "a a", "", "a😀\r", "é", "，，，", "\t x"] * 6)]


def test_character_jobs_equal_batch(spark, scratch):
    rows = made_up_lines()
    batch_df = spark.createDataFrame(rows, TEXT_SCHEMA)
    out1, ck1 = os.path.join(scratch, "run"), os.path.join(scratch, "ck1")
    run_in_two_waves(spark, rows, TEXT_SCHEMA, "line_id", os.path.join(scratch, "a"),
                     lambda src: batches.running_character_count(stream_text_lines(spark, src, 1), out1, ck1))
    expected = running_character_count(batch_df, buckets=2)
    assert_same_rows(spark_rows(Versions(out1).read_all(spark, "rows"), expected.columns), spark_rows(expected))

    out2, ck2 = os.path.join(scratch, "tot"), os.path.join(scratch, "ck2")
    run_in_two_waves(spark, rows, TEXT_SCHEMA, "line_id", os.path.join(scratch, "b"),
                     lambda src: jobs.character_totals(stream_text_lines(spark, src, 1),
                                                       changelog_sink(out2, ck2)))
    got = latest_from_changelog(spark, out2, ["token"])
    assert_same_rows(spark_rows(got, ["token", "count"]), spark_rows(character_count(batch_df)))


def _write_landing(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        for line in lines:
            fh.write(line + "\n")


def test_topic_to_hash_keeps_newest(spark, scratch):
    def rec(key, value, part, off):
        return (None if key is None else key.encode(), None if value is None else value.encode("utf-8"),
                "sensor-in", part, off, None, 0)
    # Made-up messages: a late, older reading for s1 arrives after a newer one.
    rows = [rec("s1", "s1,200,20.0", 0, 0), rec(None, "s2,100,NaN", 1, 1), rec("s1", "s1,100,99.0", 0, 2),
            rec(None, "junk", 1, 3), rec(None, None, 1, 4), rec("s3", "s3,5,1e400", 2, 5)]
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")
    store = os.path.join(scratch, "store")
    FolderHashClient(store, 0).hset("h", {"old": '{"id":"old"}', "s1": '{"id":"s1","timestamp":1}'})
    ckpt = os.path.join(scratch, "ck")
    ordered = [(r[4],) + r for r in rows]
    src = os.path.join(scratch, "in")
    for i, chunk in enumerate([ordered[:3], ordered[3:]]):
        target = os.path.join(src, f"c{i}")
        spark.createDataFrame([r[1:] for r in chunk], schema).coalesce(1).write.parquet(target)
        stamp = time.time() - 1000 + i
        for f in os.listdir(target):
            os.utime(os.path.join(target, f), (stamp, stamp))
        run_to_end(jobs.topic_to_hash(stream_topic_capture(spark, src, 1), lambda: FolderHashClient(store),
                                      "h", ckpt))
    got = {r["field"]: r["value"] for r in read_folder_hash(spark, store, "h").collect()}
    assert got["old"] == '{"id":"old"}'
    assert got["s1"] == '{"id":"s1","timestamp":200,"temperature":20.0}'
    assert got["s2"] == '{"id":"s2","timestamp":100,"temperature":"NaN"}'
    assert got["s3"] == '{"id":"s3","timestamp":5,"temperature":"Infinity"}'


def test_watermark_drops_late_rows(spark, scratch):
    """Batches of event seconds [1000], [100, 1001], [200, 1100] in one run; 15 s windows, 3 s watermark.

    The watermark used by a micro-batch is the one computed before it, so the stale
    row 100 still counts in batch two, 200 is dropped in batch three, and the window
    of 1100 stays open because no later row moves the watermark past its end.
    """
    src, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    batches = [[1000], [100, 1001], [200, 1100]]
    seq = 0
    for i, secs in enumerate(batches):
        rows = []
        for s in secs:
            seq += 1
            rows.append((seq, "k", s * 1000, 1.0, None))
        target = os.path.join(src, f"b{i}")
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(target)
        stamp = time.time() - 1000 + i
        for f in os.listdir(target):
            os.utime(os.path.join(target, f), (stamp, stamp))
    run_to_end(jobs.watermarked_window_count(stream_readings(spark, src, 1), file_sink(out, ckpt)))
    got = sorted((int(r["window_end"].timestamp()), r["count"]) for r in spark.read.parquet(out).collect())
    assert got == [(105, 1), (1005, 2)]


def test_row_writer_sink(spark, scratch):
    from sensorflow.sinks.keyvalue import HashRowWriter
    rows = [(i, "s" + str(i % 3), 1_000 * i, float(i), None) for i in range(9)]
    src, ckpt, store = (os.path.join(scratch, x) for x in ("in", "ck", "store"))
    land(spark, rows, SCHEMA, src, "seq", 3)
    fields = stream_readings(spark, src, 1).select(F.col("seq").cast("string").alias("field"),
                                                   F.col("id").alias("value"))
    q = fields.writeStream.foreach(HashRowWriter(lambda: FolderHashClient(store), "h")) \
        .option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    run_to_end(q)
    got = {r["field"]: r["value"] for r in read_folder_hash(spark, store, "h").collect()}
    assert got == {str(i): "s" + str(i % 3) for i in range(9)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_running_best_fold_matches_batch_on_ties_and_nan(spark, scratch, seed):
    rows = made_up_readings(150, seed)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_in_two_waves(spark, rows, SCHEMA, "seq", scratch,
                     lambda src: batches.running_max_reading(stream_readings(spark, src, 1), out, ckpt),
                     chunks=6)
    expected = running.running_max_reading(spark.createDataFrame(rows, SCHEMA), buckets=2)
    assert_same_rows(spark_rows(Versions(out).read_all(spark, "rows"), expected.columns), spark_rows(expected))


@pytest.mark.parametrize("size,slide", [(5, 3), (3, 3)])
def test_stream_count_window_other_shapes(spark, scratch, size, slide):
    rows = made_up_readings(200, 9)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_in_two_waves(spark, rows, SCHEMA, "seq", scratch,
                     lambda src: batches.count_window_mean(stream_readings(spark, src, 1), out, ckpt, size, slide))
    expected = count_windows.count_window_mean(spark.createDataFrame(rows, SCHEMA), size, slide, buckets=3)
    assert_same_rows(spark_rows(Versions(out).read_all(spark, "rows"), expected.columns), spark_rows(expected))
