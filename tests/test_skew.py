"""A key holding a third of all rows is spread over many order buckets, and the
bucketed running operators give the same rows whatever the bucket count."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from sensorflow.operators import count_windows, running, sessions
from sensorflow.operators.scan import BUCKET, add_order_bucket, bucket_count
from tests.compare import assert_same_rows, spark_rows

SCHEMA = "seq long, id string, timestamp long, temperature double"


def skewed(spark, n=3000):
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 97}", 1_000 * i, float((i * 37) % 50)) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_hot_key_spreads_over_buckets(spark):
    df = add_order_bucket(skewed(spark), "seq", buckets=8)
    per_bucket = collections.Counter(r[BUCKET] for r in df.where("id = 'hot'").select(BUCKET).collect())
    assert len(per_bucket) == 8
    assert max(per_bucket.values()) <= 2 * 1000 / 8


def test_results_do_not_depend_on_bucket_count(spark):
    df = skewed(spark)
    timed = df.withColumn("received_at", F.timestamp_seconds((F.col("timestamp") / 1000).cast("long")))
    for op in (lambda b: running.running_max_reading(df, buckets=b),
               lambda b: running.running_max_temperature(df, buckets=b),
               lambda b: running.timestamp_regressions(df, buckets=b),
               lambda b: count_windows.count_window_mean(df, 10, 2, buckets=b),
               lambda b: sessions.gap_sessions(timed, gap_seconds=2, buckets=b)):
        one = spark_rows(op(1))
        assert_same_rows(spark_rows(op(16)), one)
        assert_same_rows(spark_rows(op(64)), one)


def test_bucket_count_follows_the_rows():
    assert [bucket_count(n, 100) for n in (0, 1, 100, 101, 10 ** 9)] == [1, 1, 1, 2, 10 ** 7]


def test_buckets_weigh_rows(spark):
    df = spark.createDataFrame([(i, 91 if i < 10 else 1) for i in range(100)], "seq long, size int")
    sizes = add_order_bucket(df, "seq", buckets=4, weight=F.col("size")).groupBy(BUCKET).agg(F.sum("size")).collect()
    assert len(sizes) == 4 and max(n for _, n in sizes) <= 2 * 1000 / 4


def test_running_aggregate_with_computed_key_and_any_merge(spark):
    df = skewed(spark, 300).withColumn("temperature", F.when(F.col("seq") % 7 > 0, F.col("temperature")))
    lowest, expected = {}, []
    for seq, sensor, _, t in sorted(tuple(r) for r in df.collect()):
        expected.append((seq, lowest.get(sensor[:2])))
        if t is not None:
            lowest[sensor[:2]] = min(t, lowest.get(sensor[:2], t))
    for buckets in (1, 5, 40):
        got = running.running_aggregate(df, {"lowest": (F.col("temperature"), F.min)}, F.substring("id", 1, 2),
                                        include_current=False, buckets=buckets)
        assert_same_rows(spark_rows(got, ["seq", "lowest"]), expected)


def test_partitions_grow_with_the_buckets(spark):
    """A task's share of the rows, and so its memory, stays the same for larger tables."""
    df = skewed(spark)
    timed = df.withColumn("received_at", F.timestamp_seconds((F.col("timestamp") / 1000).cast("long")))
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for op in (lambda b: sessions.gap_sessions(timed, gap_seconds=2, buckets=b),
               lambda b: running.running_max_temperature(df, buckets=b),
               lambda b: count_windows.count_window_mean(df, 10, 2, buckets=b)):
        sizes = [r["count"] for r in op(32).groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) > 4 * usual and max(sizes) < sum(sizes) / 4
