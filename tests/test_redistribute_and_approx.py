"""Placement invariants of the redistribution jobs, and error bounds of the estimates."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorflow.operators.tasks import TaskFunction, map_with_lifecycle
from sensorflow.plans import readings as R
from sensorflow.plans import text as T

COLS = ["seq", "id", "timestamp", "temperature"]


def _bag(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v
    return collections.Counter(tuple(norm(v) for v in r) for r in df.select(*COLS).collect())


class Recorder(TaskFunction):
    opened = 0

    def open(self, partition_id):
        super().open(partition_id)
        self.rows = 0

    def map(self, batch):
        self.rows += len(batch)
        out = batch[["seq"]].copy()
        out["task"] = self.partition_id
        out["rows_before"] = self.rows - len(batch)
        return out


def test_partition_tags_and_lifecycle(spark, sf001):
    tagged = R.partition_tag_map(spark, sf001, p=4)
    rows = tagged.collect()
    assert len({r["seq"] for r in rows}) == len(rows) and {r["task"] for r in rows} <= set(range(4))
    df = spark.range(100).select(F.col("id").alias("seq")).repartition(3)
    out = map_with_lifecycle(df, Recorder, "seq long, task int, rows_before long").collect()
    assert len(out) == 100 and {r["task"] for r in out} == {0, 1, 2}


@pytest.mark.parametrize("base_name", ["sf001", "odd"])
def test_approx_top_characters_bounds(spark, request, base_name):
    base = request.getfixturevalue(base_name)
    values = pq.read_table(os.path.join(base, "text_lines.parquet"), columns=["value"]).column(0).to_pylist()
    counts = collections.Counter()
    for v in values:
        counts.update(list(v) if v else [""])
    total = sum(counts.values())
    got = {r["token"]: r["est_count"] for r in T.approx_top_characters(spark, base).collect()}
    assert len(got) == min(20, len(counts))
    eps = 0.001 * total
    for tok, est in got.items():
        assert counts[tok] <= est <= counts[tok] + eps
    kth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    assert all(tok in got for tok, c in counts.items() if c > kth + eps)


def test_approx_top_k_bounds_with_many_distinct_items(spark):
    # More distinct tokens than the sketch tracks, so estimates are not exact.
    from sensorflow.operators.characters import approx_top_characters
    rows = [(chr(0x4E00 + (i % 3000)) * (1 + (i % 7)),) for i in range(20000)] + [("Z" * 500,)] * 40
    lines = spark.createDataFrame(rows, "value string")
    counts = collections.Counter()
    for (v,) in rows:
        counts.update(list(v))
    total = sum(counts.values())
    got = {r["token"]: r["est_count"] for r in approx_top_characters(lines, 5, max_items_tracked=64).collect()}
    eps = 3.5 / 64 * total
    assert "Z" in got
    for tok, est in got.items():
        assert counts[tok] <= est <= counts[tok] + eps


def test_active_sensors_within_five_percent(spark, sf001):
    got = {r["hour_start"]: r["approx_sensors"] for r in R.active_sensors_per_hour_approx(spark, sf001).collect()}
    exact = {r["hour_start"]: r["n"] for r in R._readings(spark, sf001, "id", "received_at")
             .groupBy(F.date_trunc("hour", "received_at").alias("hour_start"))
             .agg(F.countDistinct("id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)
