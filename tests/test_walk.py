"""Random-walk generator: one row per sensor and tick, standard-normal steps,
starting values around 60 +- 20, and values independent of partitioning."""

from __future__ import annotations

import numpy as np

from sensorflow.sources import walk


def test_table_properties(spark):
    df = walk.random_walk_table(spark, 300, 200, seed=11).toPandas()
    assert len(df) == 60_000 and df.groupby("id").size().eq(200).all()
    steps = walk.walk_steps(walk.random_walk_table(spark, 300, 200, seed=11)).toPandas()["step"].dropna()
    assert abs(steps.mean()) < 0.02 and abs(steps.std() - 1) < 0.02
    starts = df[df["tick"] == 0]["temperature"]
    assert abs(starts.mean() - 60) < 3 and abs(starts.std() - 20) < 3


def test_partitioning_does_not_change_values(spark):
    a = walk.random_walk_table(spark, 7, 40, seed=2).repartition(5).toPandas().sort_values(["id", "tick"])
    b = walk.random_walk_table(spark, 7, 40, seed=2).coalesce(1).toPandas().sort_values(["id", "tick"])
    assert np.array_equal(a["temperature"].to_numpy(), b["temperature"].to_numpy())


def test_stream_source_equals_table(spark):
    stream = walk.stream_walk(spark, sensors=6, tick_ms=1, partitions=3, max_ticks=50, start_ms=0)
    query = stream.writeStream.format("memory").queryName("walk_test").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.sql("SELECT * FROM walk_test").toPandas().sort_values(["id", "tick"])
    ref = walk.random_walk_table(spark, 6, 50, start_ms=0, tick_ms=1).toPandas().sort_values(["id", "tick"])
    assert len(got) == 300
    assert np.allclose(got["temperature"].to_numpy(), ref["temperature"].to_numpy())
    assert (got["timestamp"].to_numpy() == ref["timestamp"].to_numpy()).all()
