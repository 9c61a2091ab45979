"""Callback extension points agree with their built-in twins; literal sources and tokenizers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from sensorflow.functions.text import tokens
from sensorflow.operators.custom import MeanAccumulator, aggregate_by_key, keep_where, map_values
from sensorflow.sources.literals import elements, records
from tests.compare import assert_same_rows, spark_rows

ROWS = [("sensor_1", 1547718199, 35.8), ("sensor_2", 1547718201, 15.4),
        ("sensor_3", 1547718202, 6.7), ("sensor_4", 1547718205, 38.1)]


def test_literal_sources(spark):
    df = records(spark, ROWS)
    assert [r["seq"] for r in df.orderBy("seq").collect()] == [1, 2, 3, 4]
    assert [r["value"] for r in elements(spark, [1, 2, 3, 4, 5]).orderBy("seq").collect()] == [1, 2, 3, 4, 5]


def test_python_map_and_filter_match_expressions(spark):
    df = records(spark, ROWS)
    got = df.select("seq", map_values(lambda s: s.str.len(), "int", "id").alias("n"))
    assert_same_rows(spark_rows(got), spark_rows(df.select("seq", F.length("id").alias("n"))))
    kept = keep_where(df, lambda t: t > 30.0, "temperature")
    assert sorted(r["seq"] for r in kept.collect()) == [1, 4]


def test_mergeable_aggregate_matches_avg(spark):
    rows = [("hot" if i % 3 else f"k{i % 5}", None if i % 11 == 0 else float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, temperature double").repartition(6)
    got = aggregate_by_key(df, "id", MeanAccumulator, "double", "mean_temperature")
    want = df.groupBy("id").agg(F.avg("temperature").alias("mean_temperature"))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_tokens_with_pattern(spark):
    df = spark.createDataFrame([("a b",), ("",)], "value string")
    got = [r["t"] for r in df.select(tokens("value", " ").alias("t")).collect()]
    assert got == [["a", "b"], [""]]
    assert pd.Series([r["t"] for r in df.select(tokens("value").alias("t")).collect()]).tolist() == [
        ["a", " ", "b"], [""]]
