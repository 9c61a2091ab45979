"""Threshold routing, alarm records and union of routes.

A reading is high when its temperature is above the threshold and not NaN;
everything else (exactly the threshold, NaN, null) is low.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.readings import (ALARM_LABEL, DEFAULT_THRESHOLD, NORMAL_LABEL,
                                           is_high, route)

READING_COLUMNS = ["seq", "id", "timestamp", "temperature"]


def with_route(df: DataFrame, threshold: float = DEFAULT_THRESHOLD,
               value: str = "temperature") -> DataFrame:
    """Add ``route``: ``'high'`` or ``'low'``."""
    return df.withColumn("route", route(value, threshold))


def split_routes(df: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                 value: str = "temperature") -> tuple[DataFrame, DataFrame]:
    """``(high, low)``: the main output and the side output. Together they are the input bag."""
    high = is_high(value, threshold)
    return df.where(high), df.where(~high)


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def co_map(first: DataFrame, second: DataFrame, map_first: Callable[[DataFrame], DataFrame],
           map_second: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map two inputs separately into one output; columns missing on a side are null.

    Rows are never matched between the inputs: this is a union, not a join.
    """
    return map_first(first).unionByName(map_second(second), allowMissingColumns=True)


def alarm_records(df: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                  alarm_label: str = ALARM_LABEL, normal_label: str = NORMAL_LABEL,
                  value: str = "temperature") -> DataFrame:
    """High rows become alarms carrying their temperature; low rows become normal records without it.

    One pass over the input: the two mapped routes are expressed as one
    projection rather than two filtered scans.
    """
    high = is_high(value, threshold)
    return df.select("seq", "id", F.when(high, F.col(value)).alias(value),
                     F.when(high, F.lit(alarm_label)).otherwise(F.lit(normal_label)).alias("status"))


def alarm_records_comap(high: DataFrame, low: DataFrame, alarm_label: str = ALARM_LABEL,
                        normal_label: str = NORMAL_LABEL) -> DataFrame:
    """The same alarm records from two already split routes, as a two-input map."""
    return co_map(high, low,
                  lambda h: h.select("seq", "id", "temperature", F.lit(alarm_label).alias("status")),
                  lambda lo: lo.select("seq", "id", F.lit(None).cast("double").alias("temperature"),
                                       F.lit(normal_label).alias("status")))
