"""Joining each row with the newest row of another table at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.running import running_aggregate


def latest_before(left: DataFrame, right: DataFrame, columns: list[str], left_time: str, right_time: str,
                  ties: list[str], key: str = "id", buckets: int | None = None) -> DataFrame:
    """``left`` with ``columns`` of the row of ``right`` that has its ``key`` and the greatest time up to its own.

    ``ties`` order rows of ``right`` with equal times, the greatest wins. Rows without
    a match, and those with a null key, get nulls. Times are never null.

    Both tables are put in one order and scanned once, so a key with much of either
    is worked on by many tasks, and no row is paired with all of a key's rows.
    """
    carried = [*dict.fromkeys([*ties, *columns])]
    rows = right.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_id"), F.col(right_time).alias("_time"), *carried)
    events = rows.select("_id", "_time", F.lit(0).alias("_side"), F.struct("_time", *carried).alias("_found"))
    asking = left.select(F.col(key).alias("_id"), F.col(left_time).alias("_time"), F.lit(1).alias("_side"), F.struct("*").alias("_row"))
    merged = running_aggregate(events.unionByName(asking, allowMissingColumns=True), {"_newest": (F.col("_found"), F.max)},
                               "_id", ["_time", "_side"], buckets=buckets)
    return merged.where("_side = 1").select("_row.*", *[F.col(f"_newest.{c}").alias(c) for c in columns])
