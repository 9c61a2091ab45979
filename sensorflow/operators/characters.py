"""Character and word counts over text lines.

Every line contributes its code points as tokens; an empty line contributes one
empty token. Counting is a grouped aggregate, partially aggregated on the map
side, so a handful of very common characters never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.text import characters, whitespace_tokens
from sensorflow.operators.running import running_aggregate
from sensorflow.operators.scan import BUCKET, add_order_bucket

DEFAULT_TOP_K = 20
DEFAULT_SKETCH_ITEMS = 10_000


def character_tokens(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per code point: ``*keep, pos, token`` (``pos`` is 0-based)."""
    return lines.select(*keep, F.posexplode(characters(value)).alias("pos", "token"))


def character_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """``token, count`` over all lines, repeated lines included."""
    return character_tokens(lines, value).groupBy("token").agg(F.count("*").alias("count"))


def character_count_per_file(lines: DataFrame, file_col: str = "source_file",
                             value: str = "value") -> DataFrame:
    """``source_file, token, count``."""
    return (character_tokens(lines, value, (file_col,))
            .groupBy(file_col, "token").agg(F.count("*").alias("count")))


def whitespace_token_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """``token, count`` of maximal non-whitespace runs (Unicode White_Space separates)."""
    return (lines.select(F.explode(whitespace_tokens(value)).alias("token"))
            .groupBy("token").agg(F.count("*").alias("count")))


def top_characters(lines: DataFrame, k: int = DEFAULT_TOP_K, value: str = "value") -> DataFrame:
    """The ``k`` most frequent characters with ``rank`` 1..k.

    Ties go to the smaller code point sequence (byte order of UTF-8 equals code
    point order; the empty token sorts first). The ranking window runs over the
    ``k`` survivors of a top-k only.
    """
    counts = character_count(lines, value)
    top = counts.orderBy(F.col("count").desc(), F.col("token").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("token").asc()))
    return top.select(rank.cast("int").alias("rank"), "token", "count")


def approx_top_characters(lines: DataFrame, k: int = DEFAULT_TOP_K,
                          max_items_tracked: int = DEFAULT_SKETCH_ITEMS,
                          value: str = "value") -> DataFrame:
    """Estimated top-``k`` characters from one pass with bounded memory.

    Uses Spark's mergeable frequent-items sketch (``approx_top_k``): each task
    keeps at most ``max_items_tracked`` counters, partial sketches are merged,
    and estimates are upper bounds within about ``3.5 / max_items_tracked`` of
    the total token count of the true count.
    """
    tokens = character_tokens(lines, value)
    top = tokens.agg(F.expr(f"approx_top_k(token, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("token"), F.col("t.count").cast("long").alias("est_count"))


def running_character_count(lines: DataFrame, order: str = "line_id", value: str = "value",
                            buckets: int | None = None) -> DataFrame:
    """Per character occurrence in ``(line_id, pos)`` order: how often it has been seen so far."""
    # Buckets are cut on the lines, weighed by their length, so texts are taken apart only once.
    cut = add_order_bucket(lines, order, buckets, weight=F.greatest(F.length(value), F.lit(1)))
    tokens = character_tokens(cut, value, (order, BUCKET))
    res = running_aggregate(tokens, {"running_count": (F.lit(1), F.sum)}, "token", [order, "pos"])
    return res.select(order, F.col("pos").cast("int").alias("pos"), "token", "running_count")
