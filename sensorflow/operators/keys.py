"""Null-safe grouping keys.

A null id is a key of its own. Windows and aggregates already group nulls
together, but equi-joins and carry-in unions need plain equality, so a nullable
key is carried as two non-null columns: the value with nulls replaced, and a
null flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_VALUE = "_key"
KEY_NULL = "_key_null"
KEY_COLS = [KEY_VALUE, KEY_NULL]


def with_key(df: DataFrame, key: str | Column) -> DataFrame:
    k = F.col(key) if isinstance(key, str) else key
    return df.withColumn(KEY_VALUE, F.coalesce(k.cast("string"), F.lit(""))).withColumn(
        KEY_NULL, k.isNull())
