"""Stable assignment of documents to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.tables import join_side, materialized

MULTIPLIER = np.uint64(2862933555777941757)  # of the 64-bit linear congruential generator the method prescribes


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every unsigned 64-bit key (Lamping and Veach, 2014).

    Each key draws an ascending series of shard numbers at which it would move
    if shards were added one by one; the last one below ``shards`` is its own.
    """
    state, shard, following = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    while (moving := np.flatnonzero(following < shards)).size:
        shard[moving] = following[moving]
        state[moving] = state[moving] * MULTIPLIER + np.uint64(1)
        drawn = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        following[moving] = ((shard[moving] + 1) * (float(1 << 31) / drawn)).astype(np.int64)
    return shard


def shard_of(key: str | Column, shards: int) -> Column:
    """Shard number of a key, from 0; depends on nothing but the key and ``shards``. Null is a key like any other."""
    @F.pandas_udf("int")
    def assign(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return assign(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, grown_shard`` for every row of ``docs``.

    ``size`` is the text's UTF-8 length plus 8 for the id, null texts counting as
    empty; ``slot`` numbers a shard's rows without gaps from 0; ``grown_shard``
    is the shard if there were one more. Rows with equal keys share a shard.
    Numbering runs in many cells per shard, each starting after the ones before.
    """
    cells = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    body = F.coalesce(F.col(text), F.lit(""))
    rows = materialized(docs.select(
        F.col(key).alias("doc_id"), (F.octet_length(body) + F.lit(8).cast("long")).alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), shard_of(key, shards).alias("shard"),
        shard_of(key, shards + 1).alias("grown_shard"), F.pmod(F.xxhash64(key, F.crc32(body.cast("binary"))), cells).alias("cell")))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = join_side(rows.groupBy("shard", "cell").count()
                       .select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")) - 1
    return (rows.withColumn("inside", inside).join(starts, ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("inside")).alias("slot"), "grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write whole rows of ``docs`` under ``path``, one folder ``shard=N`` per shard; fails if ``path`` exists.

    Every task writes what it holds of each shard, so no shard gathers in one task.
    """
    docs.withColumn("shard", shard_of(key, shards)).write.partitionBy("shard").parquet(path)
