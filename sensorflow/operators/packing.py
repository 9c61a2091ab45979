"""Partitions of about equal size that keep each key's rows together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.keys import KEY_COLS, with_key

PIECES = 50    # a key or bin that is packed on its own has at least, or about, a 50th of an even share


def pack_keys(df: DataFrame, parts: int, key: str = "id", name: str = "file") -> DataFrame:
    """``df`` with ``name``, a part from 0 to ``parts - 1``; all rows of a key are in one, null being a key.

    Keys with a 50th of an even share or more are placed one by one, of which there
    are at most ``50 * parts``; the others first meet in as many bins by hash. The
    largest go first, each to the part that is emptiest so far, so a part that holds
    several keys exceeds an even share by little more than its smallest one, and a
    key beyond that share is alone.
    """
    d = with_key(df, key)
    sizes = d.groupBy(*KEY_COLS).agg(F.count("*").alias("n"))
    total = df.count()
    large = F.col("n") * PIECES * parts >= total
    some_bin = F.pmod(F.xxhash64(*KEY_COLS), F.lit(PIECES * parts)).cast("int")
    items = sizes.select(*[F.when(large, F.col(c)).alias(c) for c in KEY_COLS], F.when(~large, some_bin).alias("_bin"), "n")
    items = items.groupBy(*KEY_COLS, "_bin").agg(F.sum("n").alias("n")).collect()

    filled, placed = [(0, part) for part in range(parts)], []
    for item in sorted(items, key=lambda r: (-r["n"], r["_bin"] is None, r["_bin"], r[KEY_COLS[0]] or "", r[KEY_COLS[1]])):
        size, part = heapq.heappop(filled)
        heapq.heappush(filled, (size + item["n"], part))
        placed.append((item[KEY_COLS[0]], item[KEY_COLS[1]], item["_bin"], part))
    spark = df.sparkSession
    of_key = spark.createDataFrame([(k, null, part) for k, null, b, part in placed if b is None], "_key string, _key_null boolean, _own int")
    of_bin = spark.createDataFrame([(b, part) for _, _, b, part in placed if b is not None], "_bin int, _shared int")
    return (d.join(F.broadcast(of_key), KEY_COLS, "left").withColumn("_bin", some_bin).join(F.broadcast(of_bin), "_bin", "left")
            .select(*df.columns, F.coalesce("_own", "_shared").alias(name)))
