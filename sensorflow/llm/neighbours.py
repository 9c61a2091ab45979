"""Exact nearest neighbours among binary codes by multi-index hashing.

A code is cut into segments. Codes within distance ``d`` of a query agree with it
up to ``d // segments`` bits in at least one segment, so after looking up all
segment values within radius ``r`` every code closer than ``segments * (r + 1)``
has been seen. The radius grows until that covers the k-th best distance found.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.tables import materialized

BITS, SEGMENTS = 64, 4
WIDTH = BITS // SEGMENTS
BLOCK_CODES = 1 << 17     # codes a task indexes at once
BLOCK_QUERIES = 512


def sign_code(vector: str | Column) -> Column:
    """Bit ``i`` is set where component ``i`` of up to 64 is positive; null without a vector."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bit = lambda i: F.coalesce(F.get(vector, F.lit(i)) > 0, F.lit(False)).cast("long")
    code = F.lit(0).cast("long")
    for i in range(BITS):
        code = code.bitwiseOR(F.shiftleft(bit(i), i))
    return F.when(vector.isNotNull(), code)


def _flips(radius: int) -> np.ndarray:
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), radius)], np.int64)


class SegmentIndex:
    """Positions of distinct codes by the value of each segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes.astype(np.int64).view(np.uint64)
        self.segments = [self._segment(self.codes, s) for s in range(SEGMENTS)]
        self.order = [np.argsort(v, kind="stable") for v in self.segments]
        self.starts = [np.concatenate([[0], np.bincount(v, minlength=1 << WIDTH).cumsum()]) for v in self.segments]

    @staticmethod
    def _segment(codes: np.ndarray, s: int) -> np.ndarray:
        return (codes >> np.uint64(s * WIDTH) & np.uint64((1 << WIDTH) - 1)).astype(np.int64)

    def nearest(self, query: int, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of all codes up to the distance at which ``weights`` add up to ``k``."""
        code = np.array([query], np.int64).view(np.uint64)
        seen = np.zeros(len(self.codes), bool)
        found, distance = np.empty(0, np.int64), np.empty(0, np.int64)
        for radius in range(WIDTH + 1):
            flips = _flips(radius)
            for s in range(SEGMENTS):
                values = flips ^ int(self._segment(code, s)[0])
                first, n = self.starts[s][values], self.starts[s][values + 1] - self.starts[s][values]
                at = self.order[s][np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
                at = at[~seen[at]]
                seen[at] = True
                found = np.concatenate([found, at])
                distance = np.concatenate([distance, np.bitwise_count(self.codes[at] ^ code[0]).astype(np.int64)])
            covered = distance < SEGMENTS * (radius + 1)
            if weights[found[covered]].sum() >= k or len(found) == len(self.codes):
                break
        order = np.argsort(distance, kind="stable")
        enough = np.searchsorted(weights[found[order]].cumsum(), k)
        last = distance[order[min(enough, len(order) - 1)]] if len(order) else -1
        near = distance <= last
        return found[near], distance[near]


def top_k(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, neighbour_id, distance``: the ``k`` nearest of ``codes`` to each query but itself.

    Both tables have ``id, code`` (long). Equal distances rank by id. Rows with a
    null id or code are left out; fewer than ``k`` other rows give fewer ranks.
    Equal codes are indexed once, with their ``k + 1`` smallest ids, which is all
    an answer can need. Blocks of queries meet blocks of codes, so no task holds
    more than one of each.
    """
    codes = codes.dropna().distinct()
    nth = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    classes = materialized(codes.withColumn("nth", nth).where(F.col("nth") <= k + 1)
                           .groupBy("code").agg(F.collect_list("id").alias("ids")))
    blocks = classes.count() // BLOCK_CODES + 1
    query_blocks = materialized(queries.dropna().distinct())
    groups = query_blocks.count() // BLOCK_QUERIES + 1
    grid = lambda column, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(column)
    left = query_blocks.select("id", "code", F.pmod(F.xxhash64("id"), groups).cast("int").alias("q"), grid("c", blocks))
    right = classes.select("code", "ids", F.pmod(F.xxhash64("code"), blocks).cast("int").alias("c"), grid("q", groups))

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(asked) and len(stored):
            index = SegmentIndex(stored["code"].to_numpy())
            ids = stored["ids"].to_numpy()
            weights = np.array([len(i) for i in ids])
            for query, code in zip(asked["id"], asked["code"]):
                at, distance = index.nearest(code, weights, k + 1)
                best = sorted((d, i) for a, d in zip(at.tolist(), distance.tolist()) for i in ids[a] if i != query)[:k]
                rows += [(query, i, d) for d, i in best]
        return pd.DataFrame(rows, columns=["query_id", "neighbour_id", "distance"]).astype("int64")

    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(search, "query_id long, neighbour_id long, distance long")
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("distance", "neighbour_id"))), 1, k).alias("best"))
    return (best.select("query_id", F.posexplode("best").alias("at", "one"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "one.neighbour_id", F.col("one.distance").cast("int").alias("distance")))
