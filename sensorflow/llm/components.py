"""Connected components of a link table, without holding any component in one place."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.tables import BROADCAST_ROWS, materialized


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for every node of ``links``; ``component`` is its smallest node.

    Alternates two rewrites until nothing changes: *large star* points a node's
    larger neighbours at its smallest one, *small star* does so for the smaller
    neighbours. Both keep connectivity, never add links, and need a number of
    rounds logarithmic in the longest chain. Every round is a grouped minimum
    and a join; a node with very many links is split by adaptive execution, or
    meets a broadcast table of minima when there are few links.

    Links are undirected; repeated links, links of a node to itself and links
    with a null end are ignored. No links give no rows.
    """
    links = materialized(_distinct(links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
                                   .where(F.col(left).isNotNull() & F.col(right).isNotNull())))
    before = None
    while (state := _state(links)) != before and state[0]:
        before = state
        side = F.broadcast if 2 * state[0] <= BROADCAST_ROWS else lambda df: df
        links = materialized(_small_star(_large_star(links, side), side))
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    """Count and order-free hash of the links: equal exactly when a round changed nothing."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(links: DataFrame, side: Callable[[DataFrame], DataFrame]) -> DataFrame:
    both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(side(smallest), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame, side: Callable[[DataFrame], DataFrame]) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(side(smallest), "a").select(
        F.inline(F.array(F.struct(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")), F.struct("a", F.col("m").alias("b")))))
    return _distinct(moved)
