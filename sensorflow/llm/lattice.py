"""Near-duplicate vectors by lattice hashing.

Random projections bring a vector into two 8-dimensional spaces, where the
nearest points of the E8 lattice name its cell. Similar vectors share a cell, or
one lies in a cell next to the other's, in at least one of several tables.
Candidates are verified by cosine.

Copies of one vector may be a third of all rows, so they are never compared with
each other. Two vectors within half the largest allowed angle of a third one are
similar whatever they are: vectors gather in *balls* of that radius around
members of crowded cells, and only different balls are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sensorflow.llm.components import connected_components
from sensorflow.llm.tables import join_side, materialized

TABLES = 10
SPACES = 2            # lattice points that name a cell together
PROBES = 4            # neighbouring cells looked into
SCALE = 1.6           # cell width: larger values make smaller cells
CROWDED = 32          # vectors in a cell from which on it offers a ball
PIECE = 1024          # members of a ball compared at once
ROUNDING = 1e-7       # angles closer than this to a bound are decided by the cosine itself


@cache
def shortest_steps() -> np.ndarray:
    """The 240 steps from a point of the lattice to its nearest neighbours, doubled to make them whole numbers."""
    whole = [[2 * s * (i == a) + 2 * t * (i == b) for i in range(8)]
             for a, b in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    halves = [signs for signs in product((1, -1), repeat=8) if math.prod(signs) == 1]
    return np.array(whole + halves, np.int64)


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The lattice point nearest to each row of ``x`` (n x 8).

    The lattice holds the whole-number points with an even sum, and the same points moved by one half.
    """
    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(y - near)[odd].argmax(axis=1)
        near[odd, worst] += np.where(y[odd, worst] >= near[odd, worst], 1, -1)
        return near

    a, b = even(x), even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1))[:, None], a, b)


def cells(units: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Cell numbers of unit vectors: per table the own one, then the ``PROBES`` nearest neighbouring ones.

    A cell's number is a random linear function of its points, so a step to a neighbour adds the step's own number.
    """
    steps, found = shortest_steps(), []
    for table in range(tables):
        random = np.random.default_rng([units.shape[1], table])
        factors = random.integers(1, 1 << 63, (SPACES, 8), np.int64)
        own, near = random.integers(1 << 63), []
        for space in range(SPACES):
            at = units @ random.normal(0, SCALE / math.sqrt(8), (units.shape[1], 8)) + random.random(8)
            point = nearest_point(at)
            own = own + (2 * point).astype(np.int64) @ factors[space]
            near.append((at - point) @ steps.T)
        best = np.argpartition(-np.hstack(near), PROBES, axis=1)[:, :PROBES]
        found += [own[:, None], own[:, None] + np.concatenate([steps @ f for f in factors])[best]]
    return np.hstack(found)


def _with_cells(classes: DataFrame, tables: int) -> DataFrame:
    """``classes`` with ``unit``, the vector at length one in double precision, and its ``cells``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy()
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                x = same.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                with np.errstate(over="ignore"):
                    numbers = cells(x, tables)
                yield pa.RecordBatch.from_arrays(
                    [same.column("node"), same.column("label"), same.column("weight"), _lists(x), _lists(numbers)],
                    ["node", "label", "weight", "unit", "cells"])

    label = classes.schema["label"].dataType.simpleString()
    return classes.select("node", "label", "weight", "vector").mapInArrow(
        run, f"node long, label {label}, weight long, unit array<double>, cells array<long>")


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


@F.arrow_udf(DoubleType())
def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    """Dot products of unit vectors; both of a pair have the same length."""
    if not len(a):
        return pa.array([], pa.float64())
    starts = np.cumsum(a.value_lengths().to_numpy()) - a.value_lengths().to_numpy()
    return pa.array(np.add.reduceat(a.flatten().to_numpy() * b.flatten().to_numpy(), starts))


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding",
                 label: str = "label", tables: int = TABLES) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Rows with equal labels are linked if their vectors have a cosine of at least
    ``min_cosine``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the row that has it. Links found are right; a pair at the very threshold is
    missed with a chance of about one in a hundred, a closer one far more rarely.

    A null label, and a vector that is null, empty, zero or has null, NaN or
    infinite components, links with nothing. Vectors of different lengths don't
    link. A null id counts as a row, is never kept, and is the component only
    where no other id is; rows that share an id are kept together. No rows give
    no rows.
    """
    x = F.col(vector).cast("array<double>")
    usable = (F.col(label).isNotNull() & F.exists(x, lambda v: v != 0)
              & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf)))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), x.alias("vector"),
                          F.when(usable, F.xxhash64(x)).alias("h1"), F.when(usable, F.xxhash64(F.lit(1), x)).alias("h2"))
    classes = materialized(rows.where("h1 IS NOT NULL").groupBy("label", "h1", "h2")
                           .agg(F.count("*").alias("weight"), F.min("vec_id").alias("first_id"), F.first("vector").alias("vector"))
                           .withColumn("node", F.monotonically_increasing_id()))
    placed = materialized(_with_cells(classes, tables))
    members = materialized(_in_balls(placed, min_cosine))
    linked, edges = _links(members, min_cosine)

    groups = connected_components(edges).select(F.col("node").alias("ball"), "component")
    known = (linked.join(groups, "ball", "left").withColumn("component", F.coalesce("component", "ball"))
             .join(classes.select("node", "label", "h1", "h2", "first_id"), "node"))
    firsts = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(firsts, "component").select("label", "h1", "h2", "n_links", "component_id", F.lit(True).alias("usable"))
    return (rows.drop("vector").join(known, ["label", "h1", "h2"], "left")
            .withColumn("component_id", F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id")))
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")))


def _cells_of(rows: DataFrame, *columns: str) -> DataFrame:
    cell = rows.select("label", *columns, F.posexplode("cells").alias("at", "cell"))
    return cell.withColumn("home", F.col("at") % (PROBES + 1) == 0).drop("at")


def _in_balls(placed: DataFrame, min_cosine: float) -> DataFrame:
    """``placed`` with ``ball``, a vector within half the allowed angle or the row itself, and the ``angle`` to it.

    Every crowded cell offers its first vector; of those it sees in its own and
    neighbouring cells, each vector takes the first one near enough. All copies of
    a vector see the same ones, so they meet in one ball.
    """
    offered = (_cells_of(placed, "node").where("home").groupBy("label", "cell")
               .agg(F.count("*").alias("n"), F.min("node").alias("ball")).where(F.col("n") >= CROWDED).drop("n"))
    seen = _cells_of(placed, "node").join(join_side(offered), ["label", "cell"]).select("node", "ball").distinct()
    near = (seen.join(placed.select("node", "unit"), "node")
            .join(placed.select(F.col("node").alias("ball"), F.col("unit").alias("centre")), "ball")
            .select("node", "ball", _angle(cosine("unit", "centre")).alias("angle"))
            .where(F.col("angle") <= math.acos(min_cosine) / 2 - ROUNDING)
            .groupBy("node").agg(F.min(F.struct("ball", "angle")).alias("taken")))
    return placed.join(near, "node", "left").select(
        *placed.columns, F.coalesce("taken.ball", "node").alias("ball"), F.coalesce("taken.angle", F.lit(0.0)).alias("angle"))


def _angle(cos: Column) -> Column:
    return F.acos(F.greatest(F.least(cos, F.lit(1.0)), F.lit(-1.0)))


def _links(members: DataFrame, min_cosine: float) -> tuple[DataFrame, DataFrame]:
    """``node, ball, n_links`` of every member, and the pairs ``a, b`` of linked balls.

    All members of a ball are linked. Of two balls, the angle between their
    centres and their radii often tell that all their members are, or none; only
    what is left compares members.
    """
    balls = materialized(members.groupBy("ball").agg(F.sum("weight").alias("total"), F.count("*").alias("n"), F.max("angle").alias("radius"))
                         .join(members.select(F.col("node").alias("ball"), "unit"), "ball"))
    buckets = _cells_of(members, "ball").groupBy("label", "cell", "ball").agg(F.max("home").alias("home"))
    other = buckets.withColumnsRenamed({"ball": "b", "home": "other_home"})
    pairs = (buckets.where("home").withColumnRenamed("ball", "a").join(other, ["label", "cell"]).where("a != b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    side = lambda name: balls.select(F.col("ball").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("total", "n", "radius", "unit")])
    limit, spread = math.acos(min_cosine), F.col("a_radius") + F.col("b_radius")
    single = (F.col("a_n") == 1) & (F.col("b_n") == 1) & (spread == 0)
    judged = materialized(
        pairs.join(side("a"), "a").join(side("b"), "b").withColumn("cosine", cosine("a_unit", "b_unit"))
        .withColumn("angle", _angle(F.col("cosine"))).where((F.col("cosine") >= min_cosine) | (F.col("angle") - spread <= limit + ROUNDING))
        .withColumn("all", F.when(single, F.col("cosine") >= min_cosine).otherwise(F.col("angle") + spread <= limit - ROUNDING))
        .where(F.col("all") | ~single).select("a", "b", "a_total", "b_total", "a_n", "b_n", "all"))
    whole, parts = judged.where("all"), materialized(_compare_members(judged.where("NOT all"), members, min_cosine))

    both = F.inline(F.array(F.struct(F.col("a").alias("ball"), F.col("b_total").alias("more")),
                            F.struct(F.col("b").alias("ball"), F.col("a_total").alias("more"))))
    by_ball = whole.select(both).groupBy("ball").agg(F.sum("more").alias("whole"))
    by_node = parts.groupBy("node").agg(F.sum("links").alias("part"))
    linked = (members.select("node", "ball").join(balls.select("ball", "total"), "ball").join(by_ball, "ball", "left")
              .join(by_node, "node", "left")
              .select("node", "ball", (F.col("total") - 1 + F.coalesce("whole", F.lit(0)) + F.coalesce("part", F.lit(0))).alias("n_links")))
    return linked, whole.select("a", "b").unionByName(parts.select("a", "b")).distinct()


def _compare_members(pairs: DataFrame, members: DataFrame, min_cosine: float) -> DataFrame:
    """``a, b, node, links``: for members of either ball, the rows of the other one linked to them, if any.

    Large balls are cut into pieces, and pieces compared as matrices; no pair of members becomes a row.
    """
    wanted = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("ball"), F.col("a_n").alias("n")),
                                           F.struct(F.col("b").alias("ball"), F.col("b_n").alias("n"))))).distinct()
    pieces = (members.join(wanted, "ball")
              .withColumn("piece", F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / PIECE)))
              .groupBy("ball", "piece").agg(F.collect_list(F.struct("node", "weight", "unit")).alias("rows")))
    side = lambda name: pieces.select(F.col("ball").alias(name), F.col("rows").alias(f"{name}_rows"))

    def matrix(rows: pa.StructArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        node, weight, unit = rows.flatten()
        return node, weight.to_numpy(), unit.flatten().to_numpy().reshape(len(rows), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, a_rows, b_rows in zip(*batch.columns):
                (a_node, a_weight, x), (b_node, b_weight, y) = matrix(a_rows.values), matrix(b_rows.values)
                near = x @ y.T >= min_cosine
                links = np.concatenate([near @ b_weight, a_weight @ near])
                node = pa.concat_arrays([a_node, b_node])
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(a, len(node)), pa.repeat(b, len(node)), node, pa.array(links)],
                    ["a", "b", "node", "links"]).filter(pa.array(links > 0))

    return (pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_rows", "b_rows")
            .mapInArrow(run, "a long, b long, node long, links long"))
