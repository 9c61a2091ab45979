"""Mixing of corpus sources to target weights by repeating documents.

All work is column expressions and grouped sums: one pass over the texts counts
words, everything after that handles a few numbers per document or per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.tables import join_side, materialized

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32


def word_count(text: str | Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sources: DataFrame, share: float = 1.5, limit: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size, weight``, one row per source.

    The targets share ``share`` times all sizes by weight. None exceeds ``limit``
    times its source's size; what that cuts off goes to the others by weight
    again, until none is above. With sources in the order in which they reach
    their limit, the level at which the rest stay below theirs follows from
    running sums.
    """
    everything = Window.partitionBy()
    reached = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = reached.rowsBetween(Window.unboundedPreceding, -1), reached.rowsBetween(0, Window.unboundedFollowing)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levels = (sources.withColumn("cap", limit * F.col("source_size")).withColumn("level", level)
              .withColumn("nth", F.row_number().over(reached)))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("nth", "level"))
    final = F.min(fits).over(everything)["level"]
    return (levels.withColumn("target", F.least("cap", F.coalesce(final * F.col("weight"), F.col("cap"))))
            .drop("cap", "level", "nth"))


def source_plan(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                limit: float = 2.0) -> DataFrame:
    """``source, source_size, target, rate, seed`` for a table of ``key, source, size``, one row per document.

    ``weights`` go to the sources in code-point order, null last, and start over
    when they run out. ``rate`` is target over size, 0 for an empty source. Of
    ``SEEDS`` hash seeds each source gets the one whose draw comes nearest to
    its target, so sources with few or very uneven documents hit it as well.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank - 1) % len(weights) + 1)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = join_side(target_sizes(sources, share, limit).withColumn("rate", rate).withColumnRenamed("source", "name"))
    drawn = sized.join(rates, sized["source"].eqNullSafe(rates["name"])).groupBy("source", "source_size", "target", "rate").agg(
        *[F.sum(F.col("size") * copies(F.col("key"), F.col("rate"), F.lit(s))).alias(f"s{s}") for s in range(SEEDS)])
    missed = [F.struct(F.abs(F.col(f"s{s}") - F.col("target")).alias("by"), F.lit(s).alias("seed")) for s in range(SEEDS)]
    return join_side(drawn.select("source", "source_size", "target", "rate", F.array_min(F.array(*missed))["seed"].alias("seed")))


def copies(key: Column, rate: Column, seed: Column) -> Column:
    """``floor(rate)`` copies, and one more with the remaining fraction as its probability.

    The draw is a hash of key and seed, so reruns agree; equal keys share it.
    """
    uniform = F.shiftrightunsigned(F.xxhash64(key, seed), 11) / float(1 << 53)
    return (F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")).cast("int")


def _sized(docs: DataFrame, key: str, source: str, text: str) -> DataFrame:
    return materialized(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
        key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mixture: every row of ``docs`` as often as drawn for it, columns unchanged.

    A null text has no words, null is a source of its own, no rows give no rows.
    The texts are only read; nothing but the plan per source is joined to them.
    """
    plan = source_plan(_sized(docs, key, source, text), weights, share, limit)
    times = F.array_repeat(F.lit(True), copies(docs[key], plan["rate"], plan["seed"]))
    spare = max(docs.columns, key=len) + "_copy"
    return (docs.join(plan, docs[source].eqNullSafe(plan["source"]))
            .select(*[docs[c] for c in docs.columns], F.explode(times).alias(spare)).drop(spare))


def taken_words(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
                key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, size, source_size, target, taken``, the words :func:`mix` takes from it."""
    sized = _sized(docs, key, source, text)
    plan = source_plan(sized, weights, share, limit)
    taken = sized["size"] * copies(sized["key"], plan["rate"], plan["seed"])
    return (sized.join(plan, sized["source"].eqNullSafe(plan["source"]))
            .select(sized["key"].alias("doc_id"), "size", "source_size", "target", taken.alias("taken")))
