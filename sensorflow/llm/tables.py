"""Lineage cuts and size-checked joins shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.session import scratch_path, shared_dir

BROADCAST_ROWS = 500_000


def materialized(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder.

    Later reads come from those files, so a lost executor costs no recomputation
    and an expensive pass over the texts runs a single time. The columns are new
    ones to Spark, so the result can be joined to what it was made from.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True).select(*[F.col(f"`{c}`").alias(c) for c in df.columns])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a compressed table in the shared folder and read back, for tables that hold texts."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_side(narrow: DataFrame, max_rows: int = BROADCAST_ROWS, size: Column | None = None) -> DataFrame:
    """``narrow`` computed once, and marked for broadcast only if it has at most ``max_rows`` rows.

    Meant for tables of a few numbers a row; larger ones take part in a shuffled
    join. Where rows hold arrays, ``size`` says for how many rows each one counts.
    """
    narrow = materialized(narrow)
    rows = narrow.count() if size is None else narrow.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(narrow) if rows <= max_rows else narrow
