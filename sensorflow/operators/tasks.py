"""Per-task maps with setup and teardown around a partition's rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


class TaskFunction:
    """A map applied to the batches of one task, with a lifecycle.

    ``open`` runs before the first batch and ``close`` after the last, also when
    the task fails; both run again for every task (and every micro-batch on
    streams). Subclasses override :meth:`map`.
    """

    def open(self, partition_id: int) -> None:
        self.partition_id = partition_id

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        return batch

    def close(self) -> None:
        pass


def map_with_lifecycle(df: DataFrame, make: Callable[[], TaskFunction], schema: str) -> DataFrame:
    """Run a :class:`TaskFunction` over each partition through Arrow batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        fn = make()
        ctx = TaskContext.get()
        fn.open(ctx.partitionId() if ctx else 0)
        try:
            for batch in batches:
                yield fn.map(batch)
        finally:
            fn.close()

    return df.mapInPandas(run, schema)


class PartitionTagger(TaskFunction):
    """Tags each row with the index of the task that handles it."""

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        out = batch[["seq", "id"]].copy()
        out["task"] = self.partition_id
        return out


def partition_tags(df: DataFrame, p: int) -> DataFrame:
    """``seq, id, task``: rows spread over ``p`` tasks, each tagged by the task that mapped it."""
    return map_with_lifecycle(df.select("seq", "id").repartition(p), PartitionTagger,
                              "seq long, id string, task int")
