"""Stream jobs whose state is a table: every micro-batch reads the last one and writes the next.

A key's rows of a batch are not gathered in one task, as they are for state kept by
key, so one sensor may send much of a batch. State and output of a batch are
published together under its number: a batch that runs again after a stop starts
from the same state and replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.functions.readings import ALARM_LABEL, DEFAULT_THRESHOLD, NORMAL_LABEL
from sensorflow.operators import count_windows
from sensorflow.operators.aggregates import utc_hour
from sensorflow.operators.changes import is_measured
from sensorflow.operators.characters import character_tokens
from sensorflow.operators.keys import KEY_COLS, with_key
from sensorflow.operators.running import Aggregates, best_reading, running_aggregate, running_state
from sensorflow.sinks.versions import Versions
from sensorflow.streaming.sinks import AVAILABLE_NOW

LATE = "INTERVAL 3 SECONDS"
T = "temperature"


def by_batch(stream: DataFrame, path: str, checkpoint: str, step: Callable[[DataFrame, DataFrame | None], dict[str, DataFrame]],
             trigger: dict | None = None, with_state: bool = True) -> StreamingQuery:
    """Run ``step(batch, state)`` on each micro-batch and publish the tables it returns under ``path``.

    ``state`` is the table of that name that the batch before returned, if any. A
    state that this run wrote is deleted when no batch that may run again needs it.
    """
    output = Versions(path)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            output.write(batch_id, **step(batch, output.read(spark, "state", before=batch_id) if with_state else None))
        finally:
            batch.unpersist()
        if with_state:
            output.forget(spark, "state", batch_id - 1)

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def running_rows(stream: DataFrame, aggregates: Aggregates, result: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                 key: str = "id", order: str | list[str] = "seq", include_current: bool = True,
                 trigger: dict | None = None) -> StreamingQuery:
    """Publish (table ``rows``) the ``result`` of :func:`~sensorflow.operators.running.running_aggregate` over all batches.

    The state is one row per key with its aggregates so far. Batches come in ``order``.
    """
    def step(batch: DataFrame, state: DataFrame | None) -> dict[str, DataFrame]:
        rows = running_aggregate(batch, aggregates, key, order, include_current, start=state)
        return {"rows": result(rows), "state": running_state(batch, aggregates, key, state)}

    return by_batch(stream, path, checkpoint, step, trigger)


def running_max_temperature(readings: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per reading ``seq, id, timestamp`` and its sensor's highest temperature so far."""
    return running_rows(readings, {"max_temperature": (F.col(T), F.max)},
                        lambda d: d.select("seq", "id", "timestamp", "max_temperature"), path, checkpoint, trigger=trigger)


def running_max_reading(readings: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per reading ``seq, id`` and its sensor's reading with the highest temperature so far, the first one winning ties."""
    best = best_reading(F.col("seq"), F.col("timestamp"), F.col(T))
    result = lambda d: d.select("seq", "id", "_best.best_seq", F.col("_best.ts").alias("timestamp"), F.col("_best.t").alias(T))
    return running_rows(readings, {"_best": (best, F.max)}, result, path, checkpoint, trigger=trigger)


def alarm_changes(readings: DataFrame, path: str, checkpoint: str, threshold: float = DEFAULT_THRESHOLD,
                  trigger: dict | None = None) -> StreamingQuery:
    """``seq, id, temperature, status`` of readings that take their sensor into the alarm above ``threshold`` or out of it.

    Null and NaN temperatures change nothing.
    """
    high = F.col(T) > threshold
    before = F.coalesce(F.col("_before.high"), F.lit(False))
    result = lambda d: d.where(high != before).select(
        "seq", "id", F.when(high, F.col(T)).alias(T), F.when(high, ALARM_LABEL).otherwise(NORMAL_LABEL).alias("status"))
    return running_rows(readings.where(is_measured(T)), {"_before": (F.struct("seq", high.alias("high")), F.max)}, result,
                        path, checkpoint, include_current=False, trigger=trigger)


def running_character_count(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per character of every line (``line_id, pos, token``) how often it has occurred so far."""
    return running_rows(character_tokens(lines, keep=("line_id",)), {"running_count": (F.lit(1), F.sum)},
                        lambda d: d.select("line_id", "pos", "token", "running_count"), path, checkpoint,
                        "token", ["line_id", "pos"], trigger=trigger)


def count_window_mean(readings: DataFrame, path: str, checkpoint: str, size: int = 10, slide: int = 2,
                      trigger: dict | None = None) -> StreamingQuery:
    """After every ``slide``-th reading of a sensor, the mean of its last up to ``size`` (table ``rows``).

    The state is each sensor's last readings and their numbers, one fewer than a window holds, but at least one.
    """
    kept = max(size - 1, 1)

    def step(batch: DataFrame, state: DataFrame | None) -> dict[str, DataFrame]:
        rows = with_key(batch.where(F.col(T).isNotNull()).select("seq", "id", T), "id").withColumn("n", F.lit(None).cast("long"))
        if state is not None:
            rows = rows.unionByName(state)
        # Numbers start anew with the rows kept; the first of them tells how many came before.
        before = rows.groupBy(*KEY_COLS).agg(F.coalesce(F.min("n") - 1, F.lit(0)).alias("_before"))
        means = with_key(count_windows.count_window_mean(rows, size, 1), "id").join(before, KEY_COLS)
        means = means.withColumn("n", F.col("n") + F.col("_before")).join(rows.select("seq", T, F.col("n").alias("_old")), "seq")
        last = F.row_number().over(Window.partitionBy(*KEY_COLS).orderBy(F.desc("seq")))
        return {"rows": means.where(F.col("_old").isNull() & (F.col("n") % slide == 0)).select(
                    "id", "seq", "n", F.least("n", F.lit(size)).cast("int").alias("window_rows"), "mean_temperature"),
                "state": means.withColumn("_last", last).where(F.col("_last") <= kept).select("seq", "id", T, *KEY_COLS, "n")}

    return by_batch(readings, path, checkpoint, step, trigger)


def replay_filter(readings: DataFrame, path: str, checkpoint: str, horizon: str = "3 hours",
                  trigger: dict | None = None) -> StreamingQuery:
    """Publish readings (table ``passed``) unless an equal one arrived at most ``horizon`` before, itself passed or not.

    Readings arrive in the order of ``received_at``, then ``seq``, and are equal if id,
    timestamp and temperature are. The state holds the last arrival of each distinct
    reading within the horizon, nothing older.
    """
    columns, arrival = readings.columns, ["received_at", "seq"]
    same = F.to_json(F.struct("id", "timestamp", (F.col("temperature") + 0.0).alias("temperature")))   # 0.0 equals -0.0
    ago = F.expr(f"INTERVAL {horizon}")

    def step(batch: DataFrame, state: DataFrame | None) -> dict[str, DataFrame]:
        rows = batch.withColumn("_new", F.lit(True))
        if state is not None:
            rows = rows.unionByName(state.withColumn("_new", F.lit(False)))
        seen = running_aggregate(rows, {"_last": (F.col("received_at"), F.max)}, same, arrival, include_current=False)
        passed = seen.where(F.col("_new") & (F.col("_last").isNull() | (F.col("_last") < F.col("received_at") - ago)))
        now = rows.agg(F.max("received_at")).scalar()
        recent = (rows.where(F.col("received_at") >= now - ago).groupBy("id", "timestamp", "temperature")
                  .agg(F.max(F.struct(*arrival)).alias("_last")))
        return {"passed": passed.select(*columns), "state": recent.select("id", "timestamp", "temperature", "_last.*").select(*columns)}

    return by_batch(readings, path, checkpoint, step, trigger)


def hourly_rollup(readings: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish what each micro-batch adds to every sensor's hours (table ``hours``); :func:`hourly_table` adds it up.

    An hour may get readings at any time, however late, and no state is kept for it.
    """
    t = F.col("temperature")
    known = F.when(~F.isnan(t), t)
    timed = readings.where("timestamp IS NOT NULL").withColumn("hour_start", utc_hour(F.timestamp_millis("timestamp")))
    late = F.col("received_at") > F.col("hour_start") + F.expr("INTERVAL 1 HOUR") + F.expr(LATE)

    def step(batch: DataFrame, _: DataFrame | None) -> dict[str, DataFrame]:
        return {"hours": batch.groupBy("id", "hour_start").agg(
            F.count("*").alias("readings"), F.count_if(late).alias("late"), F.min(known).alias("lowest"),
            F.max(known).alias("highest"), F.sum(known).alias("total"), F.count(known).alias("known"))}

    return by_batch(timed, path, checkpoint, step, trigger, with_state=False)


def hourly_table(hours: DataFrame) -> DataFrame:
    """``id, hour_start, readings, late, lowest, highest, mean`` as of the batches whose ``hours`` are given."""
    return hours.groupBy("id", "hour_start").agg(
        F.sum("readings").alias("readings"), F.sum("late").alias("late"), F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"), (F.sum("total") / F.nullif(F.sum("known"), F.lit(0))).alias("mean"))
