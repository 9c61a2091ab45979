"""Random-walk sensor readings: a distributed table and a partitioned streaming source.

Each sensor starts at ``60 + 20 * N(0, 1)`` and adds an ``N(0, 1)`` step every
tick. The walk is a function of ``(seed, sensor, tick)`` alone: its value at
any tick is found by descending a Brownian bridge over ``2**HORIZON_BITS``
ticks, drawing the midpoint of each dyadic interval from a hash of the
midpoint. Increments between consecutive ticks are then independent standard
normals, and every value is computed in ``HORIZON_BITS`` vectorized steps with
no running sum, so neither the table nor the stream needs per-sensor ordering,
state or a shuffle, and any partitioning gives the same values.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

HORIZON_BITS = 40
START_MEAN = 60.0
START_SD = 20.0
WALK_SCHEMA = "id string, tick long, timestamp long, temperature double"
MAX_ROWS_PER_PARTITION = 1_000_000

_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xBF58476D1CE4E5B9)
_M3 = np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finalizer on uint64 arrays (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        x = x + _M1
        x = (x ^ (x >> np.uint64(30))) * _M2
        x = (x ^ (x >> np.uint64(27))) * _M3
        return x ^ (x >> np.uint64(31))


def _normal(seed: int, sensor: np.ndarray, salt: int, node: np.ndarray) -> np.ndarray:
    """Standard normals keyed by (seed, sensor, salt, node), by Box-Muller on two hashes."""
    with np.errstate(over="ignore"):
        base = _mix(np.uint64(seed) ^ _mix(sensor.astype(np.uint64) * np.uint64(0x100000001B3)))
        h = _mix(base ^ _mix(node.astype(np.uint64) + np.uint64(salt) * _M2))
        h2 = _mix(h ^ _M3)
    u1 = ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)
    u2 = (h2 >> np.uint64(11)).astype(np.float64) / float(1 << 53)
    return np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * np.pi * u2)


def walk_values(seed: int, sensor: np.ndarray, tick: np.ndarray) -> np.ndarray:
    """Temperature of each ``(sensor, tick)`` pair; ticks in ``[0, 2**HORIZON_BITS)``."""
    sensor = np.asarray(sensor, dtype=np.int64)
    tick = np.asarray(tick, dtype=np.int64)
    horizon = 1 << HORIZON_BITS
    lo = np.zeros_like(tick)
    hi = np.full_like(tick, horizon)
    w_lo = np.zeros(tick.shape, dtype=np.float64)
    w_hi = np.sqrt(float(horizon)) * _normal(seed, sensor, 1, hi)
    for _ in range(HORIZON_BITS):
        mid = (lo + hi) // 2
        w_mid = 0.5 * (w_lo + w_hi) + np.sqrt((hi - lo) / 4.0) * _normal(seed, sensor, 2, mid)
        right = tick >= mid
        lo = np.where(right, mid, lo)
        w_lo = np.where(right, w_mid, w_lo)
        hi = np.where(right, hi, mid)
        w_hi = np.where(right, w_hi, w_mid)
    start = START_MEAN + START_SD * _normal(seed, sensor, 3, np.zeros_like(sensor))
    return start + np.where(tick == hi, w_hi, w_lo)


def _frame(seed: int, sensor: np.ndarray, tick: np.ndarray, start_ms: int, tick_ms: int) -> pd.DataFrame:
    return pd.DataFrame({
        "id": ["sensor_" + str(s) for s in sensor],
        "tick": tick.astype(np.int64),
        "timestamp": (start_ms + tick * tick_ms).astype(np.int64),
        "temperature": walk_values(seed, sensor, tick),
    })


def random_walk_table(spark: SparkSession, sensors: int, ticks: int, seed: int = 0,
                      start_ms: int = 0, tick_ms: int = 1000, sensor_offset: int = 1) -> DataFrame:
    """One row per sensor and tick: ``id, tick, timestamp (ms), temperature``.

    Rows come from ``spark.range`` and are computed per Arrow batch, so the
    table is generated in parallel without a shuffle.
    """
    def gen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            n = b["id"].to_numpy()
            yield _frame(seed, n // ticks + sensor_offset, n % ticks, start_ms, tick_ms)

    return spark.range(sensors * ticks).mapInPandas(gen, WALK_SCHEMA)


class _WalkPartition(InputPartition):
    def __init__(self, first_sensor: int, last_sensor: int, first_tick: int, end_tick: int):
        super().__init__(None)
        self.first_sensor, self.last_sensor = first_sensor, last_sensor
        self.first_tick, self.end_tick = first_tick, end_tick


class _WalkStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.sensors = int(options.get("sensors", "10"))
        self.seed = int(options.get("seed", "0"))
        self.tick_ms = int(options.get("tickMillis", "1000"))
        self.partitions_n = max(1, int(options.get("numPartitions", "4")))
        self.max_ticks = int(options["maxTicks"]) if "maxTicks" in options else None
        self.start_ms = int(options.get("startMillis", str(int(time.time() * 1000))))
        self.sensor_offset = int(options.get("firstSensor", "1"))

    def initialOffset(self) -> dict:
        return {"tick": 0}

    def latestOffset(self) -> dict:
        elapsed = int(time.time() * 1000) - self.start_ms
        tick = max(0, elapsed // self.tick_ms + 1)
        if self.max_ticks is not None:
            tick = min(tick, self.max_ticks)
        return {"tick": int(tick)}

    def partitions(self, start: dict, end: dict):
        """Sensor ranges times tick ranges, so no partition exceeds ``MAX_ROWS_PER_PARTITION``
        rows even when a micro-batch spans many ticks (after a pause, say)."""
        a, b = int(start["tick"]), int(end["tick"])
        if b <= a:
            return []
        step = -(-self.sensors // self.partitions_n)
        tick_step = max(1, MAX_ROWS_PER_PARTITION // step)
        return [_WalkPartition(lo, min(self.sensors, lo + step), t, min(b, t + tick_step))
                for lo in range(0, self.sensors, step) for t in range(a, b, tick_step)]

    def read(self, partition: _WalkPartition):
        sensors = np.arange(partition.first_sensor, partition.last_sensor) + self.sensor_offset
        ticks = np.arange(partition.first_tick, partition.end_tick)
        s = np.repeat(sensors, len(ticks))
        t = np.tile(ticks, len(sensors))
        import pyarrow as pa
        frame = _frame(self.seed, s, t, self.start_ms, self.tick_ms)
        yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    def commit(self, end: dict) -> None:
        pass


class SensorWalkSource(DataSource):
    """Streaming source ``sensor_walk``: random-walk readings for a fleet at a fixed tick rate.

    Options: ``sensors``, ``seed``, ``tickMillis``, ``numPartitions`` (sensor
    ranges read in parallel), ``startMillis`` and ``maxTicks`` (stop emitting
    after that many ticks; unbounded when absent, until the query is stopped).
    Offsets are tick numbers, so a restarted query replays exactly.
    """

    @classmethod
    def name(cls) -> str:
        return "sensor_walk"

    def schema(self) -> str:
        return WALK_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _WalkStreamReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(SensorWalkSource)


def stream_walk(spark: SparkSession, sensors: int, seed: int = 0, tick_ms: int = 1000,
                partitions: int = 4, max_ticks: int | None = None, start_ms: int | None = None) -> DataFrame:
    register(spark)
    reader = (spark.readStream.format(SensorWalkSource.name()).option("sensors", str(sensors))
              .option("seed", str(seed)).option("tickMillis", str(tick_ms))
              .option("numPartitions", str(partitions)))
    if max_ticks is not None:
        reader = reader.option("maxTicks", str(max_ticks))
    if start_ms is not None:
        reader = reader.option("startMillis", str(start_ms))
    return reader.load()


def walk_steps(df: DataFrame) -> DataFrame:
    """Per row, the step from the same sensor's previous tick (null at a sensor's first tick)."""
    from pyspark.sql import Window
    w = Window.partitionBy("id").orderBy("tick")
    return df.withColumn("step", F.col("temperature") - F.lag("temperature").over(w))
