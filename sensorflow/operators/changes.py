"""What happens between consecutive readings of a sensor: jumps, silences, alarms, and hours without any.

Each compares a row with its key's rows before it through a running aggregate,
so a key that holds much of the table is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.readings import DEFAULT_THRESHOLD
from sensorflow.operators.aggregates import utc_hour
from sensorflow.operators.keys import KEY_COLS, with_key
from sensorflow.operators.running import running_aggregate

HOUR = "INTERVAL 1 HOUR"


def is_measured(value: str | Column) -> Column:
    """True for a value that is neither null nor NaN."""
    value = F.col(value) if isinstance(value, str) else value
    return value.isNotNull() & ~F.isnan(value)


def temperature_jumps(df: DataFrame, bound: float = 5.0, buckets: int | None = None) -> DataFrame:
    """Readings more than ``bound`` above or below their sensor's previous one, and how many its hour has.

    Readings without a temperature are passed over. Equal infinities are no jump.
    """
    before = F.struct("seq", "temperature")
    d = running_aggregate(df.where(is_measured("temperature")), {"_before": (before, F.max)}, include_current=False, buckets=buckets)
    jump = F.col("temperature") - F.col("_before.temperature")
    jumps = d.withColumn("jump", jump).where(is_measured("jump") & (F.abs("jump") > bound))
    return jumps.select("id", utc_hour(F.col("received_at")).alias("hour_start"), "seq", "temperature",
                        F.col("_before.temperature").alias("previous_temperature"), "jump").withColumn("jumps_in_hour", F.count("*").over(Window.partitionBy("id", "hour_start")))


def silences(df: DataFrame, threshold_seconds: float = 600, buckets: int | None = None) -> DataFrame:
    """Pauses of more than ``threshold_seconds`` between arrivals of a sensor, with the last reading before each.

    A sensor silent for that long when the table's last reading arrives has a
    pause without an end, measured up to that arrival.
    """
    reading = F.struct("received_at", "seq", "timestamp", "temperature")
    paused = (running_aggregate(df, {"_last": (reading, F.max)}, order=["received_at", "seq"], include_current=False, buckets=buckets)
              .where(F.col("_last").isNotNull()).select("id", "_last", F.col("received_at").alias("gap_end")))
    still = df.groupBy("id").agg(F.max(reading).alias("_last")).withColumn("gap_end", F.lit(None).cast("timestamp"))
    end = F.coalesce("gap_end", df.agg(F.max("received_at")).scalar())
    length = (F.unix_micros(end) - F.unix_micros("_last.received_at")) / 1e6
    return (paused.unionByName(still).withColumn("gap_seconds", length).where(F.col("gap_seconds") > threshold_seconds)
            .select("id", F.col("_last.seq").alias("last_seq"), F.col("_last.timestamp").alias("last_timestamp"),
                    F.col("_last.temperature").alias("last_temperature"), F.col("_last.received_at").alias("gap_start"),
                    "gap_end", "gap_seconds"))


def alarm_episodes(df: DataFrame, threshold: float = DEFAULT_THRESHOLD, buckets: int | None = None) -> DataFrame:
    """Longest runs of a sensor's consecutive readings above ``threshold``, and when the next reading ended each.

    Readings without a temperature are passed over. The high readings of a run
    and the low one that ends it share the last low reading before them.
    """
    high = F.col("temperature") > threshold
    d = running_aggregate(df.where(is_measured("temperature")), {"_low": (F.when(~high, F.col("seq")), F.max)},
                          include_current=False, buckets=buckets)
    of_high = lambda c: F.when(high, F.col(c))
    runs = d.groupBy("id", "_low").agg(
        F.min(of_high("seq")).alias("first_seq"), F.max(of_high("seq")).alias("last_seq"),
        F.min_by("received_at", of_high("seq")).alias("started_at"), F.max(F.when(~high, F.col("received_at"))).alias("cleared_at"),
        F.count(of_high("seq")).alias("readings"), F.max(F.when(high, F.struct("temperature", (-F.col("seq")).alias("rev_seq")))).alias("_peak"))
    return runs.where(F.col("readings") > 0).select(
        "id", "first_seq", "last_seq", "started_at", "cleared_at", "readings",
        F.col("_peak.temperature").alias("peak_temperature"), (-F.col("_peak.rev_seq")).alias("peak_seq"))


def hourly_series(df: DataFrame) -> DataFrame:
    """A row for every sensor and UTC hour from its first to its last, with the temperature last known at its end.

    Rows are first reduced to one for each sensor and hour with readings.
    """
    measured = is_measured("temperature")
    known = F.when(measured, F.col("temperature"))
    hours = df.groupBy("id", utc_hour(F.col("received_at")).alias("hour_start")).agg(
        F.count("*").alias("readings"), F.avg(known).alias("mean_temperature"),
        F.max(F.when(measured, F.struct("received_at", "seq", "temperature"))).alias("_last"))
    by_hour = Window.partitionBy("id").orderBy("hour_start")
    following = F.lead("hour_start").over(by_hour)
    last_hour = F.coalesce(following - F.expr(HOUR), F.col("hour_start"))
    filled = (hours.withColumn("last_temperature", F.last("_last.temperature", ignorenulls=True).over(by_hour))
              .withColumn("_until", last_hour)
              .withColumn("_hour", F.explode(F.sequence("hour_start", "_until", F.expr(HOUR)))))
    heard = F.col("_hour") == F.col("hour_start")
    return filled.select("id", F.col("_hour").alias("hour_start"), F.when(heard, F.col("readings")).otherwise(0).alias("readings"),
                         F.when(heard, F.col("mean_temperature")).alias("mean_temperature"), "last_temperature")


def against_history(df: DataFrame, key: str | Column, buckets: int | None = None) -> DataFrame:
    """Every reading with the count, range and mean of the temperatures its ``key`` had before it."""
    known = F.when(is_measured("temperature"), F.col("temperature"))
    d = running_aggregate(df, {"earlier": (F.when(known.isNotNull(), 1).otherwise(0), F.sum),
                               "lowest": (known, F.min), "highest": (known, F.max), "_sum": (known, F.sum)},
                          key, include_current=False, buckets=buckets)
    return (d.withColumn("earlier", F.coalesce("earlier", F.lit(0)))
            .withColumn("mean", F.when(F.col("earlier") > 0, F.col("_sum") / F.col("earlier"))).drop("_sum"))


def alarm_level(df: DataFrame, threshold: float = DEFAULT_THRESHOLD, buckets: int | None = None) -> DataFrame:
    """``changed_at, in_alarm``: the number of sensors whose last reading is above ``threshold``, whenever it changes.

    Readings without an id or a temperature are passed over. First every sensor's
    entries and exits are found, then they are added up over time; both run in
    buckets, so neither a sensor nor the whole fleet is counted in one task.
    """
    order = ["received_at", "seq"]
    d = df.where(F.col("id").isNotNull() & is_measured("temperature")).select(*order, "id", (F.col("temperature") > threshold).alias("high"))
    state = F.struct(*order, "high")
    d = running_aggregate(d, {"_before": (state, F.max)}, order=order, include_current=False, buckets=buckets)
    step = F.col("high").cast("int") - F.coalesce(F.col("_before.high"), F.lit(False)).cast("int")
    steps = d.groupBy(F.col("received_at").alias("changed_at")).agg(F.sum(step).alias("step")).where("step != 0")
    level = running_aggregate(steps, {"in_alarm": (F.col("step"), F.sum)}, F.lit("all"), "changed_at", buckets=buckets)
    return level.select("changed_at", "in_alarm")


def unusual_values(df: DataFrame, limit: float = 3.5) -> DataFrame:
    """``seq, id, hour_of_day, temperature, usual, spread`` of readings far from their sensor's median at that hour of the day.

    ``spread`` is the median distance from the median; a reading is far when 0.6745
    times its distance exceeds ``limit`` times the spread. Readings without a finite
    temperature are left out. Equal temperatures are counted before medians are
    taken, so a group is as large as the number of its distinct temperatures.
    """
    group = [*KEY_COLS, "hour_of_day"]
    hour = F.floor(F.pmod(F.unix_seconds("received_at"), F.lit(86_400)) / 3600).cast("int")
    d = with_key(df.where(is_measured("temperature") & (F.abs("temperature") < float("inf")))
                 .select("seq", "id", hour.alias("hour_of_day"), "temperature"), "id")
    counts = d.groupBy(*group, "temperature").agg(F.count("*").alias("n"))
    middle = counts.groupBy(*group).agg(F.percentile("temperature", F.lit(0.5), F.col("n")).alias("usual"))
    distance = F.abs(F.col("temperature") - F.col("usual"))
    usual = counts.join(middle, group).groupBy(*group, "usual").agg(F.percentile(distance, F.lit(0.5), F.col("n")).alias("spread"))
    return (d.join(usual, group).where(0.6745 * distance > limit * F.col("spread"))
            .select("seq", "id", "hour_of_day", "temperature", "usual", "spread"))
