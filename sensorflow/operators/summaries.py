"""Small summaries of each hour that answer questions about any period of whole hours.

A summary has a bounded size however many readings it stands for, and summaries of
several hours combine into one of the whole period, so the readings are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.aggregates import utc_hour
from sensorflow.operators.changes import is_measured

QUANTILE_SIZE = 4000     # ranks are off by about 0.13 % of the values; up to as many values are kept exactly
SET_SIZE = 14            # sets keep up to 2^14 hashes: sizes are off by about 0.8 %


def hourly_temperatures(df: DataFrame, size: int = QUANTILE_SIZE) -> DataFrame:
    """``id, hour_start, summary``: a quantile sketch of each sensor's temperatures by hour of arrival."""
    return (df.where(is_measured("temperature")).groupBy("id", utc_hour(F.col("received_at")).alias("hour_start"))
            .agg(F.kll_sketch_agg_double("temperature", size).alias("summary")))


def temperature_quantiles(summaries: DataFrame, period: Column, quantiles: dict[str, float], size: int = QUANTILE_SIZE) -> DataFrame:
    """``id, period, readings`` and the ``quantiles`` by name, for every ``period`` of an ``hour_start``."""
    merged = summaries.groupBy("id", period.alias("period")).agg(F.kll_merge_agg_double("summary", size).alias("s"))
    return merged.select("id", "period", F.kll_sketch_get_n_double("s").alias("readings"),
                         *[F.kll_sketch_get_quantile_double("s", F.lit(q)).alias(name) for name, q in quantiles.items()])


def hourly_sensors(df: DataFrame, size: int = SET_SIZE) -> DataFrame:
    """``hour_start, sensors``: a sketch of the set of sensors heard in each hour; null ids are left out."""
    return (df.where(F.col("id").isNotNull()).groupBy(utc_hour(F.col("received_at")).alias("hour_start"))
            .agg(F.theta_sketch_agg("id", size).alias("sensors")))


def sensors_between(hours: DataFrame, periods: DataFrame, name: str, size: int = SET_SIZE) -> DataFrame:
    """``periods`` (``start, end`` and more) with ``name``, the set of sensors heard from ``start`` up to ``end``; null if none."""
    inside = (F.col("hour_start") >= F.col("start")) & (F.col("hour_start") < F.col("end"))
    hour = F.explode(F.sequence("start", F.col("end") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    found = (periods.select("start", "end").distinct().select("start", "end", hour).join(hours, "hour_start").where(inside)
             .groupBy("start", "end").agg(F.theta_union_agg("sensors", size).alias(name)))
    return periods.join(found, ["start", "end"], "left")


def only_in(one: str, other: str) -> Column:
    """Estimated number of sensors in the set ``one`` and not in ``other``; a null set is empty."""
    both = F.theta_sketch_estimate(F.theta_difference(one, other))
    alone = F.theta_sketch_estimate(F.col(one))
    return F.coalesce(F.when(F.col(other).isNull(), alone).otherwise(both), F.lit(0)).cast("double")
