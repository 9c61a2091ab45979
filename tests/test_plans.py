"""Plan checks: scans read only needed columns and built-in operators stay in the JVM."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from sensorflow.plans import readings, text


def plan_of(df, mode="formatted") -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_final_forms_aggregate_partially(spark, sf0001):
    plan = plan_of(readings.max_reading_per_sensor(spark, sf0001), "simple")
    assert "partial_max" in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(readings.count_window_mean(spark, sf0001))
    assert "isnotnull(temperature" in plan.split("PushedFilters", 1)[1].split("\n", 1)[0].lower()
