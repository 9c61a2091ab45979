"""Property tests: the bucketed scans equal a plain Python fold for any bucket count.

Inputs are generated rows with few keys (so keys repeat and spread over buckets),
null keys, ties, NaN and nulls.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorflow.operators import count_windows, running
from tests.compare import assert_same_rows, spark_rows

SCHEMA = "seq long, id string, timestamp long, temperature double"

temps = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([30.0, 12.5, -1.0, 99.9]),
                  st.floats(min_value=-50, max_value=50, allow_nan=False))
row = st.tuples(st.sampled_from(["a", "b", None, "hot", "hot", "hot"]),
                st.one_of(st.none(), st.integers(0, 50)), temps)
tables = st.lists(row, min_size=1, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _rank(t):
    return (1, 0.0) if math.isnan(t) else (0, t)


def plain_running(rows):
    best, mx, prior, out_best, out_max, out_prior = {}, {}, {}, [], [], []
    for seq, k, ts, t in rows:
        if t is not None:
            b = best.get(k)
            if b is None or _rank(t) > _rank(b[1]):
                best[k] = (seq, t, ts)
            m = mx.get(k)
            mx[k] = t if m is None or _rank(t) > _rank(m) else m
        b = best.get(k)
        out_best.append((seq, k) + ((b[0], b[2], b[1]) if b else (None, None, None)))
        out_max.append((seq, k, ts, mx.get(k)))
        p = prior.get(k)
        if ts is not None and p is not None and ts < p:
            out_prior.append((seq, k, ts, p))
        if ts is not None:
            prior[k] = ts if p is None else max(p, ts)
    return out_best, out_max, out_prior


def plain_count_window(rows, size, slide):
    seen, out = {}, []
    for seq, k, _, t in rows:
        if t is None:
            continue
        vals = seen.setdefault(k, [])
        vals.append(t)
        n = len(vals)
        if n % slide == 0:
            w = vals[-size:]
            out.append((k, seq, n, len(w), sum(w) / len(w)))
    return out


def _norm(rows):
    return [tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows]


@SETTINGS
@given(tables, st.integers(1, 9))
def test_running_scans_equal_fold(spark, data, buckets):
    rows = [(i * 3 + 1, k, ts, t) for i, (k, ts, t) in enumerate(data)]
    df = spark.createDataFrame(rows, SCHEMA)
    want_best, want_max, want_prior = plain_running(rows)
    assert_same_rows(spark_rows(running.running_max_reading(df, buckets=buckets)), _norm(want_best))
    assert_same_rows(spark_rows(running.running_max_temperature(df, buckets=buckets)), _norm(want_max))
    assert_same_rows(spark_rows(running.timestamp_regressions(df, buckets=buckets)), _norm(want_prior))


@SETTINGS
@given(tables, st.integers(1, 9), st.sampled_from([(10, 2), (5, 3), (3, 1), (4, 4)]))
def test_count_windows_equal_fold(spark, data, buckets, spec):
    size, slide = spec
    rows = [(i * 3 + 1, k, ts, t) for i, (k, ts, t) in enumerate(data)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = count_windows.count_window_mean(df, size, slide, buckets=buckets)
    assert_same_rows(spark_rows(got), _norm(plain_count_window(rows, size, slide)))
