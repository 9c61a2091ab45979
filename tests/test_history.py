"""Merged history, id spellings, stored readings and alarm changes against plain Python over the same rows."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sensorflow.plans import history, readings
from sensorflow.sinks.versions import Versions
from sensorflow.streaming import batches
from sensorflow.streaming.sinks import run_to_end
from sensorflow.streaming.sources import stream_readings
from tests.compare import assert_same_rows, spark_rows
from tests.plain import parse


@pytest.fixture(params=["odd", "sf0.01"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows(spark, base, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{base}/{table}.parquet").select(*columns).collect()]


def spelled(i):
    return None if i is None else unicodedata.normalize("NFKC", i).strip(" ").lower()


def measured(t):
    return t is not None and not math.isnan(t)


def test_history_holds_each_reading_once(spark, base, scratch):
    counts, invalid = defaultdict(Counter), 0

    def add(source, i, ts, t):
        ts = ts * 1000 if ts is not None and abs(ts) < 10 ** 11 else ts
        counts[i, ts, "NaN" if t is not None and math.isnan(t) else t][source] += 1

    for r in rows(spark, base, "readings", "id", "timestamp", "temperature"):
        add("readings", *r)
    texts = [("lines", v.encode()) for (v,) in rows(spark, base, "reading_lines", "value")]
    for source, value in texts + [("topic", bytes(v)) for (v,) in rows(spark, base, "topic_records", "value") if v is not None]:
        try:
            found = parse(value.decode())
        except UnicodeDecodeError:
            found = None
        if found:
            add(source, *found)
        else:
            invalid += 1
    expected = [(*k, c["readings"], c["lines"], c["topic"]) for k, c in counts.items()]
    assert_same_rows(spark_rows(history.reading_history_merge(spark, base)), expected)
    store = Versions(f"{scratch}/store")
    for _ in range(2):
        history.write_reading_history(spark, base, store.path)
        assert store.read(spark, "history").count() == len(expected)
        assert store.read(spark, "quarantine").count() == invalid


def test_history_is_written_after_a_broken_run(spark, odd, scratch, monkeypatch):
    store, merged = Versions(f"{scratch}/store"), history.merged_history
    broken = lambda *tables: merged(*tables).where(F.raise_error(F.lit("stopped")).cast("boolean"))
    monkeypatch.setattr(history, "merged_history", broken)
    with pytest.raises(Exception, match="stopped"):
        history.write_reading_history(spark, odd, store.path)
    assert store.read(spark, "history") is None and store.read(spark, "quarantine") is None
    monkeypatch.undo()
    history.write_reading_history(spark, odd, store.path)
    assert store.read(spark, "history").count() == history.reading_history_merge(spark, odd).count()
    assert not store.read(spark, "quarantine").isEmpty()


def test_spellings_and_earlier_readings(spark, base):
    seen, expected, ids = defaultdict(list), [], defaultdict(list)
    for seq, i, t in sorted(rows(spark, base, "readings", "seq", "id", "temperature"), key=lambda r: r[0]):
        before = seen[spelled(i)]
        some = (min(before), max(before), sum(before) / len(before)) if before else (None,) * 3
        expected.append((seq, spelled(i), "NaN" if t is not None and math.isnan(t) else t, len(before), *some))
        if measured(t):
            before.append(t)
        if i is not None:
            ids[i].append(seq)
    assert_same_rows(spark_rows(readings.reading_against_history(spark, base, buckets=5)), expected)
    spellings = Counter(map(spelled, ids))
    assert_same_rows(spark_rows(readings.sensor_id_variants(spark, base)),
                     [(spelled(i), i, len(s), min(s), max(s)) for i, s in ids.items() if spellings[spelled(i)] > 1])


def test_alarm_changes_across_restarts(spark, odd, scratch):
    table = spark.read.parquet(f"{odd}/readings.parquet").where("seq % 10 = 0").cache()
    cut = table.agg(F.percentile_approx("seq", 0.4)).first()[0]
    for part in (table.where(F.col("seq") <= cut), table.where(F.col("seq") > cut)):
        part.write.mode("append").parquet(f"{scratch}/in/{len(os.listdir(scratch))}")
        run_to_end(batches.alarm_changes(stream_readings(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ckpt"))
    alarm, expected = defaultdict(bool), []
    for seq, i, t in sorted(map(tuple, table.select("seq", "id", "temperature").collect()), key=lambda r: r[0]):
        if measured(t) and (t > 30) != alarm[i]:
            alarm[i] = t > 30
            expected.append((seq, i, t if t > 30 else None, "高温报警" if t > 30 else "正常"))
    assert_same_rows(spark_rows(Versions(f"{scratch}/out").read_all(spark, "rows")), expected)
