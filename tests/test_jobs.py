"""End-to-end batch jobs with outputs: written tables, counts, and failing before writing."""

from __future__ import annotations

import os

import pytest

from sensorflow.plans import jobs
from sensorflow.sinks.keyvalue import FolderHashClient, read_folder_hash


def _write(folder, name, rows):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(r + "\n" for r in rows))


def test_character_count_files_keeps_carriage_returns(spark, scratch):
    _write(scratch, "in/a.txt", ["ab\r", "", "a"])
    jobs.character_count_files(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out"))
    got = {r["token"]: r["count"] for r in spark.read.parquet(os.path.join(scratch, "out")).collect()}
    assert got == {"a": 2, "b": 1, "\r": 1, "": 1}


def test_strict_ingest_writes_all_or_nothing(spark, scratch):
    _write(scratch, "ok/dt=1/f.txt", ["s1,1,2.5", "s2,+2,NaN,x"])
    out = os.path.join(scratch, "out")
    jobs.strict_ingest_files(spark, os.path.join(scratch, "ok"), out)
    assert spark.read.parquet(out).count() == 2
    _write(scratch, "bad/f.txt", ["s1,1,2.5", "s1,1.5,2"])
    bad_out = os.path.join(scratch, "bad_out")
    with pytest.raises(Exception, match="malformed reading line"):
        jobs.strict_ingest_files(spark, os.path.join(scratch, "bad"), bad_out)
    assert not os.path.exists(os.path.join(bad_out, "_SUCCESS"))


def test_threshold_split_outputs(spark, sf0001, scratch):
    high, low = jobs.threshold_split_outputs(spark, sf0001, os.path.join(scratch, "routes"))
    h, lo = spark.read.parquet(high), spark.read.parquet(low)
    assert h.count() + lo.count() == spark.read.parquet(os.path.join(sf0001, "readings.parquet")).count()
    assert h.where("NOT (temperature > 30.0)").count() == 0


def test_keyvalue_jobs(spark, sf0001, scratch):
    root = os.path.join(scratch, "store")
    jobs.keyvalue_upsert_into(spark, sf0001, lambda: FolderHashClient(root), "sensors")
    n = read_folder_hash(spark, root, "sensors").count()
    assert n == spark.read.parquet(os.path.join(sf0001, "readings.parquet")).where("id IS NOT NULL") \
        .select("id").distinct().count()
    _write(scratch, "landing/f1.txt", ["s1,1,2.5", "s2,2,3.0", "s1,3,4.0"])
    jobs.strict_lines_upsert_into(spark, os.path.join(scratch, "landing"), lambda: FolderHashClient(root), "h2")
    got = {r["field"]: r["value"] for r in read_folder_hash(spark, root, "h2").collect()}
    assert got["s1"] == '{"id":"s1","timestamp":3,"temperature":4.0}'
    _write(scratch, "landing_bad/f1.txt", ["s9,1,2.5", "bad"])
    with pytest.raises(Exception, match="malformed reading line"):
        jobs.strict_lines_upsert_into(spark, os.path.join(scratch, "landing_bad"),
                                      lambda: FolderHashClient(root), "h3")
    assert not os.path.exists(os.path.join(root, "h3"))


def test_numbered_lines_across_many_splits(spark, scratch):
    from sensorflow.sources.text import read_landing_files
    lines_a = [f"s{i % 7},{i},{i / 10}" if i % 5 else "" for i in range(400)] + ["tail\r"]
    lines_b = ["x" * (i % 13) for i in range(120)]
    _write(scratch, "land/dt=1/a.txt", lines_a)
    _write(scratch, "land/dt=2/b.txt", lines_b)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = read_landing_files(spark, os.path.join(scratch, "land"))
        assert got.rdd.getNumPartitions() > 4
        rows = {(r["source_file"], r["line_no"]): r["value"] for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {("dt=1/a.txt", i + 1): v for i, v in enumerate(lines_a)}
    want.update({("dt=2/b.txt", i + 1): v for i, v in enumerate(lines_b)})
    assert rows == want
