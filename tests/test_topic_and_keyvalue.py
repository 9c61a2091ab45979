"""Topic and key-value jobs against plain-Python brute force over whole tables."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from sensorflow.plans import  topic
from sensorflow.sinks.keyvalue import FolderHashClient, read_folder_hash
from tests.plain import json_value, parse, record_text

DIRS = ["sf001", "odd"]


def _table(base: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def _decode(b) -> str | None:
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def _is_utf8(b) -> bool:
    try:
        bytes(b).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


@pytest.fixture(params=DIRS)
def base(request):
    return request.getfixturevalue(request.param)


def test_topic_relay_print_and_alarms(spark, base):
    src = _table(base, "topic_records")
    relay = {(r["partition"], r["offset"]): r["value"] for r in topic.kafka_reformat_relay(spark, base).collect()}
    printed = {(r["partition"], r["offset"]): r["value"] for r in topic.kafka_stream_print(spark, base).collect()}
    alarms = {(r["partition"], r["offset"]): (r["id"], r["temperature"], r["status"])
              for r in topic.kafka_alarm_feed(spark, base).collect()}
    with_value = src[src["value"].notna()]
    assert len(relay) == len(printed) == len(with_value.drop_duplicates(["partition", "offset"]))
    n_alarm = 0
    for part, off, raw in zip(with_value["partition"], with_value["offset"], with_value["value"]):
        text = _decode(raw)
        assert printed[(part, off)] == text
        p = parse(text)
        assert relay[(part, off)] == (text if p is None else record_text(*p))
        if p is None:
            assert (part, off) not in alarms
            continue
        n_alarm += 1
        high = p[2] > 30.0 and not math.isnan(p[2])
        assert alarms[(part, off)] == (p[0], p[2] if high else None, "高温报警" if high else "正常")
    assert n_alarm == len(alarms)


def test_payload_validation(spark, base):
    src = _table(base, "topic_records")
    got = {r["partition"]: r.asDict() for r in topic.topic_payload_validation(spark, base).collect()}
    for part, g in src.groupby("partition"):
        vals = list(g["value"])
        nulls = sum(v is None for v in vals)
        valid = sum(v is not None and _is_utf8(v) and parse(_decode(v)) is not None for v in vals)
        bad = sum(v is not None and not _is_utf8(v) for v in vals)
        row = got[part]
        assert (row["records"], row["null_values"], row["valid"], row["invalid"], row["bad_utf8"]) == (
            len(vals), nulls, valid, len(vals) - nulls - valid, bad)


def _parsed_or_raw(text: str):
    try:
        return json_value(text)
    except ValueError:
        return text


def _hash_of(rows) -> dict:
    return {r["field"]: _parsed_or_raw(r["value"]) for r in rows}


def _rows(base: str, name: str) -> list[dict]:
    """Rows as Python values: None for null, float NaN for NaN."""
    import pyarrow.parquet as pq
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def test_folder_hash_upsert_is_replayable(spark, scratch):
    updates = spark.createDataFrame([("a", '{"x":1}'), ("b", '{"x":2}')], "field string, value string")
    root = os.path.join(scratch, "store")
    from sensorflow.sinks.keyvalue import upsert_fields
    for _ in range(2):
        upsert_fields(updates, lambda: FolderHashClient(root, generation=1), "h", 600)
    got = {r["field"]: r["value"] for r in read_folder_hash(spark, root, "h").collect()}
    assert got == {"a": '{"x":1}', "b": '{"x":2}'}
    assert os.path.exists(os.path.join(root, "h", "_expiry.json"))
