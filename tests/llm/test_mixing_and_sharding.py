"""Mixing and sharding against plain Python on small rows made up for the test."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sensorflow.llm import mixing, sharding

SCHEMA = "doc_id long, text string, source string, size string, rate string"


def rows():
    rng = random.Random(2)
    out = [(i, " ".join(["w"] * int(rng.paretovariate(1.2) * 20)), rng.choice(["a", "b", "b", "b", "c", "é", "Z", None]), "x", "y")
           for i in range(1500)]
    return out + [(5000, None, "a", None, None), (5001, "", "empty", None, None), (5002, " \n", "empty", None, None),
                  (None, "no id", "b", None, None), out[0]]


def plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, capped, left = {}, set(), 1.5 * sum(sizes.values())
    while len(target) < len(order):
        rest = sum(weight[s] for s in order if s not in capped)
        over = {s for s in order if s not in capped and left * weight[s] / rest > 2 * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / rest for s in order if s not in capped}
        target |= {s: 2.0 * sizes[s] for s in over}
        capped |= over
        left -= sum(target[s] for s in over)
    return target


def test_targets_and_taken_words(spark):
    data = rows()
    frame = spark.createDataFrame(data, SCHEMA)
    got = mixing.taken_words(frame).collect()
    sizes = Counter()
    for _, text, source, *_ in data:
        sizes[source] += len((text or "").split())
    want = plain_targets(dict(sizes))
    source_of = {r[0]: r[2] for r in data}
    taken = Counter()
    assert len(got) == len(data)
    for r in got:
        s = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(want[s]) and r["taken"] <= 2 * r["size"]
        taken[s] += r["taken"]
    for s, target in want.items():
        assert abs(taken[s] - target) <= 0.03 * sizes[s] + 1, s
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.taken_words(frame.repartition(7)).collect()), key=str)

    mixed = mixing.mix(frame)
    assert mixed.columns == frame.columns
    words = Counter()
    for r in mixed.collect():
        words[r["source"]] += len((r["text"] or "").split())
    assert words == +taken
    assert mixing.mix(frame.limit(0)).count() == 0


def test_word_boundaries(spark):
    texts = [None, "", " ", "a", "a\tb\x0bc\x0cd\re\nf  g", "a b\u3000c", "\x1c x"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(mixing.word_count("t")).collect()] == [0, 0, 0, 1, 7, 2, 2]


def test_jump_moves_keys_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    before = sharding.jump(keys, 1)
    assert not before.any()
    for n in range(2, 30):
        now = sharding.jump(keys, n)
        moved = now != before
        assert (now[moved] == n - 1).all() and abs(moved.mean() - 1 / n) < 0.02
        before = now


def test_shards_have_gapless_slots(spark, scratch):
    data = rows()
    frame = spark.createDataFrame(data, SCHEMA)
    got = sharding.assign_shards(frame, 24).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in data)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 24)
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(frame.limit(0), 24).count() == 0

    sharding.write_shards(frame, f"{scratch}/shards", 24)
    back = spark.read.parquet(f"{scratch}/shards")
    where = {r["doc_id"]: r["shard"] for r in got}
    assert back.count() == len(data) and all(where[r["doc_id"]] == r["shard"] for r in back.collect())
