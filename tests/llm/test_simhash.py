"""Near-duplicate documents against all-pairs comparison on small rows made up for the test."""

from __future__ import annotations

import random
from itertools import product

import pytest
import xxhash

from sensorflow.llm import simhash
from sensorflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, fp string, component string, codes int"


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(codes: dict[int, int], max_bits: int) -> dict[int, int]:
    label = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a, b in product(codes, codes):
            if (codes[a] ^ codes[b]).bit_count() <= max_bits and label[b] < label[a]:
                label[a], changed = label[b], True
    return label


def texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghéЖ") for _ in range(rng.randint(1, 6)))
    base = [[word() for _ in range(300)] for _ in range(6)]
    out: list[str | None] = [None, "", " \n\t", "one", "One", "two words", " ", "a　b c"]
    for b in base:
        out.append(" ".join(b))
        for _ in range(6):
            near = list(b)
            near[rng.randrange(300)] = word()
            out.append("\n".join(near))
        out.append(" ".join(b).upper())
    return out + ["same long text " * 5000]


def test_components_match_all_pairs(spark):
    rows = [(3 * i + 1, t, "x", "y", 1) for i, t in enumerate(texts())]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    codes = {r[0]: plain_fingerprint(r[1]) for r in rows}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{c:016x}" for i, c in codes.items()}
    want = plain_components(codes, 2)
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert len(set(want.values())) < len(rows) - 10
    assert {i for i, r in got.items() if r["kept"]} == set(want.values())


@pytest.mark.parametrize("limit, max_bits", [(1, 2), (48, 2), (4, 3)])
def test_links_connect_what_pairs_connect(spark, monkeypatch, limit, max_bits):
    """Small and crowded buckets find the same groups, also among thousands of close codes."""
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", limit)
    rng = random.Random(max_bits)
    codes = {rng.getrandbits(64) for _ in range(40)}
    for c in list(codes)[:20]:
        codes |= {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))) for _ in range(6)}
    signed = {simhash._signed(c): c for c in codes}
    links = simhash.similar_codes(spark.createDataFrame([(c,) for c in signed], "fp long"), max_bits)
    found = {(r["a"], r["b"]) for r in links.collect()}
    assert all(1 <= (signed[a] ^ signed[b]).bit_count() <= max_bits for a, b in found)
    label = {c: c for c in signed}
    for _ in range(len(codes)):
        for a, b in found:
            label[a] = label[b] = min(label[a], label[b])
    assert label == plain_components(signed, max_bits)


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(7, long, "a", "b", 1), (3, long + " ", "c", "d", 2), (3, long + " ", "c", "d", 2), (9, "other words here", None, None, None),
            (None, long, "n", "n", 0), (None, "only without an id", "n", "n", 0), (9, "same id, other text", "e", "f", 3)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fp", "component", "codes"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[1], rows[3], rows[5], rows[6]}, key=str)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(none).count() == 0 and simhash.drop_near_duplicates(none).count() == 0


def test_thresholds_are_the_cheapest_that_miss_nothing():
    rng = random.Random(1)
    for _ in range(50):
        costs = [sorted(rng.random() * 100 for _ in range(4)) for _ in range(rng.randint(1, 4))]
        total = lambda ts: sum(c[t] for c, t in zip(costs, ts) if t >= 0)
        allowed = [ts for ts in product(range(-1, 4), repeat=len(costs)) if sum(t + 1 for t in ts) == 4]
        got = simhash.allocate_thresholds(costs, 3)
        assert tuple(got) in allowed and total(got) == pytest.approx(min(map(total, allowed)))


def test_chain_and_star_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 7), (200, 199), (199, 200)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {199: 199, 200: 199}
    assert got == want
