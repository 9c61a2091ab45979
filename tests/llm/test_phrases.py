"""Benchmark passages against a plain scan of every window; all rows are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from sensorflow.llm import phrases

DOCS, ITEMS = "doc_id long, text string, digest string, n_words int", "item_id long, text string"


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def plain(docs, items):
    out = []
    for doc_id, text, *_ in docs:
        w, hit, ids = plain_words(text), set(), set()
        for item_id, passage in items:
            p = plain_words(passage)
            n = min(13, len(p))
            windows = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)} if n else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    ids.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def rows():
    rng = random.Random(3)
    text = lambda n, v=400: [f"w{int(rng.paretovariate(0.7)) % v}é" for _ in range(n)]
    items = [(i, " ".join(text(rng.choice([3, 12, 13, 14, 40])))) for i in range(2, 30)]
    items += [(30, ""), (31, None), (32, "the the the"), (33, items[3][1]), (34, "Solo!")]
    docs = [(1, None, "x", 1), (2, "", "x", 1), (3, "the-THE the? the", None, None), (4, "solo", "x", 1), (5, "a solo b " * 30, "x", 1)]
    for i in range(10, 90):
        words = text(rng.choice([5, 60, 900]))
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(items[:28])[1].upper().replace(" ", rng.choice([" ", ", ", "\n"])).split(" ")
            a = rng.randrange(len(passage))
            words[rng.randrange(len(words)):0] = passage[a // 2:]
        docs.append((i, " ".join(words), "x", 1))
    return docs + [docs[-1]], items


@pytest.mark.parametrize("block", [16_000_000, 1500])
def test_hits_match_a_scan_of_all_windows(spark, monkeypatch, block):
    monkeypatch.setattr(phrases, "QUERY_BYTES", block)
    docs, items = rows()
    got = phrases.contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    got = sorted((tuple(r)[:6] for r in got.collect()), key=str)
    want = plain(docs, items)
    assert got == want and sum(r[5] for r in want) > 10


def test_words_apart_are_proximity_matches(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu"
    apart = item.replace("eta theta", "eta extra theta")
    docs = spark.createDataFrame([(1, f"x {item} y", "", 0), (2, f"x y {apart} z", "", 0), (3, "alpha beta", "", 0)], DOCS)
    items = spark.createDataFrame([(7, item)], ITEMS)
    found = {r["doc_id"]: {(m["first"], m["exact"]) for m in r["matches"]} for r in phrases.find_passages(docs, items, slop=1).collect()}
    assert (1, True) in found[1] and found[2] == {(2, False)} and not found[3]
    assert not {r["doc_id"]: r["matches"] for r in phrases.find_passages(docs, items).collect()}[2]


def test_contaminated_documents_go(spark):
    docs, items = rows()
    bad = {r[0] for r in plain(docs, items) if r[5]}
    frame = spark.createDataFrame(docs, DOCS)
    kept = phrases.drop_contaminated(frame, spark.createDataFrame(items, ITEMS))
    assert kept.columns == frame.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(d[0] for d in docs if d[0] not in bad)
    assert phrases.drop_contaminated(frame.limit(0), spark.createDataFrame(items, ITEMS)).count() == 0
    assert phrases.drop_contaminated(frame, spark.createDataFrame([], ITEMS)).count() == len(docs)


def test_a_short_item_adds_no_candidates_of_others():
    """Made-up items of 60 words that all hold a common word, and a document; then that word becomes an item of its own."""
    rng = np.random.default_rng(7)
    words = lambda n: " ".join("the" if w % 8 == 0 else f"w{w}" for w in rng.integers(0, 3000, n)).encode()
    items, text = [(str(i), words(60)) for i in range(300)], phrases.words(words(5000))

    def candidates(rows):
        passages = phrases.Passages.of(rows, 13)
        numbers = np.array([passages.terms.get(w, -1) for w in text])
        at = np.flatnonzero(numbers >= 0)
        anchors = passages.anchors(np.bincount(numbers[at], minlength=len(passages.terms)))
        return {(passages.items[i], int(start)) for i, start in passages.candidates(anchors, numbers[at], at)}

    before, after = candidates(items), candidates([*items, ("The", b"The")])
    assert {c for c in after if c[0] != "The"} == before
    assert len(after) == len(before) + text.count(b"the")
