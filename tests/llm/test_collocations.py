"""Phrase mining against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sensorflow.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string"


def plain(rows, least, top):
    """The definition, with dictionaries."""
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = [w for w in re.split("[ \t]", piece) if w]
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(zip(*(words[i:] for i in range(size))))
    found = []
    for lang, f in counts.items():
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        kept = []
        for p, a in frequent.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            inside = [n for q, n in frequent.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * n >= 80 * a for n in inside):
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def sentences(seed, n):
    """Made-up text: a few words drawn at random, some fixed phrases, marks and blanks of all kinds."""
    draw = random.Random(seed)
    words = ["sun", "Moon", "rain", "Ärger", "été", "a", "b", "雨", " x", "New York", "new york city", "as soon as possible", "b b b b b"]
    blanks = [" ", "  ", "\t", ", ", ".", "\n", " \r\n", "; ", " ", " ", " ", " "]
    for i in range(n):
        yield "".join(draw.choice(words) + draw.choice(blanks) for _ in range(draw.randrange(60)))


@pytest.mark.parametrize("print_bits", [64, 7])
def test_equals_plain_counting(spark, print_bits):
    """With 7 bits nearly all fingerprints stand for several phrases, which are then told apart by their text."""
    rows = [(i, text, ["en", "de", None][i % 3], "x") for i, text in enumerate(sentences(4, 300))]
    rows += [(7, None, "en", None), (7, "", "fr", None), (None, " . ", "fr", None), (8, "sun rain " * 400, "en", None)] + rows[:20]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(map(tuple, collocations.collocations(docs, 30, 25, print_bits=print_bits).collect()))
    assert got == plain(rows, 30, 25) and len(got) > 30


def test_texts_longer_than_a_chunk(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 500)
    rows = [(i, text, "en", None) for i, text in enumerate(sentences(5, 60))]
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA).coalesce(1), 10, 50).collect()
    assert sorted(map(tuple, got)) == plain(rows, 10, 50)


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations.collocations(spark.createDataFrame([(1, "one two", "en", None)], SCHEMA)).collect() == []


def test_scores_of_large_counts(spark):
    """Rounded quotients would be one too high, 64-bit products too small."""
    counts = [(10**7 - 1, 2 * 10**7, 1), (9 * 10**18, 9 * 10**18, 9 * 10**18), (3, 10**15, 10**15 + 7), (4999999, 9999999, 1)]
    rows = spark.createDataFrame(counts, "a long, l long, r long").selectExpr("a", "l", "r", f"{collocations.SCORE} AS score").collect()
    assert all(r.score == 2_000_000 * r.a // (r.l + r.r) for r in rows)
