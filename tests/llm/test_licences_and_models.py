"""Licence notices against plain Dice, and the classifiers on held-out rows; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.llm import licences, quality, toxicity
from sensorflow.llm.licence_templates import TEMPLATES

DOCS = "doc_id long, text string, label int, licence string"


def pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(zip(words, words[1:]))


def plain_matches(docs, threshold=0.8):
    out = []
    for doc_id, text, *_ in docs:
        units = list(enumerate(text.split("\n"))) if text is not None else []
        if len(units) > 1:
            units.append((None, text))
        for line, unit in units:
            a, best = pairs(unit), (0.0, 1, "")
            for i, (name, wording) in enumerate(TEMPLATES):
                b = pairs(wording)
                if a:
                    best = max(best, (2 * (a & b).total() / (a.total() + b.total()), -i, name))
            if best[0] >= threshold:
                out.append((doc_id, line, best[2], round(best[0], 9)))
        out += plain_passages(doc_id, text or "", {line for i, line, *_ in out if i == doc_id}, threshold)
    return sorted(out, key=str)


def plain_passages(doc_id, text, matched, threshold):
    """Runs as long as a template that overlap no matched line and no run with more in common."""
    words = [(w, n) for n, line in enumerate(text.split("\n")) for w in re.findall(r"[^\W_]+", line.lower())]
    taken = set(range(len(words))) if None in matched else {i for i, (_, n) in enumerate(words) if n in matched}
    text_pairs, runs, out = [(a[0], b[0]) for a, b in zip(words, words[1:])], [], []
    for i, (name, wording) in enumerate(TEMPLATES):
        known = pairs(wording)
        size = known.total()
        for at, pair in enumerate(text_pairs):
            if pair in known and (common := (Counter(text_pairs[at:at + size]) & known).total()) / size >= threshold:
                runs.append((-common * common / size, i, at, size, name, common / size))
    for _, _, at, size, name, similarity in sorted(runs):
        if taken.isdisjoint(range(at, at + size)):
            taken |= set(range(at, at + size))
            out.append((doc_id, words[at][1], name, round(similarity, 9)))
    return out


def test_notices_match_plain_dice(spark):
    rng = random.Random(1)
    docs = [(1, None, 0, "x"), (2, "", 0, "x"), (3, "word", 0, "x"), (4, "the license the license", 0, "x"), (5, "long text of the " * 5000, 0, "x")]
    for i, (_, wording) in enumerate(TEMPLATES):
        words = wording.split(" ")
        for n in range(3):
            words[rng.randrange(len(words)):0] = ["extra"] * n
            docs.append((10 + 3 * i + n, "\n".join(["Some text before.", " ".join(words).upper(), "after"][n:n + 2]), 0, "x"))
    docs.append(docs[-1])
    frame = spark.createDataFrame(docs, DOCS)
    got = sorted(((r[0], r[1], r[2], round(r[3], 9)) for r in licences.find_licences(frame).collect()), key=str)
    assert got == plain_matches(docs) and len(got) > 30
    assert licences.find_licences(frame.limit(0)).count() == 0


def test_notices_inside_longer_texts_are_found(spark):
    """Notices wrapped over lines or within a longer line, among made-up words."""
    filler = lambda n, start: " ".join(f"filler{start + i}" for i in range(n))
    mit = next(w for name, w in TEMPLATES if name == "MIT" and len(w) > 500).strip()
    docs = [(1, f"{filler(300, 0)}\n{filler(9, 400)}\n{mit}\n{filler(300, 500)}", 0, "x"),
            (2, f"{filler(40, 0)}. Released under the ISC License. {filler(40, 50)}", 0, "x"),
            (3, f"{filler(20, 0)} released under\nthe ISC License {filler(20, 50)}\n{mit.replace(chr(10), ' ')} {filler(200, 90)}", 0, "x"),
            (4, f"{filler(50, 0)} released {filler(5, 60)} under the {filler(5, 70)} license", 0, "x")]
    got = licences.find_licences(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted((r[0], r[1], r[2], r[3]) for r in got) == [(1, 2, "MIT", 1.0), (2, 0, "ISC", 1.0), (3, 0, "ISC", 1.0), (3, 2, "MIT", 1.0)]


def test_near_identical_licences_get_their_own_names(spark):
    """Every wording among made-up words, and the usual header of GPL 2 written out."""
    gpl2 = """This program is free software; you can redistribute it and/or
modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program; if not, see
<https://www.gnu.org/licenses/>."""
    wordings = [("GPL-2.0-or-later", gpl2), *TEMPLATES]
    filler = " ".join(f"filler{i}" for i in range(400))
    docs = [(2 * i + j, f"{around}\n{wording.strip()}\n{around}", 0, "x") for i, (_, wording) in enumerate(wordings) for j, around in enumerate(["", filler])]
    got = licences.find_licences(spark.createDataFrame(docs, DOCS)).select("doc_id", "licence").distinct().collect()
    want = {(2 * i + j, name) for i, (name, _) in enumerate(wordings) for j in range(2)}
    assert {tuple(r) for r in got} == want
    assert {name for name, _ in TEMPLATES} >= {"BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-or-later", "LGPL-2.1-or-later", "AGPL-3.0-or-later"}


def sentences(n, seed):
    """Neutral and insulting sentences; insults mostly name one group, neutral ones mostly others."""
    rng = random.Random(seed)
    filler = [f"filler{i}" for i in range(200)]
    rows = []
    for i in range(n):
        bad = rng.random() < 0.3
        group = ("refugees" if rng.random() < 0.9 else "students") if bad else ("students" if rng.random() < 0.97 else "refugees")
        words = rng.sample(filler, 12) + [group] + ([rng.choice(["vileone", "viletwo", "vilethree"])] if bad and rng.random() < 0.8 else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(bad), "x"))
    return rows


def test_group_names_do_not_sway_the_score(spark):
    rows = sentences(1500, 1)
    frame = spark.createDataFrame(rows + [(5000, None, None, None)], DOCS)
    labels = frame.select("doc_id", F.col("label").alias("toxic"))
    neutral = spark.createDataFrame([(0, f"{g} filler1 filler2 filler3", 0, "x") for g in ("refugees", "students")]
                                    + [(1, "vileone filler4 students", 0, "x"), (2, None, 0, "x"), (3, "", 0, "x")], DOCS)
    score = lambda m: [r[0] for r in neutral.select(m.score(neutral["text"])).collect()]
    plain, fair = (score(toxicity.fit(frame, labels, fairness=f)) for f in (0.0, 10.0))
    assert plain[0] - plain[1] > 0.3, "without the penalty, naming the group counts against a text"
    assert abs(fair[0] - fair[1]) < 0.05 and fair[2] > 0.7 > max(fair[0], fair[3]) and fair[3] == fair[4]
    model = toxicity.fit(frame, labels)
    held = spark.createDataFrame(sentences(400, 2), DOCS)
    found = held.select("text", model.score(held["text"]).alias("score")).collect()
    named = [("vile" in r["text"], r["score"] >= 0.7) for r in found]
    assert np.mean([a == b for a, b in named]) > 0.97
    assert toxicity.drop_toxic(held, model).columns == held.columns
    assert toxicity.fit(frame, labels.limit(0)).bias == 0.0


def test_a_licence_before_very_many_lines(spark):
    """Made-up lines that each share a few words with the licence."""
    wording = dict(TEMPLATES)["MIT"]
    docs = [(1, wording, 0, "x"), (2, wording + "\nuse of the software" * 10_000, 0, "x")]
    alone, among = (sorted(map(tuple, licences.find_licences(spark.createDataFrame([d], DOCS)).select("licence").collect())) for d in docs)
    assert alone == among == [("MIT",)]


def test_quality_without_ratings_or_documents(spark):
    docs = spark.createDataFrame([(1, "some words", 0, "x"), (2, None, 0, "x")], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    place = docs.select(model.place(docs["text"]).alias("p")).select(model.expected(F.col("p")).alias("e"), model.above(F.col("p"), 0).alias("a"))
    assert [tuple(r) for r in place.collect()] == [(0.5, 0.5)] * 2
    assert quality.fit(docs.limit(0), labels).grades == [0.0, 1.0]
