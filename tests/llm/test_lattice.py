"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from sensorflow.llm import lattice

SCHEMA = "vec_id long, embedding array<float>, label int, cells string"


def around(random, centre, noise, n):
    """``n`` copies of a vector, ``noise`` times its length away in random directions."""
    return centre + noise * np.linalg.norm(centre) * random.normal(size=(n, len(centre))) / np.sqrt(len(centre))


def all_pairs(rows, min_cosine=0.93):
    usable = {i for i, (_, v, label, _) in enumerate(rows)
              if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    links = {i: set() for i in range(len(rows))}
    for i in usable:
        x = np.array(rows[i][1], np.float32).astype(float)
        for j in usable:
            y = np.array(rows[j][1], np.float32).astype(float)
            if i < j and rows[i][2] == rows[j][2] and len(x) == len(y) and x @ y >= min_cosine * np.linalg.norm(x) * np.linalg.norm(y):
                links[i].add(j)
                links[j].add(i)
    found = {}
    for start in sorted(links, key=lambda i: rows[i][0]):
        todo = [start]
        while todo:
            i = todo.pop()
            if i not in found:
                found[i] = rows[start][0]
                todo += links[i]
    return {rows[i][0]: (len(links[i]), found[i], found[i] == rows[i][0]) for i in links}


def test_lattice_points_are_nearest():
    random = np.random.default_rng(1)
    x = random.normal(size=(500, 8)) * 3
    point = lattice.nearest_point(x)
    steps = lattice.shortest_steps() / 2
    assert steps.shape == (240, 8) and np.allclose((steps ** 2).sum(axis=1), 2)
    nearer = ((x[:, None] - point[:, None] - steps) ** 2).sum(axis=2).min(axis=1)
    assert (((x - point) ** 2).sum(axis=1) <= nearer + 1e-9).all()
    assert (np.abs(point.sum(axis=1) % 2) < 1e-9).all()


def test_links_equal_all_pairs(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(8, 24))
    vectors = [*random.normal(size=(60, 24)), *around(random, base[0], 0.08, 120), *around(random, base[1], 0.25, 40),
               *np.repeat(base[2:3], 50, axis=0), *(base[2:3] * 3.5), *around(random, base[2], 0.1, 5)]
    rows = [(1000 - i, v.tolist(), i % 2 if i < 60 else 7, "x") for i, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    same = base[2].tolist()
    rows += [(2000, None, 7, None), (2001, same, None, None), (2002, [0.0] * 24, 7, None), (2003, [nan] + same[1:], 7, None),
             (2004, [inf] + same[1:], 7, None), (2005, [None] + same[1:], 7, None), (2006, [], 7, None),
             (2007, same[:5], 7, None), (2008, same[:5], 7, None), (2009, same, 8, None)]
    got = {r[0]: tuple(r[1:]) for r in lattice.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = all_pairs(rows)
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(g[0] for g in got.values()) >= 0.99 * sum(w[0] for w in want.values())
    assert {i: g[1:] for i, g in got.items()} == {i: w[1:] for i, w in want.items()}


@pytest.mark.parametrize("cosine", [0.93, 0.96])
def test_recall_at_the_threshold(spark, cosine):
    random = np.random.default_rng(3)
    x = random.normal(size=(1500, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y = random.normal(size=x.shape)
    y -= (x * y).sum(axis=1)[:, None] * x
    y = (cosine + 1e-5) * x + np.sqrt(1 - (cosine + 1e-5) ** 2) * y / np.linalg.norm(y, axis=1)[:, None]
    rows = [(i, v.tolist(), 0, None) for i, v in enumerate(np.vstack([x, y]))]
    found = lattice.near_vectors(spark.createDataFrame(rows, SCHEMA)).where("n_links = 1").count()
    assert found >= (0.97 if cosine == 0.93 else 0.995) * len(rows)


def test_no_rows_and_repeated_ids(spark):
    assert lattice.near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(5, [1.0, 2.0], 1, None), (5, [1.0, 2.0], 1, None), (None, [1.0, 2.0], 1, None), (3, [-2.0, 1.0], 1, None)]
    got = sorted(map(tuple, lattice.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == [(3, 0, 3, True), (5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False)]
