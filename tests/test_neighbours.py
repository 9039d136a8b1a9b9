"""Nearest neighbours against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from churnwise.operators import neighbours


def _brute_force(rows, k):
    keys, vectors = [r[0] for r in rows], np.array([r[1:] for r in rows])
    want = {}
    for i, key in enumerate(keys):
        distance = np.sqrt(sum((vectors[:, j] - vectors[i, j]) ** 2 for j in range(vectors.shape[1])))
        order = sorted((d, other) for d, other in zip(distance, keys) if other != key)
        want[key] = [(other, rank, float(d)) for rank, (d, other) in enumerate(order[:k], start=1)]
    return want


def _found(spark, rows, k, **options):
    df = spark.createDataFrame(rows, "id string, a double, b double, c double")
    got = {r[0]: [] for r in rows}
    for row in neighbours.exact_knn(df, ["a", "b", "c"], "id", k, **options).orderBy("id", "nbr_rank").collect():
        got[row.id].append((row.nbr, row.nbr_rank, row.dist))
    return got


@pytest.mark.parametrize("piece", [neighbours.PIECE, 7])
def test_same_neighbours_as_all_pairs(spark, monkeypatch, piece):
    monkeypatch.setattr(neighbours, "PIECE", piece)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(260, 3)) * [100.0, 5.0, 1.0]
    points[60:160, 0] = 0.0  # dense on the widest feature
    points[160:200] = np.round(points[160:200] / 50)  # a grid: many equal distances
    points[200:230] = points[0]  # more equal rows than neighbours asked for
    rows = [(f"r{i:03d}", *map(float, p)) for i, p in enumerate(points)]
    assert _found(spark, rows, 4, cell_points=20) == _brute_force(rows, 4)


def test_few_or_no_rows(spark):
    rows = [("x", 0.0, 0.0, 0.0), ("y", 3.0, 4.0, 0.0), ("z", 0.0, 0.0, 0.0)]
    assert _found(spark, rows, 5) == _brute_force(rows, 5)
    assert _found(spark, rows[:1], 5) == {"x": []}
    assert _found(spark, [], 5) == {}


def test_cuts_leave_no_side_empty():
    sample = np.array([[0.0, 1.0]] * 3 + [[9.0, 1.0]] * 7)
    features, cuts = neighbours.fit_cuts(sample, 2)
    assert features[0] == 0 and cuts[0] == 0.0 and np.isinf(cuts[1:]).all()
