"""Nearest neighbours against all distances."""

from math import hypot

import numpy as np
import pytest

from stresspanel.operators.neighbours import nearest_neighbours


def made_up_points(kind, amount):
    rng = np.random.default_rng(amount)
    if kind == "spread":
        points = rng.uniform(size=(amount, 2)) * [5e6, 2e6]
    elif kind == "line":
        points = np.stack([np.arange(amount) // 2, np.zeros(amount)], axis=1)  # pairs in one place
    else:
        points = np.concatenate([rng.normal(size=(amount - 2, 2)), [[1e5, 1e5], [-3e5, 2.0]]])
    return [(f"p{k:04d}", float(x), float(y)) for k, (x, y) in enumerate(points)]


@pytest.mark.parametrize("kind,amount,k", [("spread", 300, 5), ("line", 40, 3), ("far apart", 60, 4), ("spread", 3, 5), ("spread", 1, 5)])
def test_neighbours_match_all_distances(spark, kind, amount, k):
    points = made_up_points(kind, amount)
    found = nearest_neighbours(spark.createDataFrame(points, "name string, x double, y double"), k).collect()
    want = set()
    for name, x, y in points:
        near = sorted((hypot(a - x, b - y), other) for other, a, b in points if other != name)[:k]
        want |= {(name, other, rank) for rank, (_, other) in enumerate(near, 1)}
    assert len(found) == len(want) and {(x["name"], x["other"], x["rank"]) for x in found} == want
