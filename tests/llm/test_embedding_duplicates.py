"""Groups of nearly equal embeddings against a comparison of all pairs."""

import math

import numpy as np
import pytest

from stresspanel.llm import embedding_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, cells string"


def plain_links(rows, threshold):
    """Links and smallest reachable id of every row, by comparing all pairs."""
    def unit(vector):
        if not vector or any(x is None or not math.isfinite(x) for x in vector) or not any(vector):
            return None
        values = np.array(vector, np.float64)
        return values / np.linalg.norm(values)

    units, label, links = [unit(r[1]) for r in rows], list(range(len(rows))), [0] * len(rows)

    def root(k):
        while label[k] != k:
            k = label[k]
        return k

    for i, a in enumerate(rows):
        for j in range(i):
            b = rows[j]
            if units[i] is None or units[j] is None or a[2] is None or a[2] != b[2] or len(a[1]) != len(b[1]):
                continue
            if float(units[i] @ units[j]) >= threshold:
                links[i] += 1
                links[j] += 1
                label[root(i)] = root(j)
    least = {}
    for k, r in enumerate(rows):
        least[root(k)] = min(least.get(root(k), r[0]), r[0])
    return sorted((r[0], links[k], least[root(k)], least[root(k)] == r[0]) for k, r in enumerate(rows))


def made_up_vectors():
    chance, rows = np.random.default_rng(4), []
    for label in range(3):
        for _ in range(6):
            base = chance.normal(size=8)
            rows += [(base + 0.25 * chance.normal(size=8), label) for _ in range(chance.integers(1, 12))]
    one = [1.0, 2.0] + [0.0] * 6
    rows += [(one, 1)] * 5 + [([2 * x for x in one], 1), (one, 2), (one, None), (None, 1), ([], 1), ([0.0] * 8, 1), ([0.0] * 8, 1), ([1.0, None] + [0.0] * 6, 1),
                              ([float("nan")] * 8, 1), ([float("inf")] * 8, 1), ([1.0, 2.0], 1), ([1.0, 2.0], 1), ([3e38] * 8, 1), ([1e-38] * 8, 1)]
    order = chance.permutation(len(rows))
    vectors = [(int(k) * 3, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label, "x") for k, (v, label) in zip(order, rows)]
    return vectors


@pytest.mark.parametrize("block", [7, 4096])
def test_links_match_a_comparison_of_all_pairs(spark, tmp_dir, block):
    rows = made_up_vectors()
    found = embedding_duplicates.link_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), block=block, folder=tmp_dir)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, found.collect())) == plain_links(rows, 0.93)


def test_repeated_and_null_ids(spark, tmp_dir):
    rows = [(1, [1.0, 0.0], 0, ""), (1, [1.0, 0.0], 0, ""), (1, [0.0, 1.0], 0, ""), (None, [1.0, 0.0], 0, "")]
    found = embedding_duplicates.link_vectors(spark.createDataFrame(rows, SCHEMA), folder=tmp_dir).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 0, 1, True), (1, 1, 1, True), (1, 1, 1, True), (None, 0, None, True)]


@pytest.mark.parametrize("rows", [[], [(7, [1.0, 2.0], 0, "")], [(7, None, 0, "")]])
def test_tables_without_pairs(spark, tmp_dir, rows):
    found = embedding_duplicates.link_vectors(spark.createDataFrame(rows, SCHEMA), folder=tmp_dir).collect()
    assert [tuple(x) for x in found] == [(7, 0, 7, True)] * len(rows)


def test_blocks_far_apart_are_skipped():
    left, right = np.zeros((2000, 2)), np.concatenate([np.full((1500, 2), 0.2), np.full((1500, 2), 5.0)])
    ranges = list(embedding_duplicates.close_parts(left, right, 0.4))
    assert sum((b - a) * (min(d, 1500) - c) for a, b, c, d in ranges) == 2000 * 1500
    assert max(d for _, _, _, d in ranges) < 2000
