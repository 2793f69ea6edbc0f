"""Hard negatives against a comparison of every anchor with every row."""

import math

import numpy as np
import pytest

from stresspanel.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def plain_negatives(rows, anchors, positives=5, negatives=10):
    def whole(vector):
        if not vector or any(x is None or not math.isfinite(x) for x in vector):
            return None
        return [math.floor(256 * x) for x in vector]

    usable = [(r[0], whole(r[1]), r[2]) for r in rows if r[0] is not None and r[2] is not None and whole(r[1])]
    chosen, found = {}, []
    for name, vector, label in usable:
        if name in anchors:
            chosen[name] = min(chosen.get(name, (label, vector)), (label, vector))
    for anchor, (label, vector) in chosen.items():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), name, of == label) for name, v, of in usable if name != anchor and len(v) == len(vector))
        for score, positive, _ in [x for x in scored if x[2]][:positives]:
            hard = [x for x in scored if not x[2] and 30 * -score <= 100 * -x[0] <= 90 * -score]
            found += [(anchor, positive, rank, name, -score, -s) for rank, (s, name, _) in enumerate(hard[:negatives], 1)]
    return sorted(found)


def made_up_vectors(amount):
    chance = np.random.default_rng(amount)
    centres = chance.normal(size=(4, 6))
    rows = []
    for k in range(amount):
        label = int(chance.integers(4))
        values = (centres[int(chance.integers(4))] + chance.normal(size=6) * chance.choice([0.05, 0.8])) * 0.4
        rows.append((k, [round(float(x), int(chance.integers(1, 4))) for x in values], label, "x"))
    return rows


@pytest.mark.parametrize("batch", [7, 2048])
def test_negatives_match_a_comparison_of_all_rows(spark, tmp_dir, batch):
    rows = made_up_vectors(400)
    rows += [(500, None, 1, ""), (510, [1.0] * 6, None, ""), (520, [1.0, None] + [1.0] * 4, 1, ""), (530, [float("nan")] * 6, 1, ""), (540, [float("inf")] * 6, 1, ""), (550, [], 1, ""),
             (560, [0.0] * 6, 1, ""), (570, [1.0, 2.0], 1, ""), (571, [1.0, 2.0], 1, ""), (572, [0.5, 1.0], 2, ""), (None, [1.0] * 6, 1, ""), rows[3], rows[10], (20, [0.1] * 6, 3, "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine_negatives(table, table.where("vec_id % 10 = 0").select("vec_id"), batch=batch, folder=tmp_dir)
    want = plain_negatives(rows, {r[0] for r in rows if r[0] is not None and r[0] % 10 == 0})
    assert len(want) > 500
    assert sorted(map(tuple, found.collect())) == want


def test_tables_without_anchors(spark, tmp_dir):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_negatives(empty, empty.select("vec_id"), folder=tmp_dir).collect() == []


def test_the_tree_has_the_shortest_edges():
    points = np.random.default_rng(1).normal(size=(40, 3))
    tree = hard_negatives.spanning_tree(points)
    pairs = sorted((float(np.linalg.norm(points[a] - points[b])), a, b) for a in range(40) for b in range(a))
    label, total = list(range(40)), 0.0
    for length, a, b in pairs:  # joins the closest parts first
        if label[a] != label[b]:
            total += length
            label = [label[a] if x == label[b] else x for x in label]
    assert sum(x[2] for x in tree) == pytest.approx(total)
    assert sorted(x[0] for x in tree) == list(range(40)) and all(p in [x[0] for x in tree[:k]] for k, (_, p, _) in enumerate(tree) if k)
