"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Anchors are taken in batches of bounded size.  Each batch is joined to a spanning tree
of its shortest edges.  A score is an inner product, so a candidate's score at an anchor
differs from that at the anchor's parent by at most the length of their edge times the
candidate's length.  Every task walks the tree from the root, carries these bounds along
and computes only the scores that may fall into a window: among the best so far for
positives, between two shares of a positive's score for negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stresspanel.llm.near_duplicates import Tables
from stresspanel.session import scratch_path

BATCH = 2048  # anchors searched for at a time: 1 MB of 64 dimensions
SLICE = 1024  # candidates that a task bounds at a time
HALF = 0.5  # scores are whole numbers, so this covers rounding of bounds


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """(anchor, parent, distance) of each point of the minimum spanning tree, parents first; the root has parent -1."""
    squares = (points * points).sum(axis=1)
    near, parent, order = np.full(len(points), np.inf), np.full(len(points), -1), []
    at = 0
    for _ in range(len(points)):
        order.append((at, int(parent[at]), float(np.linalg.norm(points[at] - points[parent[at]])) if parent[at] >= 0 else 0.0))
        distance = np.maximum(0, squares + squares[at] - 2 * (points @ points[at]))
        closer = distance < near
        near[closer], parent[closer] = distance[closer], at
        near[at] = -1  # in the tree
        at = int(np.where(near < 0, np.inf, near).argmin())
    return order


class Best:
    """The ``most`` highest scores up to ``high`` and from ``low`` on, ties by smaller id."""

    def __init__(self, most: int, low: float = -np.inf, high: float = np.inf) -> None:
        self.most, self.low, self.high = most, low, high
        self.scores, self.names = np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> float:
        """Lower scores can't enter any more."""
        return max(self.low, self.scores[-1]) if len(self.scores) == self.most else self.low

    def add(self, scores: np.ndarray, names: np.ndarray) -> None:
        fits = (scores >= self.least) & (scores <= self.high)
        if fits.any():
            scores, names = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.names, names[fits]])
            first = np.lexsort((names, -scores))[:self.most]
            self.scores, self.names = scores[first], names[first]


def search(candidates: DataFrame, points: np.ndarray, names: np.ndarray, labels: list, same_label: bool, windows: Callable[[int], list[Best]]) -> DataFrame:
    """What each task finds for ``windows(anchor)``: ``anchor_id``, ``window`` (its number), ``score`` and ``id``."""
    tree = spanning_tree(points)
    parents = {parent for _, parent, _ in tree}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [windows(k) for k in range(len(points))]
        for batch in batches:
            ids, sizes, of = batch.column(0).to_numpy(), np.asarray(batch.column(1).value_lengths()), np.array(batch.column(2).to_pylist(), object)
            for size in np.unique(sizes):
                if size != points.shape[1]:
                    continue
                rows = np.flatnonzero(sizes == size)
                values = batch.column(1).take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)
                for start in range(0, len(rows), SLICE):
                    part = rows[start:start + SLICE]
                    score_slice(found, values[start:start + SLICE], ids[part], of[part])
        out = [(names[k], w, s, n) for k, own in enumerate(found) for w, best in enumerate(own) for s, n in zip(best.scores.tolist(), best.names.tolist(), strict=True)]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["anchor_id", "window", "score", "id"])

    def score_slice(found: list[list[Best]], values: np.ndarray, ids: np.ndarray, of: np.ndarray) -> None:
        length = np.sqrt((values * values).sum(axis=1))
        fitting = {label: (of == label) == same_label for label in set(labels)}
        bounds = {}
        for anchor, parent, edge in tree:
            if parent < 0:
                low = high = values @ points[anchor]
            else:
                low, high = bounds[parent]
                low, high = low - edge * length - HALF, high + edge * length + HALF
            own = found[anchor]
            overlaps = reduce(np.logical_or, ((high >= best.least) & (low <= best.high) for best in own), np.zeros(len(ids), bool))
            overlaps &= fitting[labels[anchor]] & (ids != names[anchor])
            scored = np.flatnonzero(overlaps)
            exact = values[scored] @ points[anchor]
            for best in own:
                best.add(exact.astype(np.int64), ids[scored])
            if anchor in parents:
                low, high = low.copy(), high.copy()
                low[scored] = high[scored] = exact
                bounds[anchor] = low, high

    return candidates.select("id", "vector", "label").mapInArrow(run, "anchor_id long, window long, score long, id long")


def first_of(found: DataFrame, most: int) -> DataFrame:
    """The best ``most`` of all tasks, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
                   id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", batch: int = BATCH, folder: str | None = None) -> DataFrame:
    """For each anchor and positive the first ``negatives`` hard negatives, by ``rank``.

    Components become ``floor(scale * x)`` and a row's score is its inner product with
    the anchor, exact below 2**53; higher scores come first, ties by smaller id.  An
    anchor's positives are its first ``positives`` other rows of the same label.  Hard
    negatives are rows of other labels with ``low`` to ``high`` percent of the positive's
    score.  Anchors without positives, and positives without negatives, have no rows.

    ``anchors`` holds the ids that are anchors.  Rows with a null id or label, or with a
    vector that is null, empty or holds null or non-finite components, take no part;
    vectors of another length than the anchor's don't either.  Of anchor rows that
    repeat an id, the least label and vector count; other repeated rows count each.
    Other columns aren't read.  ``folder`` holds intermediate tables, as for near duplicates.
    """
    spark = vectors.sparkSession
    tables = Tables(spark, folder or scratch_path(spark, "hard-negatives"))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.col(label_column).alias("label"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))")
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    wanted = anchors.select(F.col(anchors.columns[0]).cast("long").alias("id")).distinct()
    chosen = rows.join(wanted, "id").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("of")).select("id", "of.*", F.size("of.vector").alias("size"))
    chosen = tables.save(chosen)
    amount = chosen.count()
    # Batches are cut by a hash of the id, so none depends on how many anchors there are.
    chosen = tables.save(chosen.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(max(1, ceil(amount / batch))))))
    mined = []
    for number, size in sorted(map(tuple, chosen.select("batch", "size").distinct().collect())):
        some = chosen.where((F.col("batch") == number) & (F.col("size") == size)).orderBy("label", "id").collect()
        points, names, labels = np.array([x["vector"] for x in some]), np.array([x["id"] for x in some]), [x["label"] for x in some]
        good = first_of(search(rows, points, names, labels, True, lambda _: [Best(positives)]), positives)
        good = tables.save(good.select("anchor_id", F.col("rank").cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
        scores = {}
        for anchor, _, _, score in sorted(map(tuple, good.collect())):
            scores.setdefault(anchor, []).append(score)
        limits = [[(-(-low * s // 100), high * s // 100) for s in scores.get(name, [])] for name in names.tolist()]
        bad = first_of(search(rows, points, names, labels, False, lambda k, limits=limits: [Best(negatives, *limit) for limit in limits[k]]), negatives)
        mined.append(tables.save(bad.withColumn("window", F.col("window") + 1).join(good, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))))
    nothing = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, mined) if mined else nothing
