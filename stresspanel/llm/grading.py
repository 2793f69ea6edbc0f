"""Expected grade of documents by ordinal regression.

A text's hashed words and word beginnings share one set of weights; ordered
thresholds on their sum separate the grades (a cumulative link model):
``P(grade <= k) = sigmoid(threshold[k] - sum of weights)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stresspanel.llm.spans import Words, map_texts, mix, span_hashes, text_slices

BITS = 20
BEGINNING = 5  # bytes of a word that count as its beginning
LEAST_DEVIATION = 4  # standard deviations from chance at which a feature says something about the grade
BATCH = 64


class OrdinalModel(NamedTuple):
    """Weights by feature, and ascending thresholds, one fewer than there are grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and number of each distinct feature: lower-cased words, their beginnings, and how varied the words are."""
    words, size = Words(column, lower=True), len(column)
    starts = span_hashes(words.data, words.starts, np.minimum(words.starts + BEGINNING, words.ends)) ^ np.uint64(BEGINNING)
    own = np.sort((words.doc << BITS) | (words.hashes >> np.uint64(64 - BITS)).astype(np.int64))
    own = own[np.append(True, own[1:] != own[:-1])] if len(own) else own
    count, distinct = np.diff(words.first), np.bincount(own >> BITS, minlength=size)
    variety = 8 * (8 * distinct // np.maximum(count, 1)) + np.minimum(np.log2(np.maximum(count, 1)).astype(np.int64) // 2, 7)
    more = [(words.doc << BITS) | (starts >> np.uint64(64 - BITS)).astype(np.int64),
            (np.arange(size) << BITS) | (mix(variety.astype(np.uint64) + np.uint64(1 << 40)) >> np.uint64(64 - BITS)).astype(np.int64)]
    keys = np.sort(np.concatenate([own, *more]))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return keys >> BITS, keys & ((1 << BITS) - 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_features(features: list[np.ndarray], grades: np.ndarray, levels: int) -> np.ndarray:
    """Which features go with some grade more or less often than chance explains.

    The others would only tell single texts apart.  A rare word counts if nearly
    all its texts have a rare grade, so this holds for few texts as for many.
    """
    flat, grade = np.concatenate(features), np.repeat(grades, np.fromiter(map(len, features), np.int64, len(features)))
    seen, telling = np.bincount(flat, minlength=1 << BITS), np.zeros(1 << BITS, bool)
    for level in range(levels):
        share = (grades == level).mean()
        own = np.bincount(flat[grade == level], minlength=1 << BITS)
        telling |= (own - share * seen) ** 2 > LEAST_DEVIATION ** 2 * seen * share * (1 - share)
    return telling


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, levels: int, passes: int = 12, rate: float = 0.1, least_steps: int = 1000) -> OrdinalModel:
    """Fit by stochastic gradient steps, scaled for each weight by its past gradients.

    Few texts are passed more often, until ``least_steps`` steps are made.
    """
    weights, past = np.zeros(1 << BITS), np.ones(1 << BITS)
    share = np.cumsum(np.bincount(grades, minlength=levels) + 1)[:-1] / (len(grades) + levels)
    thresholds, past_thresholds = np.log(share / (1 - share)), np.ones(levels - 1)
    telling = telling_features(features, grades, levels)
    features = [own[telling[own]] for own in features]
    for _ in range(max(passes, -(-least_steps * BATCH // len(grades)))):
        for start in range(0, len(grades), BATCH):
            chosen, grade = features[start:start + BATCH], grades[start:start + BATCH]
            size = np.fromiter(map(len, chosen), np.int64, len(chosen))
            flat, text = np.concatenate(chosen), np.repeat(np.arange(len(chosen)), size)
            score = np.bincount(text, weights=weights[flat], minlength=len(chosen))
            edges = sigmoid(np.concatenate([[-np.inf], thresholds, [np.inf]])[None, :] - score[:, None])
            edges[:, 0], edges[:, -1] = 0, 1
            row = np.arange(len(chosen))
            low, high = edges[row, grade], edges[row, grade + 1]
            chance = np.maximum(high - low, 1e-9)
            slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
            slope = slope_high - slope_low
            np.add.at(past, flat, (slope ** 2)[text])
            np.subtract.at(weights, flat, rate * slope[text] / np.sqrt(past[flat]))
            step = (np.bincount(grade, slope_low, levels + 1)[1:levels] - np.bincount(grade, slope_high, levels)[:-1]) / 8
            past_thresholds += step ** 2
            thresholds = np.maximum.accumulate(thresholds - rate * step / np.sqrt(past_thresholds))
    return OrdinalModel(weights.astype(np.float32), thresholds)


def train_grader(documents: DataFrame, ratings: DataFrame, levels: int, sample: int = 20_000,
                 id_column: str = "doc_id", text_column: str = "text") -> OrdinalModel | None:
    """Fit the model on at most ``sample`` rated documents, chosen by a hash of their ids.

    ``ratings`` has the id and ``grade`` from 0 to ``levels - 1``; rows with a null are
    ignored, and of several grades for an id the lowest counts.  Only the sample's
    ids are broadcast and only its features reach the driver.  None if no
    document is rated.
    """
    rated = ratings.where(F.col("grade").isNotNull() & F.col(id_column).isNotNull()).groupBy(id_column).agg(F.min("grade").alias("grade"))
    chosen = rated.orderBy(F.xxhash64(id_column), id_column).limit(sample)
    rows = documents.select(id_column, F.col(text_column).alias("text")).join(F.broadcast(chosen), id_column).select(F.xxhash64(id_column).alias("place"), "grade", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(2)):
                text, feature = text_features(batch.column(2).slice(start, stop - start))
                offsets = np.searchsorted(text, np.arange(stop - start + 1))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(feature, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), batch.column(1).slice(start, stop - start).cast(pa.int32()), lists], ["place", "grade", "features"])

    found = rows.mapInArrow(read, "place long, grade int, features array<int>").toArrow()
    if not len(found):
        return None
    order = np.argsort(found["place"].to_numpy(), kind="stable")
    lists = found["features"].combine_chunks()
    flat, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
    return fit_ordinal([flat[bounds[k]:bounds[k + 1]] for k in order], found["grade"].to_numpy()[order].astype(np.int64), levels)


def grade_documents(documents: DataFrame, model: OrdinalModel | None, least: float = 0.6,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Grade of every document: id, ``expected_grade``, ``top_probability`` and ``kept``.

    ``top_probability`` is the chance of the highest grade; ``kept`` is whether it
    reaches ``least``.  A null text counts as empty.  Without a model the grades
    are null and every document is kept.
    """
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                size = stop - start
                expected = top = pa.nulls(size, pa.float64())
                kept = np.ones(size, bool)
                if model:
                    text, feature = text_features(batch.column(1).slice(start, size))
                    score = np.bincount(text, weights=model.weights[feature], minlength=size)
                    above = 1 - sigmoid(model.thresholds[None, :] - score[:, None])
                    expected, top, kept = above.sum(axis=1), above[:, -1], above[:, -1] >= least
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, size), pa.array(expected), pa.array(top), pa.array(kept)],
                                                 ["key", "expected_grade", "top_probability", "kept"])

    return map_texts(documents, id_column, text_column, grade, "expected_grade double, top_probability double, kept boolean")
