"""Rules that keep or reject documents by their text.

Base counts catch short and repetitive texts.  The rest is judged by a
log-likelihood ratio: how much likelier its hashed character n-grams are under
a multinomial of trusted documents than under one of the whole raw corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stresspanel.llm.spans import BASE, Words, map_texts, mix, text_bytes, text_slices

GRAM = 4  # bytes in an n-gram
BITS = 18  # of a bucket's number
SCALE = 1 << 16  # log ratios are whole numbers of this part, so that sums don't depend on how rows are batched
PRIOR_GRAMS = 50  # n-grams of ratio 0 added to each text, so that a short one needs more evidence
PRIOR_COUNT = 4  # occurrences of ratio 0 added to each bucket, so that rare n-grams say little
SYMBOLS = b"#*$%&|<>"
WORD_SPACES = " \t\n\x0b\x0c\r"


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the n-gram that starts at each byte."""
    count = max(0, len(data) - GRAM + 1)
    value = np.zeros(count, np.uint32)
    for k in range(GRAM):
        value = (value << np.uint32(8)) | data[k:count + k]
    return ((value * np.uint32(0x9E3779B1)) ^ (value >> np.uint32(15)) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS)


def within(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First n-gram of each text and the end of its n-grams."""
    return offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - GRAM + 1)


def choose_trusted(trusted: DataFrame, id_column: str) -> DataFrame:
    """All ids of ``trusted``, each once."""
    return trusted.select(id_column).where(F.col(id_column).isNotNull()).distinct()


def count_buckets(texts: DataFrame) -> DataFrame:
    """How often each bucket occurs in the texts, the only column: (``bucket``, ``n``), a row per task and bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for start, stop in text_slices(batch.column(0)):
                data, offsets = text_bytes(batch.column(0).slice(start, stop - start))
                buckets = gram_buckets(data)
                first, end = within(offsets)
                use = np.zeros(len(buckets) + 1, np.int32)
                np.add.at(use, np.minimum(first, len(buckets)), 1)
                np.add.at(use, np.minimum(end, len(buckets)), -1)
                total += np.bincount(buckets[np.cumsum(use[:-1]) > 0], minlength=1 << BITS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    return texts.mapInArrow(count, "bucket long, n long")


def count_grams(documents: DataFrame, trusted: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Occurrences of every bucket in all documents (``raw``) and in the trusted ones (``target``).

    All texts are counted where they lie.  Trusted ones are found by a hash join, which shuffles
    texts once but neither sorts them nor needs all ids in one place, however many there are.
    """
    texts = documents.select(id_column, F.col(text_column).alias("text"))
    good = texts.join(trusted.hint("shuffle_hash"), id_column, "left_semi")
    raw = count_buckets(texts.select("text")).select("bucket", F.col("n").alias("raw"), F.lit(0).alias("target"))
    target = count_buckets(good.select("text")).select("bucket", F.lit(0).alias("raw"), F.col("n").alias("target"))
    return raw.union(target).groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Scaled log ratio of each bucket's smoothed probabilities, trusted to raw; all 0 without trusted text.

    At most ``2 ** BITS`` rows reach the driver, whatever the size of the corpus.
    """
    raw, target = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for bucket, in_all, in_trusted in counts.toPandas().itertuples(index=False):
        raw[bucket], target[bucket] = in_all, in_trusted
    if not target.any():
        return np.zeros(1 << BITS, np.int32)
    share = target.sum() / raw.sum()
    ratio = np.log((target + PRIOR_COUNT * share) / ((raw + PRIOR_COUNT) * share))
    return np.round(ratio * SCALE).astype(np.int32)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(WORD_SPACES)]
    return len(lines) - len(set(lines))


def repeated_words(words: Words, texts: int, window: int = 3) -> np.ndarray:
    """For each text, the words that lie in a window of words found twice or more in the text."""
    grams, at = words.grams(window)
    keys = mix(grams ^ (words.doc[at].astype(np.uint64) * np.uint64(BASE)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(words.starts), bool)
    for k in range(window):
        covered[at[repeated] + k] = True
    return np.bincount(words.doc[covered], minlength=texts)


def apply_rules(documents: DataFrame, trusted: DataFrame, threshold: float = -0.5, least_words: int = 50, most_repeated: int = 50,
                id_column: str = "doc_id", text_column: str = "text", key_column: str | None = None) -> DataFrame:
    """Counts and verdict for every document.

    ``trusted`` holds the ids of documents known to be good; repeated and
    unknown ids do no harm, and without any only the base rules decide.  Both
    multinomials count every document they are about.  Rows that repeat an id are judged each.

    Columns: id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than ``least_words`` words, or over
    ``most_repeated`` percent of them in repeated windows), ``score`` (mean log
    ratio of its n-grams) and ``kept`` (neither failed nor below ``threshold``).
    A null or empty text has no words and is rejected.  With ``key_column``, that
    column takes the id's place in the result.
    """
    ratios = log_ratios(count_grams(documents, choose_trusted(trusted, id_column), id_column, text_column))
    symbols = np.zeros(256, bool)
    symbols[list(SYMBOLS)] = True

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                column = batch.column(1).slice(start, stop - start)
                size = stop - start
                words = Words(column)
                data, offsets = words.data, words.offsets

                def total(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
                    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
                    return sums[np.minimum(end, len(values))] - sums[np.minimum(first, len(values))]

                heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
                letters = np.concatenate([[0], np.cumsum(heads[words.ends] - heads[words.starts])])
                count = np.diff(words.first)
                repeats = repeated_words(words, size)
                failed = (count < least_words) | (100 * repeats > most_repeated * count)
                first, end = within(offsets)
                score = total(ratios[gram_buckets(data)], first, end) / (SCALE * (end - first + PRIOR_GRAMS))
                columns = [count, letters[words.first[1:]] - letters[words.first[:-1]], total(symbols[data], offsets[:-1], offsets[1:]),
                           [repeated_lines(x) if x else 0 for x in column.to_pylist()], repeats]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, size), *(pa.array(x, pa.int64()) for x in columns), pa.array(failed), pa.array(score), pa.array(~failed & (score >= threshold))],
                    ["key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"])

    return map_texts(documents, key_column or id_column, text_column, judge,
                     "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, score double, kept boolean")
