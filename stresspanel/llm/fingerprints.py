"""Fingerprints of documents that show where two versions differ.

A text is a Merkle tree: its leaves are paragraphs, cut at the ends of
sentences and, where these are long, at words that the text itself chooses; a section is a run of paragraphs; the root covers all sections.
Equal roots mean equal texts.  Where roots differ, only sections and
paragraphs with other hashes need a look.  Section ends follow from the text
itself, so an insertion leaves later sections as they are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stresspanel.llm.spans import BASE, mix, text_slices

LEAF = 8  # hexadecimal digits of a leaf in the fingerprint
SECTION_PARAGRAPHS = 4  # on average
LEAST_PART, MOST_PART = 24, 96  # characters of a part of a long sentence; its last part may be shorter
CONTEXT = 8  # characters before a cut that decide about it


def sentence_parts(sentence: str) -> list[str]:
    """``sentence`` in parts of at most ``MOST_PART`` characters.

    Each part ends where the characters before the cut have the least hash, at the
    end of a word if there is one.  Cuts thus move with the text, and an edit
    changes the parts near it only.  Parts but the last get a line end, which no
    sentence holds, so that none equals a whole sentence.
    """
    if len(sentence) <= MOST_PART:
        return [sentence]
    codes = np.frombuffer(sentence.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    count = len(codes) - CONTEXT
    rank = np.zeros(count, np.uint64)
    for k in range(CONTEXT):
        rank = rank * np.uint64(BASE) + codes[k:k + count]
    # The place k + CONTEXT has the rank k; those before white space come first.
    inner = codes[CONTEXT:] > ord(" ")
    rank = (mix(rank) >> np.uint64(1)) | (inner.astype(np.uint64) << np.uint64(63))
    parts, start = [], 0
    while len(sentence) - start > MOST_PART:
        first = start + LEAST_PART
        end = first + int(rank[first - CONTEXT:start + MOST_PART - CONTEXT + 1].argmin())
        parts.append(sentence[start:end] + "\n")
        start = end
    return [*parts, sentence[start:]]


def fingerprint(text: str) -> str:
    """``root;section;section…``, a section being its hash, a colon and its leaves."""
    root, section, leaves, written = blake2b(digest_size=16), blake2b(digest_size=8), [], []
    paragraphs = text.split("\n")
    last = len(paragraphs) - 1
    for number, paragraph in enumerate(paragraphs):
        total = blake2b(digest_size=8)
        for sentence in paragraph.split(". "):
            for part in sentence_parts(sentence):
                leaf = blake2b(part.encode("utf-8", "surrogatepass"), digest_size=8)
                total.update(leaf.digest())
                leaves.append(leaf.hexdigest()[:LEAF])
        own = total.digest()
        section.update(own)
        if number == last or own[0] % SECTION_PARAGRAPHS == 0:
            root.update(section.digest())
            written.append(section.hexdigest()[:LEAF] + ":" + "".join(leaves))
            section, leaves = blake2b(digest_size=8), []
    return root.hexdigest() + ";" + ";".join(written)


def sections(mark: str) -> list[tuple[str, list[str]]]:
    """Hash and leaves of each section of a fingerprint."""
    found = []
    for part in mark.split(";")[1:]:
        name, _, leaves = part.partition(":")
        found.append((name, [leaves[k:k + LEAF] for k in range(0, len(leaves), LEAF)]))
    return found


def _unmatched(one: str, other: str) -> tuple[Counter, Counter, int, int]:
    """Leaves of the sections that only one of two fingerprints has, and the leaves of each in all."""
    first, second = sections(one), sections(other)
    shared = Counter(name for name, _ in first) & Counter(name for name, _ in second)
    rest = []
    for own in (first, second):
        left, leaves = shared.copy(), Counter()
        for name, part in own:
            if left[name] > 0:
                left[name] -= 1
            else:
                leaves.update(part)
        rest.append(leaves)
    return rest[0], rest[1], sum(len(x) for _, x in first), sum(len(x) for _, x in second)


def likeness(one: str, other: str) -> float:
    """Share of leaves that two fingerprints have in common, from 0 to 1; 1 for equal texts."""
    if one.partition(";")[0] == other.partition(";")[0]:
        return 1.0
    left, right, size, other_size = _unmatched(one, other)
    return 1 - (((left - right).total() + (right - left).total()) / (size + other_size))


def changed_leaves(one: str, other: str) -> list[int]:
    """Numbers of the leaves of ``one`` (in text order) that ``other`` doesn't have."""
    if one.partition(";")[0] == other.partition(";")[0]:
        return []
    left, right, _, _ = _unmatched(one, other)
    lost, found, number = left - right, [], 0
    kept = {name for name, _ in sections(other)}
    for name, leaves in sections(one):
        for leaf in leaves:
            if name not in kept and lost[leaf] > 0:
                lost[leaf] -= 1
                found.append(number)
            number += 1
    return found


def beside_next(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows (``part``, ``copied``, ``key``, ``text``), sorted so that each row's next document follows it.

    The ids are cut into ranges of about equal size, one for each shuffle
    partition.  The first document of a range is also copied to the end of the
    range before it, and the very first one to the end of the last.
    """
    spark = documents.sparkSession
    source = documents.select(F.col(id_column).alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("key").cast("double"), F.lit(float("-inf"))).alias("place")
    ids = source.select(place)
    inner = ids.approxQuantile("place", [k / count for k in range(1, count)], 0.2 / count) if count > 1 else []
    splits = [float("-inf"), *sorted({x for x in inner if abs(x) != float("inf")} or {0.0}), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="place", outputCol="part")
    placed = cut.transform(source.select("*", place)).select(F.col("part").cast("int").alias("part"), F.lit(0).alias("copied"), "key", "text")
    # One row per range.
    firsts = sorted((x.part, x.key) for x in placed.groupBy("part").agg(F.min(F.struct(F.col("key").isNotNull(), "key")).alias("first")).select("part", "first.key").collect())
    if not firsts:
        return placed
    kind = source.schema["key"].dataType.simpleString()
    before = [firsts[k - 1][0] for k in range(len(firsts))]
    heads = spark.createDataFrame([(part, key) for part, (_, key) in zip(before, firsts, strict=True)], f"part int, first {kind}")
    copies = source.join(F.broadcast(heads), F.col("key").eqNullSafe(F.col("first"))).select("part", F.lit(1).alias("copied"), "key", "text")
    return placed.unionByName(copies).repartition("part").sortWithinPartitions("part", "copied", "key", "text")


def replace_end(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    size = len(text) // 4
    return text[:len(text) - size] + following[:size]


def fingerprint_versions(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint of every text and of an edited version, and how alike they and the next text are.

    The edited text has the next document's start in place of its last quarter;
    next is by ascending id (null first, ties by text), and the first follows the last.

    Columns: id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  A null text counts
    as empty.  Texts are shuffled once, by ranges of ids.
    """
    kind = documents.schema[id_column].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        part = key = text = mark = None
        for batch in batches:
            for start, stop in text_slices(batch.column(3)):
                rows = []
                for own_part, copied, own_key, own_text in zip(*(batch.column(k).slice(start, stop - start).to_pylist() for k in range(4)), strict=True):
                    own_mark = fingerprint(own_text)
                    if text is not None and own_part == part:
                        edited = replace_end(text, own_text)
                        edited_mark = fingerprint(edited)
                        rows.append((key, len(text), sha256(edited.encode()).hexdigest(), mark, edited_mark, likeness(mark, edited_mark), likeness(mark, own_mark)))
                    # Nothing follows a copied document in its range.
                    part, key, text, mark = own_part, own_key, None if copied else own_text, own_mark
                if rows:
                    kinds = [batch.schema.field(2).type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                     ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return beside_next(documents, id_column, text_column).mapInArrow(
        compare, f"key {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    ).withColumnRenamed("key", id_column)
