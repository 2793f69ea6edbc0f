"""Groups of nearly equal documents.

1. A task reduces each text to its set of word shingles, a fingerprint of that
   set and a MinHash signature.  Texts with equal sets are one class, so exact
   copies cost one row each from here on.
2. Bands of the signature hash classes into buckets; only classes that share
   one are candidates.  Shingles that occur in one candidate alone bound its
   similarity with any other, which rules out most of the rest.
3. Each class is compared with its reference: among the classes of its buckets,
   that with the fewest shingles of its own, which in a large group is the text
   that the others were made from.  Pairs are compared on one batch of the
   signature after the other and dropped as soon as the chance that they reach
   the similarity is below the allowed miss; survivors are compared on their
   full sets.  Links join classes to components.
4. Classes with one reference that are still apart can only be similar if they
   share changes to it, so they meet by rare changes, never all with all.
5. Buckets that hold several components and references get leaders, more in each
   round, until every pair is in one component or compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count
from math import lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresspanel.llm.spans import BASE, Words, map_texts, mix, text_slices
from stresspanel.session import scratch_path

BANDS, BAND_ROWS = 24, 5  # a pair of similarity 0.8 shares no bucket with a chance of 7e-5
HASHES = BANDS * BAND_ROWS
BATCH = 20  # hashes compared at a time
HASH_BITS = 51  # of a shingle; the rest of a 64-bit number holds the row while a batch is sorted
MOST_ROWS = 1 << (64 - HASH_BITS - 1)
MORE_LEADERS = 64  # times as many leaders in each further round


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of some texts, one after the other: (text, hash), and the bounds of each text's.

    A text with fewer than ``size`` words is one shingle; one without words has none.
    """
    words, rows = Words(column, lower=True), len(column)
    grams, at = words.grams(size)
    owner, amount = words.doc[at], np.diff(words.first)
    short = np.flatnonzero((amount > 0) & (amount < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        use = amount[short] > k
        whole[use] = mix(whole[use] * np.uint64(BASE) + words.hashes[words.first[short[use]] + k])
    owner = np.concatenate([owner, short]).astype(np.uint64)
    keys = np.sort((owner << np.uint64(HASH_BITS)) | (np.concatenate([grams, whole ^ np.uint64(BASE)]) >> np.uint64(64 - HASH_BITS)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    text = (keys >> np.uint64(HASH_BITS)).astype(np.int64)
    return text, keys & np.uint64((1 << HASH_BITS) - 1), np.searchsorted(text, np.arange(rows + 1))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash signature of each non-empty text, a row of ``HASHES`` numbers."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    spread, found = mix(shingles), np.empty((len(starts), HASHES), np.int32)
    factors = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(HASHES if len(starts) else 0):
        values = ((spread * factors[2 * k] + factors[2 * k + 1]) >> np.uint64(32)).astype(np.uint32)
        found[:, k] = np.minimum.reduceat(values, starts).view(np.int32)
    return found


def sketch(documents: DataFrame, size: int, id_column: str, text_column: str) -> DataFrame:
    """For every text: ``n_shingles``, ``set_id`` (equal for equal sets, null for empty ones) and ``signature``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1), most_rows=MOST_ROWS):
                _, shingles, bounds = shingle_sets(batch.column(1).slice(start, stop - start), size)
                amount = np.diff(bounds)
                full = amount > 0
                sums = np.zeros((2, stop - start), np.uint64)
                if full.any():
                    for k in range(2):
                        sums[k, full] = np.add.reduceat(mix(shingles + np.uint64(k + 1) * np.uint64(BASE)), bounds[:-1][full])
                names = [f"{a:016x}{b:016x}" if n else None for a, b, n in zip(*sums.tolist(), amount.tolist(), strict=True)]
                offsets = np.concatenate([[0], np.cumsum(full)]) * HASHES
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signatures(shingles, bounds).ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), pa.array(amount, pa.int64()), pa.array(names, pa.string()), lists],
                                                 ["key", "n_shingles", "set_id", "signature"])

    return map_texts(documents, id_column, text_column, run, "n_shingles long, set_id string, signature array<int>")


def least_matches(percent: int, miss: float) -> list[int]:
    """For each number of compared hashes, the fewest matches at which a pair stays.

    With every similarity equally likely beforehand, ``m`` matches of ``n`` leave a
    beta distribution; a pair goes if it gives ``percent`` or more less than ``miss``.
    """
    grid = np.arange(0.0005, 1, 0.001)
    above = grid >= percent / 100
    found = [0]
    for n in range(1, HASHES + 1):
        for m in range(n + 1):
            density = np.exp(lgamma(n + 2) - lgamma(m + 1) - lgamma(n - m + 1) + m * np.log(grid) + (n - m) * np.log1p(-grid) + log(0.001))
            if density[above].sum() >= miss:
                found.append(m)
                break
    return found


def compare_signatures(pairs: DataFrame, percent: int, miss: float) -> DataFrame:
    """Pairs (``one``, ``other``, ``first``, ``second``: signatures) that may reach the similarity."""
    least = least_matches(percent, miss)
    kind = pairs.schema["one"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(k).flatten().to_numpy().reshape(-1, HASHES) for k in (2, 3))
            alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
            for at in range(0, HASHES, BATCH):
                matches[alive] += (left[alive, at:at + BATCH] == right[alive, at:at + BATCH]).sum(axis=1)
                alive = alive[matches[alive] >= least[at + BATCH]]
            yield pa.RecordBatch.from_arrays([batch.column(k).take(pa.array(alive)) for k in (0, 1)], ["one", "other"])

    return pairs.select("one", "other", "first", "second").mapInArrow(run, f"one {kind}, other {kind}")


class Tables:
    """Intermediate tables in a folder of this run, which cut the lineage of what is built on them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder, self.number = spark, folder, count()

    def save(self, table: DataFrame) -> DataFrame:
        path = f"{self.folder}/{next(self.number)}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def components(links: DataFrame, tables: Tables) -> DataFrame:
    """The smallest node that each linked node reaches: (``node``, ``label``), from links (``one``, ``other``).

    Nodes take the least label of their neighbours, then the label of that
    label, so long chains shrink fast.
    """
    edges = tables.save(links.select("one", "other").union(links.select("other", "one")).distinct())
    labels = tables.save(edges.groupBy(F.col("one").alias("node")).agg(F.least(F.min("one"), F.min("other")).alias("label")))
    while True:
        near = edges.join(labels.withColumnRenamed("node", "other"), "other").groupBy(F.col("one").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        following = tables.save(lower.join(jump, "label").select("node", "old", F.least("label", "next").alias("label")))
        labels = following.select("node", "label")
        if following.where("label != old").isEmpty():
            return labels


def ordered_pair(one: str, other: str) -> Column:
    return F.struct(F.least(one, other).alias("one"), F.greatest(one, other).alias("other")).alias("pair")


def pairs_by_difference(classes: DataFrame, sets: DataFrame, tables: Tables, percent: int) -> DataFrame:
    """Pairs of classes with one reference, not both similar to it, that may reach the similarity.

    ``classes`` has ``class``, ``n`` (its shingles) and ``leader``, the reference.
    Two sets that differ from the reference in D1 and D2 differ from each other
    in |D1| + |D2| - 2 |D1 & D2| shingles, so similar ones must share part of
    their differences unless both are similar to the reference, which links them
    already.  With each difference ordered from rare to common shingles, the
    first shared one comes early in both; only pairs that meet there are returned.
    """
    texts = classes.select("class", "n", F.col("leader.class").alias("reference"), F.col("leader.n").alias("reference_n")).where("class != reference")
    texts = texts.join(sets.toDF("class", "own"), "class").join(sets.toDF("reference", "theirs"), "reference")
    differing = F.concat(F.array_except("own", "theirs"), F.array_except("theirs", "own"))
    apart, total = 100 + percent, 100 - percent  # similar: apart * differing shingles <= total * shingles of both
    texts = texts.select("reference", "class", "n", "reference_n", differing.alias("part")).withColumn("d", F.size("part"))
    texts = texts.withColumn("beyond", F.expr(f"{apart} * d - {total} * (n + reference_n)"))
    parts = tables.save(texts.withColumn("part", F.explode("part")).drop("reference_n"))
    shared = parts.groupBy("reference", "part").agg(F.count("*").alias("users")).where("users > 1")
    own = Window.partitionBy("class")
    place = F.col("d") - F.count("*").over(own) + F.row_number().over(own.orderBy("users", "part")) - 1
    least = F.expr(f"if(beyond > 0, beyond, {apart - total} * d)")  # 2 * apart times what any pair shares at least
    early = parts.join(shared, ["reference", "part"]).withColumn("room", 2 * apart * (F.col("d") - place)).where(F.col("room") >= least)
    early = tables.save(early.select("reference", "part", F.struct("class", "n", "d", "beyond", "room").alias("it")))
    needed = F.expr(f"{apart} * (far.d + it.d) - {total} * (far.n + it.n)")
    once = F.expr("it.beyond <= 0 OR far.class < it.class")
    met = early.where("it.beyond > 0").withColumnRenamed("it", "far").join(early, ["reference", "part"]).where(once & (F.least("far.room", "it.room") >= needed))
    return met.select(ordered_pair("far.class", "it.class")).select("pair.*").distinct()


def link_documents(documents: DataFrame, percent: int = 85, size: int = 5, miss: float = 1e-4,
                   id_column: str = "doc_id", text_column: str = "text", folder: str | None = None) -> DataFrame:
    """Component of every document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``size``-word shingles, with A-Z in lower
    case, share ``percent`` percent of their union.  ``component_id`` is the smallest
    id that links reach, and ``kept`` tells whether it is the document's own.
    Empty and null texts have no shingles and no links.  Rows that repeat an id
    get the same result each.

    ``folder`` holds intermediate tables: new, and on storage that all workers
    share; by default a new one in the scratch folder.
    """
    spark = documents.sparkSession
    tables = Tables(spark, folder or scratch_path(spark, "near-duplicates"))
    sketches = tables.save(sketch(documents.withColumnRenamed(id_column, "doc"), size, "doc", text_column))
    classes = tables.save(sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc").alias("class"), F.count("*").alias("copies"), F.first("signature").alias("signature")))

    bands = F.expr(f"explode(transform(sequence(0, {BANDS - 1}), k -> xxhash64(k, slice(signature, {BAND_ROWS} * k + 1, {BAND_ROWS})))) AS bucket")
    buckets = classes.where("class IS NOT NULL").select("class", bands)
    shared = tables.save(buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").select("bucket"))
    members = tables.save(buckets.join(shared, "bucket"))
    sets = tables.save(candidate_sets(documents, tables.save(members.select("class").distinct()), size, id_column, text_column))
    # Shingles that one candidate alone has can't be shared: a pair has at most the rest in common.
    own = sets.select("class", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("class").alias("class"))
    own = own.where("n = 1").groupBy("class").agg(F.count("*").alias("own"))
    open_to = sets.select("class", F.size("shingles").alias("n")).join(own, "class", "left").select(
        "class", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("open"), (F.coalesce("own", F.lit(0)) / F.col("n")).alias("apart"))
    members = tables.save(members.join(tables.save(open_to.where(f"100 * open >= {percent} * n")), "class"))
    # The smallest set of a bucket bounds the union from below.
    smallest = members.groupBy("bucket").agg(F.min("n").alias("least"))
    members = members.join(smallest, "bucket").where(f"100 * open >= {percent} * (n + least - open)").drop("least")
    marks = classes.select("class", "signature")

    def verify(pairs: DataFrame) -> DataFrame:
        """The pairs (``one``, ``other``) that reach the similarity."""
        signed = pairs.join(marks.toDF("one", "first"), "one").join(marks.toDF("other", "second"), "other")
        likely = tables.save(compare_signatures(signed, percent, miss))
        common = F.size(F.array_intersect("left", "right"))
        exact = likely.join(sets.toDF("one", "left"), "one").join(sets.toDF("other", "right"), "other")
        exact = exact.select("one", "other", common.alias("both"), (F.size("left") + F.size("right")).alias("total")).where(f"100 * both >= {percent} * (total - both)")
        return tables.save(exact.select("one", "other"))

    # The best leader of all its buckets is a class's reference.
    leader = F.min(F.struct("apart", "class", "n", "open")).alias("leader")
    members = tables.save(members)
    best = members.join(members.groupBy("bucket").agg(leader), "bucket").groupBy("class").agg(F.first("n").alias("n"), F.first("open").alias("open"), F.min("leader").alias("leader"))
    best = tables.save(best)
    both = F.least("open", "leader.open")
    possible = (F.col("class") != F.col("leader.class")) & (100 * both >= percent * (F.col("n") + F.col("leader.n") - both))
    links = verify(best.where(possible).select(ordered_pair("class", "leader.class")).select("pair.*").distinct())
    links = tables.save(links.union(verify(pairs_by_difference(best, sets, tables, percent))))
    labels = components(links, tables)
    members = members.join(best.select("class", F.col("leader.class").alias("reference")), "class")
    members = members.join(labels.withColumnRenamed("node", "class"), "class", "left").withColumn("label", F.coalesce("label", "class"))

    # What is left are pairs of one bucket with different references.
    leaders, late = 1, []
    while True:
        mixed = members.groupBy("bucket").agg(*(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("label", "reference")))
        mixed = mixed.where("min_label != max_label AND min_reference != max_reference").select("bucket")
        members = tables.save(members.join(mixed, "bucket", "left_semi"))
        if members.isEmpty():
            break
        slot = F.pmod(F.xxhash64("class", F.lit(leaders)), F.lit(leaders))
        chosen = tables.save(members.groupBy("bucket", slot.alias("slot")).agg(F.min(F.struct("apart", "class", "n", "open", "label", "reference")).alias("leader")).select("bucket", "leader"))
        unlike = (F.col("label") != F.col("leader.label")) & (F.col("reference") != F.col("leader.reference"))
        pairs = members.join(chosen, "bucket").where(unlike & possible)
        late.append(verify(pairs.select(ordered_pair("class", "leader.class")).select("pair.*").distinct()))
        # Leaders have been compared with all others of their buckets.
        members = members.join(chosen.select("bucket", F.col("leader.class").alias("class")), ["bucket", "class"], "left_anti")
        leaders *= MORE_LEADERS
    late = [found for found in late if not found.isEmpty()]
    if late:
        labels = components(reduce(DataFrame.union, late, links), tables)

    joined = classes.select("set_id", "class", "copies").join(labels.withColumnRenamed("node", "class"), "class", "left")
    joined = joined.withColumn("class", F.coalesce("label", "class")).where("copies > 1 OR label IS NOT NULL")
    joined = tables.save(joined.select("set_id", F.col("class").alias("component_id")))
    component = F.coalesce("component_id", "doc")
    return sketches.join(joined, "set_id", "left").select(F.col("doc").alias(id_column), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc")).alias("kept"))


def candidate_sets(documents: DataFrame, classes: DataFrame, size: int, id_column: str, text_column: str) -> DataFrame:
    """Shingles of the candidates' texts: (``class``, ``shingles``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1), most_rows=MOST_ROWS):
                _, shingles, bounds = shingle_sets(batch.column(1).slice(start, stop - start), size)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), lists], ["key", "shingles"])

    texts = documents.select(F.col(id_column).alias("class"), F.col(text_column).alias("text")).join(classes, "class").dropDuplicates(["class"])
    return map_texts(texts, "class", "text", run, "shingles array<long>")
