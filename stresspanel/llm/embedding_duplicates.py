"""Groups of nearly equal embeddings, by an epsilon grid order join.

1. Equal vectors of a group become one class, so exact copies cost one row from here on.
2. Unit vectors are turned to their principal dimensions.  The leading ones are cut into
   cells as wide as the largest distance of linked vectors, and each group's vectors are
   sorted by their cells.
3. The sorted sequence is cut into blocks, each with the box that holds its vectors.  Pairs
   of intervals are halved again and again; pairs whose boxes are too far apart are skipped
   with everything in them.
4. What is left are pairs of blocks.  A task halves them further and computes the cosines of
   the parts that may meet.  It returns numbers of links and one representative for each
   connected part, never all pairs, so a large group of near copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stresspanel.llm.near_duplicates import Tables, components
from stresspanel.session import scratch_path

BLOCK = 4096  # vectors in a block: 2 MB of 64 dimensions
LEAF = 512  # vectors on each side of one matrix product
SLACK = 1e-6  # of distances, for rounding

USABLE = "{0} IS NOT NULL AND forall({0}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists({0}, x -> x != 0)"


def reach_of(threshold: float) -> float:
    """Largest distance of two unit vectors with cosine ``threshold`` or more."""
    return float(np.sqrt(max(0.0, 2 - 2 * threshold))) + SLACK


def leading_dimensions(vectors: DataFrame, width: int, leading: int) -> np.ndarray:
    """The ``leading`` principal dimensions of the unit vectors, as columns; shorter vectors count as padded with zeros."""
    padded = F.concat(F.col("vector"), F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    unit = Normalizer(inputCol="raw", outputCol="unit").transform(vectors.select(array_to_vector(padded).alias("raw")))
    return PCA(k=min(leading, width), inputCol="unit", outputCol="turned").fit(unit).pc.toArray()


def place_vectors(classes: DataFrame, axes: np.ndarray, reach: float) -> DataFrame:
    """``cells`` on the leading dimensions, and ``data``: coordinates there, length of the rest, unit vector."""
    kinds = {field.name: field.dataType.simpleString() for field in classes.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, data = [], []
            for vector in batch.column("vector").to_pylist():
                values = np.array(vector)
                values /= np.abs(values).max()
                values /= np.sqrt(values @ values)
                there = values @ axes[:len(values)]
                rest = np.sqrt(max(0.0, 1 - there @ there))
                cells.append(np.floor(there / reach).astype(np.int32))
                data.append(np.concatenate([there, [rest], values]).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("group"), batch.column("class"), batch.column("copies"), pa.array(cells, pa.list_(pa.int32())), pa.array(data, pa.binary())],
                                             ["group", "class", "copies", "cells", "data"])

    return classes.mapInArrow(run, f"group {kinds['group']}, class {kinds['class']}, copies long, cells array<int>, data binary")


def pack_blocks(placed: DataFrame, coordinates: int, size: int) -> DataFrame:
    """Runs of at most ``size`` rows of one group, one row each, with ``low`` and ``high``: the box of their coordinates."""
    kinds = {field.name: field.dataType.simpleString() for field in placed.schema}

    def packed(rows: pa.Table) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(rows["data"].to_pylist())).reshape(len(rows), -1)
        columns = [rows["group"].slice(0, 1).combine_chunks(), *(pa.array([rows[name].to_pylist()], pa.list_(rows.schema.field(name).type)) for name in ("class", "copies")),
                   pa.array([data.tobytes()], pa.large_binary() if data.nbytes >> 31 else pa.binary()),
                   *(pa.array([edge(data[:, :coordinates], axis=0)], pa.list_(pa.float64())) for edge in (np.min, np.max))]
        return pa.RecordBatch.from_arrays([c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns], ["group", "classes", "copies", "data", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            groups = waiting["group"].to_pylist()
            start = 0
            for row in range(1, len(groups)):
                if groups[row] != groups[start] or row - start == size:
                    yield packed(waiting.slice(start, row - start))
                    start = row
            waiting = waiting.slice(start)
        if waiting is not None and len(waiting):
            yield packed(waiting)

    return placed.select("group", "class", "copies", "data").mapInArrow(
        run, f"group {kinds['group']}, classes array<{kinds['class']}>, copies array<long>, data binary, low array<double>, high array<double>")


def meeting_blocks(boxes: DataFrame, coordinates: int, reach: float, tables: Tables) -> DataFrame:
    """Pairs of blocks (``one``, ``other``: places in their group's sequence) whose boxes lie within ``reach``.

    ``boxes`` has ``group``, ``place``, ``low`` and ``high``.  All pairs of a group
    start as one pair of intervals, which is halved until intervals are blocks.
    """
    def apart(k: int) -> str:
        return f"pow(greatest(0D, a.low[{k}] - b.high[{k}], b.low[{k}] - a.high[{k}]), 2)"

    near = F.expr(" + ".join(map(apart, range(coordinates))) + f" <= {reach * reach!r}")
    halves = F.expr("explode(filter(array(struct(2 * one AS one, 2 * other AS other), struct(2 * one AS one, 2 * other + 1 AS other),"
                    " struct(2 * one + 1 AS one, 2 * other AS other), struct(2 * one + 1 AS one, 2 * other + 1 AS other)), x -> x.one <= x.other)) AS pair")
    pairs = boxes.select("group", F.lit(0).alias("one"), F.lit(0).alias("other")).distinct()
    for level in reversed(range(int(boxes.agg(F.max("place")).first()[0] or 0).bit_length())):
        edges = [F.array(*(edge(F.col(name)[k]) for k in range(coordinates))).alias(name) for edge, name in ((F.min, "low"), (F.max, "high"))]
        intervals = boxes.groupBy("group", F.shiftright("place", level).alias("place")).agg(*edges)
        sides = [intervals.select("group", F.col("place").alias(end), F.struct("low", "high").alias(side)) for end, side in (("one", "a"), ("other", "b"))]
        pairs = pairs.select("group", halves).select("group", "pair.*").join(sides[0], ["group", "one"]).join(sides[1], ["group", "other"])
        pairs = tables.save(pairs.where(near).select("group", "one", "other"))
    return pairs


def close_parts(left: np.ndarray, right: np.ndarray, reach: float) -> Iterator[tuple[int, int, int, int]]:
    """Ranges (from, to, from, to) of two sequences of coordinates that may hold vectors within ``reach``."""
    waiting = [(0, len(left), 0, len(right))]
    while waiting:
        a, b, c, d = waiting.pop()
        one, other = left[a:b], right[c:d]
        gap = np.maximum(0, np.maximum(one.min(axis=0) - other.max(axis=0), other.min(axis=0) - one.max(axis=0)))
        if gap @ gap > reach * reach:
            continue
        if b - a > LEAF and b - a >= d - c:
            waiting += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        elif d - c > LEAF:
            waiting += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]
        else:
            yield a, b, c, d


def connected(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of the connected part of each row and column of a matrix of links; -1 without links."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    turned = np.ascontiguousarray(linked.T)
    for first in np.flatnonzero(linked.any(axis=1)).tolist():
        fresh = np.array([first] if rows[first] < 0 else [], np.int64)
        while len(fresh):
            rows[fresh] = first
            met = np.flatnonzero(linked[fresh].any(axis=0) & (columns < 0))
            columns[met] = first
            fresh = np.flatnonzero(turned[met].any(axis=0) & (rows < 0))
    return rows, columns


def join_blocks(pairs: DataFrame, coordinates: int, threshold: float) -> DataFrame:
    """For classes linked within a pair of blocks: ``class``, ``label`` (one class of its part) and ``n_links``, copies counted."""
    kind = pairs.schema["classes"].dataType.elementType.simpleString()
    reach = reach_of(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names, copies, data = ([batch.column(k)[row].values if k < 4 else np.frombuffer(batch.column(k)[row].as_buffer()) for k in ks] for ks in ((0, 1), (2, 3), (4, 5)))
                left, right = (x.reshape(len(n), -1) for x, n in zip(data, names, strict=True))
                same = batch.column(6)[row].as_py()
                linked = np.zeros((len(left), len(right)), bool)
                for a, b, c, d in close_parts(left[:, :coordinates], right[:, :coordinates], reach):
                    linked[a:b, c:d] = left[a:b, coordinates:] @ right[c:d, coordinates:].T >= threshold
                if same:
                    np.fill_diagonal(linked, True)
                rows, columns = connected(linked)
                for part, own, theirs, hits in ((rows, 0, 1, linked), (columns, 1, 0, linked.T))[:1 if same else 2]:
                    found = np.flatnonzero(part >= 0)
                    weights = copies[theirs].to_numpy(zero_copy_only=False)
                    amount = (hits[found] * weights).sum(axis=1) if len(found) * len(weights) < 1 << 22 else np.array([weights[hits[k]].sum() for k in found], np.int64)
                    if same:
                        amount = amount - weights[found]
                    yield pa.RecordBatch.from_arrays([names[own].take(pa.array(found)), names[0].take(pa.array(part[found])), pa.array(amount, pa.int64())], ["class", "label", "n_links"])

    return pairs.select("classes", "other_classes", "copies", "other_copies", "data", "other_data", F.expr("one = other")).mapInArrow(run, f"class {kind}, label {kind}, n_links long")


def link_vectors(vectors: DataFrame, threshold: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", group_column: str = "label",
                 leading: int = 8, block: int = BLOCK, folder: str | None = None) -> DataFrame:
    """Component of every vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one group and one length are linked if their cosine, in double
    precision, is ``threshold`` (above 0) or more.  ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest id that links reach,
    and ``kept`` tells whether it is the vector's own.  A null group, and a vector
    that is null, empty or zero or holds null or non-finite components, has no links.
    Rows that repeat an id count as vectors of their own; those with a null id have
    no links.  Other columns aren't read.

    ``folder`` holds intermediate tables: new, and on storage that all workers
    share; by default a new one in the scratch folder.
    """
    spark = vectors.sparkSession
    tables = Tables(spark, folder or scratch_path(spark, "embedding-duplicates"))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(group_column).alias("of"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = F.expr("id IS NOT NULL AND of IS NOT NULL AND " + USABLE.format("vector"))
    group = F.when(usable, F.struct("of", F.size("vector").alias("size")))
    # Two hashes of 64 bits stand for the vector.
    rows = rows.select("id", group.alias("group"), F.struct(F.xxhash64("vector").alias("h"), F.xxhash64(F.lit(1), "vector").alias("i")).alias("key"), "vector")
    classes = tables.save(rows.where("group IS NOT NULL").groupBy("group", "key").agg(F.min("id").alias("class"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    members = rows.select("id", "group", "key").join(classes.select("group", "key", "class", "copies"), ["group", "key"], "left").select("id", "class", "copies")

    amount, width = classes.agg(F.count("*"), F.max("group.size")).first()
    if amount < 2:
        found = classes.select("class", F.col("class").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    else:
        reach = reach_of(threshold)
        axes = leading_dimensions(classes, width, leading)
        coordinates = axes.shape[1] + 1
        placed = place_vectors(classes, axes, reach).repartitionByRange(max(1, ceil(amount / (4 * block))), "group", "cells", "class")
        packed = pack_blocks(placed.sortWithinPartitions("group", "cells", "class"), coordinates, block)
        packed = tables.save(packed.select(F.monotonically_increasing_id().alias("number"), "*"))
        boxes = packed.select("group", "number", "low", "high")  # one small row per block
        boxes = tables.save(boxes.withColumn("place", F.row_number().over(Window.partitionBy("group").orderBy("number")) - 1))
        pairs = meeting_blocks(boxes, coordinates, reach, tables)
        numbers = boxes.select("group", "place", "number")
        for end in ("one", "other"):
            pairs = pairs.join(numbers.toDF("group", end, f"{end}_number"), ["group", end])
        content = packed.select("number", "classes", "copies", "data")
        pairs = pairs.select("one", "other", "one_number", "other_number").join(content.withColumnRenamed("number", "one_number"), "one_number")
        pairs = pairs.join(content.toDF("other_number", "other_classes", "other_copies", "other_data"), "other_number")
        linked = tables.save(join_blocks(pairs, coordinates, threshold))
        labels = components(linked.where("class != label").select(F.col("class").alias("one"), F.col("label").alias("other")), tables)
        found = linked.groupBy("class").agg(F.sum("n_links").alias("n_links")).join(labels.toDF("class", "component_id"), "class", "left")
    # Only classes with links or copies differ from a vector that stands alone.
    members = members.join(found, "class", "left")
    component = F.coalesce("component_id", "class", "id")
    links = F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return members.select(F.col("id").alias(id_column), links.cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
