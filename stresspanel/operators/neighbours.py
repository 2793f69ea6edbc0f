"""Nearest neighbours of points in the plane, by a grid of cells."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stresspanel.session import scratch_path


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other points of each, all if there are fewer: ``name``, ``other``, ``distance`` and ``rank``.

    ``points`` has ``name`` (unique), ``x`` and ``y``, not null.  Ties go to the smaller name.

    Points lie in square cells that hold about ``k`` of them.  Each point first meets those
    in its own and the surrounding cells.  Its neighbours are final once the last of them is
    nearer than any cell left out; points without that look into a ring twice as wide, and so on.
    Cells adapt to the mean density, so this suits places on a map, not many points in one spot.
    """
    spark = points.sparkSession
    folder = scratch_path(spark, "neighbours")
    n, west, east, south, north = points.agg(F.count("*"), F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    k = min(k, n - 1)
    if k < 1:
        return points.select("name", F.col("name").alias("other"), F.lit(0.0).alias("distance"), F.lit(0).alias("rank")).limit(0)
    wide, high = east - west, north - south
    side = max(sqrt(wide * high * k / n), max(wide, high) * k / n) or 1.0
    cell = [F.floor((F.col(c) - start) / side).alias(f"cell_{c}") for c, start in (("x", west), ("y", south))]
    points.select("name", "x", "y", *cell).write.parquet(f"{folder}/points")
    placed = spark.read.parquet(f"{folder}/points")
    others = placed.select("cell_x", "cell_y", F.struct("name", "x", "y").alias("far"))
    waiting, found, ring = placed, None, 1
    while True:
        whole = ring * side > wide + high  # the ring reaches around all points
        looked = waiting
        for c, most in (("cell_x", int(wide // side)), ("cell_y", int(high // side))):
            looked = looked.withColumn(c, F.expr(f"explode(sequence(greatest(0L, {c} - {ring}), least({most}L, {c} + {ring})))"))
        met = looked.join(others, ["cell_x", "cell_y"]).where("name != far.name")
        met = met.select("name", F.col("far.name").alias("other"), F.hypot(F.col("far.x") - F.col("x"), F.col("far.y") - F.col("y")).alias("distance"))
        near = met.withColumn("rank", F.row_number().over(Window.partitionBy("name").orderBy("distance", "other"))).where(F.col("rank") <= k)
        near.write.parquet(f"{folder}/ring-{ring}")
        near = spark.read.parquet(f"{folder}/ring-{ring}")
        final = near.where((F.col("rank") == k) & (F.lit(whole) | (F.col("distance") < ring * side))).select("name")
        settled = near.join(final, "name", "left_semi")
        found = settled if found is None else found.union(settled)
        waiting = waiting.join(final, "name", "left_anti")
        if whole or waiting.isEmpty():
            return found
        ring *= 2
