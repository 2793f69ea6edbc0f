"""Sums of what happened in the time before and after each of many moments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def sums_around(moments: DataFrame, points: DataFrame, width: int) -> DataFrame:
    """Counts and sums of ``points`` in the ``width`` microseconds before each moment and from it on.

    ``moments`` has ``of`` and ``at``, ``points`` has ``of``, ``at`` and ``value``; only
    points with the moment's ``of`` count.  Times are microseconds.  Returns ``of``, ``at``,
    ``n_before``, ``sum_before``, ``n_after`` and ``sum_after`` for moments that have any; the one
    window is ``[at - width, at)``, the other ``[at, at + width)``.

    Both sides meet by day.  A day that lies in a window as a whole adds its total, so a moment
    meets at most one row for it; single points are compared only on the days of the three borders.
    """
    moments = moments.select("of", "at").distinct()
    points = points.groupBy("of", F.expr(f"at div {DAY} - if(at % {DAY} < 0, 1, 0)").alias("day"), F.col("at").alias("point")).agg(F.count("*").alias("n"), F.sum("value").alias("value"))
    days = points.groupBy("of", "day").agg(F.sum("n").alias("n"), F.sum("value").alias("value")).withColumn("point", F.col("day") * DAY)
    first, middle, last = (F.floor((F.col("at") + shift) / F.lit(DAY)) for shift in (-width, 0, width))
    borders = F.array_distinct(F.array(first, middle, last))
    single = moments.select("of", "at", F.explode(borders).alias("day")).join(points, ["of", "day"])
    between = moments.select("of", "at", F.explode(F.array_except(F.sequence(first, last), borders)).alias("day")).join(days, ["of", "day"])
    met = single.select("of", "at", "point", "n", "value").union(between.select("of", "at", "point", "n", "value"))
    sides = {"before": F.col("point").between(F.col("at") - width, F.col("at") - 1), "after": F.col("point").between(F.col("at"), F.col("at") + width - 1)}
    sums = [F.sum(F.when(inside, F.col(c))).alias(f"{name}_{side}") for side, inside in sides.items() for name, c in (("n", "n"), ("sum", "value"))]
    return met.groupBy("of", "at").agg(*sums)
