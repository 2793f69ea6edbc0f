"""Names within a few edits of known ones, without comparing all with all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def names_within(names: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """Pairs (``form``, ``known``, ``distance``) that at most ``edits`` single-character edits turn into each other.

    ``names`` has ``form``, ``known`` has ``known``.  A known name is cut into ``edits + 1`` groups
    of letters.  Fewer edits than groups leave one of them as it is, moved by ``edits`` places at
    most, so pairs that share no group there are never compared.
    """
    def cut(length: str) -> str:
        return f"explode(transform(sequence(0, {edits}), k -> struct(k, {length} * k div {edits + 1} AS start, {length} * (k + 1) div {edits + 1} - {length} * k div {edits + 1} AS size))) AS piece"

    groups = known.select("known").distinct().withColumn("length", F.length("known")).select("known", "length", F.expr(cut("length")))
    groups = groups.select("known", "length", "piece.k", F.expr("substring(known, cast(piece.start AS int) + 1, cast(piece.size AS int))").alias("letters"))
    looked = names.select("form").distinct().withColumn("length", F.expr(f"explode(sequence(greatest(0, length(form) - {edits}), length(form) + {edits}))"))
    looked = looked.select("form", "length", F.expr(cut("length")))
    looked = looked.withColumn("start", F.expr(f"explode(sequence(greatest(0, piece.start - {edits}), piece.start + {edits}))"))
    looked = looked.select("form", "length", "piece.k", F.expr("substring(form, cast(start AS int) + 1, cast(piece.size AS int))").alias("letters")).distinct()
    met = looked.join(groups, ["length", "k", "letters"]).select("form", "known").distinct()
    return met.withColumn("distance", F.levenshtein("form", "known")).where(F.col("distance") <= edits)
