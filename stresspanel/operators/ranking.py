"""Top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, salt_col: str,
                    salts: int = 32, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows of each group under ``order``, with their rank from 1.

    Rows are first ranked within (group, salt) sub-groups, where the salt is a
    hash of ``salt_col``; only each sub-group's first ``k`` rows reach the
    final per-group ranking, so a hot group is spread over ``salts`` tasks and
    the last step sees at most ``k * salts`` rows per group.  ``order`` must be
    a total order (end it with a unique column) for the result to be exact.
    """
    g = list(group)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts)))
    local = Window.partitionBy(*g, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*g).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(final).cast("int")).filter(F.col(rank_col) <= k)
