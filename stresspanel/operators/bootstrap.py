"""Bootstrap intervals of regression slopes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 500  # resamples


def slope_intervals(pairs: DataFrame, keys: Sequence[str], order: str, resamples: int = 10_000, share: float = 0.95, seed: int = 1) -> DataFrame:
    """``lower`` and ``upper`` percentile of the slope of ``y`` on ``x`` over resamples of each key's pairs.

    A resample draws as many pairs as there are, with replacement; those in which ``x`` is
    constant don't count.  Draws follow from a hash of the seed, the key and the number of
    the draw, and pairs are numbered by ``order``, so the result doesn't depend on how rows are split.
    Each key's pairs must fit into a row: one per period of a panel.
    """
    keys = list(keys)
    listed = pairs.where("x IS NOT NULL AND y IS NOT NULL").groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(order, "x", "y"))).alias("pairs"))
    means = [F.expr(f"aggregate(pairs, 0D, (s, p) -> s + p.{c}) / size(pairs)").alias(f"mean_{c}") for c in ("x", "y")]
    listed = listed.select("*", *means).withColumn("pairs", F.expr("transform(pairs, p -> struct(p.x - mean_x AS x, p.y - mean_y AS y))")).drop("mean_x", "mean_y")
    start = F.xxhash64(F.lit(seed), *keys)
    # Few keys make many resamples, so these are dealt to all tasks in blocks.
    blocks = listed.withColumn("start", start).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit((resamples - 1) // BLOCK))))
    blocks = blocks.repartition(2 * pairs.sparkSession.sparkContext.defaultParallelism, *keys, "block")
    drawn = blocks.withColumn("resample", F.expr(f"explode(sequence(block * {BLOCK} + 1, least({resamples}, (block + 1) * {BLOCK})))"))
    # Sorted draws give equal resamples equal sums.
    drawn = drawn.withColumn("drawn", F.expr("transform(array_sort(transform(pairs, (p, k) -> pmod(xxhash64(start, resample, k), size(pairs)))), k -> pairs[cast(k AS int)])"))
    sums = "aggregate(drawn, struct(0D AS x, 0D AS y, 0D AS xx, 0D AS xy), (s, p) -> struct(s.x + p.x AS x, s.y + p.y AS y, s.xx + p.x * p.x AS xx, s.xy + p.x * p.y AS xy))"
    slopes = drawn.where("exists(drawn, p -> p.x != drawn[0].x)").select(*keys, F.size("drawn").alias("n"), F.expr(sums).alias("s"))
    slopes = slopes.select(*keys, F.expr("try_divide(n * s.xy - s.x * s.y, n * s.xx - s.x * s.x)").alias("slope"))
    tail = (1 - share) / 2
    return slopes.groupBy(*keys).agg(*(F.expr(f"percentile_disc({place!r}) WITHIN GROUP (ORDER BY slope)").alias(name) for name, place in (("lower", tail), ("upper", 1 - tail))))
