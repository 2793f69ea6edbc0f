"""Entity-by-period panel operators: key checks, lags, growth, tail labels.

All window functions of a panel share one partitioning (the entity), so the
whole derivation costs one shuffle of the cleaned rows; the key check is
planned inside the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stresspanel.functions.cleaning import finite_or_null, ratio


@dataclass(frozen=True)
class PanelSpec:
    """Column names of a panel: the entity key and the ordered period key."""

    entity: str = "STNAME"
    period: str = "YEAR"

    @property
    def keys(self) -> list[str]:
        return [self.entity, self.period]

    def ordered(self) -> Window:
        return Window.partitionBy(self.entity).orderBy(self.period)

    def whole(self) -> Window:
        return Window.partitionBy(self.entity)


# Measures whose lag and growth rate the panel derives, when present.
GROWTH_MEASURES = ("ASSET", "DEP", "BANKS", "NIM")


def unique_keys(df: DataFrame, spec: PanelSpec, *, cluster_by_entity: bool = True, on_conflict: str = "drop") -> DataFrame:
    """One row per key: exact copies collapse, keys with differing rows are left out.

    ``conflicting_keys`` gives the rows left out.  With ``on_conflict="fail"``
    such a key fails the job; the check is part of the plan, so it costs no extra job.  With ``cluster_by_entity`` the rows
    are hash-partitioned by the entity first, which also serves the panel
    windows that follow.
    """
    if on_conflict not in ("fail", "drop"):
        raise ValueError("on_conflict must be 'fail' or 'drop'")
    rest = [c for c in df.columns if c not in spec.keys]
    if cluster_by_entity:
        df = df.repartition(spec.entity)
    if not rest:
        return df.dropDuplicates(spec.keys)
    grouped = df.groupBy(*spec.keys).agg(F.min(F.struct(*rest)).alias("_lo"), F.max(F.struct(*rest)).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    if on_conflict == "drop":
        kept = grouped.filter(same)
    else:
        message = F.concat(F.lit("conflicting rows share the key ("), F.col(spec.entity).cast("string"), F.lit(", "),
                           F.col(spec.period).cast("string"), F.lit(")"))
        kept = grouped.filter(F.when(~same, F.raise_error(message)).otherwise(F.lit(True)))
    return kept.select(*spec.keys, *[F.col(f"_lo.{c}").alias(c) for c in rest])


def conflicting_keys(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """The distinct rows of keys whose rows differ, for review."""
    rest = [c for c in df.columns if c not in spec.keys]
    distinct = df.distinct()
    counts = distinct.groupBy(*spec.keys).agg(F.count(F.lit(1)).alias("_versions")).filter(F.col("_versions") > 1)
    return distinct.join(counts, spec.keys, "left_semi").select(*spec.keys, *rest)


def derive_panel(df: DataFrame, spec: PanelSpec = PanelSpec(), measures: Sequence[str] = GROWTH_MEASURES,
                 quantile: float = 0.2) -> DataFrame:
    """Add ROA, lags, changes, growth rates, the tail label and severity.

    Input: one row per key with NETINC and ASSET present.  'Previous' is the
    entity's previous row by period, across gaps.  Growth is NULL when the
    lagged value is 0 or missing.  ``bad_year`` is 1 when DROA lies strictly
    below the entity's linearly interpolated ``quantile`` of DROA.
    """
    w = spec.ordered()
    present = [m for m in measures if m in df.columns]
    roa = ratio("NETINC", "ASSET")
    base = df.withColumn("ROA", roa)
    lagged = [
        F.lag("ROA", 1).over(w).alias("ROA_L1"),
        (F.col("ROA") - F.lag("ROA", 1).over(w)).alias("DROA"),
        (F.lag("ROA", 1).over(w) - F.lag("ROA", 2).over(w)).alias("DROA_L1"),
    ]
    for m in present:
        lagged.append(F.lag(m, 1).over(w).alias(f"{m}_L1"))
    step = base.select("*", *lagged)
    growth = [finite_or_null(F.try_divide(F.col(m) - F.col(f"{m}_L1"), F.col(f"{m}_L1"))).alias(f"D{m}")
              for m in present]
    step = step.select("*", *growth)
    labelled = group_quantile(step, spec, "DROA", quantile, "_q")
    labelled = tail_label(labelled, spec, "DROA", F.col("_q"))
    labelled = labelled.withColumn("severity", severity(F.col("DROA")))
    order = list(df.columns) + ["ROA", "ROA_L1", "DROA", "DROA_L1"]
    for m in present:
        order += [f"{m}_L1", f"D{m}"]
    order += ["bad_year", "severity"]
    return labelled.select(*order)


def group_quantile(df: DataFrame, spec: PanelSpec, col: str, q: float, name: str = "_q") -> DataFrame:
    """Attach the entity's linearly interpolated ``q`` quantile of non-null ``col`` to each row."""
    return df.withColumn(name, F.percentile(F.col(col), F.lit(q)).over(spec.whole()))


def severity(delta: Column) -> Column:
    """``-delta`` for a fall, 0.0 (never -0.0) otherwise, NULL with ``delta``."""
    return F.when(delta < 0, -delta).when(delta >= 0, F.lit(0.0))


def tail_label(df: DataFrame, spec: PanelSpec, value: str, threshold: Column, name: str = "bad_year") -> DataFrame:
    """``name`` = 1 when ``value`` lies strictly below ``threshold``, else 0 (NULL gives 0)."""
    return df.withColumn(name, F.when(F.col(value) < threshold, F.lit(1)).otherwise(F.lit(0)))


def period_window(df: DataFrame, period: str, lo: int | None, hi: int | None) -> DataFrame:
    """Rows with ``period`` in ``[lo, hi]`` (either bound may be open)."""
    c = F.col(period)
    if lo is not None:
        df = df.filter(c >= lo)
    if hi is not None:
        df = df.filter(c <= hi)
    return df
