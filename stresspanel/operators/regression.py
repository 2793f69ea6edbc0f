"""Per-group simple regressions and correlations as SQL aggregates.

``corr`` raises on a constant column under ANSI mode, so the correlation is
built from the regression moments with a guard instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sensitivity_columns(y: str, x: str, suffix: str | None = None) -> list[Column]:
    """beta_<x>, corr_<x> and n_<x>: slope and Pearson correlation of ``y`` on ``x``.

    Computed over rows where both are present; slope and correlation are NULL
    when either side is constant or there are fewer than two pairs.
    """
    name = suffix or x
    yc, xc = F.col(y), F.col(x)
    n = F.regr_count(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    sxy = F.regr_sxy(yc, xc)
    ok = (n >= 2) & (sxx > 0) & (syy > 0)
    return [
        F.when(ok, F.try_divide(sxy, sxx)).alias(f"beta_{name}"),
        F.when(ok, F.try_divide(sxy, F.sqrt(sxx * syy))).alias(f"corr_{name}"),
        n.cast("bigint").alias(f"n_{name}"),
    ]
