"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast.
BROADCAST_ROWS = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when a bounded count shows it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Larger tables are joined
    as they are and adaptive execution picks the strategy from runtime sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
