"""Table sinks.  Every write replaces earlier output at the path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stresspanel.session import scratch_path


def sink_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet, replacing earlier output.

    ``partition_by`` (for example the period column) lets later readers prune
    whole folders when they filter on it.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def sink_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as header CSV files, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
    return path


def write_side_output(df: DataFrame, out_dir: str | None, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``<out_dir>/<name>`` (a fresh shared folder when ``out_dir`` is None).

    Used for quarantines and report files that jobs produce alongside their
    result; returns ``df`` unchanged so it can be chained.
    """
    if out_dir is None:
        out_dir = scratch_path(df.sparkSession, name)
    path = f"{out_dir.rstrip('/')}/{name}"
    if fmt == "csv":
        sink_csv(df.coalesce(1), path)
    else:
        sink_parquet(df, path)
    return df
