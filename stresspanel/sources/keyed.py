"""Tables with one row per key that later batches are merged into.

Rows are divided into parts by a hash of their key, so a batch replaces only the parts
that its keys fall into, and all others stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = 32


def path_exists(spark: SparkSession, path: str) -> bool:
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(there)


def replace_parts(rows: DataFrame, path: str) -> None:
    """Write ``rows`` in place of the parts that they belong to; the others stay."""
    rows.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)


class KeyedTable:
    """The table in ``folder``, with one row for each value of ``keys``.

    ``merge(new, old)`` returns one row per key from rows of a batch and the table's
    rows with keys of the same parts (None at first); merging a batch again must
    change nothing.  ``totals``, if given, reduces rows to sums, which are
    kept per part in a small table of their own.

    Merged rows are complete in a folder beside the table before any part is replaced.  A
    run that dies in between is finished when the table is opened again, so no row is lost.
    The number of ``parts`` is fixed once the table exists; a part should fit into a task.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], merge: Callable[[DataFrame, DataFrame | None], DataFrame],
                 totals: Callable[[DataFrame], list] | None = None, total_keys: Sequence[str] = (), parts: int = PARTS) -> None:
        self.spark, self.keys, self.merge, self.parts = spark, list(keys), merge, parts
        self.total, self.total_keys = totals, list(total_keys)
        self.path, self.staged, self.sums = (f"{folder.rstrip('/')}/{name}" for name in ("table", "merged", "totals"))
        if path_exists(spark, f"{self.staged}/_SUCCESS"):
            self._put_in_place()

    def _put_in_place(self) -> None:
        rows = self.spark.read.parquet(self.staged)
        replace_parts(rows, self.path)
        if self.total:
            replace_parts(rows.groupBy("part", *self.total_keys).agg(*self.total(rows)), self.sums)

    def upsert(self, batch: DataFrame) -> None:
        """Merge ``batch`` into the table."""
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        batch = batch.persist()
        touched = [row[0] for row in batch.select(part).distinct().collect()]  # at most one number per part
        if touched:
            old = self.spark.read.parquet(self.path).where(F.col("part").isin(touched)).drop("part") if path_exists(self.spark, self.path) else None
            self.merge(batch, old).withColumn("part", part).write.mode("overwrite").parquet(self.staged)
            self._put_in_place()
        batch.unpersist()

    def read(self) -> DataFrame | None:
        """The current rows; None before the first batch."""
        return self.spark.read.parquet(self.path).drop("part") if path_exists(self.spark, self.path) else None

    def read_totals(self) -> DataFrame | None:
        """Sums of each part by ``total_keys``; those of all parts add up to the table's."""
        return self.spark.read.parquet(self.sums).drop("part") if path_exists(self.spark, self.sums) else None
