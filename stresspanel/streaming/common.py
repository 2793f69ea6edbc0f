"""Shared plumbing of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path``: a folder that files arrive in, or a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(base, batch_id))


def read_log(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """All batches written under ``base`` (empty when nothing was written yet)."""
    try:
        return spark.read.schema(schema).parquet(base).select(*schema.fieldNames())
    except Exception as exc:  # a log with no batch yet has no folder
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def run_available(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
                  output_mode: str = "append", name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop.

    Offsets and state live in ``checkpoint``; running again resumes from
    there and only reads new input.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint) \
        .outputMode(output_mode).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
