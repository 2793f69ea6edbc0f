"""Streaming upsert of bank filings into the current filings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stresspanel.plans.bank import current_filings, filings_table, parse_filings, quarantined_filings
from stresspanel.session import scratch_path
from stresspanel.sources.tables import CALL_REPORTS_SCHEMA, table_path
from stresspanel.streaming.common import read_stream, run_available, write_batch


def upsert_call_reports(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The current table by (CERT, YEAR) after all filings that have arrived.

    Each micro-batch is merged into the parts of the table that it touches;
    neither a replayed batch nor the order of batches changes the result.
    """
    stream = parse_filings(read_stream(spark, source, CALL_REPORTS_SCHEMA, files_per_trigger))
    table = filings_table(spark, f"{out_dir}/current")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(quarantined_filings(batch), f"{out_dir}/quarantine", batch_id)
        table.upsert(batch.where("YEAR IS NOT NULL"))
        batch.unpersist()

    run_available(stream, f"{out_dir}/checkpoint", handle)
    return current_filings(table)


def stream_call_report_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current filings table kept up to date from the streamed call_reports table."""
    return upsert_call_reports(spark, table_path(data_dir, "call_reports"), out_dir or scratch_path(spark, "upsert"))
