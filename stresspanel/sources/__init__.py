"""Table scans and sinks."""

from stresspanel.sources.tables import (
    read_table,
    scan_call_reports,
    scan_csv,
    scan_headlines,
    scan_labelled_csv,
    scan_labelled_phrases,
    scan_listings,
    scan_regions,
    scan_state_summary,
)
from stresspanel.sources.sinks import sink_csv, sink_parquet

__all__ = [
    "read_table",
    "scan_call_reports",
    "scan_csv",
    "scan_headlines",
    "scan_labelled_csv",
    "scan_labelled_phrases",
    "scan_listings",
    "scan_regions",
    "scan_state_summary",
    "sink_csv",
    "sink_parquet",
]
