"""Publication dates written as text by the news sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, optionally with ' HH:MM:SS' or 'THH:MM:SS', optionally followed
# by an offset +-HH:MM or Z.  No offset means UTC.
DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}))?(Z|[+-]\d{2}:\d{2})?\z"


def published_at(col: Column | str) -> Column:
    """The instant written in ``col``; NULL for null, empty, other text or impossible dates."""
    c = F.col(col) if isinstance(col, str) else col
    # The pattern is tested once; in a text that fits it, every part has its place.
    timed = F.substring(c, 11, 1).isin(" ", "T")
    clock = F.when(timed, F.substring(c, 12, 8)).otherwise("00:00:00")
    offset = F.when(timed, F.substring(c, 20, 6)).otherwise(F.substring(c, 11, 6))
    text = F.concat(F.substring(c, 1, 10), F.lit(" "), clock, F.when(F.length(offset) < 6, "+00:00").otherwise(offset))
    return F.when(c.rlike(DATE_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def utc_wall_clock(ts: Column) -> Column:
    """``ts`` as a zone-less timestamp of the UTC wall clock, whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_year(ts: Column) -> Column:
    """Calendar year of ``ts`` in UTC."""
    return F.year(utc_wall_clock(ts))


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.to_date(utc_wall_clock(ts))
