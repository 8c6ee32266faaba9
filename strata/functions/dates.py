"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_sunday0(c) -> Column:
    """Day of week with Sunday = 0 ... Saturday = 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def ingest_timestamp(c) -> Column:
    """Landing time text such as 2025-01-02T07:45:44+00:00 as a zone-less
    timestamp: cut at '+', 'T' to space; the offset is dropped, not applied."""
    text = F.regexp_replace(F.substring_index(_col(c), "+", 1), "T", " ")
    return text.try_cast("timestamp_ntz")


def parse_local_timestamp(c) -> Column:
    """Local timestamp text ('yyyy-MM-dd HH:mm:ss', or with a 'T') as
    timestamp_ntz; unreadable text gives null.  No time zone is involved."""
    return _col(c).try_cast("timestamp_ntz")


def epoch_to_timestamp_ntz(c) -> Column:
    """Epoch seconds as a UTC wall-clock timestamp_ntz, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _col(c).cast("bigint"), epoch)


def timestamp_ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a datetime or ISO text."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value) -> Column:
    text = value.isoformat() if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("date")
