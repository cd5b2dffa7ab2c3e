"""UTC timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def parse_timestamp(text: str | Column) -> Column:
    """Parse a UTC timestamp such as ``2024-12-01 00:00:00.25``. A ``str`` is a literal, not a column name."""
    return F.concat(F.lit(text), F.lit("Z")).cast("timestamp")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in UTC as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, which round-trips through ``parse_timestamp``."""
    seconds = _to_utc_ntz(floor_timestamp(timestamp, timedelta(seconds=1))).cast(
        "string"
    )
    fraction = F.pmod(F.unix_micros(timestamp), F.lit(1_000_000)).cast("string")
    return F.concat(seconds, F.lit("."), F.lpad(fraction, 6, "0"))


def shift_timestamp(timestamp: Column, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp, treating every day as 24 hours."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def floor_timestamp(timestamp: Column, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return _to_utc_ntz(timestamp).cast("date")


def _to_utc_ntz(timestamp: Column) -> Column:
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
