"""Event-time columns built from raw epoch numbers.

All conversions are integer arithmetic on epoch values, so results do not
depend on the session time zone: a timestamp is an instant, and a calendar day
at a fixed UTC offset is ``floor((seconds + offset) / 86400)`` days after
1970-01-01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_S = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_seconds(c: Column | str) -> Column:
    """Epoch seconds (bigint) to a timestamp."""
    return F.timestamp_seconds(_col(c))


def from_epoch_millis(c: Column | str) -> Column:
    """Epoch milliseconds (bigint) to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_col(c))


def epoch_millis(ts: Column | str) -> Column:
    """A timestamp back to epoch milliseconds (bigint)."""
    return F.unix_millis(_col(ts))


def _epoch_seconds_of(ts: Column | str) -> Column:
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000))


def day_at_offset(ts: Column | str, offset_hours: int) -> Column:
    """Calendar date of an instant at a fixed offset from UTC (``+8`` for UTC+8)."""
    seconds = _epoch_seconds_of(ts) + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(seconds / F.lit(_DAY_S)).cast("int"))


def utc_day(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return day_at_offset(ts, 0)
