"""Strict parsing of raw web-server lines.

A line is ``ip user_id - dd/MM/yyyy:HH:mm:ss +0000 METHOD url status bytes``.
It is split on every single space, keeping empty fields (two spaces give an
empty field, an empty line one empty field).  A line is valid when it has at
least seven fields and field 3 is a real calendar date-time in exactly the
layout ``dd/MM/yyyy:HH:mm:ss``, read as UTC.  Fields 2 and 4 and anything
after field 6 are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field layout of a log line (0-based): what the parser keeps.
IP_FIELD = 0
USER_FIELD = 1
TIME_FIELD = 3
METHOD_FIELD = 5
URL_FIELD = 6
MIN_FIELDS = 7

# The exact time layout: two-digit day and month, four-digit year, 24-hour clock.
TIME_LAYOUT = "dd/MM/yyyy:HH:mm:ss"
_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"

REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_TIME = "bad_time"


def split_fields(line: Column) -> Column:
    """Split on each single space, keeping empty and trailing empty fields."""
    return F.split(line, " ", -1)


def parse_time_utc(text: Column) -> Column:
    """``dd/MM/yyyy:HH:mm:ss`` read as UTC, NULL unless it is exactly that layout
    and a real date-time (31/02 or hour 24 give NULL).

    A fixed ``+0000`` offset is appended so the instant does not depend on the
    session time zone.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(TIME_LAYOUT + " Z"))
    return F.when(text.rlike(_TIME_SHAPE), parsed)


def parse_access_line(line: Column) -> Column:
    """A struct of the parsed request plus ``reason`` (NULL for a valid line)."""
    fields = split_fields(line)
    n = F.size(fields)
    ts = parse_time_utc(F.get(fields, TIME_FIELD))
    reason = (F.when(n < MIN_FIELDS, F.lit(REASON_TOO_FEW_FIELDS))
              .when(ts.isNull(), F.lit(REASON_BAD_TIME)))
    return F.struct(
        F.get(fields, IP_FIELD).alias("ip"),
        F.get(fields, USER_FIELD).alias("user_id"),
        ts.alias("ts"),
        F.get(fields, METHOD_FIELD).alias("method"),
        F.get(fields, URL_FIELD).alias("url"),
        reason.alias("reason"),
    )
