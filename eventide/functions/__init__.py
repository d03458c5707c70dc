"""Column expressions shared by the analyses."""

from eventide.functions.durations import to_millis
from eventide.functions.eventtime import (
    day_at_offset,
    epoch_millis,
    from_epoch_millis,
    from_epoch_seconds,
    utc_day,
)
from eventide.functions.hashing import string_hash, string_hash_position
from eventide.functions.logparse import parse_access_line

__all__ = [
    "to_millis",
    "day_at_offset",
    "epoch_millis",
    "from_epoch_millis",
    "from_epoch_seconds",
    "utc_day",
    "string_hash",
    "string_hash_position",
    "parse_access_line",
]
