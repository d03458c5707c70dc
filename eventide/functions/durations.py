"""Duration strings such as ``"1 hour"`` or ``"100 milliseconds"`` in milliseconds."""

from __future__ import annotations

import re

_UNITS_MS = {
    "millisecond": 1,
    "ms": 1,
    "second": 1_000,
    "sec": 1_000,
    "s": 1_000,
    "minute": 60_000,
    "min": 60_000,
    "m": 60_000,
    "hour": 3_600_000,
    "h": 3_600_000,
    "day": 86_400_000,
    "d": 86_400_000,
    "week": 604_800_000,
}

_PART = re.compile(r"\s*(\d+)\s*([a-zA-Z]+)\s*")


def to_millis(duration: str | int) -> int:
    """Parse ``"10 minutes"``, ``"1 hour 30 minutes"`` or an int of milliseconds."""
    if isinstance(duration, int):
        return duration
    text = duration.strip().lower()
    total = 0
    pos = 0
    while pos < len(text):
        m = _PART.match(text, pos)
        if not m:
            raise ValueError(f"cannot read duration {duration!r}")
        unit = m.group(2)
        if unit.endswith("s") and unit[:-1] in _UNITS_MS:
            unit = unit[:-1]
        if unit not in _UNITS_MS:
            raise ValueError(f"unknown time unit {m.group(2)!r} in {duration!r}")
        total += int(m.group(1)) * _UNITS_MS[unit]
        pos = m.end()
    if total <= 0:
        raise ValueError(f"duration must be positive: {duration!r}")
    return total


def spark_interval(duration: str | int) -> str:
    """The same duration as a string Spark's ``window`` and ``withWatermark`` accept."""
    return f"{to_millis(duration)} milliseconds"
