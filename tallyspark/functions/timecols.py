"""Event-time expressions on epoch-millisecond columns.

Windows are computed with integer arithmetic on the millisecond value; this is exact, stays in
generated code, and gives a floor toward negative infinity for times before 1970.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z: the range a
# timestamp can hold. Times outside it have no event time and fall in no window.
EVENT_TIME_MIN_MS = -62135596800000
EVENT_TIME_MAX_MS = 253402300799999

_UNIT_MS = {
    "ms": 1,
    "millisecond": 1,
    "s": 1000,
    "sec": 1000,
    "second": 1000,
    "m": 60_000,
    "min": 60_000,
    "minute": 60_000,
    "h": 3_600_000,
    "hour": 3_600_000,
    "d": 86_400_000,
    "day": 86_400_000,
    "week": 604_800_000,
}


def duration_ms(duration: str | int | _dt.timedelta) -> int:
    """Window length in milliseconds from ``"1 minute"``, ``"2 hours"``, a timedelta or an int."""
    if isinstance(duration, _dt.timedelta):
        ms = int(duration / _dt.timedelta(milliseconds=1))
    elif isinstance(duration, int):
        ms = duration
    else:
        m = re.fullmatch(r"\s*(\d+)\s*([A-Za-z]+)\s*", str(duration))
        unit = m.group(2).lower() if m else ""
        if unit not in _UNIT_MS and unit.endswith("s"):
            unit = unit[:-1]
        if unit not in _UNIT_MS:
            raise ValueError(f"cannot read window duration {duration!r}")
        ms = int(m.group(1)) * _UNIT_MS[unit]
    if ms <= 0:
        raise ValueError(f"window duration must be positive, got {duration!r}")
    return ms


def in_event_range(ts_ms: Column) -> Column:
    """True when ``ts_ms`` can be an event time (years 1 to 9999)."""
    return ts_ms.between(F.lit(EVENT_TIME_MIN_MS), F.lit(EVENT_TIME_MAX_MS))


def event_time(ts_ms: Column) -> Column:
    """UTC timestamp of ``ts_ms`` epoch milliseconds; null when out of range or null."""
    return F.when(in_event_range(ts_ms), F.timestamp_millis(ts_ms))


def window_start_ms(ts_ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ts_ms``; null when out of range."""
    return F.when(in_event_range(ts_ms), ts_ms - F.pmod(ts_ms, F.lit(size_ms).cast("long")))
