"""Time filters, event time and fixed (tumbling) windows on typed events."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.timecols import duration_ms, event_time, window_start_ms


def filter_after(events: DataFrame, start_ms: int = 1) -> DataFrame:
    """Events strictly after ``start_ms`` (stragglers from an earlier batch removed).

    A null time fails the bound. On a stored column the predicate reaches the Parquet scan.
    """
    return events.where(F.col("timestamp_ms") > F.lit(start_ms))


def filter_between(events: DataFrame, start_ms: int, stop_ms: int | None = None) -> DataFrame:
    """Events strictly between ``start_ms`` and ``stop_ms`` (both exclusive); no stop when None."""
    cond = F.col("timestamp_ms") > F.lit(start_ms)
    if stop_ms is not None:
        cond = cond & (F.col("timestamp_ms") < F.lit(stop_ms))
    return events.where(cond)


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``, the UTC instant of ``timestamp_ms``; null outside years 1-9999."""
    return events.withColumn("event_time", event_time(F.col("timestamp_ms")))


def fixed_windows(events: DataFrame, duration: str | int | _dt.timedelta = "1 minute") -> DataFrame:
    """Add the epoch-aligned window ``[window_start_ms, window_end_ms)`` of each event.

    Windows are a whole number of ``duration`` after 1970-01-01 UTC, floored toward negative
    infinity. Events whose time cannot be an event time get nulls and join no window.
    """
    size = duration_ms(duration)
    start = window_start_ms(F.col("timestamp_ms"), size)
    return events.withColumn("window_start_ms", start).withColumn(
        "window_end_ms", F.col("window_start_ms") + F.lit(size)
    )


def window_bounds(windowed: DataFrame, column: str = "window") -> DataFrame:
    """Replace a Spark ``window`` struct (from ``F.window``) by ``window_start_ms, window_end_ms``."""
    cols = [c for c in windowed.columns if c != column]
    return windowed.select(
        F.unix_millis(F.col(f"{column}.start")).alias("window_start_ms"),
        F.unix_millis(F.col(f"{column}.end")).alias("window_end_ms"),
        *cols,
    )
