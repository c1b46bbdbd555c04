"""Column expressions shared by the operators: text cleaning, strict integer parsing, event-time arithmetic."""

from tallyspark.functions.text import WHITESPACE, split_fields, strict_long, trim_ws
from tallyspark.functions.timecols import (
    EVENT_TIME_MAX_MS,
    EVENT_TIME_MIN_MS,
    duration_ms,
    event_time,
    in_event_range,
    window_start_ms,
)

__all__ = [
    "WHITESPACE",
    "EVENT_TIME_MAX_MS",
    "EVENT_TIME_MIN_MS",
    "duration_ms",
    "event_time",
    "in_event_range",
    "split_fields",
    "strict_long",
    "trim_ws",
    "window_start_ms",
]
