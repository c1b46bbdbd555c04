"""Data-quality reports over a raw score log: accounting, errors by file and reason, stragglers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.timecols import in_event_range
from tallyspark.operators.parse import (
    BAD_SCORE,
    BAD_TIMESTAMP,
    FIELD_COUNT,
    annotate_lines,
    error_counters,
    rows_where,
)
from tallyspark.sources.lines import log_day

_DAY_MS = 86_400_000


def _line_counters():
    return [
        F.count(F.lit(1)).alias("input_lines"),
        F.count_if(F.col("errors") == 0).alias("valid_lines"),
        *error_counters(),
    ]


def line_accounting(lines: DataFrame, sep: str = ",", num_fields: int = 5) -> DataFrame:
    """One row reconciling the log: ``input_lines, valid_lines, rejected_lines, parse_errors``."""
    return annotate_lines(lines, sep, num_fields).agg(*_line_counters()).select(
        "input_lines", "valid_lines", "rejected_lines", "parse_errors"
    )


def parse_errors_by_file(score_log: DataFrame, sep: str = ",", num_fields: int = 5) -> DataFrame:
    """Per collector file: ``log_file, lines, valid_lines, rejected_lines, parse_errors``."""
    return (
        annotate_lines(score_log, sep, num_fields)
        .groupBy("log_file")
        .agg(*_line_counters())
        .select(
            "log_file",
            F.col("input_lines").alias("lines"),
            "valid_lines",
            "rejected_lines",
            "parse_errors",
        )
    )


def parse_error_reasons(lines: DataFrame, sep: str = ",", num_fields: int = 5) -> DataFrame:
    """Errors per reason: ``reason, errors``, reasons without errors left out.

    Counted in one global aggregate and then turned into rows, so no row is exploded or
    shuffled by reason.
    """
    counts = annotate_lines(lines, sep, num_fields).agg(
        F.count_if("bad_fields").alias(FIELD_COUNT),
        F.count_if("bad_score").alias(BAD_SCORE),
        F.count_if("bad_timestamp").alias(BAD_TIMESTAMP),
    )
    return (
        counts.unpivot([], [FIELD_COUNT, BAD_SCORE, BAD_TIMESTAMP], "reason", "errors")
        .where(F.col("errors") > 0)
    )


def batch_stragglers(score_log: DataFrame, sep: str = ",", num_fields: int = 5) -> DataFrame:
    """Per receipt day: valid events dated before, on and after that UTC day; zeros if all are rejects.

    ``log_day`` is the ``dt=YYYY-MM-DD`` folder of ``log_file``; rows without one are left out.
    """
    day = log_day(F.col("log_file"))
    start = F.unix_date(F.try_to_date(day, "yyyy-MM-dd")).cast("long") * F.lit(_DAY_MS)
    # Rejected lines have no time here, so every day with lines gets its row; the parse runs once.
    t = F.when(F.col("errors") == 0, F.col("timestamp_ms"))
    return (
        annotate_lines(score_log, sep, num_fields)
        .where(start.isNotNull())
        .select(day.alias("log_day"), (t < start).alias("before"), (t >= start + F.lit(_DAY_MS)).alias("after"))
        .groupBy("log_day")
        .agg(
            F.count_if("before").alias("events_before"),
            F.count_if(~F.col("before") & ~F.col("after")).alias("events_on_day"),
            F.count_if("after").alias("events_after"),
        )
    )


def unwindowable_events(
    score_log: DataFrame, start_ms: int = 1, sep: str = ",", num_fields: int = 5
) -> DataFrame:
    """Valid events after ``start_ms`` whose time cannot be an event time (outside years 1-9999).

    These pass the team job's start bound but join no window; this lists them with their file
    position so they can be traced to a collector.
    """
    parsed = annotate_lines(score_log, sep, num_fields)
    t = F.col("timestamp_ms")
    return rows_where(
        parsed,
        (F.col("errors") == 0) & (t > F.lit(start_ms)) & ~in_event_range(t),
        ["log_file", "line_no", "user_name", "team_name", "score", "timestamp_ms"],
    )


# Upper bounds (exclusive, in ms) of the receipt-delay buckets: a minute, an hour, a day, two days.
DELAY_BUCKETS = [("within_minute", 60_000), ("within_hour", 3_600_000), ("within_day", 86_400_000),
                 ("within_two_days", 172_800_000)]
# Longer delays are no delays: such event times are faults of a clock or a format.
LONGEST_DELAY_MS = 30 * 86_400_000


def receipt_delays(score_log: DataFrame, sep: str = ",", num_fields: int = 5) -> DataFrame:
    """Per receipt day, valid events by how long after their event time they were received.

    Columns: ``log_day, events, ahead`` (event time after receipt: a clock running ahead), one
    count per bucket of :data:`DELAY_BUCKETS` (each counts delays from the previous bound up to
    its own), ``later`` (two days or more), ``unwindowable`` (no valid event time) and
    ``max_delay_ms``, the largest delay of up to 30 days: seconds taken for milliseconds and other
    absurd times would hide it otherwise. It tells how long a watermark must wait and how many later days' files a
    daily batch must read to see a day's events.
    """
    parsed = annotate_lines(score_log, sep, num_fields)
    t = F.col("timestamp_ms")
    events = rows_where(
        parsed,
        F.col("errors") == 0,
        [log_day(F.col("log_file")).alias("log_day"), F.unix_millis(F.col("received_at")).alias("received_ms"),
         "timestamp_ms"],
    ).where(F.col("log_day").isNotNull())
    windowable = in_event_range(t)
    delay = F.when(windowable, F.col("received_ms") - t)
    counts = [F.count(F.lit(1)).alias("events"), F.count_if(delay < 0).alias("ahead")]
    low = 0
    for name, high in DELAY_BUCKETS:
        counts.append(F.count_if((delay >= low) & (delay < high)).alias(name))
        low = high
    counts += [
        F.count_if(delay >= low).alias("later"),
        F.count_if(~windowable).alias("unwindowable"),
        F.max(F.when(delay <= LONGEST_DELAY_MS, delay)).alias("max_delay_ms"),
    ]
    return events.groupBy("log_day").agg(*counts)


def duplicate_deliveries(score_log: DataFrame, sep: str = ",", num_fields: int = 5) -> DataFrame:
    """Per collector file: how many of its valid lines were delivered more than once.

    Columns: ``log_file, lines`` (valid rows), ``positions`` (distinct ``line_no``),
    ``repeated_rows`` (extra copies of rows delivered twice: equal file and line number),
    ``resent_lines`` (positions whose exact text already appears at another line number of the
    same file). The score jobs never deduplicate, so these are the rows by which their totals
    count events twice; rejected lines add to no total and are left out.

    Only a digest of each text is shuffled. Rows are first grouped by position, a key no value can
    dominate; positions are then counted per text, a count that pre-aggregates in each task.
    """
    valid = rows_where(
        annotate_lines(score_log, sep, num_fields),
        F.col("errors") == 0,
        ["log_file", "line_no", F.unhex(F.sha2("line", 256)).alias("text")],
    )
    positions = valid.groupBy("log_file", "line_no", "text").agg(F.count(F.lit(1)).alias("copies"))
    per_text = positions.groupBy("log_file", "text").agg(
        F.count(F.lit(1)).alias("positions"), F.sum("copies").alias("rows")
    )
    return (
        per_text.groupBy("log_file")
        .agg(
            F.sum("rows").alias("lines"),
            F.sum("positions").alias("positions"),
            F.count(F.lit(1)).alias("texts"),
        )
        .select(
            "log_file",
            "lines",
            "positions",
            (F.col("lines") - F.col("positions")).alias("repeated_rows"),
            (F.col("positions") - F.col("texts")).alias("resent_lines"),
        )
    )
