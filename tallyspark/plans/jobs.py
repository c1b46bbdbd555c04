"""The two score jobs, end to end.

``user_totals`` and ``team_window_totals`` are pure transformations. ``run_user_score`` and
``run_team_score`` are the jobs a scheduler runs: they read the lines once, and one shuffle
produces both the totals and the parse-error counters. Rows that add to no total (rejected
lines, events outside the time bounds) are grouped under ``_counted = false`` with null keys,
so they cost one partial row per task. The aggregate is checkpointed to the shared folder,
which cuts the lineage: the report, the counters and the returned totals read the checkpoint
instead of the log, and a lost executor does not force the scan to run again.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.timecols import duration_ms, window_start_ms
from tallyspark.operators.parse import annotate_lines, error_counters, parse_events
from tallyspark.operators.reports import format_team_scores, format_user_scores
from tallyspark.operators.scores import checked_sum, sum_scores, windowed_sum_scores
from tallyspark.operators.timing import filter_between, fixed_windows
from tallyspark.session import ensure_checkpoint_dir
from tallyspark.sources.sinks import write_text

TEAM_WINDOW_COLUMNS = ["window_start_ms", "window_end_ms", "team_name", "total_score"]


@dataclass
class JobResult:
    """Outcome of a score job: totals, their report lines and the parse-error counters."""

    totals: DataFrame
    report: DataFrame
    parse_errors: int
    rejected_lines: int
    report_path: str | None = None


def user_totals(lines: DataFrame, sep: str = ",", num_fields: int = 5) -> DataFrame:
    """Total score per user over the valid lines: ``user_name, total_score``. No time filter."""
    return sum_scores(parse_events(lines, sep, num_fields), "user")


def team_window_totals(
    lines: DataFrame,
    duration: str | int | _dt.timedelta = "1 minute",
    start_ms: int = 1,
    stop_ms: int | None = None,
    sep: str = ",",
    num_fields: int = 5,
) -> DataFrame:
    """Total score per team and fixed window after the start bound (and before the stop bound).

    Columns: ``window_start_ms, window_end_ms, team_name, total_score``. Windows are one minute
    long unless ``duration`` says otherwise.
    """
    events = filter_between(parse_events(lines, sep, num_fields), start_ms, stop_ms)
    return windowed_sum_scores(fixed_windows(events, duration), "team").select(*TEAM_WINDOW_COLUMNS)


def _totals_and_counters(annotated: DataFrame, keys: list[tuple[str, Column]], counted: Column) -> DataFrame:
    """One aggregate holding the totals (``_counted``) and the error counters (the rest)."""
    counted = F.coalesce(counted, F.lit(False))
    return (
        annotated.select(
            counted.alias("_counted"),
            *[F.when(counted, expr).alias(name) for name, expr in keys],
            F.when(counted, F.col("score")).alias("score"),
            "errors",
        )
        .groupBy("_counted", *[name for name, _ in keys])
        .agg(checked_sum("score").alias("total_score"), *error_counters())
    )


def _counter_values(combined: DataFrame) -> tuple[int, int]:
    row = combined.agg(
        F.coalesce(F.sum("parse_errors"), F.lit(0)).alias("parse_errors"),
        F.coalesce(F.sum("rejected_lines"), F.lit(0)).alias("rejected_lines"),
    ).first()
    return int(row["parse_errors"]), int(row["rejected_lines"])


def run_user_score(
    lines: DataFrame,
    output: str,
    mode: str = "errorifexists",
    single_file: bool = False,
    sep: str = ",",
    num_fields: int = 5,
) -> JobResult:
    """The user job: total score per user, written as ``user: <name>, total_score: <n>`` lines.

    Refuses to run without an ``output`` folder. Fails, rather than wraps, when a total
    overflows 64 bits.
    """
    if not output:
        raise ValueError("the user job needs an output path")
    ensure_checkpoint_dir(lines.sparkSession)
    annotated = annotate_lines(lines, sep, num_fields)
    combined = _totals_and_counters(
        annotated, [("user_name", F.col("user_name"))], F.col("errors") == 0
    ).checkpoint()
    totals = combined.where(F.col("_counted")).select("user_name", "total_score")
    report = format_user_scores(totals)
    write_text(report, output, mode=mode, single_file=single_file)
    parse_errors, rejected = _counter_values(combined)
    return JobResult(totals, report, parse_errors, rejected, output)


def run_team_score(
    lines: DataFrame,
    output: str | None = None,
    duration: str | int | _dt.timedelta = "1 minute",
    start_ms: int = 1,
    stop_ms: int | None = None,
    mode: str = "errorifexists",
    sep: str = ",",
    num_fields: int = 5,
) -> JobResult:
    """The team job: total score per team per fixed window, with its report lines.

    Keeps valid events strictly after ``start_ms`` (and before ``stop_ms``); events whose time
    is outside years 1-9999 join no window. The report ``start: <ms>, team: <name>,
    total_score: <n>`` is written to ``output`` when one is given.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    size = duration_ms(duration)
    annotated = annotate_lines(lines, sep, num_fields)
    t = F.col("timestamp_ms")
    start = window_start_ms(t, size)
    counted = (F.col("errors") == 0) & (t > F.lit(start_ms)) & start.isNotNull()
    if stop_ms is not None:
        counted = counted & (t < F.lit(stop_ms))
    combined = _totals_and_counters(
        annotated, [("window_start_ms", start), ("team_name", F.col("team_name"))], counted
    ).checkpoint()
    totals = combined.where(F.col("_counted")).select(
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(size)).alias("window_end_ms"),
        "team_name",
        "total_score",
    )
    report = format_team_scores(totals)
    if output is not None:
        write_text(report, output, mode=mode)
    parse_errors, rejected = _counter_values(combined)
    return JobResult(totals, report, parse_errors, rejected, output)
