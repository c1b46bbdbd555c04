"""Table-level jobs over the collectors' raw score log (table ``score_lines``).

Each function takes a SparkSession and the folder holding the tables, and returns the result as
a DataFrame. Jobs that write (reports, landed tables) put their output in a fresh run folder
under the session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.timecols import in_event_range
from tallyspark.operators import parse as P
from tallyspark.operators import quality as Q
from tallyspark.operators.reports import format_team_scores, format_user_scores, head, top_k, trace_stage
from tallyspark.operators.scores import sum_scores, windowed_sum_scores
from tallyspark.operators.recovery import recovered_lines
from tallyspark.operators.timing import filter_after, fixed_windows, with_event_time
from tallyspark.plans import jobs, landing
from tallyspark.session import job_dir, run_dir
from tallyspark.sources.lines import line_source, read_log_days, read_table
from tallyspark.sources.sinks import write_text

# The receipt day that the daily jobs analyse.
ANALYSED_DAY = "2026-03-09"
HEAD_ORDER = ["timestamp_ms", "user_name", "team_name", "score"]


def score_log(spark: SparkSession, root: str) -> DataFrame:
    """The raw score log: ``log_file, line_no, received_at, line``."""
    return read_table(spark, root, "score_lines")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return line_source(score_log(spark, root)).select("line")


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of every valid line."""
    return P.parse_events(_lines(spark, root))


def parse_errors(spark: SparkSession, root: str) -> DataFrame:
    """One row per parse error: ``line, reason``."""
    return P.parse_errors(_lines(spark, root))


def parse_error_count(spark: SparkSession, root: str) -> DataFrame:
    """The parse-error counter and the number of rejected lines."""
    return P.parse_error_count(_lines(spark, root))


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rows: ``log_file, line_no, line, reasons``."""
    return P.rejected_lines(score_log(spark, root), keep=["log_file", "line_no"])


def line_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Input, valid and rejected lines and parse errors in one row."""
    return Q.line_accounting(_lines(spark, root))


def parse_errors_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Lines, valid and rejected lines and errors per collector file."""
    return Q.parse_errors_by_file(score_log(spark, root).select("log_file", "line"))


def parse_error_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Parse errors per reason."""
    return Q.parse_error_reasons(_lines(spark, root))


def batch_stragglers(spark: SparkSession, root: str) -> DataFrame:
    """Per receipt day, valid events dated before, on and after it."""
    return Q.batch_stragglers(score_log(spark, root).select("log_file", "line"))


def receipt_delay_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per receipt day, valid events bucketed by receipt delay."""
    return Q.receipt_delays(score_log(spark, root).select("log_file", "received_at", "line"))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per collector file, rows delivered twice and lines resent under another line number."""
    return Q.duplicate_deliveries(score_log(spark, root).select("log_file", "line_no", "line"))


def unwindowable_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid events after the start bound whose time falls outside years 1-9999."""
    return Q.unwindowable_events(score_log(spark, root).select("log_file", "line_no", "line"))


def ingest_score_log(spark: SparkSession, root: str) -> DataFrame:
    """Land typed events with provenance, a quarantine and counters; return the landed events."""
    out = job_dir(spark, "ingest_score_log", root)
    landed = landing.land_lines(score_log(spark, root), out, landing.PROVENANCE, by_day=True)
    return landed.events.select(*landing.PROVENANCE, *P.EVENT_COLUMNS)


def recover_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Events of lines with a wrong field count that can still be read; the others stay in quarantine."""
    out = job_dir(spark, "recover_rejected_lines", root)
    judged = recovered_lines(score_log(spark, root))
    landing.replace_partitions(judged, out, ["kind"])
    events = spark.read.schema(judged.schema).parquet(out).where(F.col("kind") == landing.EVENT)
    return events.select("log_file", "line_no", *P.EVENT_COLUMNS)


def nightly_score_batch(spark: SparkSession, root: str) -> DataFrame:
    """The nightly batch over the files received on the analysed day; returns its summary row."""
    return landing.nightly_score_batch(score_log(spark, root), ANALYSED_DAY, job_dir(spark, "nightly_score_batch", root))


def user_score(spark: SparkSession, root: str) -> DataFrame:
    """The user job: totals per user, with the text report written to a run folder."""
    out = run_dir(spark, "user_score")
    return jobs.run_user_score(_lines(spark, root), f"{out}/report").totals


def user_score_report(spark: SparkSession, root: str) -> DataFrame:
    """The user job's report lines, written as text part files and read back."""
    out = f"{run_dir(spark, 'user_score_report')}/report"
    jobs.run_user_score(_lines(spark, root), out)
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")


def user_score_report_single_file(spark: SparkSession, root: str) -> DataFrame:
    """The user job's report written as exactly one text file and read back."""
    out = f"{run_dir(spark, 'user_score_report_single_file')}/report"
    jobs.run_user_score(_lines(spark, root), out, single_file=True)
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")


def hourly_team_score(spark: SparkSession, root: str) -> DataFrame:
    """The team job: team totals per one-minute window after the start bound."""
    return jobs.run_team_score(_lines(spark, root)).totals


def hourly_team_score_report(spark: SparkSession, root: str) -> DataFrame:
    """The team job's report lines, written as a text folder and read back."""
    out = f"{run_dir(spark, 'hourly_team_score_report')}/report"
    jobs.run_team_score(_lines(spark, root), out)
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")


def hourly_team_score_1h(spark: SparkSession, root: str) -> DataFrame:
    """The team job with one-hour windows."""
    return jobs.run_team_score(_lines(spark, root), duration="1 hour").totals


def team_score_1d(spark: SparkSession, root: str) -> DataFrame:
    """The team job with one-day windows (UTC days of event time)."""
    return jobs.run_team_score(_lines(spark, root), duration="1 day").totals


def windowed_user_score_1h(spark: SparkSession, root: str) -> DataFrame:
    """Total score per user per one-hour window after the start bound."""
    events = filter_after(P.parse_events(_lines(spark, root)), 1)
    return windowed_sum_scores(fixed_windows(events, "1 hour"), "user").select(
        "window_start_ms", "window_end_ms", "user_name", "total_score"
    )


def daily_user_score(spark: SparkSession, root: str) -> DataFrame:
    """Total score per user over the lines received on the analysed day; no time filter."""
    lines = read_log_days(score_log(spark, root), [ANALYSED_DAY]).select("line")
    return jobs.user_totals(lines)


def daily_team_score(spark: SparkSession, root: str) -> DataFrame:
    """Hourly team totals of the analysed event day from its files and the next day's."""
    return landing.daily_team_score(score_log(spark, root), ANALYSED_DAY, job_dir(spark, "daily_team_score", root))


def trace_stage_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed event as JSON under the stage label ``parsed``."""
    return trace_stage(P.parse_events(_lines(spark, root)), "parsed")


def trace_team_job(spark: SparkSession, root: str) -> DataFrame:
    """Trace of the team job's five stages: parsed, timestamped, windowed, summed, formatted.

    The log is parsed once into a table of events; every stage is derived from that table.
    """
    events = f"{run_dir(spark, 'trace_team_job')}/events"
    landing.write_table(P.parse_events(_lines(spark, root)), events)
    parsed = spark.read.parquet(events)
    timestamped = with_event_time(filter_after(parsed, 1))
    windowed = fixed_windows(timestamped.where(in_event_range(F.col("timestamp_ms"))), "1 minute")
    summed = windowed_sum_scores(windowed, "team").select(*jobs.TEAM_WINDOW_COLUMNS)
    formatted = format_team_scores(summed)
    return (
        trace_stage(parsed, "parsed")
        .unionAll(trace_stage(timestamped, "timestamped"))
        .unionAll(trace_stage(windowed, "windowed"))
        .unionAll(trace_stage(summed, "summed"))
        .unionAll(trace_stage(formatted, "formatted"))
    )


def head_events(spark: SparkSession, root: str) -> DataFrame:
    """The first ten parsed events by time, then user, team and score."""
    return head(P.parse_events(_lines(spark, root)), 10, HEAD_ORDER)


def head_unordered(spark: SparkSession, root: str) -> DataFrame:
    """Any ten parsed events."""
    return head(P.parse_events(_lines(spark, root)), 10)


def top_users(spark: SparkSession, root: str) -> DataFrame:
    """The ten users with the highest all-time total."""
    return top_k(jobs.user_totals(_lines(spark, root)), "user_name", 10)


def top_teams(spark: SparkSession, root: str) -> DataFrame:
    """The ten teams with the highest all-time total."""
    return top_k(sum_scores(P.parse_events(_lines(spark, root)), "team"), "team_name", 10)
