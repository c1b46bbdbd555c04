"""Table-level jobs over the relay servers' pipe-separated log (table ``pipe_lines``).

Relay lines are ``user|team|score|timestamp_ms|readable_time|platform``: the same parser with
separator ``|`` and six fields. Old five-field and comma-separated lines are rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import parse as P
from tallyspark.plans import jobs, landing
from tallyspark.session import job_dir, run_dir
from tallyspark.sources.lines import read_table, read_text
from tallyspark.sources.sinks import write_text

SEP = "|"
NUM_FIELDS = 6


def relay_lines(spark: SparkSession, root: str) -> DataFrame:
    """The relay log's raw lines."""
    return read_table(spark, root, "pipe_lines").select("line")


def parse_pipe_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of every valid relay line."""
    return P.parse_events(relay_lines(spark, root), SEP, NUM_FIELDS)


def parse_pipe_errors(spark: SparkSession, root: str) -> DataFrame:
    """One row per parse error of the relay log: ``line, reason``."""
    return P.parse_errors(relay_lines(spark, root), SEP, NUM_FIELDS)


def parse_pipe_error_count(spark: SparkSession, root: str) -> DataFrame:
    """The relay log's parse-error counter and rejected-line count."""
    return P.parse_error_count(relay_lines(spark, root), SEP, NUM_FIELDS)


def ingest_pipe_log(spark: SparkSession, root: str) -> DataFrame:
    """Land the relay log as typed events plus quarantine and counters; return the events."""
    out = job_dir(spark, "ingest_pipe_log", root)
    landed = landing.land_lines(relay_lines(spark, root), out, sep=SEP, num_fields=NUM_FIELDS)
    return landed.events.select(*P.EVENT_COLUMNS)


def user_score_pipe(spark: SparkSession, root: str) -> DataFrame:
    """The user job over the relay log, report written to a run folder."""
    out = f"{run_dir(spark, 'user_score_pipe')}/report"
    return jobs.run_user_score(relay_lines(spark, root), out, sep=SEP, num_fields=NUM_FIELDS).totals


def hourly_team_score_pipe(spark: SparkSession, root: str) -> DataFrame:
    """The one-minute team job over the relay log."""
    return jobs.run_team_score(relay_lines(spark, root), sep=SEP, num_fields=NUM_FIELDS).totals


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the relay lines to a new text folder and return that folder read back."""
    out = f"{run_dir(spark, 'write_text')}/lines"
    write_text(relay_lines(spark, root), out)
    return read_text(spark, out)
