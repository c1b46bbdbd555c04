"""Parsing raw score lines into typed events, with rejects and error counts.

A good line is ``user,team,score,timestamp_ms,readable_time``: exactly ``num_fields`` fields
split at every ``sep`` (no quoting, empty fields kept). Fields 1 and 2 are trimmed of Unicode
white space and may be empty; fields 3 and 4, trimmed, must be signed base-10 integers that fit
64 bits. Remaining fields must exist but are never read. Each line is judged on its own, so the
result does not depend on order or partitioning.

Errors are counted per line: a wrong field count is one error and nothing else is checked;
otherwise a bad score and a bad timestamp are one error each, so a line may carry two.

All of this is built-in expressions in two projections (:func:`annotate_lines`). Every
operator below reuses it, and Catalyst prunes whatever columns a caller does not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import split_fields, strict_long, trim_ws

EVENT_COLUMNS = ["user_name", "team_name", "score", "timestamp_ms"]

# Reason codes of a rejected line, in the order they are reported.
FIELD_COUNT = "field_count"
BAD_SCORE = "bad_score"
BAD_TIMESTAMP = "bad_timestamp"
REASONS = [FIELD_COUNT, BAD_SCORE, BAD_TIMESTAMP]

_ADDED = {*EVENT_COLUMNS, "_fields_ok", "bad_fields", "bad_score", "bad_timestamp", "errors"}


def check_format(sep: str, num_fields: int) -> None:
    """Reject formats the parser cannot read: an empty separator or fewer than four fields."""
    if not sep:
        raise ValueError("the field separator must not be empty")
    if num_fields < 4:
        raise ValueError(f"a score line has at least 4 fields, got num_fields={num_fields}")


def annotate_lines(lines: DataFrame, sep: str = ",", num_fields: int = 5) -> DataFrame:
    """Every input row with its parse: the event fields plus the error bookkeeping.

    Adds ``user_name``, ``team_name``, ``score``, ``timestamp_ms`` (meaningful only for valid
    lines), ``bad_fields``, ``bad_score``, ``bad_timestamp`` (booleans) and ``errors`` (int, 0 for
    a valid line). A null line counts as a wrong field count.
    """
    check_format(sep, num_fields)
    # Input columns named like the parse's outputs are replaced by the parse.
    lines = lines.drop(*[c for c in lines.columns if c in _ADDED and c != "line"])
    tokens = split_fields(F.col("line"), sep)
    # Two projections: the first splits and parses each field once, the second derives the
    # error flags from the parsed columns instead of repeating the number parsing.
    fields = lines.select(
        "*",
        F.coalesce(F.size(tokens) == F.lit(num_fields), F.lit(False)).alias("_fields_ok"),
        trim_ws(F.get(tokens, 0)).alias("user_name"),
        trim_ws(F.get(tokens, 1)).alias("team_name"),
        strict_long(trim_ws(F.get(tokens, 2))).alias("score"),
        strict_long(trim_ws(F.get(tokens, 3))).alias("timestamp_ms"),
    )
    fields_ok = F.col("_fields_ok")
    bad_score = fields_ok & F.col("score").isNull()
    bad_ts = fields_ok & F.col("timestamp_ms").isNull()
    errors = F.when(~fields_ok, F.lit(1)).otherwise(bad_score.cast("int") + bad_ts.cast("int"))
    return fields.select(
        *[F.col(c) for c in fields.columns if c != "_fields_ok"],
        (~fields_ok).alias("bad_fields"),
        bad_score.alias("bad_score"),
        bad_ts.alias("bad_timestamp"),
        errors.alias("errors"),
    )


def reasons_column() -> Column:
    """The reasons of an annotated row as ``array<string>``, in report order; empty when valid.

    A field-count error stands alone; otherwise a bad score comes before a bad timestamp. Written
    as a choice between constant arrays so that it stays in generated code.
    """
    def reasons(*names: str) -> Column:
        return F.array(*[F.lit(n) for n in names]).cast("array<string>")

    bad_score, bad_ts = F.col("bad_score"), F.col("bad_timestamp")
    return (
        F.when(F.col("bad_fields"), reasons(FIELD_COUNT))
        .when(bad_score & bad_ts, reasons(BAD_SCORE, BAD_TIMESTAMP))
        .when(bad_score, reasons(BAD_SCORE))
        .when(bad_ts, reasons(BAD_TIMESTAMP))
        .otherwise(reasons())
    )


def rows_where(parsed: DataFrame, condition: Column, columns: Sequence[str | Column]) -> DataFrame:
    """Rows of an annotated frame that meet ``condition``, as ``columns``; the parse runs once.

    A plain ``where`` would be pushed below the parse projection by the optimizer and evaluate
    the parse again for its predicate (a filter shares no subexpressions with a projection).
    Emitting each row as an array of zero or one struct keeps one projection that computes every
    field once; later filters on the result stay above it.
    """
    return parsed.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def parse_events(lines: DataFrame, sep: str = ",", num_fields: int = 5, keep: Sequence[str] = ()) -> DataFrame:
    """Valid lines as typed events ``user_name, team_name, score, timestamp_ms``.

    Invalid lines are dropped; repeats stay. ``keep`` names input columns (such as ``log_file``
    and ``line_no``) carried in front of the event columns.
    """
    parsed = annotate_lines(lines, sep, num_fields)
    return rows_where(parsed, F.col("errors") == 0, [*keep, *EVENT_COLUMNS])


def parse_errors(lines: DataFrame, sep: str = ",", num_fields: int = 5) -> DataFrame:
    """One row ``line, reason`` per parse error, in place of one log message per error.

    A valid line has no reasons and so yields no row.
    """
    parsed = annotate_lines(lines, sep, num_fields)
    return parsed.select("line", F.explode(reasons_column()).alias("reason"))


def rejected_lines(lines: DataFrame, sep: str = ",", num_fields: int = 5, keep: Sequence[str] = ()) -> DataFrame:
    """Quarantine rows: each rejected input row once, with ``line`` and all its ``reasons``."""
    parsed = annotate_lines(lines, sep, num_fields)
    return rows_where(parsed, F.col("errors") > 0, [*keep, "line", reasons_column().alias("reasons")])


def error_counters():
    """Aggregate columns over annotated rows: ``parse_errors`` and ``rejected_lines``, 0 when empty."""
    return [
        F.coalesce(F.sum("errors"), F.lit(0)).cast("long").alias("parse_errors"),
        F.count_if(F.col("errors") > 0).alias("rejected_lines"),
    ]


def parse_error_count(lines: DataFrame, sep: str = ",", num_fields: int = 5) -> DataFrame:
    """One row: ``parse_errors`` (the job counter, errors not lines) and ``rejected_lines``."""
    return annotate_lines(lines, sep, num_fields).agg(*error_counters())
