"""Report lines, stage traces, previews and leaderboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def format_user_scores(totals: DataFrame) -> DataFrame:
    """``user: <name>, total_score: <n>`` per row of user totals, as column ``line``."""
    return totals.select(
        F.format_string("user: %s, total_score: %d", F.col("user_name"), F.col("total_score")).alias("line")
    )


def format_team_scores(totals: DataFrame) -> DataFrame:
    """``start: <window start ms>, team: <name>, total_score: <n>`` per windowed team total."""
    return totals.select(
        F.format_string(
            "start: %d, team: %s, total_score: %d",
            F.col("window_start_ms"),
            F.col("team_name"),
            F.col("total_score"),
        ).alias("line")
    )


def trace_stage(df: DataFrame, stage: str) -> DataFrame:
    """Every row of ``df`` under a stage label: ``stage, record``, record being compact JSON.

    Keys follow the column order; strings escape quotes, backslashes and control characters.
    The trace is an ordinary table, so it can be filtered, joined or saved.
    """
    return df.select(F.lit(stage).alias("stage"), F.to_json(F.struct(*df.columns)).alias("record"))


def head(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """At most ``n`` rows; the first ``n`` in ``order_by`` when given, else any ``n``.

    With an order Spark keeps a running top-``n`` per task (TakeOrderedAndProject) instead
    of sorting the whole input.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    if order_by:
        return df.orderBy(*[F.col(c).asc() for c in order_by]).limit(n)
    return df.limit(n)


def top_k(totals: DataFrame, key: str, n: int = 10, value: str = "total_score") -> DataFrame:
    """The ``n`` rows with the highest ``value``, ties broken by ``key`` ascending (a leaderboard)."""
    return totals.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)
