"""Keying and summing scores, over all time or per event-time window.

Sums run as Spark's two-phase hash aggregate: each task pre-aggregates its rows, so a key that
owns a large share of the data (a test bot, say) sends one partial row per task through the
shuffle rather than its raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_column(field: str) -> str:
    """Column holding the key for ``field``: exactly ``"team"`` selects the team, anything else the user."""
    return "team_name" if field == "team" else "user_name"


def key_scores(events: DataFrame, field: str) -> DataFrame:
    """Pair each event's key (team or user, see :func:`key_column`) with its score: ``key, score``."""
    return events.select(F.col(key_column(field)).alias("key"), F.col("score"))


def checked_sum(column: str = "score") -> Column:
    """Sum of a column of bigints, or of their exact sums, that fails, rather than wraps, when it leaves the 64-bit range.

    The sum is kept as a decimal and checked once at the end, so only the total itself can
    overflow, never a partial sum on the way: the result doesn't depend on the order of rows.
    """
    total = F.sum(F.col(column).cast("decimal(28,0)"))
    fits = total.between(F.lit(-(2**63)).cast("decimal(20,0)"), F.lit(2**63 - 1).cast("decimal(20,0)"))
    return F.when(~fits, F.raise_error(F.lit(f"ARITHMETIC_OVERFLOW: sum of {column} exceeds 64 bits"))).otherwise(
        total.cast("long")
    )


def sum_scores(events: DataFrame, field: str) -> DataFrame:
    """Total score per key over all time: ``user_name`` or ``team_name``, ``total_score``.

    Keys are compared exactly (case and white space matter); a null key is one group. Repeated
    events are all summed.
    """
    key = key_column(field)
    return events.groupBy(key).agg(checked_sum("score").alias("total_score"))


def windowed_sum_scores(windowed: DataFrame, field: str) -> DataFrame:
    """Total score per key and window: ``window_start_ms, window_end_ms, <key>, total_score``.

    Events without a window (null ``window_start_ms``) are left out; empty windows give no row.
    """
    key = key_column(field)
    return (
        windowed.where(F.col("window_start_ms").isNotNull())
        .groupBy("window_start_ms", "window_end_ms", key)
        .agg(checked_sum("score").alias("total_score"))
    )
