"""How players play: sessions of activity, and users who score far above the rest of an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.scores import checked_sum

# Exact sums of 64-bit scores, and of such sums.
_WIDE = "decimal(28,0)"


def user_sessions(events: DataFrame, gap_ms: int = 300_000) -> DataFrame:
    """Each user's sessions; a new one starts where more than ``gap_ms`` lie between two events.

    Columns: ``user_name, session_start_ms, session_end_ms, events, total_score``. Events that fall
    in the same ``gap_ms`` of time are of one session, so they are merged before the shuffle: what
    is sorted for a user grows with the time played, not with the number of events.
    """
    slot = F.col("timestamp_ms") - F.pmod("timestamp_ms", F.lit(gap_ms))
    slots = events.groupBy("user_name", slot.alias("slot")).agg(
        F.min("timestamp_ms").alias("first_ms"),
        F.max("timestamp_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("score").cast("decimal(20,0)")).cast(_WIDE).alias("score"),
    )
    by_time = Window.partitionBy("user_name").orderBy("slot")
    starts = F.coalesce(F.col("first_ms") - F.lag("last_ms").over(by_time) > gap_ms, F.lit(True))
    return (
        slots.withColumn("starts", starts.cast("long"))
        .withColumn("session", F.sum("starts").over(by_time))
        .groupBy("user_name", "session")
        .agg(
            F.min("first_ms").alias("session_start_ms"),
            F.max("last_ms").alias("session_end_ms"),
            F.sum("events").alias("events"),
            checked_sum("score").alias("total_score"),
        )
        .drop("session")
    )


def window_user_teams(windowed: DataFrame) -> DataFrame:
    """Exact sums per window, user and team: ``window_start_ms, window_end_ms, user_name, team_name, score``."""
    return (
        windowed.where(F.col("window_start_ms").isNotNull())
        .groupBy("window_start_ms", "window_end_ms", "user_name", "team_name")
        .agg(F.sum(F.col("score").cast("decimal(20,0)")).cast(_WIDE).alias("score"))
    )


def suspect_users(sums: DataFrame, times_mean: int = 10) -> DataFrame:
    """Users whose total in a window exceeds ``times_mean`` times the mean of its users.

    Takes the result of :func:`window_user_teams`; columns ``window_start_ms, user_name,
    total_score``. Windows whose mean isn't positive have no suspects.
    """
    users = sums.groupBy("window_start_ms", "user_name").agg(F.sum("score").cast(_WIDE).alias("total"))
    means = users.groupBy("window_start_ms").agg(F.sum("total").alias("all"), F.count(F.lit(1)).alias("users"))
    # Compared without dividing, so that nothing is rounded.
    above = F.col("total") * F.col("users").cast("decimal(9,0)") > F.col("all") * F.lit(times_mean).cast("decimal(4,0)")
    return (
        users.join(means, "window_start_ms").where((F.col("all") > 0) & above)
        .select("window_start_ms", "user_name", F.col("total").cast("long").alias("total_score"))
    )


def team_scores_without(sums: DataFrame, suspects: DataFrame) -> DataFrame:
    """Team totals per window, with the scores of that window's ``suspects`` in a column of their own."""
    marked = sums.join(suspects.select("window_start_ms", "user_name", F.lit(True).alias("suspect")), ["window_start_ms", "user_name"], "left")
    zero = F.lit(0).cast(_WIDE)
    return (
        marked.withColumn("fair", F.when(F.col("suspect"), zero).otherwise(F.col("score")))
        .withColumn("unfair", F.when(F.col("suspect"), F.col("score")).otherwise(zero))
        .groupBy("window_start_ms", "window_end_ms", "team_name")
        .agg(checked_sum("fair").alias("total_score"), checked_sum("unfair").alias("suspect_score"))
    )
