"""Table-level jobs about players: sessions, suspected bots, and standings over all score feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.timecols import in_event_range
from tallyspark.operators import play
from tallyspark.operators.scores import checked_sum
from tallyspark.operators.timing import filter_after, fixed_windows
from tallyspark.plans import relay_log, score_log
from tallyspark.session import run_dir
from tallyspark.sources.lines import read_table


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of play per user in the score log, ended by more than five minutes without events."""
    events = filter_after(score_log.parse_events(spark, root), 1)
    return play.user_sessions(events.where(in_event_range(F.col("timestamp_ms"))))


def team_score_without_suspects(spark: SparkSession, root: str) -> DataFrame:
    """Hourly team totals that set aside users who score over ten times the hour's mean.

    The suspects of each hour are written to a table of their own, with their totals.
    """
    out = run_dir(spark, "team_score_without_suspects")
    events = filter_after(score_log.parse_events(spark, root), 1)
    sums = play.window_user_teams(fixed_windows(events, "1 hour"))
    sums.write.parquet(f"{out}/sums")
    sums = spark.read.schema(sums.schema).parquet(f"{out}/sums")
    suspects = play.suspect_users(sums)
    suspects.write.parquet(f"{out}/suspects")
    return play.team_scores_without(sums, spark.read.schema(suspects.schema).parquet(f"{out}/suspects"))


def all_feeds_user_score(spark: SparkSession, root: str) -> DataFrame:
    """One standing per player over the collector log, the relay log and the game servers' events."""
    feeds = {
        "collector_score": score_log.parse_events(spark, root),
        "relay_score": relay_log.parse_pipe_events(spark, root),
        "server_score": read_table(spark, root, "game_events"),
    }
    # Every feed fills its own column, so one shuffle adds up all three.
    zero = F.lit(0).cast("long")
    rows = [
        events.select("user_name", *[(F.coalesce("score", zero) if name == feed else zero).alias(name) for name in feeds])
        for feed, events in feeds.items()
    ]
    sums = reduce(DataFrame.unionAll, rows).groupBy("user_name").agg(*[checked_sum(name).alias(name) for name in feeds])
    return sums.withColumn("total_score", sum((F.col(name) for name in feeds), zero))
