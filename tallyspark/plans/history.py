"""Table-level jobs about what happened over time: milestones, past teams, standings, players who stay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import parse, presence, running
from tallyspark.plans import relay_log, standings
from tallyspark.plans.landing import PROVENANCE, day_start_ms
from tallyspark.plans.score_log import parse_events, score_log
from tallyspark.session import job_dir
from tallyspark.sources.lines import log_day, read_table

# First and last UTC day of event times that the score feeds are analysed for.
FIRST_DAY, LAST_DAY = "2026-02-28", "2026-03-15"


def team_milestones(spark: SparkSession, root: str) -> DataFrame:
    """When each team's running total first passed each further thousand points, in order of receipt."""
    return running.team_milestones(parse.parse_events(score_log(spark, root), keep=PROVENANCE))


def credit_teamless_events(spark: SparkSession, root: str) -> DataFrame:
    """Server events with the team they count for, so that team totals miss no points.

    Events without a team count for the one their player last played for in the collector log.
    """
    lines = parse.parse_events(score_log(spark, root), keep=PROVENANCE)
    events = read_table(spark, root, "game_events").select(*parse.EVENT_COLUMNS)
    return running.credit_teams(events, lines)


def _all_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Player and time of every event of the collector log, the relay log and the game servers."""
    feeds = [parse_events(spark, root), relay_log.parse_pipe_events(spark, root), read_table(spark, root, "game_events")]
    return reduce(DataFrame.unionAll, [feed.select("user_name", "timestamp_ms") for feed in feeds])


def active_players(spark: SparkSession, root: str) -> DataFrame:
    """Estimated active players of the last hour, day and week at each hour, from stored summaries."""
    summaries = presence.hourly_players(_all_feeds(spark, root))
    path = job_dir(spark, "active_players", root)
    summaries.write.mode("overwrite").parquet(path)
    return presence.active_players(spark.read.schema(summaries.schema).parquet(path))


def player_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the players who started on a day of the analysed period came back on each later day."""
    stop = day_start_ms(LAST_DAY) + presence.DAY_MS
    return presence.player_retention(_all_feeds(spark, root), day_start_ms(FIRST_DAY) - 1, stop)


def player_standings(spark: SparkSession, root: str) -> DataFrame:
    """Every player's total and rank after each day of the log, with the places gained since the day before."""
    log = score_log(spark, root)
    day = log_day(F.col("log_file"))
    named = log.where(F.col("log_file").startswith("scores/dt=") & F.try_to_date(day, "yyyy-MM-dd").isNotNull()).select(day.alias("day"))
    days = sorted(row.day for row in named.distinct().collect())  # as many as the log has days
    return standings.update_standings(log, days, job_dir(spark, "player_standings", root))
