"""Table-level jobs over the game servers' typed event export (table ``game_events``).

The events are already typed, so these are the score jobs without parsing: values are used as
stored, with no trimming or case folding, and a null team is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators.parse import EVENT_COLUMNS
from tallyspark.operators.scores import key_scores, sum_scores, windowed_sum_scores
from tallyspark.operators.timing import filter_after, filter_between, fixed_windows, with_event_time
from tallyspark.plans.jobs import TEAM_WINDOW_COLUMNS
from tallyspark.sources.lines import read_table

# One analysed week: after 2026-03-04 23:59:59.999 and before 2026-03-12 00:00 UTC.
WEEK_START_MS = 1772668799999
WEEK_STOP_MS = 1773273600000


def game_events(spark: SparkSession, root: str) -> DataFrame:
    """The typed events: ``user_name, team_name, score, timestamp_ms``."""
    return read_table(spark, root, "game_events").select(*EVENT_COLUMNS)


def key_scores_user(spark: SparkSession, root: str) -> DataFrame:
    """Each event's user name paired with its score."""
    return key_scores(game_events(spark, root), "user")


def key_scores_team(spark: SparkSession, root: str) -> DataFrame:
    """Each event's team name (null stays null) paired with its score."""
    return key_scores(game_events(spark, root), "team")


def filter_after_start(spark: SparkSession, root: str) -> DataFrame:
    """Events strictly after 1 ms, the team job's default start bound."""
    return filter_after(game_events(spark, root), 1)


def filter_week(spark: SparkSession, root: str) -> DataFrame:
    """Events strictly inside the analysed week."""
    return filter_between(game_events(spark, root), WEEK_START_MS, WEEK_STOP_MS)


def typed_user_score(spark: SparkSession, root: str) -> DataFrame:
    """All-time total score per user, values as stored."""
    return sum_scores(game_events(spark, root), "user")


def typed_team_score(spark: SparkSession, root: str) -> DataFrame:
    """All-time total score per team; events without a team form one group."""
    return sum_scores(game_events(spark, root), "team")


def typed_hourly_team_score(spark: SparkSession, root: str) -> DataFrame:
    """One-minute team totals after the start bound."""
    events = filter_after(game_events(spark, root), 1)
    return windowed_sum_scores(fixed_windows(events, "1 minute"), "team").select(*TEAM_WINDOW_COLUMNS)


def event_times(spark: SparkSession, root: str) -> DataFrame:
    """Every event with its ``event_time``."""
    return with_event_time(game_events(spark, root))


def minute_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every event with its one-minute window bounds."""
    return fixed_windows(game_events(spark, root), "1 minute")
