"""Reference SQL (DuckDB dialect) for the typed-event jobs over ``game_events``."""

from __future__ import annotations

from tallyspark.plans.score_log_sql import IN_EVENT_RANGE, window_start_sql

_START = window_start_sql("timestamp_ms", 60_000)

USER_KEYED_SCORES_SQL = "SELECT user_name AS key, score FROM game_events"
TEAM_KEYED_SCORES_SQL = "SELECT team_name AS key, score FROM game_events"
AFTER_START_SQL = "SELECT user_name, team_name, score, timestamp_ms FROM game_events WHERE timestamp_ms > 1"
WEEK_EVENTS_SQL = """SELECT user_name, team_name, score, timestamp_ms FROM game_events
WHERE timestamp_ms > 1772668799999 AND timestamp_ms < 1773273600000"""
TYPED_USER_TOTALS_SQL = """SELECT user_name, CAST(sum(score) AS BIGINT) AS total_score
FROM game_events GROUP BY user_name"""
TYPED_TEAM_TOTALS_SQL = """SELECT team_name, CAST(sum(score) AS BIGINT) AS total_score
FROM game_events GROUP BY team_name"""
TYPED_TEAM_MINUTE_TOTALS_SQL = f"""SELECT {_START} AS window_start_ms, {_START} + 60000 AS window_end_ms, team_name,
       CAST(sum(score) AS BIGINT) AS total_score
FROM game_events WHERE timestamp_ms > 1 AND {IN_EVENT_RANGE}
GROUP BY ALL"""
EVENT_TIMES_SQL = f"""SELECT user_name, team_name, score, timestamp_ms,
       CASE WHEN {IN_EVENT_RANGE} THEN make_timestamp(timestamp_ms * 1000) END AS event_time
FROM game_events"""
MINUTE_WINDOWS_SQL = f"""SELECT user_name, team_name, score, timestamp_ms,
       CASE WHEN {IN_EVENT_RANGE} THEN {_START} END AS window_start_ms,
       CASE WHEN {IN_EVENT_RANGE} THEN {_START} + 60000 END AS window_end_ms
FROM game_events"""
