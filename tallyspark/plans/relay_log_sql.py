"""Reference SQL (DuckDB dialect) for the relay-log jobs over ``pipe_lines``."""

from __future__ import annotations

from tallyspark.plans.score_log_sql import error_count_sql, errors_sql, events_sql, user_totals_sql, windowed_totals_sql

RELAY_EVENTS_SQL = events_sql("pipe_lines", "|", 6)
RELAY_ERRORS_SQL = errors_sql("pipe_lines", "|", 6)
RELAY_ERROR_COUNT_SQL = error_count_sql("pipe_lines", "|", 6)
RELAY_USER_TOTALS_SQL = user_totals_sql("pipe_lines", "|", 6)
RELAY_TEAM_MINUTE_TOTALS_SQL = windowed_totals_sql(60_000, table="pipe_lines", sep="|", num_fields=6)
RELAY_LINES_SQL = "SELECT unnest(string_split(line, chr(10))) AS line FROM pipe_lines"
