"""Reference SQL (DuckDB dialect) for the jobs about players."""

from __future__ import annotations

from tallyspark.plans.score_log_sql import events_sql, window_start_sql

_KEPT = f"SELECT * FROM ({events_sql()}) WHERE timestamp_ms > 1 AND timestamp_ms <= 253402300799999"

USER_SESSIONS_SQL = f"""
WITH marked AS (
  SELECT *, coalesce(timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY user_name ORDER BY timestamp_ms) > 300000, true) AS starts
  FROM ({_KEPT})
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_name ORDER BY timestamp_ms) AS session FROM marked
)
SELECT user_name, min(timestamp_ms) AS session_start_ms, max(timestamp_ms) AS session_end_ms,
       count(*) AS events, sum(score)::BIGINT AS total_score
FROM numbered GROUP BY user_name, session"""

TEAM_TOTALS_WITHOUT_SUSPECTS_SQL = f"""
WITH kept AS (
  SELECT *, {window_start_sql("timestamp_ms", 3_600_000)} AS start FROM ({_KEPT})
), users AS (
  SELECT start, user_name, sum(score) AS total FROM kept GROUP BY ALL
), means AS (
  SELECT start, sum(total) AS everything, count(*) AS users FROM users GROUP BY start
), judged AS (
  SELECT start, user_name, everything > 0 AND total * users > 10 * everything AS suspect FROM users JOIN means USING (start)
)
SELECT start AS window_start_ms, start + 3600000 AS window_end_ms, team_name,
       sum(CASE WHEN suspect THEN 0 ELSE score END)::BIGINT AS total_score,
       sum(CASE WHEN suspect THEN score ELSE 0 END)::BIGINT AS suspect_score
FROM kept JOIN judged USING (start, user_name) GROUP BY start, team_name"""

ALL_FEEDS_USER_TOTALS_SQL = f"""
WITH feeds AS (
  SELECT user_name, score AS c, 0 AS r, 0 AS s FROM ({events_sql()})
  UNION ALL SELECT user_name, 0, score, 0 FROM ({events_sql("pipe_lines", "|", 6)})
  UNION ALL SELECT user_name, 0, 0, coalesce(score, 0) FROM game_events
)
SELECT user_name, sum(c)::BIGINT AS collector_score, sum(r)::BIGINT AS relay_score, sum(s)::BIGINT AS server_score,
       (sum(c) + sum(r) + sum(s))::BIGINT AS total_score
FROM feeds GROUP BY user_name"""
