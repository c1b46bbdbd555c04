"""Reference SQL (DuckDB dialect) for the jobs about what happened over time."""

from __future__ import annotations

from tallyspark.plans.score_log_sql import events_sql, parsed_lines_sql

_LINES = f"WITH {parsed_lines_sql('score_lines')} SELECT * FROM checked WHERE errors = 0"

TEAM_MILESTONES_SQL = f"""
WITH running AS (
  SELECT team_name, received_at, log_file, line_no, row_number() OVER o AS n, sum(score) OVER (o ROWS UNBOUNDED PRECEDING) AS total
  FROM ({_LINES}) WINDOW o AS (PARTITION BY team_name ORDER BY received_at, log_file, line_no)
), marked AS (
  SELECT *, greatest(0, coalesce(max(total) OVER (PARTITION BY team_name ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS top
  FROM running
)
SELECT team_name, (total // 1000 * 1000)::BIGINT AS milestone, received_at, total::BIGINT AS total_score
FROM marked WHERE total >= 1000 AND total // 1000 > top // 1000"""

CREDITED_TEAMS_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER () AS n FROM game_events
), found AS (
  SELECT n, arg_max(l.team_name, (l.timestamp_ms, l.received_at, l.log_file, l.line_no)) AS team
  FROM numbered e JOIN ({_LINES}) l ON l.user_name = e.user_name
   AND l.timestamp_ms > 1 AND l.timestamp_ms <= e.timestamp_ms AND e.timestamp_ms <= 253402300799999
  WHERE e.team_name IS NULL AND l.team_name <> '' GROUP BY n
)
SELECT user_name, team_name, score, timestamp_ms, coalesce(team_name, team) AS credited_team FROM numbered LEFT JOIN found USING (n)"""


ALL_FEEDS_SQL = f"""SELECT user_name, timestamp_ms FROM ({events_sql()})
UNION ALL SELECT user_name, timestamp_ms FROM ({events_sql("pipe_lines", "|", 6)})
UNION ALL SELECT user_name, timestamp_ms FROM game_events"""

EXACT_ACTIVE_PLAYERS_SQL = f"""
WITH hours AS (
  SELECT DISTINCT user_name, timestamp_ms // 3600000 AS hour FROM ({ALL_FEEDS_SQL}) WHERE timestamp_ms > 1 AND timestamp_ms <= 253402300799999
)
SELECT h.hour * 3600000 AS hour_start_ms, count(DISTINCT user_name) FILTER (WHERE e.hour = h.hour) AS players_1h,
       count(DISTINCT user_name) FILTER (WHERE e.hour > h.hour - 24) AS players_24h, count(DISTINCT user_name) AS players_168h
FROM (SELECT DISTINCT hour FROM hours) h JOIN hours e ON e.hour BETWEEN h.hour - 167 AND h.hour GROUP BY h.hour"""

PLAYER_RETENTION_SQL = f"""
WITH days AS (
  SELECT DISTINCT user_name, timestamp_ms // 86400000 AS day FROM ({ALL_FEEDS_SQL})
  WHERE timestamp_ms > 1772236799999 AND timestamp_ms < 1773619200000
), starts AS (
  SELECT user_name, min(day) AS start FROM days GROUP BY user_name
), grid AS (
  SELECT start, count(*) AS players, unnest(range(0, 1773619200000 // 86400000 - start)) AS day_no FROM starts GROUP BY start
), came AS (
  SELECT start, day - start AS day_no, count(*) AS returned FROM days JOIN starts USING (user_name) GROUP BY ALL
)
SELECT DATE '1970-01-01' + start::INTEGER AS start_day, day_no, players, coalesce(returned, 0) AS returned
FROM grid LEFT JOIN came USING (start, day_no)"""

PLAYER_STANDINGS_SQL = f"""
WITH scored AS (
  SELECT substr(log_file, 11, 10) AS log_day, user_name, sum(score) AS score FROM ({_LINES})
  WHERE starts_with(log_file, 'scores/dt=') AND substr(log_file, 21, 1) = '/' AND try_cast(substr(log_file, 11, 10) AS DATE) IS NOT NULL
  GROUP BY ALL
), totals AS (
  SELECT d.log_day, user_name, sum(score)::BIGINT AS total_score
  FROM (SELECT DISTINCT log_day FROM scored) d JOIN scored s ON s.log_day <= d.log_day GROUP BY ALL
), ranks AS (
  SELECT *, rank() OVER (PARTITION BY log_day ORDER BY total_score DESC) AS rank FROM totals
)
SELECT *, lag(rank) OVER (PARTITION BY user_name ORDER BY log_day) - rank AS places_gained FROM ranks"""
