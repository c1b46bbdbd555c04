"""Reference SQL (DuckDB dialect) for the score-log jobs, used by the tests as an independent oracle.

The statements restate each job's rules over the tables registered as views under their own
names (``score_lines``, ``pipe_lines``, ``game_events``). They parse the lines themselves with
DuckDB's own string functions, so a mistake in the Spark expressions does not carry over.
"""

from __future__ import annotations

from tallyspark.functions.text import WHITESPACE

_WS = WHITESPACE.replace("'", "''")


def parsed_lines_sql(table: str, sep: str = ",", num_fields: int = 5) -> str:
    """CTEs ending in ``checked``: every row of ``table`` with its parse and error flags."""
    sep_lit = sep.replace("'", "''")
    return f"""
split AS (
  SELECT *, string_split(line, '{sep_lit}') AS tokens FROM {table}
), fields AS (
  SELECT *, coalesce(len(tokens) = {num_fields}, false) AS fields_ok,
         trim(tokens[3], '{_WS}') AS score_text, trim(tokens[4], '{_WS}') AS ts_text
  FROM split
), typed AS (
  SELECT *, trim(tokens[1], '{_WS}') AS user_name, trim(tokens[2], '{_WS}') AS team_name,
         CASE WHEN regexp_full_match(score_text, '[+-]?[0-9]+') THEN try_cast(score_text AS BIGINT) END AS score,
         CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+') THEN try_cast(ts_text AS BIGINT) END AS timestamp_ms
  FROM fields
), checked AS (
  SELECT *, NOT fields_ok AS bad_fields,
         fields_ok AND score IS NULL AS bad_score,
         fields_ok AND timestamp_ms IS NULL AS bad_timestamp,
         CASE WHEN NOT fields_ok THEN 1
              ELSE CAST(score IS NULL AS INTEGER) + CAST(timestamp_ms IS NULL AS INTEGER) END AS errors
  FROM typed
)"""


def window_start_sql(ts: str, size_ms: int) -> str:
    """DuckDB expression: window start floored toward negative infinity (``%`` truncates)."""
    return f"({ts} - ((({ts} % {size_ms}) + {size_ms}) % {size_ms}))"


IN_EVENT_RANGE = "timestamp_ms BETWEEN -62135596800000 AND 253402300799999"


def events_sql(table: str = "score_lines", sep: str = ",", num_fields: int = 5) -> str:
    """Typed events of the valid lines of ``table``."""
    return f"""WITH {parsed_lines_sql(table, sep, num_fields)}
SELECT user_name, team_name, score, timestamp_ms FROM checked WHERE errors = 0"""


def errors_sql(table: str = "score_lines", sep: str = ",", num_fields: int = 5) -> str:
    """One row ``line, reason`` per parse error of ``table``."""
    return f"""WITH {parsed_lines_sql(table, sep, num_fields)}
SELECT line, 'field_count' AS reason FROM checked WHERE bad_fields
UNION ALL SELECT line, 'bad_score' FROM checked WHERE bad_score
UNION ALL SELECT line, 'bad_timestamp' FROM checked WHERE bad_timestamp"""


def error_count_sql(table: str = "score_lines", sep: str = ",", num_fields: int = 5) -> str:
    """The parse-error counter and rejected-line count of ``table``."""
    return f"""WITH {parsed_lines_sql(table, sep, num_fields)}
SELECT CAST(coalesce(sum(errors), 0) AS BIGINT) AS parse_errors,
       CAST(count(*) FILTER (WHERE errors > 0) AS BIGINT) AS rejected_lines
FROM checked"""


def user_totals_sql(table: str = "score_lines", sep: str = ",", num_fields: int = 5, where: str = "TRUE") -> str:
    """Total score per user over the valid lines of ``table`` that meet ``where``."""
    return f"""WITH {parsed_lines_sql(table, sep, num_fields)}
SELECT user_name, CAST(sum(score) AS BIGINT) AS total_score
FROM checked WHERE errors = 0 AND {where} GROUP BY user_name"""


def windowed_totals_sql(
    size_ms: int,
    key: str = "team_name",
    table: str = "score_lines",
    sep: str = ",",
    num_fields: int = 5,
    where: str = "timestamp_ms > 1",
) -> str:
    """Total score per ``key`` and fixed window over valid events that meet ``where``."""
    start = window_start_sql("timestamp_ms", size_ms)
    return f"""WITH {parsed_lines_sql(table, sep, num_fields)}
SELECT {start} AS window_start_ms, {start} + {size_ms} AS window_end_ms, {key},
       CAST(sum(score) AS BIGINT) AS total_score
FROM checked WHERE errors = 0 AND {where} AND {IN_EVENT_RANGE}
GROUP BY ALL"""


PARSED_EVENTS_SQL = events_sql()
PARSE_ERRORS_SQL = errors_sql()
PARSE_ERROR_COUNT_SQL = error_count_sql()

REJECTED_LINES_SQL = f"""WITH {parsed_lines_sql("score_lines")}
SELECT log_file, line_no, line,
       list_filter([CASE WHEN bad_fields THEN 'field_count' END,
                    CASE WHEN bad_score THEN 'bad_score' END,
                    CASE WHEN bad_timestamp THEN 'bad_timestamp' END], lambda r: r IS NOT NULL) AS reasons
FROM checked WHERE errors > 0"""

INGESTED_EVENTS_SQL = f"""WITH {parsed_lines_sql("score_lines")}
SELECT log_file, line_no, received_at, user_name, team_name, score, timestamp_ms
FROM checked WHERE errors = 0"""

LINE_ACCOUNTING_SQL = f"""WITH {parsed_lines_sql("score_lines")}
SELECT CAST(count(*) AS BIGINT) AS input_lines,
       CAST(count(*) FILTER (WHERE errors = 0) AS BIGINT) AS valid_lines,
       CAST(count(*) FILTER (WHERE errors > 0) AS BIGINT) AS rejected_lines,
       CAST(coalesce(sum(errors), 0) AS BIGINT) AS parse_errors
FROM checked"""

ERRORS_BY_FILE_SQL = f"""WITH {parsed_lines_sql("score_lines")}
SELECT log_file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE errors = 0) AS BIGINT) AS valid_lines,
       CAST(count(*) FILTER (WHERE errors > 0) AS BIGINT) AS rejected_lines,
       CAST(coalesce(sum(errors), 0) AS BIGINT) AS parse_errors
FROM checked GROUP BY log_file"""

ERRORS_BY_REASON_SQL = f"""SELECT reason, CAST(count(*) AS BIGINT) AS errors
FROM ({PARSE_ERRORS_SQL}) GROUP BY reason"""

STRAGGLERS_BY_DAY_SQL = f"""WITH {parsed_lines_sql("score_lines")}, dated AS (
  SELECT regexp_extract(log_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS log_day,
         CASE WHEN errors = 0 THEN timestamp_ms END AS timestamp_ms
  FROM checked
), bounded AS (
  SELECT log_day, timestamp_ms,
         CAST(epoch_ms(CAST(try_cast(log_day AS DATE) AS TIMESTAMP)) AS BIGINT) AS d
  FROM dated WHERE log_day <> ''
)
SELECT log_day,
       CAST(count(*) FILTER (WHERE timestamp_ms < d) AS BIGINT) AS events_before,
       CAST(count(*) FILTER (WHERE timestamp_ms >= d AND timestamp_ms < d + 86400000) AS BIGINT) AS events_on_day,
       CAST(count(*) FILTER (WHERE timestamp_ms >= d + 86400000) AS BIGINT) AS events_after
FROM bounded WHERE d IS NOT NULL GROUP BY log_day"""

UNWINDOWABLE_EVENTS_SQL = f"""WITH {parsed_lines_sql("score_lines")}
SELECT log_file, line_no, user_name, team_name, score, timestamp_ms
FROM checked WHERE errors = 0 AND timestamp_ms > 1 AND NOT ({IN_EVENT_RANGE})"""

USER_TOTALS_SQL = user_totals_sql()

USER_REPORT_SQL = f"""SELECT 'user: ' || user_name || ', total_score: ' || CAST(total_score AS VARCHAR) AS line
FROM ({USER_TOTALS_SQL})"""

TEAM_MINUTE_TOTALS_SQL = windowed_totals_sql(60_000)
TEAM_HOUR_TOTALS_SQL = windowed_totals_sql(3_600_000)
TEAM_DAY_TOTALS_SQL = windowed_totals_sql(86_400_000)
USER_HOUR_TOTALS_SQL = windowed_totals_sql(3_600_000, key="user_name")

TEAM_MINUTE_REPORT_SQL = f"""SELECT 'start: ' || CAST(window_start_ms AS VARCHAR) || ', team: ' || team_name
       || ', total_score: ' || CAST(total_score AS VARCHAR) AS line
FROM ({TEAM_MINUTE_TOTALS_SQL})"""

_DAY_FILES = "log_file LIKE 'scores/dt=2026-03-09/%'"

DAY_USER_TOTALS_SQL = user_totals_sql(where=_DAY_FILES)

DAY_TEAM_HOUR_TOTALS_SQL = windowed_totals_sql(
    3_600_000,
    where="(log_file LIKE 'scores/dt=2026-03-09/%' OR log_file LIKE 'scores/dt=2026-03-10/%')"
    " AND timestamp_ms > 1773014399999 AND timestamp_ms < 1773100800000",
)

NIGHTLY_SUMMARY_SQL = f"""WITH {parsed_lines_sql("score_lines")}, day AS (
  SELECT * FROM checked WHERE {_DAY_FILES}
)
SELECT CAST(count(*) AS BIGINT) AS input_lines,
       CAST(count(*) FILTER (WHERE errors = 0) AS BIGINT) AS valid_lines,
       CAST(count(*) FILTER (WHERE errors > 0) AS BIGINT) AS rejected_lines,
       CAST(coalesce(sum(errors), 0) AS BIGINT) AS parse_errors,
       CAST(count(DISTINCT user_name) FILTER (WHERE errors = 0) AS BIGINT) AS users,
       CAST(count(DISTINCT ({window_start_sql("timestamp_ms", 60_000)}, team_name))
            FILTER (WHERE errors = 0 AND timestamp_ms > 1 AND timestamp_ms <= 253402300799999) AS BIGINT)
         AS team_windows
FROM day"""

PARSED_TRACE_SQL = f"""SELECT 'parsed' AS stage,
       to_json({{'user_name': user_name, 'team_name': team_name, 'score': score, 'timestamp_ms': timestamp_ms}})
         AS record
FROM ({PARSED_EVENTS_SQL})"""

FIRST_EVENTS_SQL = f"""{PARSED_EVENTS_SQL}
ORDER BY timestamp_ms, user_name, team_name, score LIMIT 10"""

TOP_USERS_SQL = f"""{USER_TOTALS_SQL}
ORDER BY total_score DESC, user_name LIMIT 10"""

TOP_TEAMS_SQL = f"""WITH {parsed_lines_sql("score_lines")}
SELECT team_name, CAST(sum(score) AS BIGINT) AS total_score
FROM checked WHERE errors = 0 GROUP BY team_name
ORDER BY total_score DESC, team_name LIMIT 10"""

RECEIPT_DELAYS_SQL = f"""WITH {parsed_lines_sql("score_lines")}, timed AS (
  SELECT regexp_extract(log_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS log_day,
         {IN_EVENT_RANGE} AS windowable,
         CASE WHEN {IN_EVENT_RANGE} THEN epoch_us(received_at) // 1000 - timestamp_ms END AS delay
  FROM checked WHERE errors = 0
)
SELECT log_day, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS ahead,
       CAST(count(*) FILTER (WHERE delay >= 0 AND delay < 60000) AS BIGINT) AS within_minute,
       CAST(count(*) FILTER (WHERE delay >= 60000 AND delay < 3600000) AS BIGINT) AS within_hour,
       CAST(count(*) FILTER (WHERE delay >= 3600000 AND delay < 86400000) AS BIGINT) AS within_day,
       CAST(count(*) FILTER (WHERE delay >= 86400000 AND delay < 172800000) AS BIGINT) AS within_two_days,
       CAST(count(*) FILTER (WHERE delay >= 172800000) AS BIGINT) AS later,
       CAST(count(*) FILTER (WHERE NOT windowable) AS BIGINT) AS unwindowable,
       max(delay) FILTER (WHERE delay <= 30 * 86400000::BIGINT) AS max_delay_ms
FROM timed WHERE log_day <> '' GROUP BY log_day"""

DUPLICATE_DELIVERIES_SQL = f"""WITH {parsed_lines_sql("score_lines")}
SELECT log_file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT line_no) AS BIGINT) AS positions,
       CAST(count(*) - count(DISTINCT line_no) AS BIGINT) AS repeated_rows,
       CAST(count(DISTINCT line_no) - count(DISTINCT line) AS BIGINT) AS resent_lines
FROM checked WHERE errors = 0 GROUP BY log_file"""

RECOVERED_LINES_SQL = f"""WITH {parsed_lines_sql("score_lines")}, again AS (
  SELECT log_file, line_no, received_at, CASE WHEN len(tokens) > 5 THEN tokens
         WHEN len(tokens) = 1 AND len(string_split(line, ';')) >= 5 THEN string_split(line, ';') END AS parts
  FROM checked WHERE bad_fields
), typed_again AS (
  SELECT log_file, line_no, received_at, trim(parts[1], '{_WS}') AS user_name, trim(parts[2], '{_WS}') AS team_name,
         trim(parts[3], '{_WS}') AS score_text, trim(parts[4], '{_WS}') AS ts_text FROM again WHERE parts IS NOT NULL
)
SELECT log_file, line_no, user_name, team_name, try_cast(score_text AS BIGINT) AS score, try_cast(ts_text AS BIGINT) AS timestamp_ms
FROM typed_again
WHERE regexp_full_match(score_text, '[+-]?[0-9]+') AND regexp_full_match(ts_text, '[+-]?[0-9]+') AND try_cast(score_text AS BIGINT) IS NOT NULL
  AND abs(try_cast(ts_text AS BIGINT)::HUGEINT - epoch_us(received_at) // 1000) <= 172800000"""
