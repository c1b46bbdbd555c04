"""Every table-level job against its reference SQL run by DuckDB on the same tables."""

import pytest

from tallyspark.plans import (
    history, history_sql, players, players_sql, relay_log, relay_log_sql, score_log, score_log_sql, typed_events, typed_events_sql,
)

from tests.conftest import assert_same_rows, duck

CASES = [
    (score_log.parse_events, score_log_sql.PARSED_EVENTS_SQL),
    (score_log.parse_errors, score_log_sql.PARSE_ERRORS_SQL),
    (score_log.parse_error_count, score_log_sql.PARSE_ERROR_COUNT_SQL),
    (score_log.rejected_lines, score_log_sql.REJECTED_LINES_SQL),
    (score_log.line_accounting, score_log_sql.LINE_ACCOUNTING_SQL),
    (score_log.parse_errors_by_file, score_log_sql.ERRORS_BY_FILE_SQL),
    (score_log.parse_error_reasons, score_log_sql.ERRORS_BY_REASON_SQL),
    (score_log.batch_stragglers, score_log_sql.STRAGGLERS_BY_DAY_SQL),
    (score_log.unwindowable_events, score_log_sql.UNWINDOWABLE_EVENTS_SQL),
    (score_log.receipt_delay_by_day, score_log_sql.RECEIPT_DELAYS_SQL),
    (score_log.duplicate_deliveries, score_log_sql.DUPLICATE_DELIVERIES_SQL),
    (score_log.ingest_score_log, score_log_sql.INGESTED_EVENTS_SQL),
    (score_log.nightly_score_batch, score_log_sql.NIGHTLY_SUMMARY_SQL),
    (score_log.user_score, score_log_sql.USER_TOTALS_SQL),
    (score_log.user_score_report, score_log_sql.USER_REPORT_SQL),
    (score_log.user_score_report_single_file, score_log_sql.USER_REPORT_SQL),
    (score_log.hourly_team_score, score_log_sql.TEAM_MINUTE_TOTALS_SQL),
    (score_log.hourly_team_score_report, score_log_sql.TEAM_MINUTE_REPORT_SQL),
    (score_log.hourly_team_score_1h, score_log_sql.TEAM_HOUR_TOTALS_SQL),
    (score_log.team_score_1d, score_log_sql.TEAM_DAY_TOTALS_SQL),
    (score_log.windowed_user_score_1h, score_log_sql.USER_HOUR_TOTALS_SQL),
    (score_log.daily_user_score, score_log_sql.DAY_USER_TOTALS_SQL),
    (score_log.daily_team_score, score_log_sql.DAY_TEAM_HOUR_TOTALS_SQL),
    (score_log.trace_stage_parsed, score_log_sql.PARSED_TRACE_SQL),
    (score_log.head_events, score_log_sql.FIRST_EVENTS_SQL),
    (score_log.top_users, score_log_sql.TOP_USERS_SQL),
    (score_log.top_teams, score_log_sql.TOP_TEAMS_SQL),
    (typed_events.key_scores_user, typed_events_sql.USER_KEYED_SCORES_SQL),
    (typed_events.key_scores_team, typed_events_sql.TEAM_KEYED_SCORES_SQL),
    (typed_events.filter_after_start, typed_events_sql.AFTER_START_SQL),
    (typed_events.filter_week, typed_events_sql.WEEK_EVENTS_SQL),
    (typed_events.typed_user_score, typed_events_sql.TYPED_USER_TOTALS_SQL),
    (typed_events.typed_team_score, typed_events_sql.TYPED_TEAM_TOTALS_SQL),
    (typed_events.typed_hourly_team_score, typed_events_sql.TYPED_TEAM_MINUTE_TOTALS_SQL),
    (typed_events.event_times, typed_events_sql.EVENT_TIMES_SQL),
    (typed_events.minute_windows, typed_events_sql.MINUTE_WINDOWS_SQL),
    (relay_log.parse_pipe_events, relay_log_sql.RELAY_EVENTS_SQL),
    (relay_log.parse_pipe_errors, relay_log_sql.RELAY_ERRORS_SQL),
    (relay_log.parse_pipe_error_count, relay_log_sql.RELAY_ERROR_COUNT_SQL),
    (relay_log.ingest_pipe_log, relay_log_sql.RELAY_EVENTS_SQL),
    (relay_log.user_score_pipe, relay_log_sql.RELAY_USER_TOTALS_SQL),
    (relay_log.hourly_team_score_pipe, relay_log_sql.RELAY_TEAM_MINUTE_TOTALS_SQL),
    (relay_log.export_lines, relay_log_sql.RELAY_LINES_SQL),
    (players.user_sessions, players_sql.USER_SESSIONS_SQL),
    (players.team_score_without_suspects, players_sql.TEAM_TOTALS_WITHOUT_SUSPECTS_SQL),
    (players.all_feeds_user_score, players_sql.ALL_FEEDS_USER_TOTALS_SQL),
    (history.team_milestones, history_sql.TEAM_MILESTONES_SQL),
    (history.credit_teamless_events, history_sql.CREDITED_TEAMS_SQL),
    (history.player_standings, history_sql.PLAYER_STANDINGS_SQL),
    (history.player_retention, history_sql.PLAYER_RETENTION_SQL),
    (score_log.recover_rejected_lines, score_log_sql.RECOVERED_LINES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, duck(root)


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    root, con = tables
    assert_same_rows(job(spark, root), con, sql)


def test_head_unordered_is_a_sample_of_events(spark, tables):
    root, con = tables
    from tests.conftest import bag

    got = bag(score_log.head_unordered(spark, root).collect())
    events = bag(con.execute(score_log_sql.PARSED_EVENTS_SQL).fetchall())
    assert sum(got.values()) == min(10, sum(events.values()))
    assert not (got - events)


def test_team_trace_stages(spark, tables):
    root, con = tables
    counts = {r.stage: r.n for r in score_log.trace_team_job(spark, root).groupBy("stage").count().withColumnRenamed("count", "n").collect()}
    events = con.execute(score_log_sql.PARSED_EVENTS_SQL).fetchall()
    assert counts["parsed"] == len(events)
    assert counts["timestamped"] == sum(1 for e in events if e[3] > 1)
    assert counts["windowed"] == sum(1 for e in events if 1 < e[3] <= 253402300799999)
    n_windows = len(con.execute(score_log_sql.TEAM_MINUTE_TOTALS_SQL).fetchall())
    assert counts["summed"] == counts["formatted"] == n_windows
