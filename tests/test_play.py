"""Sessions and suspected bots on a few made-up events."""

from tallyspark.operators import play

GAP = 300_000
EVENTS = "user_name string, team_name string, score long, timestamp_ms long"
BIG = 2**63 - 1


def test_a_session_ends_only_after_more_than_the_gap(spark):
    times = [GAP - 1, GAP, 2 * GAP, 3 * GAP, 4 * GAP + 1, 4 * GAP + 1]
    rows = [("ann", "t", 2, t) for t in times] + [("Ann", "t", -1, -5), ("", None, 7, 0)]
    got = play.user_sessions(spark.createDataFrame(rows, EVENTS).repartition(3)).collect()
    assert sorted(map(tuple, got)) == [
        ("", 0, 0, 1, 7), ("Ann", -5, -5, 1, -1), ("ann", GAP - 1, 3 * GAP, 4, 8), ("ann", 4 * GAP + 1, 4 * GAP + 1, 2, 4),
    ]


def test_session_totals_do_not_depend_on_order(spark):
    rows = [("ann", "t", score, t) for t, score in enumerate([BIG, BIG, -BIG])]
    assert play.user_sessions(spark.createDataFrame(rows, EVENTS)).first().total_score == BIG


def test_suspects_exceed_ten_times_the_mean(spark):
    schema = "window_start_ms long, window_end_ms long, user_name string, team_name string, score long"
    # In the first window, 11 users have a mean of 1 point, and 10 points don't exceed ten times that.
    users = [(0, 9, "bot", "a", 10), (0, 9, "u0", "a", 1)] + [(0, 9, f"u{i}", "b", 0) for i in range(1, 10)]
    more = [(10, 19, "bot", "a", 12), (10, 19, "bot", "b", 88)] + [(10, 19, f"u{i}", "b", 0) for i in range(1, 11)]
    negative = [(20, 29, "bot", "a", 5), (20, 29, "u1", "a", -9)]
    sums = play.window_user_teams(spark.createDataFrame(users + more + negative + [(None, None, "x", "a", 1)], schema))
    suspects = play.suspect_users(sums)
    assert [tuple(row) for row in suspects.collect()] == [(10, "bot", 100)]
    assert sorted(map(tuple, play.team_scores_without(sums, suspects).collect())) == [
        (0, 9, "a", 11, 0), (0, 9, "b", 0, 0), (10, 19, "a", 0, 12), (10, 19, "b", 0, 88), (20, 29, "a", -4, 0),
    ]
