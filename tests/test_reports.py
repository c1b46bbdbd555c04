"""Report lines, previews, leaderboards and stage traces."""

import json

import pytest

from tallyspark.operators.reports import format_team_scores, format_user_scores, head, top_k, trace_stage


def test_report_lines(spark):
    users = spark.createDataFrame(
        [("ünï cødé", -5), ("", 0), ("a b", 9223372036854775807)], "user_name string, total_score long"
    )
    assert sorted(r.line for r in format_user_scores(users).collect()) == [
        "user: , total_score: 0",
        "user: a b, total_score: 9223372036854775807",
        "user: ünï cødé, total_score: -5",
    ]
    teams = spark.createDataFrame(
        [(-60000, 0, "t", 3)], "window_start_ms long, window_end_ms long, team_name string, total_score long"
    )
    assert [r.line for r in format_team_scores(teams).collect()] == ["start: -60000, team: t, total_score: 3"]


def test_head_and_top_k(spark):
    totals = spark.createDataFrame(
        [("b", 5), ("a", 5), ("c", 7), ("d", 1)], "user_name string, total_score long"
    )
    assert [tuple(r) for r in top_k(totals, "user_name", 3).collect()] == [("c", 7), ("a", 5), ("b", 5)]
    assert [r.user_name for r in head(totals, 2, ["user_name"]).collect()] == ["a", "b"]
    assert head(totals, 0).count() == 0
    assert head(totals, 10).count() == 4
    with pytest.raises(ValueError):
        head(totals, -1)


def test_trace_is_compact_json_in_column_order(spark):
    # Made-up event with characters that need escaping in JSON.
    events = spark.createDataFrame(
        [('q"\\\t\x01é', "t", 1, 2)], "user_name string, team_name string, score long, timestamp_ms long"
    )
    row = trace_stage(events, "parsed").first()
    assert row.stage == "parsed"
    assert row.record == '{"user_name":"q\\"\\\\\\t\\u0001é","team_name":"t","score":1,"timestamp_ms":2}'
    assert json.loads(row.record) == {"user_name": 'q"\\\t\x01é', "team_name": "t", "score": 1, "timestamp_ms": 2}


def test_receipt_delay_buckets(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from tallyspark.operators.quality import receipt_delays

    received = dt.datetime(2026, 3, 9, 12, 0, 0)
    r_ms = int(received.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    delays = [-1, 0, 59_999, 60_000, 3_599_999, 3_600_000, 86_399_999, 86_400_000, 172_799_999, 172_800_000]
    lines = [f"u,t,1,{r_ms - d},x" for d in delays] + ["u,t,1,9223372036854775807,x", "junk"]
    log = spark.createDataFrame(
        [("scores/dt=2026-03-09/c.log", i, line) for i, line in enumerate(lines)],
        "log_file string, line_no long, line string",
    ).withColumn("received_at", F.lit(received).cast("timestamp_ntz").cast("timestamp"))
    row = receipt_delays(log).first().asDict()
    assert row == {
        "log_day": "2026-03-09",
        "events": 11,
        "ahead": 1,
        "within_minute": 2,
        "within_hour": 2,
        "within_day": 2,
        "within_two_days": 2,
        "later": 1,
        "unwindowable": 1,
        "max_delay_ms": 172_800_000,
    }
