"""Milestones, past teams, standings, restated totals and active players, on rows made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tallyspark.operators import presence, running
from tallyspark.plans import history, history_sql, standings
from tallyspark.plans.landing import replace_partitions, write_table
from tallyspark.plans.restatement import restate_team_scores

from tests.conftest import duck

LOG = "log_file string, line_no long, received_at timestamp, line string"
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    return spark.createDataFrame(rows, "team_name string, score long, received_at timestamp, log_file string, line_no long")


def test_milestones_match_a_plain_loop(spark):
    # One team has nearly all events; large corrections take totals back below milestones reached before.
    rng = random.Random(2)
    rows = []
    for i in range(4000):
        team = "hot" if rng.random() < 0.9 else rng.choice(["", "a", "b"])
        score = rng.choice([1, 5, 40, 40, -30, 0, 2500, -2400])
        rows.append((team, score, START + dt.timedelta(seconds=rng.randrange(7200)), f"f{i % 3}", i))
    total, top, want = defaultdict(int), defaultdict(int), set()
    for team, score, at, _, _ in sorted(rows, key=lambda r: r[2:]):
        total[team] += score
        if total[team] // 1000 > top[team] // 1000:
            want.add((team, total[team] // 1000 * 1000, at.replace(tzinfo=None), total[team]))
        top[team] = max(top[team], total[team])
    events = _events(spark, rows).repartition(6)
    for seconds in (7, 600, 86_400):
        got = [(r.team_name, r.milestone, r.received_at, r.total_score) for r in running.team_milestones(events, slice_seconds=seconds).collect()]
        got = {(team, m, at.astimezone(dt.timezone.utc).replace(tzinfo=None), t) for team, m, at, t in got}
        assert got == want


def test_credited_team_is_the_last_one_played_for(spark):
    ms = 1_772_409_600_000
    line = lambda user, team, at, n, file="f": (user, team, 1, at, START + dt.timedelta(seconds=n), file, n)
    lines = spark.createDataFrame(
        [line("u", "early", ms, 1), line("u", "", ms + 10, 2), line("u", "tied", ms + 20, 3), line("u", "later", ms + 20, 4),
         line("u", "next day", ms + 86_400_000, 5), line("v", "old", 2, 1), line("w", "absurd", 1, 1)],
        "user_name string, team_name string, score long, timestamp_ms long, received_at timestamp, log_file string, line_no long",
    )
    cases = [
        ("u", None, ms - 1, None), ("u", None, ms, "early"), ("u", None, ms + 19, "early"), ("u", None, ms + 20, "later"),
        ("u", None, ms + 80_000_000, "later"), ("u", None, ms + 90_000_000, "next day"), ("u", "own", ms, "own"),
        ("v", None, ms, "old"), ("v", None, None, None), ("v", None, 2**63 - 1, None), ("w", None, ms, None), ("x", None, ms, None),
    ] * 2
    events = spark.createDataFrame([(u, t, 3, at) for u, t, at, _ in cases], "user_name string, team_name string, score long, timestamp_ms long")
    got = running.credit_teams(events, lines).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, got), key=key) == sorted(((u, t, 3, at, team) for u, t, at, team in cases), key=key)


def test_crediting_teams_sorts_lines_by_slice_only(spark):
    # Sorting the log by player alone, to join or to aggregate it, puts a frequent player's lines into one task.
    lines = spark.createDataFrame(
        [("u", "t", 1, 5, START, "f", 1)],
        "user_name string, team_name string, score long, timestamp_ms long, received_at timestamp, log_file string, line_no long",
    )
    events = spark.createDataFrame([("u", None, 3, 9)], "user_name string, team_name string, score long, timestamp_ms long")
    plan = running.credit_teams(events, lines)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "SortAggregate" not in plan and "SortMergeJoin" not in plan


def _log(spark, days):
    rows = [(f"scores/dt={day}/c.log", i, START, f"{user},t,{score},1772409600000,x") for day, own in days.items() for i, (user, score) in enumerate(own)]
    return spark.createDataFrame(rows, LOG)


def _standings(days):
    totals, before, want = defaultdict(int), {}, set()
    for day in sorted(days):
        for user, score in days[day]:
            totals[user] += score
        if days[day]:
            ranks = {user: 1 + sum(t > total for t in totals.values()) for user, total in totals.items()}
            want |= {(day, user, totals[user], rank, before[user] - rank if user in before else None) for user, rank in ranks.items()}
            before = ranks
    return want


def test_a_corrected_day_changes_it_and_later_days_only(spark, tmp_out):
    rng = random.Random(6)
    play = lambda count: [(f"u{rng.randrange(12)}", rng.randrange(-50, 900)) for _ in range(count)]
    days = {f"2026-03-0{d}": play(9) for d in range(2, 7)}
    got = standings.update_standings(_log(spark, days), list(days), tmp_out)
    assert set(map(tuple, got.collect())) == _standings(days)
    # The files delivered anew are all that is there to read.
    for day, rows in (("2026-03-04", play(15)), ("2026-03-05", []), ("2026-03-02", play(3))):
        days[day] = rows
        got = standings.update_standings(_log(spark, {day: rows}), [day], tmp_out).collect()
        assert set(map(tuple, got)) == _standings(days) and len(got) == len(set(got))


def test_restated_days_without_events_disappear(spark, tmp_out):
    line = lambda file_day, event_ms, score: (f"hdfs://logs/scores/dt={file_day}/part-0", f"u,t,{score},{event_ms},x")
    day = 86_400_000
    first = START.timestamp() * 1000 // 1
    rows = [line("2026-03-02", int(first), 5), line("2026-03-03", int(first), 7), line("2026-03-05", int(first), 9), line("2026-03-04", int(first) + day, 1)]
    got = restate_team_scores(spark.createDataFrame(rows, "log_file string, line string"), f"{tmp_out}/totals").collect()
    assert {(r.published_score, r.restated_score) for r in got} == {(12, 21), (1, 1)}
    again = restate_team_scores(spark.createDataFrame(rows[:1], "log_file string, line string"), f"{tmp_out}/totals").collect()
    assert [(r.window_start_ms, r.published_score, r.restated_score) for r in again] == [(int(first), 5, 5)]


def test_replacing_partitions_leaves_others_alone(spark, tmp_out):
    table = lambda rows: spark.createDataFrame(rows, "n long, part string")
    read = lambda: sorted(map(tuple, spark.read.schema("n long, part string").parquet(f"{tmp_out}/t").collect()), key=str)
    replace_partitions(table([(1, "a"), (2, "b"), (3, None)]), f"{tmp_out}/t", ["part"])
    replace_partitions(table([(4, "a")]), f"{tmp_out}/t", ["part"], F.col("part").isin("a", "b"))
    assert read() == [(3, None), (4, "a")]
    replace_partitions(table([]), f"{tmp_out}/t", ["part"])
    assert read() == []


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_out):
    # All rows come from one task and belong to one partition.
    rows = spark.range(0, 300_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit("a").alias("part"))
    write_table(rows, f"{tmp_out}/t", ["part"])
    files = spark.read.parquet(f"{tmp_out}/t").groupBy("_metadata.file_name").count().collect()
    assert len(files) > 1 and sum(row[1] for row in files) == 300_000


def test_active_players_are_close_to_exact(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    want = {r[0]: r[1:] for r in duck(root).execute(history_sql.EXACT_ACTIVE_PLAYERS_SQL).fetchall()}
    got = {r[0]: r[1:] for r in history.active_players(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(abs(a - b) <= 0.05 * b for k in want for a, b in zip(got[k], want[k], strict=True))


def test_active_players_over_gaps(spark):
    # 30,000 players at hour 0, half of them again at hour 100, one with an empty name at hour 400.
    hour = presence.HOUR_MS
    early = spark.range(30_000).selectExpr("cast(id AS string) AS user_name", f"{hour}L * 500 AS timestamp_ms")
    late = spark.range(15_000).selectExpr("cast(id AS string) AS user_name", f"{hour}L * 600 + 5 AS timestamp_ms")
    last = spark.createDataFrame([("", hour * 900), ("", None), ("x", 1)], "user_name string, timestamp_ms long")
    got = presence.active_players(presence.hourly_players(early.union(late).union(last))).orderBy("hour_start_ms").collect()
    want = [(hour * 500, 30_000, 30_000, 30_000), (hour * 600, 15_000, 15_000, 30_000), (hour * 900, 1, 1, 1)]
    for row, exact in zip(got, want, strict=True):
        assert row[0] == exact[0] and all(abs(a - b) <= 0.04 * b for a, b in zip(row[1:], exact[1:]))
