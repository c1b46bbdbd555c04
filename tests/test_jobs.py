"""The jobs that write: reports, landing runs, daily batches; reruns replace instead of doubling."""

import os

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import jobs, landing
from tallyspark.sources.lines import line_source, read_text
from tallyspark.sources.sinks import write_text

from tests.test_parse import EDGE_LINES, USER_JOB_LINES


def data_files(folder):
    return [f for f in os.listdir(folder) if not f.startswith((".", "_"))]


def test_user_job_writes_report(spark, tmp_out):
    lines = line_source(USER_JOB_LINES, spark=spark)
    out = f"{tmp_out}/report"
    result = jobs.run_user_score(lines, out)
    assert (result.parse_errors, result.rejected_lines) == (1, 1)
    written = sorted(r.line for r in read_text(spark, out).collect())
    assert written == [
        "user: user0_AzureBilby, total_score: 8",
        "user: user2_AsparagusPig, total_score: 20",
        "user: user9_AzureBilby, total_score: 5",
        "user: user9_BattleshipGreyPossum, total_score: 14",
    ]
    assert sorted(result.totals.collect()) == sorted(
        [("user0_AzureBilby", 8), ("user2_AsparagusPig", 20), ("user9_AzureBilby", 5), ("user9_BattleshipGreyPossum", 14)]
    )


def test_user_job_refuses_missing_or_existing_output(spark, tmp_out):
    lines = line_source(USER_JOB_LINES, spark=spark)
    with pytest.raises(ValueError):
        jobs.run_user_score(lines, "")
    out = f"{tmp_out}/report"
    jobs.run_user_score(lines, out)
    with pytest.raises(Exception, match="already exists"):
        jobs.run_user_score(lines, out)
    # An overwrite rerun leaves only the new report.
    jobs.run_user_score(line_source(["z,t,1,2,x"], spark=spark), out, mode="overwrite")
    assert [r.line for r in read_text(spark, out).collect()] == ["user: z, total_score: 1"]


def test_single_file_report(spark, tmp_out):
    lines = line_source([f"u{i},t,{i},60000,x" for i in range(50)], spark=spark).repartition(5)
    out = f"{tmp_out}/one"
    jobs.run_user_score(lines, out, single_file=True)
    files = data_files(out)
    assert len(files) == 1
    text = open(os.path.join(out, files[0]), encoding="utf-8").read()
    assert text.endswith("\n") and len(text.splitlines()) == 50


def test_team_job_counters_and_report(spark, tmp_out):
    lines = line_source([line for line, _ in EDGE_LINES], spark=spark)
    result = jobs.run_team_score(lines, f"{tmp_out}/team")
    assert (result.parse_errors, result.rejected_lines) == (11, 9)
    assert sorted(r.line for r in read_text(spark, f"{tmp_out}/team").collect()) == [
        "start: 0, team: t1, total_score: 1",
        "start: 120000, team: t1, total_score: -2",
        "start: 60000, team: , total_score: 3",
        "start: 60000, team: t1, total_score: 12",
    ]


def test_text_round_trip(spark, tmp_out):
    # Made-up lines: empty, carriage returns, non-ASCII and white space at the ends.
    values = ["", "a\r", "\rb", "ünï cødé", " x ", "a\r\r", "same", "same"]
    out = f"{tmp_out}/text"
    write_text(spark.createDataFrame([(v,) for v in values], "line string"), out)
    assert sorted(r.line for r in read_text(spark, out).collect()) == sorted(values)
    with pytest.raises(ValueError):
        write_text(spark.createDataFrame([("a",)], "line string"), "")
    with pytest.raises(Exception, match="already exists"):
        write_text(spark.createDataFrame([("a",)], "line string"), out)
    write_text(spark.createDataFrame([("b",)], "line string"), out, mode="append")
    assert read_text(spark, out).count() == len(values) + 1
    write_text(spark.createDataFrame([("c",)], "line string"), out, mode="overwrite")
    assert [r.line for r in read_text(spark, out).collect()] == ["c"]


def _score_log(spark, rows):
    return spark.createDataFrame(
        rows, "log_file string, line_no long, received_at timestamp, line string"
    ).withColumn("received_at", F.to_timestamp(F.lit("2026-03-09 12:00:00")))


LOG_ROWS = [
    ("scores/dt=2026-03-09/c-00.log", 1, None, "a,t1,5,1773050000000,x"),
    ("scores/dt=2026-03-09/c-00.log", 2, None, "junk"),
    ("scores/dt=2026-03-09/c-00.log", 2, None, "junk"),
    ("scores/dt=2026-03-09/c-00.log", 3, None, "b,t2,7,1772900000000,x"),
    ("scores/dt=2026-03-10/c-00.log", 1, None, "a,t1,3,1773099000000,x"),
    ("scores/dt=2026-03-10/c-00.log", 2, None, "c,t1,1,1773101000000,x"),
    ("scores/dt=2026-03-08/c-00.log", 1, None, "d,t1,100,1773020000000,x"),
]


def test_landing_rerun_replaces(spark, tmp_out):
    log = _score_log(spark, LOG_ROWS)
    root = f"{tmp_out}/landed"
    first = landing.land_lines(log, root, landing.PROVENANCE, by_day=True)
    assert (first.input_lines, first.valid_lines, first.rejected_lines, first.parse_errors) == (7, 5, 2, 2)
    assert first.events.count() == 5
    landing.land_lines(log, root, landing.PROVENANCE, by_day=True)
    events = spark.read.parquet(f"{root}/landed/kind=event")
    assert events.count() == 5
    quarantine = spark.read.parquet(f"{root}/landed/kind=rejected").collect()
    assert [(r.line_no, list(r.reasons)) for r in quarantine] == [(2, ["field_count"]), (2, ["field_count"])]


def test_nightly_batch_and_rerun(spark, tmp_out):
    log = _score_log(spark, LOG_ROWS)
    root = f"{tmp_out}/nightly"
    for _ in range(2):
        summary = landing.nightly_score_batch(log, "2026-03-09", root).collect()
    assert [r.asDict() for r in summary] == [
        {"input_lines": 4, "valid_lines": 2, "rejected_lines": 2, "parse_errors": 2, "users": 2, "team_windows": 2}
    ]
    assert spark.read.parquet(f"{root}/landed/kind=event").count() == 2
    assert sorted(r.value for r in spark.read.text(f"{root}/reports/user_score/dt=2026-03-09").collect()) == [
        "user: a, total_score: 5",
        "user: b, total_score: 7",
    ]


def test_daily_team_score_partition(spark, tmp_out):
    log = _score_log(spark, LOG_ROWS)
    table = f"{tmp_out}/daily"
    for _ in range(2):
        rows = landing.daily_team_score(log, "2026-03-09", table).collect()
    # Events of 2026-03-09 from that day's and the next day's files; other days' files are ignored.
    assert sorted((r.window_start_ms, r.team_name, r.total_score) for r in rows) == [
        (1773050400000 - 3_600_000, "t1", 5),
        (1773097200000, "t1", 3),
    ]
    assert spark.read.parquet(table).count() == 2


def test_window_bounds_agree_with_fixed_windows(spark):
    from tallyspark.operators.timing import fixed_windows, window_bounds, with_event_time

    events = spark.createDataFrame(
        [("a", "t", 1, 60000), ("a", "t", 1, 119999), ("b", "u", 2, -1), ("c", "u", 3, 1447719060000)],
        "user_name string, team_name string, score long, timestamp_ms long",
    )
    by_spark = window_bounds(with_event_time(events).withColumn("window", F.window("event_time", "1 minute")))
    by_arithmetic = fixed_windows(events, "1 minute")
    got = sorted((r.timestamp_ms, r.window_start_ms, r.window_end_ms) for r in by_spark.collect())
    want = sorted((r.timestamp_ms, r.window_start_ms, r.window_end_ms) for r in by_arithmetic.collect())
    assert got == want
    assert (-1, -60000, 0) in got


def test_daily_jobs_on_day_folders(spark, tmp_out):
    from tallyspark.sources.lines import read_log_folders

    # Made-up collector files in the log's folder layout.
    for day, lines in {
        "2026-03-09": ["a,t1,5,1773050000000,x", "junk"],
        "2026-03-10": ["a,t1,3,1773099000000,x\r"],
        "2026-03-11": ["z,t9,100,1773050000000,x"],
    }.items():
        os.makedirs(f"{tmp_out}/scores/dt={day}")
        with open(f"{tmp_out}/scores/dt={day}/collector-00-000.log", "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    lines = read_log_folders(spark, f"{tmp_out}/scores", ["2026-03-09", "2026-03-10"])
    assert lines.count() == 3
    assert {r.log_file.split("/dt=")[1][:10] for r in lines.collect()} == {"2026-03-09", "2026-03-10"}
    totals = jobs.team_window_totals(lines, "1 hour", start_ms=1773014399999, stop_ms=1773100800000)
    assert sorted((r.team_name, r.total_score) for r in totals.collect()) == [("t1", 3), ("t1", 5)]


def test_landing_reruns_with_changed_input(spark, tmp_out):
    root, day = f"{tmp_out}/landed", "scores/dt=2026-03-09/c-00.log"
    good, bad = (day, 1, None, "a,t1,5,1773050000000,x"), (day, 2, None, "junk")
    # Made-up days: mixed, corrected, all rejected, empty, and good again.
    for rows, valid, rejected in ([good, bad], 1, 1), ([good], 1, 0), ([bad], 0, 1), ([], 0, 0), ([good], 1, 0):
        result = landing.land_lines(_score_log(spark, rows), root, landing.PROVENANCE, by_day=True, days=["2026-03-09"])
        assert (result.input_lines, result.valid_lines, result.rejected_lines) == (len(rows), valid, rejected)
        assert (result.events.count(), result.quarantine.count()) == (valid, rejected)


def test_landing_one_day_leaves_the_others(spark, tmp_out):
    root, days = f"{tmp_out}/landed", ["2026-03-09", "2026-03-10"]
    rows = {day: (f"scores/dt={day}/c-00.log", 1, None, "a,t1,5,1773050000000,x") for day in days}

    def land(day, lines):
        return landing.land_lines(_score_log(spark, lines), root, landing.PROVENANCE, by_day=True, days=[day])

    empty = land(days[0], [])  # nothing was landed before
    assert (empty.input_lines, empty.events.count(), empty.quarantine.count()) == (0, 0, 0)
    for day in days:
        assert [r.dt for r in land(day, [rows[day]]).events.select(F.col("dt").cast("string").alias("dt")).collect()] == [day]
    assert land(days[0], []).events.count() == 0
    assert [r.log_file for r in spark.read.parquet(f"{root}/landed").where("errors = 0").collect()] == [rows[days[1]][0]]


def test_daily_totals_rerun_without_events(spark, tmp_out):
    log = _score_log(spark, LOG_ROWS)
    assert landing.daily_team_score(log, "2026-03-09", f"{tmp_out}/daily").count() == 2
    assert landing.daily_team_score(log.limit(0), "2026-03-09", f"{tmp_out}/daily").count() == 0


def test_totals_do_not_depend_on_order(spark):
    from pyspark.errors import PySparkException

    from tallyspark.operators.scores import sum_scores

    most = 2**63 - 1
    for scores in ([most, most, -most], [most, -most, most], [-most, most, most]):
        events = spark.createDataFrame([("a", s) for s in scores], "user_name string, score long").coalesce(1)
        assert sum_scores(events, "user").first().total_score == most
    with pytest.raises(PySparkException, match="ARITHMETIC_OVERFLOW"):
        sum_scores(spark.createDataFrame([("a", most), ("a", 1)], "user_name string, score long"), "user").collect()


def test_a_day_of_rejects_has_a_row_of_zeros(spark):
    from tallyspark.operators.quality import batch_stragglers

    log = _score_log(spark, [("scores/dt=2026-03-09/c-00.log", 1, None, "junk")])
    assert [tuple(r) for r in batch_stragglers(log).collect()] == [("2026-03-09", 0, 0, 0)]
