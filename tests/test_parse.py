"""Parser behaviour on small sample inputs and on hand-made edge cases."""

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import parse as P
from tallyspark.operators.quality import line_accounting, parse_error_reasons
from tallyspark.plans.jobs import team_window_totals, user_totals
from tallyspark.sources.lines import line_source

# Six sample score lines, one of them malformed and one repeated.
USER_JOB_LINES = [
    "user9_BattleshipGreyPossum,BattleshipGreyPossum,14,1447719060000,2015-11-16 16:11:03.955",
    "broken",
    "user2_AsparagusPig,AsparagusPig,10,1445230923951,2015-11-02 09:09:28.224",
    "user0_AzureBilby,AzureBilby,8,1447719060000,2015-11-16 16:11:03.955",
    "user9_AzureBilby,AzureBilby,5,1447719060000,2015-11-16 16:11:03.959",
    "user2_AsparagusPig,AsparagusPig,10,1445230923951,2015-11-02 09:09:28.224",
]

# Six sample lines: two windows, a repeat, a user whose name suggests another team.
TEAM_JOB_LINES = [
    "user9_BattleshipGreyPossum,BattleshipGreyPossum,14,1447719060000,2015-11-16 16:11:03.955",
    "user2_AsparagusPig,AsparagusPig,10,1445230923951,2015-11-02 09:09:28.224",
    "user2_AzureBilby,AsparagusPig,8,1447719060000,2015-11-16 16:11:03.955",
    "user0_AzureBilby,AzureBilby,8,1447719060000,2015-11-16 16:11:03.955",
    "user9_AzureBilby,AzureBilby,5,1447719060000,2015-11-16 16:11:03.959",
    "user2_AsparagusPig,AsparagusPig,10,1445230923951,2015-11-02 09:09:28.224",
]

# Edge cases: (line, expected reasons); an empty list means valid.
EDGE_LINES = [
    ("u1,t1,5,60000,x", []),
    (" u1 ,\tt1\t, +7 , 119999 ,x", []),
    ("u1,t1,-2,120000,", []),
    (",,3,60000,x", []),
    ("u2,t1,007,1,x", []),
    ("u2,t1,1,2,x", []),
    ("", ["field_count"]),
    ("u3,t1,1,60000", ["field_count"]),
    ("u3,t1,1,60000,x,y", ["field_count"]),
    ('"u,3",t1,1,60000,x', ["field_count"]),
    ("u3,t1,1.5,60000,x", ["bad_score"]),
    ("u3,t1,1,soon,x", ["bad_timestamp"]),
    ("u3,t1,abc,def,x", ["bad_score", "bad_timestamp"]),
    ("u3,t1,9223372036854775808,60000,x", ["bad_score"]),
    ("user,team,score,timestamp,readable", ["bad_score", "bad_timestamp"]),
    ("U1,t2,4,-1,x", []),
]


def lines_df(spark, lines):
    return line_source(lines, spark=spark)


def test_user_job_fixture(spark):
    lines = lines_df(spark, USER_JOB_LINES)
    totals = {r.user_name: r.total_score for r in user_totals(lines).collect()}
    assert totals == {
        "user0_AzureBilby": 8,
        "user2_AsparagusPig": 20,
        "user9_AzureBilby": 5,
        "user9_BattleshipGreyPossum": 14,
    }
    # Each line is judged alone: good lines after the bad one are kept.
    assert P.parse_events(lines).count() == 5
    assert P.parse_error_count(lines).collect()[0].asDict() == {"parse_errors": 1, "rejected_lines": 1}


@pytest.mark.parametrize(
    "duration,starts",
    [
        ("1 minute", {("AsparagusPig", 20): 1445230920000, ("AsparagusPig", 8): 1447719060000,
                      ("AzureBilby", 13): 1447719060000, ("BattleshipGreyPossum", 14): 1447719060000}),
        ("1 hour", {("AsparagusPig", 20): 1445230800000, ("AsparagusPig", 8): 1447718400000,
                    ("AzureBilby", 13): 1447718400000, ("BattleshipGreyPossum", 14): 1447718400000}),
    ],
)
def test_team_job_fixture(spark, duration, starts):
    rows = team_window_totals(lines_df(spark, TEAM_JOB_LINES), duration).collect()
    got = {(r.team_name, r.total_score): r.window_start_ms for r in rows}
    assert got == starts
    size = 60_000 if duration == "1 minute" else 3_600_000
    assert all(r.window_end_ms == r.window_start_ms + size for r in rows)


def test_edge_cases_reasons(spark):
    lines = lines_df(spark, [line for line, _ in EDGE_LINES])
    rejected = {r.line: list(r.reasons) for r in P.rejected_lines(lines).collect()}
    for line, reasons in EDGE_LINES:
        if reasons:
            assert rejected[line] == reasons, line
        else:
            assert line not in rejected, line
    counts = line_accounting(lines).collect()[0].asDict()
    assert counts == {"input_lines": 16, "valid_lines": 7, "rejected_lines": 9, "parse_errors": 11}
    reasons = {r.reason: r.errors for r in parse_error_reasons(lines).collect()}
    assert reasons == {"field_count": 4, "bad_score": 4, "bad_timestamp": 3}
    assert P.parse_errors(lines).count() == 11


def test_edge_cases_totals(spark):
    lines = lines_df(spark, [line for line, _ in EDGE_LINES])
    users = {r.user_name: r.total_score for r in user_totals(lines).collect()}
    assert users == {"": 3, "U1": 4, "u1": 10, "u2": 8}
    teams = {(r.window_start_ms, r.team_name): r.total_score for r in team_window_totals(lines).collect()}
    assert teams == {(0, "t1"): 1, (60000, ""): 3, (60000, "t1"): 12, (120000, "t1"): -2}


def test_trimmed_values_and_unicode(spark):
    lines = lines_df(
        spark,
        [
            "　a , t ,　+7\t,0060000 ,x",
            "b​,t,1,60000,x",  # U+200B is not white space and stays in the name
            "c,t,١,60000,x",  # Arabic-Indic digit one is not an ASCII digit
            "d,t,1,60000\r",  # four fields only: a wrong field count
            "e,t,1,60000,x\r",
        ],
    )
    events = {r.user_name: (r.team_name, r.score, r.timestamp_ms) for r in P.parse_events(lines).collect()}
    assert events == {"a": ("t", 7, 60000), "b​": ("t", 1, 60000), "e": ("t", 1, 60000)}


def test_null_and_empty_input(spark):
    empty = spark.createDataFrame([], "line string")
    assert P.parse_error_count(empty).collect()[0].asDict() == {"parse_errors": 0, "rejected_lines": 0}
    assert user_totals(empty).count() == 0
    nulls = spark.createDataFrame([(None,), ("a,b,1,2,x",)], "line string")
    assert [list(r.reasons) for r in P.rejected_lines(nulls).collect()] == [["field_count"]]


def test_pipe_separator(spark):
    lines = lines_df(spark, ["a|t|3|60000|x|ios", "a,t,3,60000,x,ios", "a|t|3|60000|x", "b|t|2|1|x|"])
    events = P.parse_events(lines, "|", 6).collect()
    assert sorted((r.user_name, r.score, r.timestamp_ms) for r in events) == [("a", 3, 60000), ("b", 2, 1)]


def test_bad_formats_raise(spark):
    lines = lines_df(spark, ["a,b,1,2,x"])
    with pytest.raises(ValueError):
        P.parse_events(lines, "", 5)
    with pytest.raises(ValueError):
        P.parse_events(lines, ",", 3)


def test_overflowing_total_fails(spark):
    lines = lines_df(spark, ["a,t,9223372036854775807,60000,x", "a,t,1,60000,x"])
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        user_totals(lines).collect()


def test_negative_totals_do_not_trip_overflow(spark):
    lines = lines_df(spark, ["a,t,-9223372036854775807,60000,x", "a,t,-1,60000,x"])
    assert user_totals(lines).collect()[0].total_score == -9223372036854775808


def test_huge_timestamp_joins_no_window(spark):
    lines = lines_df(
        spark,
        [
            "a,t,1,9223372036854775807,x",
            "a,t,2,253402300799999,x",
            "a,t,4,253402300800000,x",
            "a,t,8,-62135596800001,x",
            "a,t,16,-5,x",
        ],
    )
    rows = team_window_totals(lines).collect()
    assert [(r.window_start_ms, r.total_score) for r in rows] == [(253402300740000, 2)]
    rows = team_window_totals(lines, start_ms=-10**15).collect()
    assert sorted((r.window_start_ms, r.total_score) for r in rows) == [(-60000, 16), (253402300740000, 2)]


def test_order_and_partitioning_do_not_matter(spark):
    lines = lines_df(spark, [line for line, _ in EDGE_LINES] * 3)
    a = sorted(user_totals(lines.repartition(1)).collect())
    b = sorted(user_totals(lines.repartition(7).orderBy(F.rand(3))).collect())
    assert a == b
