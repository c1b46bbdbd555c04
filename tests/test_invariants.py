"""Laws that tie the jobs together, checked on whole tables."""

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import parse as P
from tallyspark.operators.quality import line_accounting, parse_error_reasons
from tallyspark.operators.scores import sum_scores
from tallyspark.plans import jobs, score_log


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lines(request, spark, data_dir):
    return score_log.score_log(spark, f"{data_dir}/{request.param}").select("line")


def test_lines_add_up(lines):
    acc = line_accounting(lines).first()
    assert acc.input_lines == acc.valid_lines + acc.rejected_lines
    assert acc.valid_lines == P.parse_events(lines).count()
    assert acc.rejected_lines == P.rejected_lines(lines).count()
    assert acc.parse_errors == P.parse_errors(lines).count()
    assert acc.parse_errors == sum(r.errors for r in parse_error_reasons(lines).collect())
    assert acc.rejected_lines <= acc.parse_errors <= 2 * acc.rejected_lines


def test_user_team_and_score_sums_agree(lines):
    events = P.parse_events(lines)
    total = events.agg(F.sum("score")).first()[0]
    assert jobs.user_totals(lines).agg(F.sum("total_score")).first()[0] == total
    assert sum_scores(events, "team").agg(F.sum("total_score")).first()[0] == total


def test_windows_roll_up(lines):
    minutes = jobs.team_window_totals(lines, "1 minute")
    hours = jobs.team_window_totals(lines, "1 hour")
    days = jobs.team_window_totals(lines, "1 day")

    def roll(df, size):
        return sorted(
            df.groupBy((F.col("window_start_ms") - F.pmod("window_start_ms", F.lit(size))).alias("s"), "team_name")
            .agg(F.sum("total_score").alias("t"))
            .collect()
        )

    def as_rows(df):
        return sorted(df.select(F.col("window_start_ms").alias("s"), "team_name", F.col("total_score").alias("t")).collect())

    assert roll(minutes, 3_600_000) == as_rows(hours)
    assert roll(hours, 86_400_000) == as_rows(days)


def test_job_counters_match_the_accounting(spark, lines, tmp_out):
    acc = line_accounting(lines).first()
    result = jobs.run_user_score(lines, f"{tmp_out}/users")
    assert (result.parse_errors, result.rejected_lines) == (acc.parse_errors, acc.rejected_lines)
    team = jobs.run_team_score(lines)
    assert (team.parse_errors, team.rejected_lines) == (acc.parse_errors, acc.rejected_lines)
    assert sorted(result.totals.collect()) == sorted(jobs.user_totals(lines).collect())
    assert sorted(team.totals.collect()) == sorted(jobs.team_window_totals(lines).collect())


def test_partitioning_does_not_change_results(lines):
    one = sorted(jobs.team_window_totals(lines.repartition(1)).collect())
    many = sorted(jobs.team_window_totals(lines.repartition(13)).collect())
    assert one == many
