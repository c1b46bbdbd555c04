"""Jobs give exact results when tasks fail and are retried (as when an executor is lost)."""

import os
import tempfile

from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyspark.operators.quality import line_accounting
from tallyspark.plans import jobs, landing, score_log


def failing_first_attempts(marks):
    def fail_first_attempt(line):
        # Simulated executor loss for the test: every task's first attempt dies part-way through.
        ctx = TaskContext.get()
        if ctx.attemptNumber() == 0:
            open(os.path.join(marks, f"{ctx.stageId()}-{ctx.partitionId()}"), "w").close()
            raise RuntimeError("simulated executor loss")
        return line

    return F.udf(fail_first_attempt, "string")


def test_jobs_are_exact_under_task_retries(spark, data_dir, tmp_out):
    marks = tempfile.mkdtemp(prefix="failed-attempts-")
    flaky_line = failing_first_attempts(marks)
    log = score_log.score_log(spark, f"{data_dir}/sf0.001").repartition(4)
    flaky = log.withColumn("line", flaky_line("line"))
    lines = log.select("line")
    acc = line_accounting(lines).first()

    result = jobs.run_user_score(flaky.select("line"), f"{tmp_out}/users")
    assert (result.parse_errors, result.rejected_lines) == (acc.parse_errors, acc.rejected_lines)
    assert sorted(result.totals.collect()) == sorted(jobs.user_totals(lines).collect())

    team = jobs.run_team_score(flaky.select("line"))
    assert sorted(team.totals.collect()) == sorted(jobs.team_window_totals(lines).collect())

    landed = landing.land_lines(flaky, f"{tmp_out}/landed", landing.PROVENANCE, by_day=True)
    assert (landed.input_lines, landed.valid_lines, landed.parse_errors) == (
        acc.input_lines,
        acc.valid_lines,
        acc.parse_errors,
    )
    assert landed.events.count() == acc.valid_lines
    assert len(os.listdir(marks)) >= 12
