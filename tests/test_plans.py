"""Physical plan checks: one shuffle per job, pushdown and pruning at the scan, no Python evaluation."""

from tallyspark.operators.timing import filter_after
from tallyspark.plans import jobs, score_log, typed_events


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def no_python(plan):
    return not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"))


def test_user_job_has_one_shuffle_and_prunes(spark, data_dir):
    df = jobs.user_totals(score_log.score_log(spark, f"{data_dir}/sf0.001").select("line"))
    plan = plan_text(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<line:string>" in plan
    assert no_python(plan)


def test_team_job_has_one_shuffle(spark, data_dir):
    df = jobs.team_window_totals(score_log.score_log(spark, f"{data_dir}/sf0.001").select("line"))
    plan = plan_text(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert no_python(plan)


def test_time_filter_reaches_the_scan(spark, data_dir):
    df = filter_after(typed_events.game_events(spark, f"{data_dir}/sf0.001"), 1)
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(timestamp_ms), GreaterThan(timestamp_ms,1)]" in plan


def test_day_folder_filter_reaches_the_scan(spark, data_dir):
    df = score_log.daily_user_score(spark, f"{data_dir}/sf0.001")
    plan = plan_text(df)
    assert "StringStartsWith(log_file,scores/dt=2026-03-09/)" in plan
    assert "ReadSchema: struct<log_file:string,line:string>" in plan


def test_leaderboard_is_a_running_top_k(spark, data_dir):
    plan = plan_text(score_log.top_users(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan


def test_quality_reports_shuffle_only_what_they_group(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    delays = score_log.receipt_delay_by_day(spark, root)
    dups = score_log.duplicate_deliveries(spark, root)
    for df in (delays, dups):
        df.collect()
    final = [plan_text(df).split("+- == Initial Plan ==")[0] for df in (delays, dups)]
    assert final[0].count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<log_file:string,received_at:timestamp,line:string>" in final[0]
    # Positions, then texts, then files: three shuffles, each after a partial aggregate.
    assert final[1].count("Exchange hashpartitioning") == 3
    assert final[1].count("SortAggregate") == 0
    assert all(no_python(p) for p in final)
