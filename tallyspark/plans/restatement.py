"""All hourly team totals again, with the late files that the daily batches couldn't wait for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.timecols import EVENT_TIME_MAX_MS
from tallyspark.operators.parse import parse_events
from tallyspark.operators.scores import checked_sum
from tallyspark.operators.timing import filter_between, fixed_windows
from tallyspark.plans.landing import replace_partitions
from tallyspark.session import ensure_checkpoint_dir
from tallyspark.sources.lines import log_day

COLUMNS = ["window_start_ms", "window_end_ms", "team_name", "published_score", "restated_score"]


def restate_team_scores(lines: DataFrame, table: str, duration: str = "1 hour") -> DataFrame:
    """Team totals per window over all files, beside what each event day's own batch published.

    Takes ``log_file, line``; a file's day is the date after ``dt=`` in its path. The batch of an event
    day reads the files of that day and of the next, so ``published_score`` has only their events and
    ``restated_score`` those of all files. Written to ``table``, a partition per event day (``dt``). A
    rerun replaces all of them, also days that have no events any more.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    by_day = lines.select("line", F.unix_date(F.to_date(log_day(F.col("log_file")))).alias("file_day"))
    events = filter_between(parse_events(by_day, keep=["file_day"]), 1, EVENT_TIME_MAX_MS + 1)
    event_day = F.floor(F.col("timestamp_ms") / 86_400_000)
    in_time = (F.col("file_day") - event_day).isin(0, 1)
    totals = (
        fixed_windows(events, duration)
        .select("window_start_ms", "window_end_ms", "team_name", "score", F.when(in_time, F.col("score")).otherwise(0).alias("published"))
        .groupBy("window_start_ms", "window_end_ms", "team_name")
        .agg(checked_sum("published").alias("published_score"), checked_sum("score").alias("restated_score"))
    )
    day = F.date_from_unix_date(F.floor(F.col("window_start_ms") / 86_400_000).cast("int")).cast("string")
    totals = totals.select(*COLUMNS, day.alias("dt")).checkpoint()
    replace_partitions(totals, table, ["dt"])
    return lines.sparkSession.read.schema(totals.schema).parquet(table).select(*COLUMNS)
