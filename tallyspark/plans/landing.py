"""Landing raw logs as tables: typed events, a quarantine of rejects, counters and daily batches.

Every write here is idempotent. Day-partitioned tables are written with dynamic partition
overwrite, so a rerun replaces exactly the days it wrote and never doubles them; unpartitioned
tables are overwritten whole. Each job reads and parses its input once; later outputs are
derived from what it wrote.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.parse import EVENT_COLUMNS, annotate_lines, reasons_column
from tallyspark.operators.reports import format_team_scores, format_user_scores
from tallyspark.operators.scores import sum_scores, windowed_sum_scores
from tallyspark.operators.timing import filter_between, fixed_windows
from tallyspark.plans.jobs import TEAM_WINDOW_COLUMNS, team_window_totals
from tallyspark.session import ensure_checkpoint_dir
from tallyspark.sources.lines import log_day, read_log_days
from tallyspark.sources.sinks import write_text

PROVENANCE = ["log_file", "line_no", "received_at"]
# Values of the ``kind`` partition of a landed log.
EVENT = "event"
REJECTED = "rejected"
_DAY_MS = 86_400_000


@dataclass
class LandingResult:
    """Tables written by a landing run and the run's counters."""

    events: DataFrame
    quarantine: DataFrame
    input_lines: int
    valid_lines: int
    rejected_lines: int
    parse_errors: int


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet table; with partitions, replace only the partitions present in ``df``.

    Each task of a partitioned write sorts its rows by partition, so rows are first dealt out anew in
    shares of bounded size, however large the input's files are.
    """
    if partition_by:
        share = F.pmod(F.xxhash64(*df.columns), F.lit(8))  # spreads a partition that is most of the table
        df = df.withColumn("_share", share).hint("rebalance", *partition_by, "_share").drop("_share")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def land_lines(
    lines: DataFrame,
    root: str,
    provenance: Sequence[str] = (),
    by_day: bool = False,
    days: Sequence[str] | None = None,
    sep: str = ",",
    num_fields: int = 5,
) -> LandingResult:
    """Parse ``lines`` once and land every row once, as a typed event or as a quarantined reject.

    One write produces ``<root>/landed``, partitioned by ``kind`` and, with ``by_day``, by
    ``dt``, the receipt day of ``log_file``. ``<root>/landed/kind=event`` is the typed event
    table (provenance plus the parsed event of each valid row, repeats kept);
    ``<root>/landed/kind=rejected`` is the quarantine (provenance, the raw line and all
    reasons). With ``by_day`` the run covers ``days``, or the days found in ``lines`` if none are
    given, and replaces all that was landed for them before, also where nothing new comes. The
    returned counts and ``<root>/counters``, which has them per day, are of the run's days alone.
    With ``days``, the returned tables are too, and no other day's folder is listed or read.
    """
    spark = lines.sparkSession
    parts = ["dt"] if by_day else []
    day = [log_day(F.col("log_file")).alias("dt")] if by_day else []
    valid = F.col("errors") == 0
    landed = annotate_lines(lines, sep, num_fields).select(
        *provenance,
        *[F.when(valid, F.col(c)).alias(c) for c in EVENT_COLUMNS],
        F.when(~valid, F.col("line")).alias("line"),
        F.when(~valid, reasons_column()).alias("reasons"),
        "errors",
        F.when(valid, F.lit(EVENT)).otherwise(F.lit(REJECTED)).alias("kind"),
        *day,
    )
    of_run = F.lit(True)
    if by_day:
        # As many days as the log spans, however many its lines; lines without a day are one more.
        covered = list(days) if days else [r.dt for r in lines.select(*day).distinct().collect()]
        of_run = F.coalesce("dt", F.lit("")).isin([d or "" for d in covered])
    day_folders = f"dt={{{','.join(days)}}}" if by_day and days else ""
    folders = day_folders and f"kind=*/{day_folders}"
    replace_partitions(landed, f"{root}/landed", ["kind", *parts], of_run, folders)
    table = _read_folders(landed, f"{root}/landed", folders)
    if table is None:
        table = spark.createDataFrame([], landed.schema)
    written = table.where(of_run)
    counters = written.groupBy(*parts).agg(
        F.count(F.lit(1)).alias("input_lines"),
        F.count_if(F.col("kind") == EVENT).alias("valid_lines"),
        F.count_if(F.col("kind") == REJECTED).alias("rejected_lines"),
        F.coalesce(F.sum("errors"), F.lit(0)).cast("long").alias("parse_errors"),
    )
    if by_day:
        replace_partitions(counters, f"{root}/counters", parts, of_run, day_folders)
    else:
        write_table(counters, f"{root}/counters")
    totals = counters.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["input_lines", "valid_lines", "rejected_lines", "parse_errors"]]
    ).first()
    return LandingResult(
        events=table.where(F.col("kind") == EVENT).select(*provenance, *EVENT_COLUMNS, *parts),
        quarantine=table.where(F.col("kind") == REJECTED).select(*provenance, "line", "reasons", *parts),
        input_lines=int(totals["input_lines"]),
        valid_lines=int(totals["valid_lines"]),
        rejected_lines=int(totals["rejected_lines"]),
        parse_errors=int(totals["parse_errors"]),
    )


def replace_partitions(df: DataFrame, path: str, parts: Sequence[str], covered: Column | None = None, folders: str = "") -> None:
    """Write ``df`` in place of what a partitioned table holds for the run, by default all of it.

    ``covered`` is a condition on the partition columns. Partitions that ``df`` has rows for are
    replaced as they are written; only then are those emptied that it left without rows, so a run
    that breaks off never leaves a gap where there were rows before. ``folders``, a pattern below
    ``path`` that matches all covered partitions, spares listing the others.
    """
    covered = F.lit(True) if covered is None else covered
    before = _partition_files(df, path, parts, covered, folders)
    write_table(df, path, parts)
    after = _partition_files(df, path, parts, covered, folders) if before else {}
    for values, files in before.items():
        if after.get(values) == files:  # written by an earlier run
            folder = "/".join(f"{name}={value or '__HIVE_DEFAULT_PARTITION__'}" for name, value in zip(parts, values, strict=True))
            df.drop(*parts).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")


def _read_folders(like: DataFrame, path: str, folders: str) -> DataFrame | None:
    """The table at ``path`` with the columns of ``like``, or its ``folders`` alone; None if there are none."""
    try:
        return like.sparkSession.read.schema(like.schema).option("basePath", path).parquet(f"{path}/{folders}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _partition_files(like: DataFrame, path: str, parts: Sequence[str], covered: Column, folders: str) -> dict[tuple, str]:
    """Each partition with rows and the name of one of its files, which is new for each write."""
    table = _read_folders(like, path, folders)
    if table is None:
        return {}
    named = table.where(covered).groupBy(*parts).agg(F.min("_metadata.file_name"))
    return {tuple(row[:-1]): row[-1] for row in named.collect()}


def day_start_ms(day: str) -> int:
    """Epoch milliseconds of 00:00 UTC on ``day`` (``YYYY-MM-DD``)."""
    d = _dt.date.fromisoformat(day)
    return (d - _dt.date(1970, 1, 1)).days * _DAY_MS


def nightly_score_batch(score_log: DataFrame, day: str, root: str) -> DataFrame:
    """One nightly pass over the files received on ``day``.

    Reads the day's folder once, lands events, quarantine and counters (partition ``dt=day``),
    writes the user report and the one-minute team report under ``<root>/reports``, and records
    a one-row summary under ``<root>/runs``: ``input_lines, valid_lines, rejected_lines,
    parse_errors, users, team_windows``. A rerun replaces the day's outputs.
    """
    spark = score_log.sparkSession
    provenance = [c for c in PROVENANCE if c in score_log.columns]  # text files have no line_no
    landed = land_lines(read_log_days(score_log, [day], nested="line_no" not in score_log.columns), root, provenance, by_day=True, days=[day])
    events = landed.events.where(F.col("dt") == day).select(*EVENT_COLUMNS)
    user_report = f"{root}/reports/user_score/dt={day}"
    team_report = f"{root}/reports/hourly_team_score/dt={day}"
    ensure_checkpoint_dir(spark)
    user_totals = sum_scores(events, "user").checkpoint()
    write_text(format_user_scores(user_totals), user_report, mode="overwrite")
    team_totals = windowed_sum_scores(fixed_windows(filter_between(events, 1), "1 minute"), "team").checkpoint()
    write_text(format_team_scores(team_totals), team_report, mode="overwrite")
    users = user_totals.count()
    team_windows = team_totals.count()
    summary = spark.createDataFrame(
        [(landed.input_lines, landed.valid_lines, landed.rejected_lines, landed.parse_errors, users, team_windows)],
        "input_lines long, valid_lines long, rejected_lines long, parse_errors long, users long, team_windows long",
    )
    write_table(summary.withColumn("dt", F.lit(day)), f"{root}/runs", ["dt"])
    return (
        spark.read.parquet(f"{root}/runs/dt={day}")
        .select("input_lines", "valid_lines", "rejected_lines", "parse_errors", "users", "team_windows")
    )


def daily_team_score(score_log: DataFrame, day: str, table: str, duration: str = "1 hour") -> DataFrame:
    """Team totals per window for the UTC event day ``day``, written as partition ``dt=day``.

    Reads the files received on ``day`` and the next day (to pick up late lines), keeps events
    strictly inside the day, and replaces that day's partition of ``table`` on a rerun.
    """
    spark = score_log.sparkSession
    start = day_start_ms(day)
    next_day = (_dt.date.fromisoformat(day) + _dt.timedelta(days=1)).isoformat()
    lines = read_log_days(score_log, [day, next_day], nested="line_no" not in score_log.columns)
    totals = team_window_totals(lines, duration, start_ms=start - 1, stop_ms=start + _DAY_MS)
    # The day's folder is written as a whole, so a rerun without events leaves it empty.
    totals = totals.select(*TEAM_WINDOW_COLUMNS)
    totals.write.mode("overwrite").parquet(f"{table}/dt={day}")
    return spark.read.schema(totals.schema).parquet(f"{table}/dt={day}")
