"""Running totals and last-known values in time order, spread over many tasks.

A plain window over a key sorts all of its rows in one task, which fails for a key that owns a third
of a log. Here each key's time is cut into slices. A slice is worked out on its own; one row for each
slice, not for each event, then carries results forward to the later slices of the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.timecols import EVENT_TIME_MAX_MS
from tallyspark.session import run_dir

_WIDE = "decimal(28,0)"
_ORDER = ["received_at", "log_file", "line_no"]


def team_milestones(events: DataFrame, step: int = 1000, slice_seconds: int = 60) -> DataFrame:
    """Events that lift their team's running total to or past a multiple of ``step`` for the first time.

    Takes events with ``received_at, log_file, line_no``, which is their order; copies of a row are
    added one after the other. Columns: ``team_name, milestone, received_at, total_score``: the total
    after the event and the highest multiple it has reached. An event that passes several gives one
    row, and reaching a milestone again after negative scores gives none.
    """
    spark = events.sparkSession
    rows = events.select("team_name", *_ORDER, F.col("score").cast("decimal(20,0)").alias("score")).withColumn(
        "slice", F.floor(F.unix_micros("received_at") / (slice_seconds * 1_000_000))
    )
    slices = Window.partitionBy("team_name", "slice")
    until = slices.orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    earlier = slices.orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        rows.withColumn("run", F.sum("score").over(until).cast(_WIDE))
        .withColumn("peak_before", F.max("run").over(earlier))
        .withColumn("slice_total", F.sum("score").over(slices).cast(_WIDE))
        .withColumn("slice_peak", F.max("run").over(slices))
    )
    # Only a new high within its slice can be a new high of all; the first event always is one.
    highs = totals.where(F.col("peak_before").isNull() | (F.col("run") > F.col("peak_before"))).drop("score", "log_file", "line_no")
    path = f"{run_dir(spark, 'team_milestones')}/highs"
    highs.write.parquet(path)
    highs = spark.read.schema(highs.schema).parquet(path)

    past = Window.partitionBy("team_name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(_WIDE)
    starts = (
        highs.where(F.col("peak_before").isNull()).select("team_name", "slice", "slice_total", "slice_peak")
        .withColumn("start", F.coalesce(F.sum("slice_total").over(past), zero).cast(_WIDE))
        .withColumn("top", F.greatest(F.max(F.col("start") + F.col("slice_peak")).over(past), zero).cast(_WIDE))
        .select("team_name", "slice", "start", "top")
    )
    total = (F.col("start") + F.col("run")).cast(_WIDE)
    before = F.greatest("top", (F.col("start") + F.col("peak_before")).cast(_WIDE))
    reached = lambda value: F.floor(value / F.lit(step)).cast("long") * step
    return (
        highs.join(starts, ["team_name", "slice"])
        .select("team_name", "received_at", total.alias("total"), before.alias("before"))
        .where(reached(F.col("total")) > reached(F.col("before")))
        .select("team_name", reached(F.col("total")).alias("milestone"), "received_at", F.col("total").cast("long").alias("total_score"))
    )


def credit_teams(events: DataFrame, lines: DataFrame, slice_ms: int = 3_600_000) -> DataFrame:
    """Events with ``credited_team``: their own, or else the team their player last played for in ``lines``.

    Looks at lines of the same player with a team and an event time up to the event's own, however
    long ago; of equal times, the one received last, then the highest ``log_file`` and ``line_no``.
    Events whose time is null or no event time get no team.
    """
    columns = events.columns
    teamless = events.where(F.col("team_name").isNull())
    placed = F.col("timestamp_ms").between(2, EVENT_TIME_MAX_MS)
    # A hash join doesn't sort the log's lines by player, of whom one may have a third of them.
    players = teamless.where(placed).select("user_name").distinct().hint("shuffle_hash")
    known = lines.where(placed & (F.col("team_name") != "")).join(players, "user_name", "left_semi")
    told = ["user_name", "timestamp_ms", *_ORDER]
    together = known.select(*told, F.col("team_name").alias("played_for")).unionByName(
        teamless.where(placed).withColumn("event", F.struct(*columns)).select("user_name", "timestamp_ms", "event"), allowMissingColumns=True
    ).withColumn("slice", F.floor(F.col("timestamp_ms") / slice_ms))
    # Lines come before events of the same time.
    by_time = Window.partitionBy("user_name", "slice").orderBy("timestamp_ms", F.col("event").isNotNull(), *_ORDER)
    within = together.withColumn("in_slice", F.last("played_for", True).over(by_time)).withColumn(
        "ends_slice", F.lead(F.lit(True)).over(by_time).isNull()
    )

    # The last team of each slice, for events in later slices that have no earlier line in their own.
    unknown = F.col("in_slice").isNull()
    steps = within.where((unknown & F.col("event").isNotNull()) | (~unknown & F.col("ends_slice"))).select(
        "user_name", "slice", F.when(unknown, F.col("event")).alias("event"), F.col("in_slice").alias("last_team")
    )
    earlier = Window.partitionBy("user_name").orderBy("slice", F.col("event").isNull())
    carried = steps.withColumn("team", F.last("last_team", True).over(earlier)).where(F.col("event").isNotNull())

    own = events.where(F.col("team_name").isNotNull()).withColumn("credited_team", F.col("team_name"))
    unplaced = teamless.where(~F.coalesce(placed, F.lit(False))).withColumn("credited_team", F.lit(None).cast("string"))
    found = within.where(F.col("event").isNotNull() & F.col("in_slice").isNotNull()).select("event.*", F.col("in_slice").alias("credited_team"))
    return own.unionAll(unplaced).unionAll(found).unionAll(carried.select("event.*", F.col("team").alias("credited_team")))
