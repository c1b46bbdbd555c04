"""Standings after each day of the log, kept up to date without reading the whole log again.

Two tables, both with a partition per log day: ``scores`` has what each player scored in that day's
files, ``standings`` each player's total and rank after the day. When files of a day are delivered
anew, only that day's lines are read; the day and all later ones are then worked out from ``scores``
and the standings of the day before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.parse import parse_events
from tallyspark.operators.scores import checked_sum
from tallyspark.plans.landing import replace_partitions
from tallyspark.session import ensure_checkpoint_dir
from tallyspark.sources.lines import log_day, read_log_days

COLUMNS = ["log_day", "user_name", "total_score", "rank", "places_gained"]
_SCORES = "log_day string, user_name string, score long"
_STANDINGS = "user_name string, total_score long, rank long, places_gained long, log_day string"
# Players are ranked within bands of this many points, and bands among each other.
BAND = 1000


def ranked(totals: DataFrame) -> DataFrame:
    """``totals`` (log_day, user_name, total_score) with ``rank``: 1 plus the players above, on that day.

    Ranks come from how many players have each total, so that no day is sorted in one task.
    """
    band = F.floor(F.col("total_score") / BAND)
    sizes = totals.groupBy("log_day", "total_score").agg(F.count(F.lit(1)).alias("players")).withColumn("band", band)
    above = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    bands = sizes.groupBy("log_day", "band").agg(F.sum("players").alias("in_band"))
    bands = bands.select("log_day", "band", F.coalesce(F.sum("in_band").over(above("log_day").orderBy(F.desc("band"))), F.lit(0)).alias("in_higher"))
    inside = F.coalesce(F.sum("players").over(above("log_day", "band").orderBy(F.desc("total_score"))), F.lit(0))
    ranks = sizes.withColumn("higher", inside).join(bands, ["log_day", "band"]).select(
        "log_day", "total_score", (F.col("higher") + F.col("in_higher") + 1).alias("rank")
    )
    return totals.join(ranks, ["log_day", "total_score"])


def update_standings(score_log: DataFrame, days: Sequence[str], root: str) -> DataFrame:
    """Take in the files of ``days`` (``YYYY-MM-DD``), correct these days and all later ones.

    Returns the standings of all days: ``log_day, user_name, total_score, rank, places_gained``. A
    player has a row from the first day with a valid line of theirs on; places_gained is null there.
    Days without valid lines have no standings. A rerun replaces what it wrote before.
    """
    spark = score_log.sparkSession
    ensure_checkpoint_dir(spark)
    lines = read_log_days(score_log, days).withColumn("log_day", log_day(F.col("log_file")))
    scores = parse_events(lines, keep=["log_day"]).groupBy("log_day", "user_name").agg(checked_sum("score").alias("score"))
    replace_partitions(scores, f"{root}/scores", ["log_day"], F.col("log_day").isin(list(days)))

    scores = spark.read.schema(_SCORES).parquet(f"{root}/scores")
    # One value for each day: as many as the log spans, however large it is.
    played = sorted(r.log_day for r in scores.select("log_day").distinct().collect())
    first = min(days)
    later, earlier = [d for d in played if d >= first], [d for d in played if d < first]
    zero = F.lit(0).cast("long")
    day_scores = scores.where(F.col("log_day") >= first)
    standings, before = f"{root}/standings", None
    if earlier:
        before = spark.read.schema(_STANDINGS).parquet(standings).where(F.col("log_day") == earlier[-1])
        day_scores = day_scores.unionByName(before.select("log_day", "user_name", F.col("total_score").alias("score")))
    # Each player gets a row for every day from their first on, so that totals carry over quiet days.
    days_on = F.filter(F.array(*[F.lit(d) for d in later]).cast("array<string>"), lambda d: d > F.col("since"))
    quiet = day_scores.groupBy("user_name").agg(F.min("log_day").alias("since")).select(
        F.explode(days_on).alias("log_day"), "user_name", zero.alias("score")
    )
    in_order = Window.partitionBy("user_name").orderBy("log_day")
    totals = (
        day_scores.unionByName(quiet).groupBy("log_day", "user_name").agg(checked_sum("score").alias("score"))
        .withColumn("total_score", F.sum("score").over(in_order)).drop("score")
    )
    new = ranked(totals.where(F.col("log_day") >= first))
    if before is not None:
        new = new.unionByName(before.select(*new.columns))
    gained = (F.lag("rank").over(in_order) - F.col("rank")).alias("places_gained")
    placed = new.select("user_name", "total_score", "rank", gained, "log_day").where(F.col("log_day") >= first).checkpoint()
    replace_partitions(placed, standings, ["log_day"], F.col("log_day") >= first)
    return spark.read.schema(_STANDINGS).parquet(standings).select(*COLUMNS)
