"""Which players were there when: distinct-player summaries by hour, and players who come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.timecols import EVENT_TIME_MAX_MS, window_start_ms
from tallyspark.operators.timing import filter_between

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
# Sketches of 2**14 registers: a standard error of 0.8%, and 16 KB at most, whatever they count.
SKETCH_SIZE = 14


def hourly_players(events: DataFrame) -> DataFrame:
    """One summary per hour with events: ``hour_start_ms, players``, a sketch of its distinct players."""
    kept = filter_between(events, 1, EVENT_TIME_MAX_MS + 1)
    hour = window_start_ms(F.col("timestamp_ms"), HOUR_MS).alias("hour_start_ms")
    name = F.concat(F.lit("."), "user_name")  # a sketch leaves out empty strings
    return kept.groupBy(hour).agg(F.hll_sketch_agg(name, SKETCH_SIZE).alias("players"))


def active_players(summaries: DataFrame, hours: tuple[int, ...] = (1, 24, 168)) -> DataFrame:
    """Estimates of the distinct players in the last 1, 24 and 168 hours up to each hour's end.

    Needs nothing but the summaries of :func:`hourly_players`. Columns: ``hour_start_ms`` and
    ``players_<n>h`` for each of ``hours``. Hours without a summary have no row, but count as hours.
    """
    # Time is cut into stretches of the longest span. Each also gets the summaries of the one before,
    # so every span is found within one stretch, and stretches are worked out in parallel.
    longest, hour = max(hours), F.floor(F.col("hour_start_ms") / HOUR_MS)
    stretch = F.floor(hour / longest)
    copies = summaries.select("*", hour.alias("hour"), stretch.alias("own"), F.explode(F.array(stretch, stretch + 1)).alias("stretch"))

    def span(length: int) -> Column:
        last = Window.partitionBy("stretch").orderBy("hour").rangeBetween(1 - length, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("players").over(last)).cast("double").alias(f"players_{length}h")

    spans = copies.select("hour_start_ms", "own", "stretch", *[span(length) for length in hours])
    return spans.where(F.col("own") == F.col("stretch")).drop("own", "stretch")


def player_retention(events: DataFrame, start_ms: int, stop_ms: int) -> DataFrame:
    """How many of the players who started on a day came back so many days later.

    Looks at events strictly between ``start_ms`` and ``stop_ms``. A player starts on the UTC day of
    their first event there. Columns: ``start_day, day_no, players, returned``, with a row for each
    day_no from 0 to the period's last day, also where nobody came back.
    """
    day = F.floor(F.col("timestamp_ms") / DAY_MS)
    # Days of play, not events, are brought together by player.
    days = filter_between(events, start_ms, stop_ms).select("user_name", day.alias("day")).distinct()
    started = days.withColumn("start", F.min("day").over(Window.partitionBy("user_name")))
    counts = started.groupBy("start", (F.col("day") - F.col("start")).alias("day_no")).agg(F.count(F.lit(1)).alias("came"))
    last = (stop_ms - 1) // DAY_MS
    starts = counts.where("day_no = 0").select("start", F.col("came").alias("players"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last) - F.col("start"))).alias("day_no"))
    return starts.join(counts, ["start", "day_no"], "left").select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("start").cast("int")).alias("start_day"), "day_no", "players",
        F.coalesce("came", F.lit(0)).cast("long").alias("returned"),
    )
