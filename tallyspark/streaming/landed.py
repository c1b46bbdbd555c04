"""A landed log that grows by micro-batches and is compacted into receipt days.

``<root>/rows/batch_id=<n>`` holds what micro-batch ``n`` brought, ``<root>/batches/batch_id=<n>`` is
written after it and says that it is complete. Readers go by these records, so a batch that was cut
off in the middle of its write isn't seen; when the stream starts again, it is written anew in the
same place. :func:`compact` folds complete batches into ``<root>/days/through_batch=<n>``, partitioned by
receipt day, and readers then need only that and the batches after it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.operators.parse import EVENT_COLUMNS, annotate_lines, reasons_column
from tallyspark.plans.landing import EVENT, REJECTED
from tallyspark.sources.lines import log_day

_EVENT_TYPES = "user_name string, team_name string, score long, timestamp_ms long"
SCHEMA = f"log_file string, {_EVENT_TYPES}, line string, reasons array<string>, kind string"


def land_files(
    lines: DataFrame, root: str, checkpoint: str, sep: str = ",", num_fields: int = 5,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Land a stream of ``log_file, line`` as typed events and quarantined rejects, each line once.

    ``kind`` tells events from rejects, which keep their line and the reasons.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = F.col("errors") == 0
        landed = annotate_lines(batch, sep, num_fields).select(
            "log_file", *[F.when(valid, F.col(c)).alias(c) for c in EVENT_COLUMNS],
            F.when(~valid, F.col("line")).alias("line"), F.when(~valid, reasons_column()).alias("reasons"),
            F.when(valid, F.lit(EVENT)).otherwise(F.lit(REJECTED)).alias("kind"),
        )
        folder = f"{root}/rows/batch_id={batch_id}"
        landed.write.mode("overwrite").parquet(folder)
        written = batch.sparkSession.read.schema(SCHEMA).parquet(folder)
        written.agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("kind") == EVENT).alias("events")).write.mode("overwrite").parquet(
            f"{root}/batches/batch_id={batch_id}"
        )

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _numbers(spark: SparkSession, path: str, column: str, after: int = -1) -> list[int]:
    """The batches recorded under ``path`` later than ``after``, in order."""
    try:
        records = spark.read.parquet(path)
    except AnalysisException:  # none yet
        return []
    return sorted(row[0] for row in records.where(F.col(column) > after).select(column).distinct().collect())


def landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line once, with its ``kind``; complete batches only."""
    through = max(_numbers(spark, f"{root}/compactions", "through_batch"), default=-1)
    # The batches since the last compaction, however long the stream has run.
    since = _numbers(spark, f"{root}/batches", "batch_id", through)
    folders = [f"{root}/rows/batch_id={n}" for n in since]
    rows = spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)
    if through >= 0:
        days = spark.read.schema(f"{SCHEMA}, dt string").parquet(f"{root}/days/through_batch={through}")
        rows = rows.unionByName(days.select(*rows.columns))
    return rows


def compact(spark: SparkSession, root: str) -> int:
    """Fold all complete batches into one table by receipt day; returns the last of them, -1 if none.

    May run while the stream runs. Folded batches stay where they are, for a retention job to remove.
    """
    last = max(_numbers(spark, f"{root}/batches", "batch_id"), default=-1)
    done = max(_numbers(spark, f"{root}/compactions", "through_batch"), default=-1)
    if last > done:
        rows = landed_rows(spark, root).withColumn("dt", log_day(F.col("log_file")))
        rows.repartition("kind", "dt", F.pmod(F.xxhash64("log_file"), F.lit(32))).write.mode("overwrite").partitionBy("kind", "dt").parquet(
            f"{root}/days/through_batch={last}"
        )
        # The record comes last, so that a compaction that broke off doesn't count.
        spark.range(1).select("id").write.mode("overwrite").parquet(f"{root}/compactions/through_batch={last}")
    return last
