"""Sources of raw score lines.

A score log arrives either as text files (one event per ``\\n``-terminated line) or as a table
with a ``line`` column, optionally with provenance columns (``log_file``, ``line_no``,
``received_at``). Every reader returns a DataFrame with a ``line`` column and keeps duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def line_source(source: DataFrame | Iterable[str], column: str = "line", spark: SparkSession | None = None) -> DataFrame:
    """Lines from a DataFrame column (renamed to ``line``), or from a list of strings.

    Other columns of a DataFrame are kept, so provenance travels with each line.
    """
    if isinstance(source, DataFrame):
        if column == "line":
            return source
        return source.withColumnRenamed(column, "line")
    if spark is None:
        raise ValueError("a SparkSession is needed to turn a list into lines")
    return spark.createDataFrame([(s,) for s in source], "line string")


def read_text(spark: SparkSession, paths: str | Sequence[str], with_file: bool = False) -> DataFrame:
    """Read text files into one row per ``\\n``-terminated line, without the ``\\n``.

    Lines are split only at line feeds: a ``\\r`` is an ordinary character and stays in the
    line. Folders are read with every file below them. With ``with_file`` the row also carries
    ``log_file``, the path of the file it came from.
    """
    if isinstance(paths, str):
        paths = [paths]
    if not paths or any(not p for p in paths):
        raise ValueError("read_text needs at least one non-empty path")
    df = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(list(paths))
        .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("log_file"))
    )
    return df if with_file else df.select("line")


def log_day(log_file: Column) -> Column:
    """Receipt day ``YYYY-MM-DD`` that follows ``dt=`` in a collector file path, or null.

    Plain string functions rather than a regular expression: this runs once per row of the
    log, and a regex matcher per row costs several times more.
    """
    at = F.instr(log_file, "dt=")
    day = F.substring(log_file, at + 3, 10)
    shape = F.translate(day, "0123456789", "dddddddddd")
    return F.when((at > 0) & (shape == F.lit("dddd-dd-dd")), day)


def read_log_days(score_log: DataFrame, days: Sequence[str], root: str = "scores", nested: bool = False) -> DataFrame:
    """Rows of the day folders ``<root>/dt=<day>/`` of a score-log table.

    The prefix test on ``log_file`` is pushed down to the Parquet scan, so row groups of other
    days are skipped. For lines of text files, whose ``log_file`` is a full path, say ``nested``:
    they match by a folder anywhere in it.
    """
    if not days:
        raise ValueError("name at least one day")
    cond = None
    for day in days:
        folder = f"{root}/dt={day}/"
        c = F.col("log_file").startswith(folder)
        if nested:
            c = c | F.col("log_file").contains(f"/{folder}")
        cond = c if cond is None else cond | c
    return score_log.where(cond)


def read_log_folders(spark: SparkSession, root: str, days: Sequence[str]) -> DataFrame:
    """Lines of the day folders ``<root>/dt=<day>/`` of a folder-laid-out log, with ``log_file``.

    Only the named folders are listed and read, so a daily job never touches other days.
    """
    if not days:
        raise ValueError("name at least one day")
    return read_text(spark, [f"{root.rstrip('/')}/dt={day}/" for day in days], with_file=True)
