"""Text sinks for reports and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MODES = {"error", "errorifexists", "overwrite", "append", "ignore"}


def write_text(
    lines: DataFrame,
    path: str,
    mode: str = "errorifexists",
    single_file: bool = False,
    column: str = "line",
) -> str:
    """Write one string per row as UTF-8 text part files, each value followed by ``\\n``.

    The folder must not exist unless ``mode`` is ``overwrite``, ``append`` or ``ignore``; an
    overwrite leaves only the new lines. ``single_file`` writes exactly one data file; the rows
    are brought together by a shuffle into one task, so the work before it stays parallel.
    A null value is written as an empty line. Returns ``path``.
    """
    if not path:
        raise ValueError("an output path is required")
    if mode not in _MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    out = lines.select(F.col(column).alias("value"))
    if single_file:
        out = out.repartition(1)
    out.write.mode(mode).option("lineSep", "\n").text(path)
    return path
