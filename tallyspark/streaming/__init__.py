"""Structured Streaming versions of the score jobs: newly arriving log files, checkpointed progress."""

from tallyspark.streaming.landed import compact, land_files, landed_rows

__all__ = [
    "compact",
    "land_files",
    "landed_rows",
]
