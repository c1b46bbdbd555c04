"""Inputs and outputs: tables of lines, text files of lines, and text sinks."""

from tallyspark.sources.lines import (
    line_source,
    log_day,
    read_log_days,
    read_log_folders,
    read_table,
    read_text,
)
from tallyspark.sources.sinks import write_text

__all__ = ["line_source", "log_day", "read_log_days", "read_log_folders", "read_table", "read_text", "write_text"]
