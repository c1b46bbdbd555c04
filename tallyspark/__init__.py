"""tallyspark: Spark jobs that turn raw game score logs into typed events, quality reports and score totals.

The most used entry points are re-exported here; see the subpackages for the rest.
"""

from tallyspark.operators.parse import parse_error_count, parse_errors, parse_events, rejected_lines
from tallyspark.operators.scores import sum_scores, windowed_sum_scores
from tallyspark.operators.timing import filter_after, filter_between, fixed_windows, with_event_time
from tallyspark.plans.jobs import run_team_score, run_user_score, team_window_totals, user_totals
from tallyspark.plans.landing import land_lines
from tallyspark.sources.lines import line_source, read_text
from tallyspark.sources.sinks import write_text

__version__ = "0.1.0"

__all__ = [
    "filter_after",
    "filter_between",
    "fixed_windows",
    "land_lines",
    "line_source",
    "parse_error_count",
    "parse_errors",
    "parse_events",
    "read_text",
    "rejected_lines",
    "run_team_score",
    "run_user_score",
    "sum_scores",
    "team_window_totals",
    "user_totals",
    "windowed_sum_scores",
    "with_event_time",
    "write_text",
]
