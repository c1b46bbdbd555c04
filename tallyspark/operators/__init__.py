"""DataFrame-to-DataFrame operators of the score jobs."""

from tallyspark.operators.parse import (
    EVENT_COLUMNS,
    annotate_lines,
    parse_error_count,
    parse_errors,
    parse_events,
    rejected_lines,
)
from tallyspark.operators.quality import (
    batch_stragglers,
    line_accounting,
    parse_error_reasons,
    parse_errors_by_file,
    unwindowable_events,
)
from tallyspark.operators.reports import format_team_scores, format_user_scores, head, top_k, trace_stage
from tallyspark.operators.scores import checked_sum, key_scores, sum_scores, windowed_sum_scores
from tallyspark.operators.timing import filter_after, filter_between, fixed_windows, window_bounds, with_event_time

__all__ = [
    "EVENT_COLUMNS",
    "annotate_lines",
    "batch_stragglers",
    "checked_sum",
    "filter_after",
    "filter_between",
    "fixed_windows",
    "format_team_scores",
    "format_user_scores",
    "head",
    "key_scores",
    "line_accounting",
    "parse_error_count",
    "parse_error_reasons",
    "parse_errors",
    "parse_errors_by_file",
    "parse_events",
    "rejected_lines",
    "sum_scores",
    "top_k",
    "trace_stage",
    "unwindowable_events",
    "window_bounds",
    "windowed_sum_scores",
    "with_event_time",
]
