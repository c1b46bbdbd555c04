"""Second reading of lines that were rejected for their field count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import split_fields, strict_long, trim_ws
from tallyspark.operators.parse import EVENT_COLUMNS, annotate_lines, reasons_column

TWO_DAYS_MS = 172_800_000


def recovered_lines(score_log: DataFrame, max_distance_ms: int = TWO_DAYS_MS) -> DataFrame:
    """Rejected score-log rows, those that can be read after all as events (``kind = 'event'``).

    Lines with more than five fields are read by their first four, and so are lines without a comma
    that have at least five fields between semicolons. The event time must be within
    ``max_distance_ms`` of the receipt: in a misread line, say with the score ``1,000``, it is not.
    All other rejected rows have ``kind = 'rejected'``, their line and the reasons of the rejection.
    """
    judged = annotate_lines(score_log).where(F.col("errors") > 0).select("log_file", "line_no", "received_at", "line", "bad_fields", reasons_column().alias("reasons"))
    commas, semicolons = split_fields(F.col("line"), ","), split_fields(F.col("line"), ";")
    tokens = F.when(F.size(commas) > 5, commas).when((F.size(commas) == 1) & (F.size(semicolons) >= 5), semicolons)
    field = lambda i: trim_ws(F.get(F.when(F.col("bad_fields"), tokens), i))
    values = [field(0), field(1), strict_long(field(2)), strict_long(field(3))]
    read = judged.select("*", *[value.alias(name) for name, value in zip(EVENT_COLUMNS, values, strict=True)])
    received = F.unix_millis("received_at")
    found = F.coalesce(
        F.col("score").isNotNull() & F.col("timestamp_ms").between(received - max_distance_ms, received + max_distance_ms), F.lit(False)
    )
    return read.select(
        "log_file", "line_no", "received_at", *[F.when(found, F.col(name)).alias(name) for name in EVENT_COLUMNS],
        F.when(~found, F.col("line")).alias("line"), F.when(~found, F.col("reasons")).alias("reasons"),
        F.when(found, "event").otherwise("rejected").alias("kind"),
    )
