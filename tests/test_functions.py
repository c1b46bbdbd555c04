"""Column helpers: durations, separators, white space, strict integers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.text import WHITESPACE, separator_pattern, strict_long, trim_ws
from tallyspark.functions.timecols import duration_ms


@pytest.mark.parametrize(
    "text,ms",
    [("1 minute", 60_000), ("1 minutes", 60_000), ("2 hours", 7_200_000), ("1 day", 86_400_000),
     ("30 seconds", 30_000), ("1 ms", 1), ("250 milliseconds", 250), ("1s", 1000), ("5 min", 300_000),
     (dt.timedelta(hours=1), 3_600_000), (1234, 1234)],
)
def test_duration_ms(text, ms):
    assert duration_ms(text) == ms


@pytest.mark.parametrize("bad", ["", "minute", "1 fortnight", "0 minutes", "-1 minute", 0])
def test_bad_durations(bad):
    with pytest.raises(ValueError):
        duration_ms(bad)


def test_separator_pattern():
    assert separator_pattern(",") == "\\,"
    assert separator_pattern("|") == "\\|"
    assert separator_pattern("a.b") == "a\\.b"
    with pytest.raises(ValueError):
        separator_pattern("")


def test_whitespace_set():
    assert len(WHITESPACE) == 25
    assert "​" not in WHITESPACE
    assert all(c.isspace() for c in WHITESPACE)


def test_trim_and_strict_long(spark):
    rows = spark.createDataFrame(
        [("　 +7 \t",), ("​7",), ("1_000",), ("0x10",), ("-0",), ("\x007",), ("9223372036854775807",)],
        "s string",
    )
    got = [r.v for r in rows.select(strict_long(trim_ws(F.col("s"))).alias("v")).collect()]
    assert got == [7, None, None, None, 0, None, 9223372036854775807]


def test_parse_replaces_columns_named_like_its_output(spark):
    from tallyspark.operators.parse import parse_events

    df = spark.createDataFrame([("old", "a,t,1,2,x")], "user_name string, line string")
    assert [tuple(r) for r in parse_events(df).collect()] == [("a", "t", 1, 2)]
