"""Property test: the Spark parser against a plain-Python statement of the line rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.functions.text import WHITESPACE
from tallyspark.operators import parse as P
from tallyspark.sources.lines import line_source

INT64 = (-(2**63), 2**63 - 1)


def python_number(text):
    text = text.strip(WHITESPACE)
    if not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return None
    value = int(text)
    return value if INT64[0] <= value <= INT64[1] else None


def python_parse(line, sep=",", num_fields=5):
    """(event or None, reasons) for one line, straight from the rules."""
    tokens = line.split(sep)
    if len(tokens) != num_fields:
        return None, ["field_count"]
    score, ts = python_number(tokens[2]), python_number(tokens[3])
    reasons = (["bad_score"] if score is None else []) + (["bad_timestamp"] if ts is None else [])
    if reasons:
        return None, reasons
    return (tokens[0].strip(WHITESPACE), tokens[1].strip(WHITESPACE), score, ts), []


# Field material: digits of several scripts, signs, white space of every kind, separators,
# a zero width space, and numbers at and beyond the 64-bit limits.
pieces = st.sampled_from(
    ["0", "7", "42", "-3", "+5", "007", "١", "٣", "1.5", "1e3", "NaN", "", " ", "\t", " ", "　",
     " ", "​", "\r", "\x00", "a", "Ü", ",", ";", "|", "9223372036854775807", "9223372036854775808",
     "-9223372036854775808", "-9223372036854775809", '"', "x y"]
)
field = st.lists(pieces, max_size=4).map("".join)
line = st.one_of(
    st.lists(field, min_size=1, max_size=7).map(",".join),
    st.tuples(field, field, field, field, field).map(",".join),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_parser_matches_rules(spark, lines):
    df = line_source(lines, spark=spark)
    expected_events = sorted(e for e, _ in map(python_parse, lines) if e is not None)
    got_events = sorted(tuple(r) for r in P.parse_events(df).collect())
    assert got_events == expected_events
    expected_reasons = sorted((ln, tuple(r)) for ln in lines for _, r in [python_parse(ln)] if r)
    got_reasons = sorted((r.line, tuple(r.reasons)) for r in P.rejected_lines(df).collect())
    assert got_reasons == expected_reasons
