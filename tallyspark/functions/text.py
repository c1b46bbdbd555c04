"""String expressions for reading delimited score lines.

Everything here is a built-in Spark column expression, so it runs inside whole-stage code
generation on the executors; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as trimmed around a field (the 25 code points of the Unicode
# White_Space property): U+0009-000D, U+0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F and U+3000. U+200B (zero width space) is not white space.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A signed base-10 integer in ASCII digits, nothing before or after it.
_INTEGER = r"\A[+-]?[0-9]+\z"


def separator_pattern(sep: str) -> str:
    """Java regex that matches ``sep`` literally.

    Every character that is not a letter or digit is escaped with a backslash, which Java reads
    as that literal character. A one-character separator thus becomes ``\\,`` or ``\\|``, a form
    for which the JVM's split skips the regex engine.
    """
    if not sep:
        raise ValueError("the field separator must not be empty")
    return "".join(c if c.isalnum() else "\\" + c for c in sep)


def split_fields(line: Column, sep: str) -> Column:
    """Split ``line`` at every ``sep``, keeping empty fields (also trailing ones)."""
    return F.split(line, separator_pattern(sep), -1)


def trim_ws(value: Column) -> Column:
    """Remove Unicode white space from both ends of ``value``.

    Most fields have none, so the full trim only runs when the first or last character is white
    space; checking the two ends is much cheaper than the trim itself.
    """
    chars = list(WHITESPACE)
    at_edge = F.substring(value, 1, 1).isin(chars) | F.substring(value, -1, 1).isin(chars)
    return F.when(at_edge, F.btrim(value, F.lit(WHITESPACE))).otherwise(value)


def strict_long(text: Column) -> Column:
    """``text`` as a signed 64-bit integer, or null unless it is ``[+-]?[0-9]+`` and fits.

    A cast alone is too lenient: it would also take surrounding control characters.
    """
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))
