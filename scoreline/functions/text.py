"""Whitespace, tokens and number syntax for raw event lines.

Whitespace is space, tab, CR, LF, form feed, vertical tab and the Unicode space
separators (U+00A0, U+3000, ...).  All patterns are Java regular expressions and
run inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"[\t\n\x0B\f\r\p{Zs}]"
# The same characters spelled out for trim: tab, LF, VT, FF, CR, then the Unicode
# space separators U+0020, U+00A0, U+1680, U+2000..U+200A, U+202F, U+205F, U+3000.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r"
                    "\u0020\u00a0\u1680"
                    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                    "\u202f\u205f\u3000")

# Optional sign and ASCII digits only: no point, underscore, exponent or letters.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# Optional sign, digits with an optional point and fraction (or a point and a
# fraction), and an optional exponent.  No nan, inf, underscores or hex.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_MAX_DOUBLE = 1.7976931348623157e308


def trimmed(col: Column) -> Column:
    """The text without leading and trailing whitespace; inner text is unchanged."""
    return F.trim(col, F.lit(WHITESPACE_CHARS))


def tokens(trimmed_col: Column) -> Column:
    """Tokens split on runs of whitespace; the input must already be trimmed."""
    return F.split(trimmed_col, rf"{WHITESPACE}+")


def head_parts(trimmed_col: Column, parts: int = 5) -> Column:
    """At most ``parts`` pieces; the last keeps the rest of the text with its spacing."""
    return F.split(trimmed_col, rf"{WHITESPACE}+", parts)


def token(tokens_col: Column, i: int) -> Column:
    """Token ``i`` (0-based), or null when the line is shorter."""
    return F.get(tokens_col, i)


def without_outer_chars(col: Column) -> Column:
    """Drops the first and last character, whatever they are (unquotes quoted text)."""
    return F.substring(col, F.lit(2), F.greatest(F.length(col) - 2, F.lit(0)))


def plain_long(col: Column) -> Column:
    """The token as a signed 64-bit integer, or null when it is not a plain integer in range."""
    return F.when(col.rlike(PLAIN_INTEGER), col.try_cast("bigint"))


def plain_double(col: Column) -> Column:
    """The token as a finite double, or null when it is not a plain decimal number."""
    value = F.when(col.rlike(PLAIN_DECIMAL), col.try_cast("double"))
    return F.when(value.between(-_MAX_DOUBLE, _MAX_DOUBLE), value)
