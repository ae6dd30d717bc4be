"""Number rules of the log ingest, as column expressions.

Integers: optional sign and ASCII digits only, fitting in 32 bits; anything
else (padding, decimals, exponents, overflow, letters) becomes 0.

Doubles: surrounding ASCII control and space characters are ignored; then
decimal text with an optional exponent, ``NaN`` or ``Infinity`` (each with
an optional sign) parses; anything else becomes 0.0.  Lower-case ``nan`` and
``inf`` are failures, so one bad field cannot poison a sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_PATTERN = r"\A[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"\A[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z"

# The double rule is evaluated in a cheaper, equivalent form: edge characters
# are trimmed without a regular expression, the text must use only the
# characters of decimal numbers (or be one of the NaN/Infinity spellings),
# and Spark's cast then decides.  Over those characters Spark's cast accepts
# exactly DOUBLE_PATTERN.
_DECIMAL_CHARS = r"\A[0-9+\-.eE]*\z"
_EDGE_CHARS = "".join(chr(i) for i in range(0x21))
_DOUBLE_WORDS = ["NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity"]


def int_text_valid(c: Column) -> Column:
    """True when the integer rule accepts the text (null counts as not valid)."""
    return F.coalesce(c.rlike(INT_PATTERN) & c.try_cast("int").isNotNull(), F.lit(False))


def parse_int(c: Column) -> Column:
    """Text to int, 0 on any failure."""
    return F.coalesce(F.when(c.rlike(INT_PATTERN), c.try_cast("int")), F.lit(0))


def _trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(_EDGE_CHARS))


def _double_text(t: Column) -> Column:
    return t.rlike(_DECIMAL_CHARS) | t.isin(_DOUBLE_WORDS)


def double_text_valid(c: Column) -> Column:
    """True when the double rule accepts the text (null counts as not valid)."""
    t = _trimmed(c)
    return F.coalesce(_double_text(t) & t.try_cast("double").isNotNull(), F.lit(False))


def parse_double(c: Column) -> Column:
    """Text to double, 0.0 on failure."""
    t = _trimmed(c)
    return F.coalesce(F.when(_double_text(t), t.try_cast("double")), F.lit(0.0))


def coerce_int_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace text columns ``cols`` by their integer values (0 on failure)."""
    return df.withColumns({c: parse_int(F.col(c)) for c in cols})


def coerce_double_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace text columns ``cols`` by their double values (0.0 on failure)."""
    return df.withColumns({c: parse_double(F.col(c)) for c in cols})
