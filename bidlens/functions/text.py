"""Text rules expressed as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank means null, empty, or only white space in the JVM's sense
# (Unicode space separators, tab and other ASCII controls, U+3000),
# but not the no-break spaces U+00A0, U+2007 and U+202F.
BLANK_PATTERN = r"\A\p{javaWhitespace}*\z"


def blank(c: Column) -> Column:
    """True when the text is null, empty or only white space."""
    return F.coalesce(c, F.lit("")).rlike(BLANK_PATTERN)


def split_keep_empty(c: Column, sep: str) -> Column:
    """Split on a literal separator, keeping every empty part (trailing ones too)."""
    return F.split(c, _regex_quote(sep), -1)


def split_drop_trailing(c: Column, sep: str) -> Column:
    """Split on a literal separator after removing trailing separators.

    Inner empty parts stay: ``''`` gives ``['']`` and ``';'`` gives ``[]``.
    """
    q = _regex_quote(sep)
    stripped = F.regexp_replace(c, f"(?:{q})+\\z", "")
    return F.when(c.isNull(), F.lit(None)).when(
        (F.length(stripped) == 0) & (F.length(c) > 0), F.array().cast("array<string>")
    ).otherwise(F.split(stripped, q, -1))


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
