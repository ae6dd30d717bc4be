"""Column helpers that shape the physical plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(**exprs: Column) -> Column:
    """A one-row generator yielding ``exprs`` as new columns.

    Catalyst pushes filters below projections by copying the projected
    expressions into the filter; for expensive expressions (splitting a
    long line, number rules with regular expressions) every predicate then
    recomputes them.  Values produced by a generator are not pushed through,
    so a filter on them is evaluated on the computed values, once per row.
    Use it in a ``select`` next to the columns to keep.
    """
    return F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()])))


def with_computed_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """``df`` with ``exprs`` added through ``computed_once`` (existing names are replaced)."""
    keep = [c for c in df.columns if c not in exprs]
    return df.select(*keep, computed_once(**exprs))
