"""Generic summaries: counts, top and bottom rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys: Sequence[str] = (), name: str = "counts") -> DataFrame:
    """Row count, in total (no keys) or per key."""
    if not keys:
        return df.agg(F.count("*").alias(name))
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order``, numbered 1..n in ``rank_col``.

    ``orderBy(...).limit(n)`` is planned as a take-ordered operator: each
    task keeps its own best ``n`` rows and only those reach the final
    merge, so nothing but ``n`` rows per task is ever gathered.  The rank is
    then numbered over those at most ``n`` rows.
    """
    best = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def bottom_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under ascending ``order`` (``top_n`` with the order given)."""
    return top_n(df, order, n, rank_col)
