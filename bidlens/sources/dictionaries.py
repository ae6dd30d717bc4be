"""Side files: the app dictionary and the stop-word list.

The app dictionary is a tab-separated file: part 1 is the app name and
part 4 the app id (zero-based), and lines with fewer than five parts are
ignored.  When an id is listed more than once, the line with the greatest
``order_by`` value wins (the greatest name if no order is given), so the
result always has one row per id and a lookup join never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.text import split_keep_empty

MIN_DICT_FIELDS = 5
NAME_PART = 1
ID_PART = 4


def app_dict_entries(lines: DataFrame) -> DataFrame:
    """Kept dictionary lines as ``(line_no, appid, appname)``; ids and names unchanged."""
    parts = split_keep_empty(F.col("value"), "\t")
    keep = [c for c in ("line_no",) if c in lines.columns]
    return (
        lines.select(*keep, parts.alias("_p"))
        .filter(F.size("_p") >= MIN_DICT_FIELDS)
        .select(*keep, F.get("_p", ID_PART).alias("appid"), F.get("_p", NAME_PART).alias("appname"))
    )


def load_app_dict(lines: DataFrame, order_by: str | None = "line_no") -> DataFrame:
    """One ``(appid, appname)`` row per distinct app id."""
    entries = app_dict_entries(lines)
    if order_by is None or order_by not in entries.columns:
        return entries.groupBy("appid").agg(F.max("appname").alias("appname"))
    return entries.groupBy("appid").agg(F.max_by("appname", order_by).alias("appname"))


def app_dict_conflicts(lines: DataFrame) -> DataFrame:
    """App ids listed with two or more distinct names, with those names sorted."""
    entries = app_dict_entries(lines)
    return (
        entries.groupBy("appid")
        .agg(F.sort_array(F.collect_set("appname")).alias("names"), F.count("*").alias("lines"))
        .filter(F.size("names") >= 2)
    )


def load_stopwords(lines: DataFrame) -> DataFrame:
    """Distinct stop words, exactly as written (no trimming, no case folding)."""
    return lines.select(F.col("value").alias("word")).filter(F.col("word").isNotNull()).distinct()
