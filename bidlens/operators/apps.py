"""App name filling and dictionary coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.text import blank

# Label for an app whose name is blank and missing from the dictionary ("other").
OTHER_APP = "其他"


def fill_app_names(ad_log: DataFrame, app_dict: DataFrame, out_col: str = "app_name") -> DataFrame:
    """Add ``out_col``: the logged name unless blank, else the dictionary's name, else '其他'.

    ``app_dict`` has one row per ``appid`` (``load_app_dict``), so the left
    join keeps every log row exactly once.  The dictionary is a dimension
    table that adaptive execution broadcasts when its measured size allows.
    Store a dictionary too large for that before the join: Spark splits a hot
    app id only when the other side is not an aggregate on the same key.
    """
    d = app_dict.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_name"))
    joined = ad_log.join(d, ad_log["appid"] == d["_dict_appid"], "left")
    name = F.when(~blank(F.col("appname")), F.col("appname")).otherwise(
        F.coalesce(F.col("_dict_name"), F.lit(OTHER_APP))
    )
    return joined.withColumn(out_col, name).drop("_dict_appid", "_dict_name")


def unknown_app_ids(ad_log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """App ids of the log that the dictionary lacks, with line counts.

    The log is aggregated per app id first (a partial aggregate, so a hot
    app id costs nothing extra), then anti-joined with the dictionary.
    """
    per_app = ad_log.groupBy("appid").agg(
        F.count("*").alias("lines"),
        F.sum(F.when(blank(F.col("appname")), 1).otherwise(0)).cast("long").alias("blank_name_lines"),
    )
    return per_app.join(app_dict.select("appid"), "appid", "left_anti")
