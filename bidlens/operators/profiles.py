"""User profiles: merging tags per user and reading the profile store.

The store is a long table ``(user_key, day, tag, weight)`` partitioned by
``day``.  Long tables are the primary form because they spill and shuffle
like any other rows; the map and text forms are views built per user-day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.operators.summaries import top_n

STORE_SCHEMA = T.StructType(
    [
        T.StructField("user_key", T.StringType(), False),
        T.StructField("day", T.StringType(), False),
        T.StructField("tag", T.StringType(), False),
        T.StructField("weight", T.LongType(), False),
    ]
)


def user_profiles(tagged: DataFrame) -> DataFrame:
    """Weight per user and tag name: the number of times the tag occurs.

    Tags are exploded to rows and counted with a partial aggregate, so a
    user with very many lines is combined within each task first.
    """
    return count_tags(tagged.select("user_key", F.explode("tags").alias("tag")))


def count_tags(rows: DataFrame) -> DataFrame:
    """Weight per user and tag name from ``(user_key, tag)`` rows."""
    return rows.groupBy("user_key", "tag").agg(F.count("*").alias("weight"))


def user_profiles_positional(tagged: DataFrame, order_by: str = "line_no") -> DataFrame:
    """Merge by position: the first row's labels, cut to the user's shortest list.

    With unit weights the weight of every position is the user's row count.
    Only one list per user is kept (``min_by``), never all of them.
    """
    per_user = tagged.groupBy("user_key").agg(
        F.min_by("tags", order_by).alias("_first"),
        F.min(F.size("tags")).alias("_k"),
        F.count("*").alias("weight"),
    )
    kept = per_user.filter(F.col("_k") > 0).select(
        "user_key", F.posexplode(F.slice("_first", 1, F.col("_k"))).alias("_pos", "tag"), "weight"
    )
    return kept.select("user_key", (F.col("_pos") + 1).cast("int").alias("pos"), "tag", "weight")


def profile_text(store: DataFrame) -> DataFrame:
    """``(user_key, day, tags_text)``: ``(tag,weight)`` items joined by commas, by tag."""
    items = F.transform(
        F.array_sort(F.collect_list(F.struct("tag", "weight"))),
        lambda e: F.format_string("(%s,%d)", e["tag"], e["weight"]),
    )
    return store.groupBy("user_key", "day").agg(F.array_join(items, ",").alias("tags_text"))


def profile_maps(store: DataFrame) -> DataFrame:
    """``(user_key, day, tags)`` with ``tags`` a tag-to-weight map."""
    return store.groupBy("user_key", "day").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "weight"))).alias("tags")
    )


def daily_summary(store: DataFrame) -> DataFrame:
    """Per day: distinct users, rows, distinct tags and total weight."""
    return store.groupBy("day").agg(
        F.count_distinct("user_key").alias("users"),
        F.count("*").alias("rows"),
        F.count_distinct("tag").alias("tags"),
        F.sum("weight").cast("long").alias("total_weight"),
    )


def tag_audience(store: DataFrame, by: Sequence[str] = ("day", "tag")) -> DataFrame:
    """Per group: distinct users carrying the tag and its total weight."""
    return store.groupBy(*by).agg(
        F.count_distinct("user_key").alias("users"), F.sum("weight").cast("long").alias("total_weight")
    )


def approx_tag_audience(store: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per tag over all days."""
    return store.groupBy("tag").agg(F.approx_count_distinct("user_key", rsd).cast("double").alias("users_est"))


def tag_totals(store: DataFrame) -> DataFrame:
    return store.groupBy("tag").agg(F.sum("weight").cast("long").alias("total_weight"))


def heaviest_tags(store: DataFrame, n: int = 20) -> DataFrame:
    t = tag_totals(store)
    return top_n(t, [F.col("total_weight").desc(), F.col("tag").asc()], n).select("rank", "tag", "total_weight")


def lightest_tags(store: DataFrame, n: int = 20) -> DataFrame:
    t = tag_totals(store)
    return top_n(t, [F.col("total_weight").asc(), F.col("tag").asc()], n).select("rank", "tag", "total_weight")


def lifetime_profiles(store: DataFrame) -> DataFrame:
    """Per user and tag: weight over all days and the number of days seen."""
    return store.groupBy("user_key", "tag").agg(
        F.sum("weight").cast("long").alias("weight"), F.count_distinct("day").alias("days")
    )


def label_day(profiles: DataFrame, day: str) -> DataFrame:
    """Attach the opaque day label to ``(user_key, tag, weight)`` rows."""
    return profiles.select("user_key", "tag", F.col("weight").cast("long").alias("weight"), F.lit(day).alias("day"))


def merged_day(store_day: DataFrame, new_rows: DataFrame) -> DataFrame:
    """One day's rows after an upsert: returning users' old rows replaced by their new ones."""
    cols = STORE_SCHEMA.names
    new_users = new_rows.select("user_key").distinct()
    kept = store_day.select(*cols).join(new_users, "user_key", "left_anti")
    return kept.unionByName(new_rows.select(*cols))
