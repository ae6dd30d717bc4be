"""Point-of-interest statistics over stored geocoder answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.text import split_drop_trailing
from bidlens.sources.geocode import EMPTY_PLACEHOLDER, business_areas, is_success, parse_geocode_replies, reply_outcome


def _named(c):
    return c.isNotNull() & (c != EMPTY_PLACEHOLDER)


def successful_replies(replies: DataFrame) -> DataFrame:
    """Stored answers that are valid JSON with status 1, parsed."""
    return is_success(parse_geocode_replies(replies))


def filter_named_areas(df: DataFrame, col: str = "businessarea") -> DataFrame:
    """Drop rows whose district is missing or the ``[]`` placeholder."""
    return df.filter(_named(F.col(col)))


def first_area_report(replies: DataFrame) -> DataFrame:
    """Per successful answer: the first POI's district and the answer's POI count.

    Answers with no POI, or whose first POI has no district name, are left out.
    """
    ok = successful_replies(replies)
    pois = F.col("reply.pois")
    first = F.get(pois, 0)["businessarea"]
    return ok.select(
        "reply_id", first.alias("businessarea"), F.size(pois).cast("int").alias("poi_count")
    ).filter(pois.isNotNull() & (F.size(pois) > 0) & _named(F.col("businessarea")))


def poi_area_counts(replies: DataFrame) -> DataFrame:
    """POIs per district over all successful answers."""
    pois = successful_replies(replies).select(F.explode("reply.pois").alias("p"))
    named = pois.select(F.col("p.businessarea").alias("businessarea")).filter(_named(F.col("businessarea")))
    return named.groupBy("businessarea").agg(F.count("*").alias("poi_count"))


def poi_type_counts(replies: DataFrame) -> DataFrame:
    """Occurrences of every category level of the POIs' ``type`` paths."""
    pois = successful_replies(replies).select(F.explode("reply.pois").alias("p"))
    parts = pois.filter(F.col("p.type").isNotNull()).select(
        F.explode(split_drop_trailing(F.col("p.type"), ";")).alias("poi_type")
    )
    return parts.groupBy("poi_type").agg(F.count("*").alias("counts"))


def sort_by_count(df: DataFrame, count_col: str = "counts", label_col: str = "poi_type", ascending: bool = True) -> DataFrame:
    """Global sort by count, ties by label (a range-partitioned sort)."""
    c = F.col(count_col).asc() if ascending else F.col(count_col).desc()
    return df.orderBy(c, F.col(label_col).asc())


def reply_status_counts(replies: DataFrame) -> DataFrame:
    """Answers and distinct cells per outcome."""
    parsed = parse_geocode_replies(replies).withColumn("outcome", reply_outcome())
    return parsed.groupBy("outcome").agg(F.count("*").alias("replies"), F.count_distinct("geohash").alias("cells"))


def reply_business_areas(replies: DataFrame) -> DataFrame:
    """District names of every stored answer."""
    parsed = business_areas(parse_geocode_replies(replies))
    return parsed.select("reply_id", "geohash", "areas")
