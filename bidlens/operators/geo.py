"""Geo enrichment: service-box filter, geohash cells and the district cache.

The cache maps a 6-character geohash cell to the business districts found
for it.  It is a table, joined on ``geohash``; adaptive execution
broadcasts it while it is small and otherwise shuffles with skew splitting,
so a hot cell cannot stall one task.  Cells that are absent, or cached with
an empty answer, are resolved in bulk from stored geocoder answers and
merged back; nothing expires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import with_computed_once
from bidlens.functions.geohash import with_geohash, with_neighbours
from bidlens.functions.numbers import parse_double
from bidlens.operators.identity import user_key
from bidlens.sources.geocode import business_areas, parse_geocode_replies

# Service box (degrees), all bounds strict: 73 < lon < 153 and 3 < lat < 53.
SERVICE_BOX = (73.0, 153.0, 3.0, 53.0)
CELL_PRECISION = 6


def in_bounds(lon: Column, lat: Column, box=SERVICE_BOX) -> Column:
    lon_min, lon_max, lat_min, lat_max = box
    ok = (lon > lon_min) & (lon < lon_max) & (lat > lat_min) & (lat < lat_max)
    return ok & ~F.isnan(lon) & ~F.isnan(lat)


def with_points(ad_log: DataFrame, box=SERVICE_BOX, precision: int = CELL_PRECISION) -> DataFrame:
    """Add ``lon_deg``, ``lat_deg``, ``in_box`` and (for in-box rows) ``geohash``."""
    # Parsed once per row: the box test reads each coordinate several times.
    df = with_computed_once(ad_log, lon_deg=parse_double(F.col("longs")), lat_deg=parse_double(F.col("lat")))
    ok = in_bounds(F.col("lon_deg"), F.col("lat_deg"), box)
    df = df.withColumn("in_box", ok)
    return with_geohash(df, "lat_deg", "lon_deg", "geohash", precision, when=F.col("in_box"))


def filter_in_bounds(ad_log: DataFrame, box=SERVICE_BOX, precision: int = CELL_PRECISION) -> DataFrame:
    """Rows inside the service box, with their coordinates and geohash cell."""
    return with_points(ad_log, box, precision).filter("in_box").drop("in_box")


def lookup_business_areas(points: DataFrame, geo_cache: DataFrame) -> DataFrame:
    """Add ``areas``: the cached districts of each row's cell, null when absent."""
    cache = geo_cache.select(F.col("geohash").alias("_cell"), F.col("areas"))
    return points.join(cache, points["geohash"] == cache["_cell"], "left").drop("_cell")


def with_cell_areas(rows: DataFrame, geo_cache: DataFrame) -> DataFrame:
    """Add ``areas`` for in-box rows of a typed log (null for others and absent cells)."""
    pts = with_points(rows)
    return lookup_business_areas(pts, geo_cache).drop("lon_deg", "lat_deg", "in_box")


def identified_points(ad_log: DataFrame) -> DataFrame:
    """In-box rows that have a user key."""
    keyed = ad_log.withColumn("user_key", user_key()).filter(F.col("user_key").isNotNull())
    return filter_in_bounds(keyed)


def missing_cells(points: DataFrame, geo_cache: DataFrame) -> DataFrame:
    """Cells of ``points`` whose cache entry is absent or empty.

    Each cell is represented by its smallest point (by longitude, then
    latitude), found with a partial aggregate so a hot cell costs one row
    per task in the shuffle.
    """
    cells = points.groupBy("geohash").agg(F.min(F.struct("lon_deg", "lat_deg")).alias("_p"))
    cache = geo_cache.select("geohash", "areas")
    joined = cells.join(cache, "geohash", "left").filter(F.col("areas").isNull() | (F.size("areas") == 0))
    return joined.select(
        "geohash", F.col("_p.lon_deg").alias("lon_deg"), F.col("_p.lat_deg").alias("lat_deg"),
        F.col("areas").isNotNull().alias("cached_empty"),
    )


def latest_answers(replies: DataFrame) -> DataFrame:
    """The stored answer per cell: latest ``fetched_at``, ties to the greatest ``reply_id``."""
    parsed = business_areas(parse_geocode_replies(replies))
    return parsed.groupBy("geohash").agg(
        F.max_by(F.col("areas"), F.struct("fetched_at", "reply_id")).alias("areas")
    )


def stored_answer_resolver(replies: DataFrame):
    """A resolver that answers cells from a table of stored geocoder answers."""
    answers = latest_answers(replies)

    def resolve(cells: DataFrame) -> DataFrame:
        return cells.select("geohash").join(answers, "geohash", "inner")

    return resolve


def neighbour_resolver(geo_cache: DataFrame):
    """A resolver that answers a cell with the sorted district names of the eight cells around it."""
    known = geo_cache.select(F.col("geohash").alias("neighbour"), F.explode("areas").alias("area")).filter("area is not null")

    def resolve(cells: DataFrame) -> DataFrame:
        near = with_neighbours(cells.select("geohash", "lon_deg", "lat_deg"), "lat_deg", "lon_deg")
        return near.join(known, "neighbour", "left").groupBy("geohash").agg(F.sort_array(F.collect_set("area")).alias("areas"))

    return resolve


def resolve_missing_cells(points: DataFrame, geo_cache: DataFrame, resolver) -> DataFrame:
    """``(geohash, areas)`` answers for the cells that need geocoding.

    ``resolver`` maps a DataFrame of cells (``geohash``, ``lon_deg``,
    ``lat_deg``) to ``(geohash, areas)``; cells it cannot answer are left out.
    """
    return resolver(missing_cells(points, geo_cache)).select("geohash", "areas")


def merge_geo_cache(geo_cache: DataFrame, resolved: DataFrame) -> DataFrame:
    """New answers replace old entries of the same cell; all other entries stay."""
    kept = geo_cache.select("geohash", "areas").join(resolved.select("geohash"), "geohash", "left_anti")
    return kept.unionByName(resolved.select("geohash", "areas"))


def cache_coverage(points: DataFrame, geo_cache: DataFrame) -> DataFrame:
    """One row: lines, and how many find a non-empty, an empty or no cache entry."""
    looked = lookup_business_areas(points.select("geohash"), geo_cache)
    a = F.col("areas")
    return looked.agg(
        F.count("*").alias("lines"),
        F.sum(F.when(a.isNotNull() & (F.size(a) > 0), 1).otherwise(0)).cast("long").alias("hit"),
        F.sum(F.when(a.isNotNull() & (F.size(a) == 0), 1).otherwise(0)).cast("long").alias("empty"),
        F.sum(F.when(a.isNull(), 1).otherwise(0)).cast("long").alias("absent"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("lines", "hit", "empty", "absent")])
