"""Geo and POI jobs: in-box points, cells, the district cache, geocoder answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens import tables
from bidlens.operators import geo, poi
from bidlens.plans.common import ad_log
from bidlens.session import checkpoint_root, scratch_dir
from bidlens.plans.duck import REPLIES_CTE, SUCCESS_SQL, USER_KEY_SQL, points_ctes, with_parsed_log
from bidlens.sources import sinks

GEO_CACHE_SCHEMA = T.StructType(
    [T.StructField("geohash", T.StringType()), T.StructField("areas", T.ArrayType(T.StringType()))]
)


def _cache(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.GEO_CACHE).select("geohash", "areas")


def _replies(spark: SparkSession, folder: str) -> DataFrame:
    # Each reply body is parsed as JSON; spread them before parsing.
    return tables.read_spread(spark, folder, tables.GEOCODE_REPLIES, "reply_id")


def in_bounds_points(spark: SparkSession, folder: str) -> DataFrame:
    return geo.filter_in_bounds(ad_log(spark, folder)).select("line_no", "lon_deg", "lat_deg", "geohash")


def request_geohash_cells(spark: SparkSession, folder: str) -> DataFrame:
    pts = geo.filter_in_bounds(ad_log(spark, folder))
    return pts.groupBy("geohash").agg(F.count("*").alias("lines"))


def request_business_areas(spark: SparkSession, folder: str) -> DataFrame:
    pts = geo.filter_in_bounds(ad_log(spark, folder)).select("line_no", "geohash")
    return geo.lookup_business_areas(pts, _cache(spark, folder)).select("line_no", "geohash", "areas")


def missing_geo_cells(spark: SparkSession, folder: str) -> DataFrame:
    return geo.missing_cells(geo.identified_points(ad_log(spark, folder)), _cache(spark, folder))


def geo_cache_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return geo.cache_coverage(geo.identified_points(ad_log(spark, folder)), _cache(spark, folder))


def refreshed_cache(spark: SparkSession, folder: str, table_dir: str, log: DataFrame | None = None, resolver=None) -> DataFrame:
    """Refresh the versioned cache table at ``table_dir`` and return the new version.

    The first run starts from the folder's ``geo_cache``; later runs start
    from the current version.  The new version is written beside the old
    one, so a failed run keeps the old cache current.  ``log`` is the typed
    log to take points from (by default the folder's).  ``resolver`` answers
    the missing cells (see ``geo.resolve_missing_cells``; by default from the
    folder's stored answers) and is asked once per cell.
    """
    current = sinks.read_current_version(spark, table_dir, GEO_CACHE_SCHEMA)
    cache = current if current is not None else _cache(spark, folder)
    points = geo.identified_points(log if log is not None else ad_log(spark, folder))
    resolver = resolver or geo.stored_answer_resolver(_replies(spark, folder))
    checkpoint_root(spark)
    # Written out: the merge reads the answers twice, and a resolver may be paid per cell.
    resolved = geo.resolve_missing_cells(points, cache, resolver).checkpoint()
    path = sinks.write_new_version(geo.merge_geo_cache(cache, resolved), table_dir)
    return spark.read.schema(GEO_CACHE_SCHEMA).parquet(path)


def geo_cache_refresh(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """The geo cache after resolving missing cells from stored answers."""
    return refreshed_cache(spark, folder, table_dir or scratch_dir(spark, "geo-cache"))


def geo_cache_own_resolver(spark: SparkSession, folder: str, table_dir: str | None = None, resolver=None) -> DataFrame:
    """The geo cache refreshed through the caller's resolver; by default neighbouring cells answer."""
    resolver = resolver or geo.neighbour_resolver(_cache(spark, folder))
    return refreshed_cache(spark, folder, table_dir or scratch_dir(spark, "geo-cache"), resolver=resolver)


def reply_business_areas(spark: SparkSession, folder: str) -> DataFrame:
    return poi.reply_business_areas(_replies(spark, folder))


def reply_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return poi.reply_status_counts(_replies(spark, folder))


def poi_first_area_report(spark: SparkSession, folder: str) -> DataFrame:
    return poi.first_area_report(_replies(spark, folder))


def poi_area_counts(spark: SparkSession, folder: str) -> DataFrame:
    return poi.poi_area_counts(_replies(spark, folder))


def poi_type_report(spark: SparkSession, folder: str) -> DataFrame:
    return poi.sort_by_count(poi.poi_type_counts(_replies(spark, folder)), "counts", "poi_type", ascending=True)


# DuckDB statements of what each job returns, over views named like the input tables.
_IDENTIFIED_POINTS = (
    f"_ulog AS (SELECT * FROM (SELECT *, {USER_KEY_SQL} AS user_key FROM log) WHERE user_key IS NOT NULL),\n"
    + points_ctes("_ulog", "upts")
)
_MISSING = (
    "_cells AS (SELECT geohash, min(struct_pack(lon := lon_deg, lat := lat_deg)) AS p FROM upts GROUP BY geohash),\n"
    "missing AS (SELECT c.geohash, c.p.lon AS lon_deg, c.p.lat AS lat_deg, g.areas IS NOT NULL AS cached_empty "
    "FROM _cells c LEFT JOIN geo_cache g ON c.geohash = g.geohash WHERE g.areas IS NULL OR len(g.areas) = 0)"
)
REFRESHED_CACHE_CTES = (
    _IDENTIFIED_POINTS + ",\n" + _MISSING + ",\n" + REPLIES_CTE + ",\n"
    "answers AS (SELECT geohash, arg_max(areas, struct_pack(f := fetched_at, r := reply_id)) AS areas "
    "FROM replies GROUP BY geohash),\n"
    "resolved AS (SELECT m.geohash, a.areas FROM missing m JOIN answers a ON m.geohash = a.geohash),\n"
    "new_cache AS (SELECT geohash, areas FROM geo_cache WHERE geohash NOT IN (SELECT geohash FROM resolved) "
    "UNION ALL SELECT geohash, areas FROM resolved)"
)
IN_BOUNDS_POINTS_SQL = with_parsed_log("SELECT line_no, lon_deg, lat_deg, geohash FROM pts", points_ctes("log"))
REQUEST_GEOHASH_CELLS_SQL = with_parsed_log(
    "SELECT geohash, count(*) AS lines FROM pts GROUP BY geohash", points_ctes("log")
)
REQUEST_BUSINESS_AREAS_SQL = with_parsed_log(
    "SELECT p.line_no, p.geohash, c.areas FROM pts p LEFT JOIN geo_cache c ON p.geohash = c.geohash",
    points_ctes("log"),
)
MISSING_GEO_CELLS_SQL = with_parsed_log(
    "SELECT geohash, lon_deg, lat_deg, cached_empty FROM missing", _IDENTIFIED_POINTS + ",\n" + _MISSING
)
GEO_CACHE_COVERAGE_SQL = with_parsed_log(
    "SELECT count(*) AS lines, count(*) FILTER (WHERE len(c.areas) > 0) AS hit, "
    "count(*) FILTER (WHERE len(c.areas) = 0) AS empty, count(*) FILTER (WHERE c.areas IS NULL) AS absent "
    "FROM upts p LEFT JOIN geo_cache c ON p.geohash = c.geohash",
    _IDENTIFIED_POINTS,
)
GEO_CACHE_REFRESH_SQL = with_parsed_log("SELECT geohash, areas FROM new_cache", REFRESHED_CACHE_CTES)
REPLY_BUSINESS_AREAS_SQL = "WITH " + REPLIES_CTE + "\nSELECT reply_id, geohash, areas FROM replies"
REPLY_STATUS_COUNTS_SQL = (
    "WITH " + REPLIES_CTE + "\nSELECT CASE WHEN NOT valid THEN 'malformed' WHEN status = '1' THEN 'success' "
    "WHEN status IS NULL THEN 'missing' ELSE 'other' END AS outcome, count(*) AS replies, "
    "count(DISTINCT geohash) AS cells FROM replies GROUP BY 1"
)
POI_FIRST_AREA_REPORT_SQL = (
    "WITH " + REPLIES_CTE + "\nSELECT reply_id, businessarea, poi_count FROM "
    "(SELECT reply_id, json_extract_string(pois[1], '$.businessarea') AS businessarea, "
    f"CAST(len(pois) AS INTEGER) AS poi_count FROM replies WHERE {SUCCESS_SQL} AND len(pois) > 0) "
    "WHERE businessarea IS NOT NULL AND businessarea <> '[]'"
)
POI_AREA_COUNTS_SQL = (
    "WITH " + REPLIES_CTE + "\nSELECT businessarea, count(*) AS poi_count FROM "
    f"(SELECT json_extract_string(unnest(pois), '$.businessarea') AS businessarea FROM replies WHERE {SUCCESS_SQL}) "
    "WHERE businessarea IS NOT NULL AND businessarea <> '[]' GROUP BY businessarea"
)
POI_TYPE_REPORT_SQL = (
    "WITH " + REPLIES_CTE + ",\n"
    f"_types AS (SELECT json_extract_string(unnest(pois), '$.type') AS t FROM replies WHERE {SUCCESS_SQL}),\n"
    "_parts AS (SELECT unnest(CASE WHEN t = '' THEN [''] WHEN rtrim(t, ';') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(t, ';'), ';') END) AS poi_type FROM _types WHERE t IS NOT NULL)\n"
    "SELECT poi_type, count(*) AS counts FROM _parts GROUP BY poi_type ORDER BY counts, poi_type"
)
