"""Delivery reports: row counts and funnels by region, app, channel and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.functions.text import blank
from bidlens.operators import funnel as fn
from bidlens.operators.apps import fill_app_names
from bidlens.operators.quality import event_time, hour_start
from bidlens.operators.summaries import count_by_key
from bidlens.plans.common import ad_log, app_dict
from bidlens.plans.duck import APP_DICT_CTE, APP_NAMED_CTE, blank_sql, funnel_sql, with_parsed_log
from bidlens.session import scratch_dir
from bidlens.sources import sinks

REGION = ["provincename", "cityname"]
REGION_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("provincename", T.StringType()),
        T.StructField("cityname", T.StringType()),
        T.StructField("counts", T.LongType()),
    ]
)


def ingest_ad_log(spark: SparkSession, folder: str) -> DataFrame:
    """The typed 85-field log with each line's number and arrival time."""
    return ad_log(spark, folder)


def region_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows per province and city."""
    return count_by_key(ad_log(spark, folder), REGION)


def region_count_report(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Region row counts written as one JSON-lines file, read back.

    The write fails if ``out_path`` exists.  Without a path, a fresh folder
    under the checkpoint root is used.
    """
    out_path = out_path or scratch_dir(spark, "region-count-report")
    sinks.write_report_json(region_counts(spark, folder), out_path)
    return spark.read.schema(REGION_COUNT_SCHEMA).json(out_path)


def region_count_partitioned_export(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Region row counts written as JSON, one folder per province and city, read back.

    An empty province or city name is stored as Spark's default partition
    and reads back as null.
    """
    out_path = out_path or scratch_dir(spark, "region-count-export")
    sinks.write_partitioned_json(region_counts(spark, folder), out_path, REGION)
    return sinks.read_partitioned_json(spark, out_path, REGION_COUNT_SCHEMA).select(*REGION_COUNT_SCHEMA.names)


def region_group_total(spark: SparkSession, folder: str) -> DataFrame:
    """Number of province and city groups and of lines, in one row."""
    per_region = region_counts(spark, folder)
    return per_region.agg(F.count("*").alias("groups"), F.coalesce(F.sum("counts"), F.lit(0)).cast("long").alias("lines"))


def region_funnel_report(spark: SparkSession, folder: str, append=None) -> DataFrame:
    """Flat-rule funnel per province and city.

    ``append`` is called once with the report, to add it to a store of the
    caller's, for example ``lambda r: sinks.write_report_jdbc(r, url, table)``.
    """
    report = fn.region_funnel(ad_log(spark, folder), "flat")
    if append is not None:
        append(report)
    return report


def region_funnel_nested_report(spark: SparkSession, folder: str) -> DataFrame:
    """Nested-rule funnel per province and city."""
    return fn.region_funnel(ad_log(spark, folder), "nested")


def region_funnel_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Nested-rule measures per region as one list in slot order."""
    return fn.funnel_vectors(ad_log(spark, folder), REGION, "nested")


def region_funnel_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Flat funnel per city with province subtotals and a grand total."""
    return fn.funnel_rollup(ad_log(spark, folder))


def funnel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-log funnel under both rule sets."""
    return fn.funnel_totals(ad_log(spark, folder))


def funnel_rule_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Flat minus nested funnel per province and city."""
    return fn.funnel_rule_gap(ad_log(spark, folder), REGION)


def request_funnel_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per log row, the nine flat-rule measures."""
    return fn.funnel_flags(ad_log(spark, folder), ["line_no"], "flat")


def app_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Nested funnel per app name as logged (blank names stay groups)."""
    return fn.app_funnel(ad_log(spark, folder), "appname", "nested")


def app_named_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each log row's app id and its filled app name."""
    log = ad_log(spark, folder).select("line_no", "appid", "appname")
    return fill_app_names(log, app_dict(spark, folder)).select("line_no", "appid", "app_name")


def app_funnel_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Nested funnel per filled app name."""
    log = fill_app_names(ad_log(spark, folder), app_dict(spark, folder))
    return fn.funnel(log, ["app_name"], "nested")


def region_app_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Flat funnel per province, city and filled app name."""
    log = fill_app_names(ad_log(spark, folder), app_dict(spark, folder))
    return fn.funnel(log, [*REGION, "app_name"], "flat")


def channel_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Flat funnel per ad platform channel."""
    return fn.funnel(ad_log(spark, folder), ["adplatformproviderid"], "flat")


def daily_region_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Flat funnel per request day (first 10 characters of requestdate) and region."""
    log = ad_log(spark, folder).withColumn("day", F.substring("requestdate", 1, 10))
    return fn.funnel(log, ["day", *REGION], "flat")


def region_funnel_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Flat funnel per request hour, province and city; unreadable request times left out.

    ``hour`` is the request time truncated to the hour; it serves pacing
    (spend per hour against budget) and is the batch form of the hourly stream.
    """
    log = ad_log(spark, folder).withColumn("hour", hour_start(event_time()))
    return fn.funnel(log.filter(F.col("hour").isNotNull()), ["hour", *REGION], "flat")


def app_name_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per province and city: lines whose app name was logged, filled from the dictionary, or unknown.

    Shows where the dictionary carries the app report and where names fall
    back to the '其他' label.
    """
    log = ad_log(spark, folder).select(*REGION, "appid", "appname")
    d = app_dict(spark, folder).select("appid", F.lit(True).alias("_in_dict"))
    joined = log.join(d, "appid", "left")
    logged = ~blank(F.col("appname"))
    return joined.groupBy(*REGION).agg(
        F.count("*").alias("lines"),
        F.sum(F.when(logged, 1).otherwise(0)).cast("long").alias("logged"),
        F.sum(F.when(~logged & F.col("_in_dict").isNotNull(), 1).otherwise(0)).cast("long").alias("filled"),
        F.sum(F.when(~logged & F.col("_in_dict").isNull(), 1).otherwise(0)).cast("long").alias("unknown"),
    )


def log_sql_query(spark: SparkSession, folder: str, sql: str | None = None) -> DataFrame:
    """Expose the typed log as the view ``log`` and run ``sql`` over it.

    The default statement counts rows and requests per province.
    """
    default = (
        "SELECT provincename, count(*) AS lines, sum(CASE WHEN requestmode = 1 THEN 1 ELSE 0 END) AS requests "
        "FROM log GROUP BY provincename"
    )
    return sinks.query_log(ad_log(spark, folder), sql or default)


# DuckDB statements of what each job returns, over views named like the input tables.
REGION_COUNT_SQL = with_parsed_log(
    "SELECT provincename, cityname, count(*) AS counts FROM log GROUP BY provincename, cityname"
)
REGION_COUNT_EXPORT_SQL = with_parsed_log(
    "SELECT nullif(provincename, '') AS provincename, nullif(cityname, '') AS cityname, count(*) AS counts "
    "FROM log GROUP BY provincename, cityname"
)
REGION_GROUP_TOTAL_SQL = with_parsed_log(
    "SELECT count(*) AS groups, coalesce(sum(n), 0) AS lines FROM "
    "(SELECT count(*) AS n FROM log GROUP BY provincename, cityname)"
)
REGION_FUNNEL_SQL = with_parsed_log(
    f"SELECT provincename, cityname,\n  {funnel_sql('flat')}\nFROM log GROUP BY provincename, cityname"
)
REGION_FUNNEL_NESTED_SQL = with_parsed_log(
    f"SELECT provincename, cityname,\n  {funnel_sql('nested')}\nFROM log GROUP BY provincename, cityname"
)
REGION_FUNNEL_VECTORS_SQL = with_parsed_log(
    "SELECT provincename, cityname, [CAST(ysrequest AS DOUBLE), yxrequest, adrequest, cybid, cybidsucc, "
    "dspcost, dspapy, shows, clicks]::DOUBLE[] AS measures FROM "
    f"(SELECT provincename, cityname,\n  {funnel_sql('nested')}\nFROM log GROUP BY provincename, cityname)"
)
REGION_FUNNEL_ROLLUP_SQL = with_parsed_log(
    "SELECT CASE grouping(provincename, cityname) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'all' END "
    f"AS level, provincename, cityname,\n  {funnel_sql('flat')}\n"
    "FROM log GROUP BY ROLLUP (provincename, cityname)"
)
FUNNEL_TOTALS_SQL = with_parsed_log(
    f"SELECT 'flat' AS rules,\n  {funnel_sql('flat')}\nFROM log\nUNION ALL\n"
    f"SELECT 'nested' AS rules,\n  {funnel_sql('nested')}\nFROM log"
)
FUNNEL_RULE_GAP_SQL = with_parsed_log(
    "SELECT f.provincename, f.cityname, f.ysrequest - n.ysrequest AS ysrequest, "
    "f.yxrequest - n.yxrequest AS yxrequest, f.adrequest - n.adrequest AS adrequest, f.cybid - n.cybid AS cybid, "
    "f.cybidsucc - n.cybidsucc AS cybidsucc, f.shows - n.shows AS shows, f.clicks - n.clicks AS clicks, "
    "f.dspcost - n.dspcost AS dspcost, f.dspapy - n.dspapy AS dspapy FROM "
    f"(SELECT provincename, cityname,\n  {funnel_sql('flat')}\nFROM log GROUP BY provincename, cityname) f JOIN "
    f"(SELECT provincename, cityname,\n  {funnel_sql('nested')}\nFROM log GROUP BY provincename, cityname) n "
    "ON f.provincename = n.provincename AND f.cityname = n.cityname"
)
REQUEST_FUNNEL_FLAGS_SQL = with_parsed_log(
    "SELECT line_no,\n"
    "  CAST(requestmode = 1 AND processnode >= 1 AS INTEGER) AS ysrequest,\n"
    "  CAST(requestmode = 1 AND processnode >= 2 AS INTEGER) AS yxrequest,\n"
    "  CAST(requestmode = 1 AND processnode = 3 AS INTEGER) AS adrequest,\n"
    "  CAST(iseffective = 1 AND isbilling = 1 AND isbid = 1 AS INTEGER) AS cybid,\n"
    "  CAST(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 AS INTEGER) AS cybidsucc,\n"
    "  CAST(requestmode = 2 AND iseffective = 1 AS INTEGER) AS shows,\n"
    "  CAST(requestmode = 3 AND iseffective = 1 AS INTEGER) AS clicks,\n"
    "  CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice / 1000.0 ELSE 0.0 END AS dspcost,\n"
    "  CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment / 1000.0 ELSE 0.0 END AS dspapy\n"
    "FROM log"
)
APP_FUNNEL_SQL = with_parsed_log(f"SELECT appname,\n  {funnel_sql('nested')}\nFROM log GROUP BY appname")
APP_NAMED_REQUESTS_SQL = with_parsed_log(
    "SELECT line_no, appid, app_name FROM named", APP_DICT_CTE + ",\n" + APP_NAMED_CTE
)
APP_FUNNEL_FILLED_SQL = with_parsed_log(
    f"SELECT app_name,\n  {funnel_sql('nested')}\nFROM named GROUP BY app_name", APP_DICT_CTE + ",\n" + APP_NAMED_CTE
)
REGION_APP_FUNNEL_SQL = with_parsed_log(
    f"SELECT provincename, cityname, app_name,\n  {funnel_sql('flat')}\nFROM named "
    "GROUP BY provincename, cityname, app_name",
    APP_DICT_CTE + ",\n" + APP_NAMED_CTE,
)
CHANNEL_FUNNEL_SQL = with_parsed_log(
    f"SELECT adplatformproviderid,\n  {funnel_sql('flat')}\nFROM log GROUP BY adplatformproviderid"
)
DAILY_REGION_FUNNEL_SQL = with_parsed_log(
    f"SELECT substr(requestdate, 1, 10) AS day, provincename, cityname,\n  {funnel_sql('flat')}\n"
    "FROM log GROUP BY substr(requestdate, 1, 10), provincename, cityname"
)
_HOUR_SQL = (
    "date_trunc('hour', CASE WHEN regexp_full_match(requestdate, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END)"
)
REGION_FUNNEL_HOURLY_SQL = with_parsed_log(
    f"SELECT hour, provincename, cityname,\n  {funnel_sql('flat')}\nFROM (SELECT *, {_HOUR_SQL} AS hour FROM log) "
    "WHERE hour IS NOT NULL GROUP BY hour, provincename, cityname"
)
APP_NAME_SOURCES_SQL = with_parsed_log(
    "SELECT provincename, cityname, count(*) AS lines, "
    f"count(*) FILTER (WHERE NOT {blank_sql('l.appname')}) AS logged, "
    f"count(*) FILTER (WHERE {blank_sql('l.appname')} AND d.appid IS NOT NULL) AS filled, "
    f"count(*) FILTER (WHERE {blank_sql('l.appname')} AND d.appid IS NULL) AS unknown "
    "FROM log l LEFT JOIN app_dict d ON l.appid = d.appid GROUP BY provincename, cityname",
    APP_DICT_CTE,
)
