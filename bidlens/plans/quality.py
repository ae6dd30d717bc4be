"""Log quality and dictionary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens import tables
from bidlens.operators import identity, quality
from bidlens.operators.apps import unknown_app_ids as unknown_ids
from bidlens.operators.graph import connected_components
from bidlens.operators.summaries import top_n
from bidlens.plans.common import ad_log, app_dict, log_lines, stopwords
from bidlens.plans.duck import (
    APP_DICT_CTE, DOUBLE_SQL, IDENTIFIED_SQL, INT_SQL, PARSED_LOG_CTE, USER_KEY_SQL, blank_sql, with_parsed_log,
)
from bidlens.session import scratch_dir
from bidlens.sources import ad_log as ingest
from bidlens.sources.dictionaries import app_dict_conflicts


def rejected_log_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Raw lines with fewer than 85 fields, kept as a quarantine table and read back."""
    quarantine = quarantine or scratch_dir(spark, "rejected-lines")
    ingest.rejected_lines(log_lines(spark, folder)).write.mode("errorifexists").parquet(quarantine)
    return spark.read.parquet(quarantine)


def numeric_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.numeric_parse_failures(log_lines(spark, folder))


def replayed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.replayed_lines(log_lines(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(ad_log(spark, folder))


def app_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return app_dict(spark, folder)


def app_dictionary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return app_dict_conflicts(tables.read_table(spark, folder, tables.APP_CATALOG))


def stopword_set(spark: SparkSession, folder: str) -> DataFrame:
    return stopwords(spark, folder)


def unknown_app_ids(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_ids(ad_log(spark, folder), app_dict(spark, folder))


def identified_requests(spark: SparkSession, folder: str) -> DataFrame:
    return identity.filter_identified(ad_log(spark, folder)).select("line_no", *identity.ID_COLUMNS)


def request_user_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ad_log(spark, folder).select("line_no", identity.user_key().alias("user_key"))


def user_key_sources(spark: SparkSession, folder: str) -> DataFrame:
    return identity.user_key_sources(ad_log(spark, folder))


def users_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return identity.users_by_region(ad_log(spark, folder))


def approx_devices_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return identity.approx_users_by_region(ad_log(spark, folder))


def top_devices(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` users with the most lines (ties by key), ranked."""
    keyed = ad_log(spark, folder).select(identity.user_key().alias("user_key")).filter(F.col("user_key").isNotNull())
    per_user = keyed.groupBy("user_key").agg(F.count("*").alias("lines"))
    return top_n(per_user, [F.col("lines").desc(), F.col("user_key").asc()], n).select("rank", "user_key", "lines")


def approx_top_apps(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """App ids holding at least ``share`` of all lines, with their line counts.

    Counts come from a partial aggregate per app id (exact, and cheap: the
    shuffle carries one row per app per task); the threshold compares with
    the total line count, computed once as a scalar subquery.
    """
    per_app = ad_log(spark, folder).groupBy("appid").agg(F.count("*").alias("lines"))
    total = per_app.agg(F.sum("lines")).scalar()
    return per_app.filter(F.col("lines") >= F.lit(share) * total).select(
        "appid", F.col("lines").cast("double").alias("lines_est")
    )


def winprice_quantiles_by_region(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile winning price per region.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot region
    does not gather its prices; rank error is at most ``n / accuracy``.
    """
    won = ad_log(spark, folder).filter(
        (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1) & ~F.isnan("winprice")
    )
    q = F.percentile_approx("winprice", [0.5, 0.9, 0.99], accuracy)
    agg = won.groupBy("provincename", "cityname").agg(q.alias("_q"))
    return agg.select(
        "provincename", "cityname", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def device_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each device identifier with the smallest identifier linked to it."""
    nodes, links = identity.identifier_links(ad_log(spark, folder))
    groups = connected_components(nodes, links)
    return groups.select(F.col("id").alias("identifier"), F.col("component").alias("group_key"))


def identity_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers per device identity group, in all and per kind of id."""
    return identity.group_sizes(device_identity_groups(spark, folder))



# DuckDB statements of what each job returns, over views named like the input tables.
REJECTED_LOG_LINES_SQL = (
    "SELECT line_no, received_at, value, CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields "
    "FROM bid_log_lines WHERE len(string_split(value, ',')) < 85"
)


def _valid_sql(x: str, code: str) -> str:
    if code == "i":
        return f"(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"
    t = f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return (
        f"(regexp_full_match({t}, '[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)') "
        f"AND TRY_CAST({t} AS DOUBLE) IS NOT NULL)"
    )


NUMERIC_PARSE_FAILURES_SQL = "WITH " + PARSED_LOG_CTE.split(",\nlog AS")[0] + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS field, count(*) FILTER (WHERE _p[{i + 1}] = '') AS empty, "
    f"count(*) FILTER (WHERE _p[{i + 1}] <> '' AND NOT {_valid_sql(f'_p[{i + 1}]', c)}) AS invalid FROM _log_parts"
    for i, (n, c) in enumerate(ingest.AD_LOG_FIELDS)
    if c in "id"
)
REPLAYED_LINES_SQL = "SELECT line_no, count(*) AS copies FROM bid_log_lines GROUP BY line_no HAVING count(*) > 1"
_EVENT_SQL = (
    "CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END"
)
LATE_ARRIVALS_SQL = with_parsed_log(
    "SELECT CAST(event_time AS DATE) AS day, count(*) AS lines, "
    "count(*) FILTER (WHERE received_at > event_time + INTERVAL 1 HOUR) AS late, "
    "max(CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT)) AS max_delay_s "
    f"FROM (SELECT received_at, {_EVENT_SQL} AS event_time FROM log) WHERE event_time IS NOT NULL "
    "GROUP BY CAST(event_time AS DATE)"
)
APP_DICTIONARY_SQL = "WITH " + APP_DICT_CTE + "\nSELECT appid, appname FROM app_dict"
APP_DICTIONARY_CONFLICTS_SQL = (
    "WITH " + APP_DICT_CTE.split(",\napp_dict AS")[0] + "\n"
    "SELECT _d[5] AS appid, list_sort(list_distinct(list(_d[2]))) AS names, count(*) AS lines "
    "FROM _dict_parts GROUP BY _d[5] HAVING count(DISTINCT _d[2]) >= 2"
)
STOPWORD_SET_SQL = "SELECT DISTINCT value AS word FROM stopword_lines"
UNKNOWN_APP_IDS_SQL = with_parsed_log(
    f"SELECT appid, count(*) AS lines, count(*) FILTER (WHERE {blank_sql('appname')}) AS blank_name_lines "
    "FROM log WHERE appid NOT IN (SELECT appid FROM app_dict) GROUP BY appid",
    APP_DICT_CTE,
)
IDENTIFIED_REQUESTS_SQL = with_parsed_log(
    f"SELECT line_no, imei, mac, idfa, openudid, androidid FROM log WHERE {IDENTIFIED_SQL}"
)
REQUEST_USER_KEYS_SQL = with_parsed_log(f"SELECT line_no, {USER_KEY_SQL} AS user_key FROM log")
USER_KEY_SOURCES_SQL = with_parsed_log(
    "SELECT coalesce(substr(user_key, 1, 2), 'none') AS source, count(*) AS lines, count(DISTINCT user_key) AS users "
    f"FROM (SELECT {USER_KEY_SQL} AS user_key FROM log) GROUP BY 1"
)
USERS_BY_REGION_SQL = with_parsed_log(
    "SELECT provincename, cityname, count(DISTINCT user_key) AS users, count(*) AS lines FROM "
    f"(SELECT provincename, cityname, {USER_KEY_SQL} AS user_key FROM log) WHERE user_key IS NOT NULL "
    "GROUP BY provincename, cityname"
)
TOP_DEVICES_SQL = with_parsed_log(
    "SELECT CAST(row_number() OVER (ORDER BY lines DESC, user_key) AS INTEGER) AS rank, user_key, lines FROM "
    f"(SELECT user_key, count(*) AS lines FROM (SELECT {USER_KEY_SQL} AS user_key FROM log) "
    "WHERE user_key IS NOT NULL GROUP BY user_key) QUALIFY rank <= 20"
)
APPROX_TOP_APPS_SQL = with_parsed_log(
    "SELECT appid, CAST(lines AS DOUBLE) AS lines_est FROM (SELECT appid, count(*) AS lines FROM log GROUP BY appid) "
    "WHERE lines >= 0.01 * (SELECT count(*) FROM log)"
)
_LINKS_CTE = (
    "_ids AS (SELECT list_filter(["
    + ", ".join(f"CASE WHEN NOT {blank_sql(c)} THEN '{p}' || {c} END" for c, p in
                [("imei", "TM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AD")])
    + "], lambda x: x IS NOT NULL) AS ids FROM log),\n"
    "_nodes AS (SELECT DISTINCT unnest(ids) AS id FROM _ids),\n"
    "_edges AS (SELECT DISTINCT ids[1] AS a, unnest(ids[2:]) AS b FROM _ids WHERE len(ids) > 1),\n"
    "_sym AS (SELECT a, b FROM _edges UNION SELECT b, a FROM _edges),\n"
    "_walk(id, root) AS (SELECT id, id FROM _nodes UNION SELECT s.b, w.root FROM _walk w JOIN _sym s ON s.a = w.id)"
)
DEVICE_IDENTITY_GROUPS_SQL = (
    "WITH RECURSIVE " + PARSED_LOG_CTE + ",\n" + _LINKS_CTE + "\n"
    "SELECT id AS identifier, min(root) AS group_key FROM _walk GROUP BY id"
)
IDENTITY_GROUP_SIZES_SQL = (
    "SELECT group_key, count(*) AS identifiers, "
    + ", ".join(
        f"count(*) FILTER (WHERE substr(identifier, 1, 2) = '{p}') AS {c}s" for c, p in identity.ID_PREFIXES
    )
    + f" FROM ({DEVICE_IDENTITY_GROUPS_SQL}) GROUP BY group_key"
)
