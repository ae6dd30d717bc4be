"""Profile jobs: tags per line, merged profiles, the profile store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens import tables
from bidlens.operators import profiles as pr
from bidlens.operators.segments import tag_segments
from bidlens.operators.tags import event_tags as tag_rows
from bidlens.operators.tags import tag_input, user_tags
from bidlens.operators.tags import keyword_counts as count_keywords
from bidlens.plans.common import ad_log, app_dict, stopwords
from bidlens.plans.duck import tags_ctes, with_parsed_log
from bidlens.plans.geo import REFRESHED_CACHE_CTES, refreshed_cache
from bidlens.session import scratch_dir
from bidlens.sources.sinks import remove_own_folder
from bidlens.sources.store import ProfileStore

DEFAULT_DAY = "20260307"


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.PROFILE_STORE).select(*pr.STORE_SCHEMA.names)


def _geo_cache(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.GEO_CACHE)


def event_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered tag list of every identified log line."""
    return tag_rows(ad_log(spark, folder), app_dict(spark, folder), stopwords(spark, folder), _geo_cache(spark, folder))


def keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword occurrences over the whole log after length rules and stop words."""
    return count_keywords(ad_log(spark, folder), stopwords(spark, folder))


def user_profiles_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Tag weights per user over the whole log, with the geo cache as given."""
    return pr.count_tags(
        user_tags(ad_log(spark, folder), app_dict(spark, folder), stopwords(spark, folder), _geo_cache(spark, folder))
    )


def user_profiles_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Tag lists merged by position per user."""
    return pr.user_profiles_positional(event_tags(spark, folder), "line_no")


def custom_tag_rules(spark: SparkSession, folder: str, taggers=None) -> DataFrame:
    """Identified rows with caller-supplied tag rules appended to their tag lists.

    The default rule set tags the device type (``DT`` + devicetype) and,
    for rows whose ``title`` is not empty, the first character of the title
    (``TT`` + character); any ``array<string>`` columns over the log may be
    passed instead.
    """
    if taggers is None:
        taggers = [
            F.array(F.concat(F.lit("DT"), F.col("devicetype").cast("string"))),
            F.when(F.length("title") > 0, F.array(F.concat(F.lit("TT"), F.substring("title", 1, 1)))),
        ]
    return tag_rows(
        ad_log(spark, folder), app_dict(spark, folder), stopwords(spark, folder), _geo_cache(spark, folder),
        extra_taggers=taggers,
    )


def daily_user_profiles(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, work_dir: str | None = None) -> DataFrame:
    """One day's profiles: refresh the geo cache, tag, merge, upsert the store.

    Returns the day's new ``(user_key, tag, weight, day)`` rows.  ``work_dir``
    holds the geo cache and the profile store from day to day; without it they
    go to scratch space, and the next run knows nothing of them.
    """
    work_dir = work_dir or scratch_dir(spark, "daily-profiles")
    profiles, _ = build_daily_profiles(spark, folder, day, work_dir)
    return profiles


def build_daily_profiles(spark: SparkSession, folder: str, day: str, work_dir: str):
    """The end-to-end profile job; returns (new day rows, store).

    The day's profiles are written once to ``work_dir`` and read back, so
    the tag pipeline runs a single time for both the upsert and the result.
    """
    # The cache refresh and the tagging both read the log: its identified
    # rows are parsed once and staged with just the columns they use.
    staged_path = f"{work_dir}/tag_input/run-{uuid.uuid4().hex[:12]}"
    tag_input(ad_log(spark, folder)).write.mode("errorifexists").parquet(staged_path)
    log = spark.read.parquet(staged_path)
    cache = refreshed_cache(spark, folder, f"{work_dir}/geo_cache", log)
    tags = user_tags(log, app_dict(spark, folder), stopwords(spark, folder), cache)
    day_path = f"{work_dir}/day_profiles/run-{uuid.uuid4().hex[:12]}"
    pr.label_day(pr.count_tags(tags), day).write.mode("errorifexists").parquet(day_path)
    new_rows = spark.read.schema(pr.STORE_SCHEMA).parquet(day_path)
    store = ProfileStore(spark, f"{work_dir}/profile_store", _store(spark, folder))
    store.upsert(new_rows, day)
    remove_own_folder(spark, staged_path)
    return new_rows.select("user_key", "tag", "weight", "day"), store


def profile_store_upsert(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, work_dir: str | None = None) -> DataFrame:
    """The whole profile store after upserting one day's profiles; ``work_dir`` as in ``daily_user_profiles``."""
    work_dir = work_dir or scratch_dir(spark, "profile-upsert")
    _, store = build_daily_profiles(spark, folder, day, work_dir)
    return store.read().select(*pr.STORE_SCHEMA.names)


def profile_text_render(spark: SparkSession, folder: str) -> DataFrame:
    return pr.profile_text(_store(spark, folder))


def profile_maps(spark: SparkSession, folder: str) -> DataFrame:
    return pr.profile_maps(_store(spark, folder))


def daily_profile_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pr.daily_summary(_store(spark, folder))


def tag_audience_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return pr.tag_audience(_store(spark, folder), ["day", "tag"])


def approx_tag_audience(spark: SparkSession, folder: str) -> DataFrame:
    return pr.approx_tag_audience(_store(spark, folder))


def top_tags(spark: SparkSession, folder: str) -> DataFrame:
    return pr.heaviest_tags(_store(spark, folder), 20)


def rarest_tags(spark: SparkSession, folder: str) -> DataFrame:
    return pr.lightest_tags(_store(spark, folder), 20)


def user_lifetime_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return pr.lifetime_profiles(_store(spark, folder))


# DuckDB statements of what each job returns, over views named like the input tables.
EVENT_TAGS_SQL = with_parsed_log("SELECT line_no, user_key, tags FROM tagged", tags_ctes())
_BY_NAME = "SELECT user_key, tag, count(*) AS weight FROM (SELECT user_key, unnest(tags) AS tag FROM tagged) GROUP BY user_key, tag"
USER_PROFILES_BY_NAME_SQL = with_parsed_log(_BY_NAME, tags_ctes())
USER_PROFILES_POSITIONAL_SQL = with_parsed_log(
    "SELECT user_key, CAST(pos AS INTEGER) AS pos, f[pos] AS tag, w AS weight FROM "
    "(SELECT *, unnest(range(1, k + 1)) AS pos FROM (SELECT user_key, arg_min(tags, line_no) AS f, "
    "min(len(tags)) AS k, count(*) AS w FROM tagged GROUP BY user_key) WHERE k > 0)",
    tags_ctes(),
)
_DAY_ROWS = f"SELECT user_key, tag, weight, '{DEFAULT_DAY}' AS day FROM ({_BY_NAME})"
DAILY_USER_PROFILES_SQL = with_parsed_log(_DAY_ROWS, REFRESHED_CACHE_CTES + ",\n" + tags_ctes("new_cache"))
PROFILE_STORE_UPSERT_SQL = with_parsed_log(
    f"SELECT user_key, day, tag, weight FROM profile_store WHERE NOT (day = '{DEFAULT_DAY}' AND user_key IN "
    "(SELECT user_key FROM new_rows))\nUNION ALL SELECT user_key, day, tag, weight FROM new_rows",
    REFRESHED_CACHE_CTES + ",\n" + tags_ctes("new_cache") + f",\nnew_rows AS ({_DAY_ROWS})",
)
KEYWORD_COUNTS_SQL = with_parsed_log(
    "SELECT word, count(*) AS occurrences FROM (SELECT unnest(string_split(keywords, '|')) AS word FROM log) "
    "WHERE length(word) >= 3 AND length(word) <= 8 AND word NOT IN (SELECT value FROM stopword_lines) GROUP BY word"
)
PROFILE_TEXT_RENDER_SQL = (
    "SELECT user_key, day, string_agg('(' || tag || ',' || CAST(weight AS VARCHAR) || ')', ',' ORDER BY tag) "
    "AS tags_text FROM profile_store GROUP BY user_key, day"
)
PROFILE_MAPS_SQL = (
    "SELECT user_key, day, map(list(tag ORDER BY tag), list(weight ORDER BY tag)) AS tags "
    "FROM profile_store GROUP BY user_key, day"
)
DAILY_PROFILE_SUMMARY_SQL = (
    "SELECT day, count(DISTINCT user_key) AS users, count(*) AS rows, count(DISTINCT tag) AS tags, "
    "CAST(sum(weight) AS BIGINT) AS total_weight FROM profile_store GROUP BY day"
)
TAG_AUDIENCE_SIZES_SQL = (
    "SELECT day, tag, count(DISTINCT user_key) AS users, CAST(sum(weight) AS BIGINT) AS total_weight "
    "FROM profile_store GROUP BY day, tag"
)
_TOTALS = "SELECT tag, CAST(sum(weight) AS BIGINT) AS total_weight FROM profile_store GROUP BY tag"
TOP_TAGS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY total_weight DESC, tag) AS INTEGER) AS rank, tag, total_weight "
    f"FROM ({_TOTALS}) QUALIFY rank <= 20"
)
RAREST_TAGS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY total_weight, tag) AS INTEGER) AS rank, tag, total_weight "
    f"FROM ({_TOTALS}) QUALIFY rank <= 20"
)
USER_LIFETIME_PROFILES_SQL = (
    "SELECT user_key, tag, CAST(sum(weight) AS BIGINT) AS weight, count(DISTINCT day) AS days "
    "FROM profile_store GROUP BY user_key, tag"
)


def user_tag_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Audience segments of stored users by similar tag weights."""
    return tag_segments(_store(spark, folder), k=k)
