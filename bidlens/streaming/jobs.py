"""Streaming jobs: funnels, hourly counts and user profiles as lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.operators import funnel as fn
from bidlens.operators import profiles as pr
from bidlens.operators.quality import event_time, is_late
from bidlens.operators.tags import user_tags
from bidlens.plans.duck import with_parsed_log
from bidlens.sources.ad_log import LOG_LINE_SCHEMA, parse_ad_log
from bidlens.streaming.changelog import COMPACT_EVERY, read_latest, run_changelog, state_on_disk


def log_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log lines arriving as Parquet files under ``source`` (oldest files first)."""
    reader = spark.readStream.schema(LOG_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def region_funnel_updates(lines: DataFrame, rules: str = "flat") -> DataFrame:
    return fn.region_funnel(parse_ad_log(lines), rules)


def app_funnel_updates(lines: DataFrame, rules: str = "nested") -> DataFrame:
    return fn.app_funnel(parse_ad_log(lines), "appname", rules)


def hourly_count_updates(lines: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Request, impression and click counts per event-time hour, late lines left out.

    A line is late when it arrived more than ``late_after_seconds`` after its
    request time; lines whose request time does not parse are left out too.
    The state is one row per hour.
    """
    log = parse_ad_log(lines).withColumn("event_time", event_time())
    kept = log.filter(F.col("event_time").isNotNull()).filter(
        ~is_late(F.col("received_at"), F.col("event_time"), late_after_seconds)
    )
    mode = F.col("requestmode")
    return kept.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.sum(F.when(mode == 1, 1).otherwise(0)).cast("long").alias("requests"),
        F.sum(F.when(mode == 2, 1).otherwise(0)).cast("long").alias("shows"),
        F.sum(F.when(mode == 3, 1).otherwise(0)).cast("long").alias("clicks"),
    ).select(F.col("w.start").alias("window_start"), "requests", "shows", "clicks")


def profile_updates(lines: DataFrame, app_dict: DataFrame, stopwords: DataFrame, geo_cache: DataFrame) -> DataFrame:
    """Tag weights per user and tag; the side tables are static and joined per batch."""
    return pr.count_tags(user_tags(parse_ad_log(lines), app_dict, stopwords, geo_cache))


REGION_KEYS = ["provincename", "cityname"]
FUNNEL_COLUMNS = [
    T.StructField(m, T.LongType()) for m in fn.COUNT_METRICS
] + [T.StructField(m, T.DoubleType()) for m in fn.MONEY_METRICS]


def run_region_funnel_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                             compact_every: int = COMPACT_EVERY, files_per_batch: int | None = None) -> DataFrame:
    """Process newly arrived lines into the region funnel changelog; return the current result.

    A micro-batch takes all files that have arrived, or ``files_per_batch`` of them.
    """
    run_changelog(region_funnel_updates(log_line_stream(spark, source, files_per_batch)), out, checkpoint, REGION_KEYS, compact_every)
    return read_latest(spark, out, REGION_KEYS)


def run_app_funnel_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                          compact_every: int = COMPACT_EVERY, files_per_batch: int | None = None) -> DataFrame:
    run_changelog(app_funnel_updates(log_line_stream(spark, source, files_per_batch)), out, checkpoint, ["appname"], compact_every)
    return read_latest(spark, out, ["appname"])


def run_hourly_request_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                              compact_every: int = COMPACT_EVERY, files_per_batch: int | None = None) -> DataFrame:
    run_changelog(hourly_count_updates(log_line_stream(spark, source, files_per_batch)), out, checkpoint, ["window_start"],
                  compact_every)
    return read_latest(spark, out, ["window_start"])


def run_profiles_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    app_dict: DataFrame, stopwords: DataFrame, geo_cache: DataFrame, compact_every: int = COMPACT_EVERY,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process newly arrived lines into the profile changelog; return the current profiles.

    The state has a row for each user and tag ever seen, so it is kept on disk.
    """
    stream = profile_updates(log_line_stream(spark, source, files_per_batch), app_dict, stopwords, geo_cache)
    with state_on_disk(spark):
        run_changelog(stream, out, checkpoint, ["user_key", "tag"], compact_every)
    return read_latest(spark, out, ["user_key", "tag"])


# DuckDB statement of the final hourly counts, over views named like the input tables.
def _hourly_sql() -> str:
    event = (
        "CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
        "THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END"
    )
    return with_parsed_log(
        "SELECT date_trunc('hour', event_time) AS window_start, count(*) FILTER (WHERE requestmode = 1) AS requests, "
        "count(*) FILTER (WHERE requestmode = 2) AS shows, count(*) FILTER (WHERE requestmode = 3) AS clicks "
        f"FROM (SELECT received_at, requestmode, {event} AS event_time FROM log) "
        "WHERE event_time IS NOT NULL AND NOT (received_at > event_time + INTERVAL 1 HOUR) GROUP BY 1"
    )


HOURLY_REQUEST_COUNTS_SQL = _hourly_sql()
