"""Audience jobs: click attribution, retention, lookalikes and profiles per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens import tables
from bidlens.operators import audience
from bidlens.operators.identity import user_key
from bidlens.plans.common import ad_log
from bidlens.plans.profiles import user_profiles_by_name
from bidlens.plans.quality import device_identity_groups


def click_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Every click with the impression behind it, to find channels whose clicks have none."""
    return audience.click_impressions(ad_log(spark, folder))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Users first seen on each day who come back on every later day."""
    return audience.user_retention(ad_log(spark, folder))


def lookalike_users(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users scored by how much their tags resemble those of users who clicked."""
    seeds = ad_log(spark, folder).filter(audience.effective(3)).select(user_key().alias("user_key")).dropna()
    return audience.lookalike_scores(tables.read_table(spark, folder, tables.PROFILE_STORE), seeds)


def unified_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One tag profile per person, over all device identifiers that belong together."""
    return audience.unified_profiles(user_profiles_by_name(spark, folder), device_identity_groups(spark, folder))


def app_reach_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Up to twenty apps to advertise in, each adding the most users that the ones before it miss."""
    log = ad_log(spark, folder).select("appid", user_key().alias("user_key"))
    return audience.reach_plan(log.filter("user_key is not null and appid <> ''"))
