"""Device identity groups kept up to date from day to day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators.graph import merge_components
from bidlens.operators.identity import identifier_links
from bidlens.plans.common import log_lines
from bidlens.session import scratch_dir
from bidlens.sources.ad_log import parse_ad_log
from bidlens.sources.sinks import read_current_version, write_new_version
from bidlens.sources.store import day_folder, stored_days
from bidlens.tables import stored

GROUPS = "id string, component string"


def groups_after(spark: SparkSession, store: str, day: str | None = None) -> DataFrame:
    """``id, component`` of every identifier after the latest stored day, or the latest one before ``day``."""
    for known in reversed(stored_days(spark, store)):
        if day is None or known < day:
            groups = read_current_version(spark, f"{day_folder(store, known)}/groups")
            if groups is not None:
                return groups
    return spark.createDataFrame([], GROUPS)


def update_identity_groups(spark: SparkSession, log: DataFrame, store: str, day: str) -> str:
    """Add one day's typed ``log`` to the groups in ``store``; returns where the replaced keys are.

    Starts from the groups stored before ``day`` (a label that sorts by time,
    such as ``2026-03-07``), so earlier lines are not read again and a repeated
    run gives the same groups.  Replaced keys are ``old, new``: what is stored
    under an old key now belongs under the new one.
    """
    nodes, links = identifier_links(log)
    merged, replaced = merge_components(groups_after(spark, store, day), stored(nodes, "identifiers"), stored(links, "identifier-links"))
    changes = write_new_version(replaced, f"{day_folder(store, day)}/replaced")
    # The day counts from here on.
    write_new_version(merged, f"{day_folder(store, day)}/groups")
    return changes


def identity_key_changes(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Group keys that each day of the log replaced, so that data stored under them can follow.

    Days are dates of arrival, added one after the other.  ``store`` keeps the
    groups for later days; without it they are written to scratch space.
    """
    store = store or scratch_dir(spark, "identity-groups")
    lines = log_lines(spark, folder)
    midnight = lambda day: F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    changes = spark.createDataFrame([], "old_key string, new_key string, day date")
    for (day,) in sorted(lines.select(F.to_date("received_at")).filter("received_at is not null").distinct().collect()):
        arrived = lines.filter((F.col("received_at") >= midnight(day)) & (F.col("received_at") < midnight(day + dt.timedelta(days=1))))
        path = update_identity_groups(spark, parse_ad_log(arrived), store, str(day))
        changes = changes.unionByName(spark.read.parquet(path).select(F.col("old").alias("old_key"), F.col("new").alias("new_key"), F.lit(day).alias("day")))
    return changes
