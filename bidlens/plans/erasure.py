"""Erasing the devices of people who opted out."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens import tables
from bidlens.operators.identity import ID_COLUMNS, identifier_list, user_key
from bidlens.operators.profiles import STORE_SCHEMA
from bidlens.plans.common import ad_log
from bidlens.sources.sinks import read_current_version, write_new_version


def erased_tables(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame] | None:
    """The typed log and the profile store that the latest erasure into ``out`` left; None before the first."""
    current = read_current_version(spark, f"{out}/versions")
    if current is None:
        return None
    run = f"{out}/runs/{current.first()['run']}"
    return spark.read.parquet(f"{run}/ad_log"), spark.read.parquet(f"{run}/profile_store")


def erase_devices(spark: SparkSession, folder: str, listed: DataFrame, out: str) -> DataFrame:
    """Write the log and the profile store without the devices in ``listed`` and return the store's rows.

    ``listed`` has a column ``identifier``: device ids with their prefix, of any
    number, compared exactly.  A log line goes if it carries a listed one.  A
    stored profile goes if its key is listed or is the key of such a line, since
    the profile holds the line's tags.  Other devices of the same person stay.

    Both tables are written to a new folder in ``out`` and become current
    together, after both are complete (see ``erased_tables``).  A failure keeps
    what was current.  The next run starts from those tables, not from the
    folder's, so what was erased once stays erased.
    """
    before = erased_tables(spark, out)
    log, store = before or (ad_log(spark, folder), tables.read_table(spark, folder, tables.PROFILE_STORE).select(*STORE_SCHEMA.names))
    listed = listed.select(F.col("identifier").alias("_listed")).filter("_listed is not null").distinct()
    # Lines of one device mostly carry the same ids: each combination is looked up once.
    devices = log.select(*ID_COLUMNS, user_key().alias("user_key"), F.explode(identifier_list()).alias("_id")).distinct()
    hit = tables.stored(devices.join(listed, F.col("_id") == F.col("_listed"), "left_semi").select(*ID_COLUMNS, "user_key").distinct(), "erased-devices")
    keys = hit.select("user_key").union(listed).distinct()
    run = uuid.uuid4().hex[:12]
    log.join(hit, ID_COLUMNS, "left_anti").select(*log.columns).write.parquet(f"{out}/runs/{run}/ad_log")
    store.join(keys, "user_key", "left_anti").select(*store.columns).write.parquet(f"{out}/runs/{run}/profile_store")
    write_new_version(spark.createDataFrame([(run,)], "run string").coalesce(1), f"{out}/versions")
    return spark.read.parquet(f"{out}/runs/{run}/profile_store")
