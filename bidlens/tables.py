"""Access to the input tables of a dataset folder.

A dataset folder holds one Parquet table per name, for example
``<folder>/bid_log_lines.parquet``.  Jobs in ``bidlens.plans`` take the
folder as an argument and read what they need through these helpers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bidlens.session import scratch_dir

LOG_LINES = "bid_log_lines"
APP_CATALOG = "app_catalog_lines"
STOPWORDS = "stopword_lines"
GEO_CACHE = "geo_cache"
GEOCODE_REPLIES = "geocode_replies"
PROFILE_STORE = "profile_store"
GRAPH_VERTICES = "graph_vertices"
GRAPH_EDGES = "graph_edges"


SPREAD_GAIN = 4


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared checkpoint root, and read back.

    Cuts the lineage as a checkpoint does.  Spark then estimates its size from
    the files, where a checkpoint keeps the estimate of the plan before it,
    which a loop of joins multiplies every time.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` hash-partitioned on ``key`` over all cores when its scan is narrower.

    A table stored as a few large row groups scans in as many tasks, and
    the per-row parsing that follows would then run on those few cores
    only.  Such an input is spread first; hashing ``key`` is deterministic,
    so a retried task reads the same rows.  Spreading pays when it keeps at
    least ``SPREAD_GAIN`` times as many cores busy; a table with more scan
    partitions than that is returned unchanged, so no large table is shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * SPREAD_GAIN > cores:
        return df
    return df.repartition(cores, key)


def read_spread(spark: SparkSession, folder: str, name: str, key: str) -> DataFrame:
    """``read_table`` followed by ``spread`` on ``key``."""
    return spread(read_table(spark, folder, name), key)
