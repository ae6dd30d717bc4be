"""Shared loaders for the jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bidlens import tables
from bidlens.sources.ad_log import parse_ad_log, write_ad_log
from bidlens.sources.dictionaries import load_app_dict, load_stopwords
from bidlens.sources.sinks import path_exists
from bidlens.sources.text_log import read_text_log


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines, spread over all cores before any line is split.

    They come from the folder's table ``bid_log_lines.parquet`` or, where there
    is none, from the text files in its sub-folder ``bid_log_lines``.  Lines of
    text files are numbered by file name and place and have no ``received_at``.
    """
    if path_exists(spark, tables.table_path(folder, tables.LOG_LINES)):
        return tables.read_spread(spark, folder, tables.LOG_LINES, "line_no")
    return tables.spread(read_text_log(spark, os.path.join(folder, tables.LOG_LINES)), "line_no")


TYPED_LOG = "ad_log"


def ad_log(spark: SparkSession, folder: str) -> DataFrame:
    """The typed log of a dataset folder, parsed from all of its raw lines."""
    return parse_ad_log(log_lines(spark, folder))


def ingest_log(spark: SparkSession, folder: str, out_path: str | None = None) -> str:
    """Parse the folder's raw lines once into a typed Parquet table; return its path.

    For callers who apply many operators to one delivery: ``read_ad_log`` scans
    the table column by column instead of splitting every line again.  It holds
    the lines of this moment; the jobs keep reading the raw lines.
    """
    out_path = out_path or tables.table_path(folder, TYPED_LOG)
    write_ad_log(parse_ad_log(log_lines(spark, folder)), out_path)
    return out_path


def app_dict(spark: SparkSession, folder: str) -> DataFrame:
    return load_app_dict(tables.read_table(spark, folder, tables.APP_CATALOG))


def stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return load_stopwords(tables.read_table(spark, folder, tables.STOPWORDS))
