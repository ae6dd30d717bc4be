"""Writers for reports, caches and stores, and the SQL view of the log.

Report writers serve small aggregated results; table writers stage their
output so that a failed run leaves the previous table readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_report_json(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write JSON lines; one part file when ``single_file``.  Fails if ``path`` exists.

    A single file means a single writing task, so use it for aggregated
    reports only, never for row-level data.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("errorifexists").json(path)


def write_partitioned_json(df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists") -> None:
    """Write JSON with one folder per value combination of ``by``.

    Rows are first clustered by the partition columns so that each folder is
    written by few tasks instead of every task opening every folder.
    """
    df.repartition(*by).write.mode(mode).partitionBy(*by).json(path)


def read_partitioned_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned JSON folder with partition columns typed by ``schema``."""
    return spark.read.schema(schema).json(path)


def write_report_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append a report to a relational table through one connection.

    A rerun appends the rows again.  The caller supplies the URL and the
    credentials in ``properties``; nothing is read from files.
    """
    df.repartition(1).write.mode("append").jdbc(url, table, properties=properties or {})


def query_log(ad_log: DataFrame, sql: str, view: str = "log") -> DataFrame:
    """Register the log as a temporary view and run ``sql`` over it."""
    ad_log.createOrReplaceTempView(view)
    return ad_log.sparkSession.sql(sql)


# ---------------------------------------------------------------- versioned tables
#
# A versioned table is a folder holding ``v=<n>`` sub-folders; a version is
# visible once Spark's commit has written its ``_SUCCESS`` marker.  Writing
# a new version never touches the old ones, so a failed write keeps the
# previous version as the current one.

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the calling run has written itself."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none when it does not exist."""
    fs, hpath = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()) if fs.exists(hpath) else []


def _version_dirs(spark: SparkSession, table_dir: str) -> list[tuple[int, bool]]:
    """``(version, committed)`` for every ``v=<n>`` folder of ``table_dir``."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            out.append((int(name[2:]), bool(fs.exists(marker))))
    return sorted(out)


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers of ``table_dir`` whose write committed, ascending."""
    return [v for v, ok in _version_dirs(spark, table_dir) if ok]


def current_version_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return f"{table_dir}/v={versions[-1]:08d}" if versions else None


def write_new_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of ``table_dir`` and return its path.

    ``df`` may read the current version: the new one goes to a separate
    folder, so the plan never overwrites its own input.
    """
    spark = df.sparkSession
    # Skip past any folder a failed attempt left behind; it never becomes current.
    seen = [v for v, _ in _version_dirs(spark, table_dir)]
    path = f"{table_dir}/v={(max(seen) + 1 if seen else 1):08d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_current_version(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame | None:
    path = current_version_path(spark, table_dir)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
