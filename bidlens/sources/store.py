"""The profile store: ``(user_key, tag, weight)`` rows per ``day``, in user buckets.

Days that were never upserted are read from the ``base`` table, where they
stay.  An upserted day has a folder of its own:

* ``runs/<run>/bucket=<n>``: rows that one upsert wrote, by a hash of the user;
* ``versions/v=<n>``: which run folders each bucket consists of.

An upsert rewrites the buckets that hold a returning user and adds the rows of
new users to the others, so a late delivery of a few users copies a few buckets
and not the day.  The new version counts once Spark has committed it, in one
step for all buckets: a write that fails at any point leaves the day as it was.
Run folders that no version names any more are left to the owner of the store.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.operators.profiles import STORE_SCHEMA, merged_day
from bidlens.sources.sinks import list_folders, read_current_version, write_new_version

DAY_PREFIX = "day-"
BUCKETS = 64
VERSION_SCHEMA = T.StructType(
    [T.StructField("bucket", T.IntegerType()), T.StructField("run", T.StringType()), T.StructField("buckets", T.IntegerType())]
)


def day_folder(path: str, day: str) -> str:
    """Folder of a day's label, which may be any text: characters that paths give a meaning are encoded."""
    return f"{path}/{DAY_PREFIX}{quote(day, safe='')}"


def stored_days(spark: SparkSession, path: str) -> list[str]:
    """Labels of the days that have a folder in ``path``, in order."""
    return sorted(unquote(name.removeprefix(DAY_PREFIX)) for name in list_folders(spark, path) if name.startswith(DAY_PREFIX))


class ProfileStore:
    """``buckets`` is how many parts a day is cut into when it is first upserted; a day keeps its number."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets
        self.base = (spark.createDataFrame([], STORE_SCHEMA) if base is None else base).select(*STORE_SCHEMA.names)

    def _version(self, day: str) -> list[T.Row]:
        """``bucket, run, buckets`` rows of the day's current version; none if it was never upserted."""
        found = read_current_version(self.spark, f"{day_folder(self.path, day)}/versions", VERSION_SCHEMA)
        return [] if found is None else found.collect()

    def _rows(self, day: str, version: list[T.Row]) -> DataFrame:
        if not version:
            return self.spark.createDataFrame([], STORE_SCHEMA)
        folders = [f"{day_folder(self.path, day)}/runs/{r['run']}/bucket={r['bucket']}" for r in version if r["run"]]
        return self.spark.read.schema(STORE_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], STORE_SCHEMA)

    def read(self) -> DataFrame:
        """All ``(user_key, day, tag, weight)`` rows as they are now."""
        versions = {day: version for day in stored_days(self.spark, self.path) if (version := self._version(day))}
        rows = self.base.filter(~F.col("day").isin(*versions)) if versions else self.base
        for day, version in versions.items():
            rows = rows.unionByName(self._rows(day, version))
        return rows

    def upsert(self, new_rows: DataFrame, day: str) -> None:
        """Replace each returning user's rows for ``day`` with ``new_rows``; keep all else."""
        of_day = F.col("day") == day
        new_rows, version = new_rows.filter(of_day), self._version(day)
        buckets = version[0]["buckets"] if version else self.buckets
        bucket = F.pmod(F.xxhash64("user_key"), F.lit(buckets)).cast("int")
        if version:
            returning = self._rows(day, version).join(new_rows.select("user_key").distinct(), "user_key", "left_semi")
            rewritten = {r[0] for r in returning.select(bucket).distinct().collect()}
            old = self._rows(day, [r for r in version if r["bucket"] in rewritten])
        else:
            rewritten, old = set(range(buckets)), self.base.filter(of_day)
        run = uuid.uuid4().hex[:12]
        folder = f"{day_folder(self.path, day)}/runs/{run}"
        _write_buckets(merged_day(old, new_rows), bucket, folder)
        written = [int(name.removeprefix("bucket=")) for name in list_folders(self.spark, folder) if name.startswith("bucket=")]
        kept = [(r["bucket"], r["run"], buckets) for r in version if r["bucket"] not in rewritten and r["run"]]
        # A day without rows still has a version, so that its base rows stay replaced.
        parts = kept + [(n, run, buckets) for n in written] or [(0, None, buckets)]
        write_new_version(self.spark.createDataFrame(parts, VERSION_SCHEMA).coalesce(1), f"{day_folder(self.path, day)}/versions")


def _write_buckets(rows: DataFrame, bucket: Column, folder: str) -> None:
    rows.withColumn("bucket", bucket).repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(folder)
