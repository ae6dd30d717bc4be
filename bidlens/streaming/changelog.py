"""An idempotent, compacting changelog sink for streaming aggregations.

Layout under ``path``:

* ``batch_id=<n>/`` — the groups that micro-batch ``n`` changed, with their
  full current values.  A replayed batch overwrites its own folder.
* ``_base/v=<k>/`` — periodic snapshots: the current value of every group,
  each row tagged with the batch that last changed it.  A snapshot becomes
  visible only once its write has committed (see ``sinks.write_new_version``).

The current result is, per key, the row with the highest batch among the
latest snapshot and the batches after it; batch folders the snapshot covers
are pruned by their partition value and never read again.

Once a snapshot has committed, the run that wrote them removes the batches and
snapshots that were already superseded at the snapshot before it.  Readers so
have the time between two snapshots to finish, and a stream that runs for long
holds two snapshots and the batches since the older one, however many batches
there were.  What earlier runs wrote stays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidlens.sources.sinks import read_current_version, remove_own_folder, write_new_version

BATCH_COL = "batch_id"
BASE_DIR = "_base"
COMPACT_EVERY = 20


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != BATCH_COL]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, BATCH_COL), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], F.col(f"_v.{BATCH_COL}").alias(BATCH_COL))


def _current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    base = read_current_version(spark, f"{path}/{BASE_DIR}")
    changes = spark.read.parquet(path)
    if base is None:
        return _latest(changes, keys)
    covered = base.agg(F.max(BATCH_COL)).first()[0]
    newer = changes.filter(F.col(BATCH_COL) > F.lit(covered)) if covered is not None else changes
    return _latest(base.unionByName(newer.select(*base.columns)), keys)


def compact(spark: SparkSession, path: str, keys: Sequence[str]) -> str:
    """Write a snapshot of the current result and return its path; later reads start from it."""
    return write_new_version(_current_rows(spark, path, keys), f"{path}/{BASE_DIR}")


def _writer(path: str, keys: Sequence[str], compact_every: int):
    # Folders that this run wrote, and those of them that the latest snapshot superseded.
    written: list[str] = []
    superseded: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch harmless.
        folder = f"{path}/{BATCH_COL}={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        written.append(folder)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            snapshot = compact(batch.sparkSession, path, keys)
            for old in superseded:
                remove_own_folder(batch.sparkSession, old)
            superseded[:], written[:] = written, [snapshot]

    return write


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state in RocksDB on the executors' disks instead of their memory.

    For aggregations with a group per user.  A stream keeps the kind of state
    that its checkpoint began with.
    """
    wanted = {
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Only what a batch changed is copied to the checkpoint.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_changelog(
    stream: DataFrame, path: str, checkpoint: str, keys: Sequence[str], trigger: dict | None = None,
    name: str | None = None, compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start ``stream`` (an aggregation keyed by ``keys``) in update mode into the changelog.

    The default trigger processes everything available and then stops,
    which suits scheduled runs; pass ``{"processingTime": "1 minute"}`` for
    a continuously running job.
    """
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(_writer(path, list(keys), compact_every)).start()


def run_changelog(stream: DataFrame, path: str, checkpoint: str, keys: Sequence[str],
                  compact_every: int = COMPACT_EVERY) -> None:
    """Process all input that is available now, then stop."""
    q = start_changelog(stream, path, checkpoint, keys, compact_every=compact_every)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current result: per key, the values written by the highest batch."""
    return _current_rows(spark, path, keys).drop(BATCH_COL)
