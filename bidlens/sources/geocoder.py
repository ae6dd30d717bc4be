"""Asking a geocoder that is paid by the question.

Answers are logged as they come in.  Cells are dealt to many short tasks, and
each task's answers are in the log as soon as it ends, not when all of them
have.  A run that is killed halfway is started again with the same log, and
then asks only for cells without a logged answer.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.sources.sinks import list_folders

ANSWERS = "geohash string, areas array<string>"
RUN_PREFIX = "asked-"


def logged_answers(spark: SparkSession, log: str) -> DataFrame:
    """``geohash, areas`` of every answer in ``log``, one for each cell."""
    runs = [f"{log}/{name}" for name in list_folders(spark, log) if name.startswith(RUN_PREFIX)]
    rows = spark.read.schema(ANSWERS).parquet(*runs) if runs else spark.createDataFrame([], ANSWERS)
    return rows.dropDuplicates(["geohash"])


def asking_resolver(ask: Callable[[str, float, float], Sequence[str] | None], log: str, cells_per_task: int = 50):
    """A resolver for ``geo.resolve_missing_cells`` that calls ``ask(geohash, longitude, latitude)`` once for each cell.

    ``ask`` runs on the executors and returns district names; None means no
    answer, and the cell is asked about again in the next run.  An empty list
    is an answer.  ``log`` is a folder on shared storage: keep it to go on with
    a refresh, and take a new one to ask about all missing cells anew.  A task
    that fails loses the answers it had so far, ``cells_per_task`` at most.
    """
    def put(batches):
        for cells in batches:
            answers = [(c, ask(c, x, y)) for c, x, y in zip(cells["geohash"], cells["lon_deg"], cells["lat_deg"])]
            yield pd.DataFrame([(c, list(a)) for c, a in answers if a is not None], columns=["geohash", "areas"])

    def resolve(cells: DataFrame) -> DataFrame:
        spark = cells.sparkSession
        cells = cells.select("geohash", "lon_deg", "lat_deg")
        unanswered = cells.join(logged_answers(spark, log).select("geohash"), "geohash", "left_anti")
        tasks = -(-unanswered.count() // cells_per_task)
        if tasks:
            # Version 2 moves a task's file to its place when the task ends.
            writer = unanswered.repartition(tasks, F.xxhash64("geohash")).mapInPandas(put, ANSWERS).write
            writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(f"{log}/{RUN_PREFIX}{uuid.uuid4().hex[:12]}")
        return cells.select("geohash").join(logged_answers(spark, log), "geohash")

    return resolve
