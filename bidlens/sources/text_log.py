"""Plain text log files as one table of numbered lines.

Spark reads a text file in splits that know nothing of each other's lines.  So
lines are numbered in two steps: the lines of each split are counted and added
up to where the split begins, and each line then adds its place within its
split.  Only the counts, a row for each split, are put in order in one place;
the text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class LinesChanged(RuntimeError):
    """The files changed while their lines were being numbered."""


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, file, value`` for every line of the text files at ``path`` (a folder, file or pattern).

    Lines end at LF, CR or CRLF and are otherwise unchanged; empty lines count.
    ``line_no`` runs from 1 without gaps by file name, then by place in the
    file; files of one name in several folders follow each other by path.
    The same files give the same numbers in every run and to a repeated task.
    Files must not change, nor the session's settings for file splits, until
    the result has been used; ``load_text_log`` stores it and checks this.
    """
    # Spark gives names with percent signs for spaces and the like; a plus is a plus.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(path).select(
        "value", name.alias("file"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_at"),
    )
    splits = lines.groupBy("file", "_path", "_start").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    before = Window.orderBy("file", "_path", "_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begins = splits.select(
        F.col("_path").alias("_of"), F.col("_start").alias("_from"), (F.sum("_lines").over(before) - F.col("_lines") - F.col("_first")).alias("_shift")
    )
    # Sent to all tasks, or Spark may shuffle the text before it sees how few splits there are.
    numbered = lines.join(F.broadcast(begins), (F.col("_path") == F.col("_of")) & (F.col("_start") == F.col("_from")), "left")
    return numbered.select((F.col("_at") + F.col("_shift") + 1).alias("line_no"), "file", "value")


def load_text_log(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Store ``read_text_log(path)`` as a new Parquet table and return it.

    Raises ``LinesChanged`` if the stored numbers are not 1 to the number of
    lines, each once; the table is then not to be used.
    """
    read_text_log(spark, path).write.mode("errorifexists").parquet(table)
    stored = spark.read.parquet(table)
    number = F.col("line_no").cast("decimal(38,0)")
    found = stored.agg(F.count("*").alias("n"), F.count("line_no").alias("numbered"), F.max(number).alias("last"), F.sum(number).alias("total")).first()
    n = found["n"]
    if n and (found["numbered"], found["last"], found["total"]) != (n, n, n * (n + 1) // 2):
        raise LinesChanged(f"the files at {path} changed while they were read")
    return stored
