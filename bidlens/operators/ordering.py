"""Positions of rows in a total order, without a window over all rows of a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.tables import stored


def numbered(df: DataFrame, order: Sequence[str], by: Sequence[str] = (), position: str = "position", total: str = "total") -> DataFrame:
    """``df`` with each row's ``position`` (from 0) among the ``total`` rows that agree in ``by``.

    Rows are dealt to tasks by ranges of ``by`` and ``order`` and sorted there,
    so a group of any size is spread over many tasks.  The tasks' counts, a row
    for each task and group, are added up to where each task's rows begin.
    Nulls come first and are a group of their own; rows that agree in all of
    these columns are ordered at random.  The sorted rows are stored once, so
    lost work is redone with the same positions.
    """
    by, order = list(by), list(order)
    keys = by + order
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    # The upper bits of _at are the task's number, the lower ones count its rows.
    rows = stored(placed, "numbered").withColumn("_part", F.shiftright("_at", 33))
    counts = rows.groupBy("_part", *by).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = counts.select(
        F.col("_part").alias("_of"), *[F.col(c).alias(f"_of_{c}") for c in by],
        (F.sum("_rows").over(before) - F.col("_rows") - F.col("_first")).alias("_shift"), F.sum("_rows").over(group).alias(total),
    )
    same = F.col("_part") == F.col("_of")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return rows.join(starts, same).select(*df.columns, (F.col("_at") + F.col("_shift")).alias(position), total)
