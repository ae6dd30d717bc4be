"""Mixing a corpus to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic.  Raking scales the
cells' token weights until the corpus has the wanted share of each source,
each language and each topic at once, with the cells otherwise as they were.
The weights leave the corpus its size.  A document is sampled as many times as
the whole part of its cell's weight says, and once more with the rest as the
probability, so cells that should grow repeat their documents.

Without stated targets, shares are tempered: each is the present share to the
power of 0.5, which lifts small sources and lowers those that dominate.

The draw is a hash of the document id, so it is the same in every run and
needs no order.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.tables import stored

TEMPER = 0.5
ROUNDS, ROUNDS_AT_ONCE, CLOSE_ENOUGH = 30, 5, 0.01
# Five rounds that leave more of the gap than this would need over ROUNDS more to close it.
SLOWEST = 0.8
MARGINS = ("source", "lang", "topic")
# A topic for each pattern that a text has; the first that fits counts.
TOPICS = {"license": "(?i)licen[sc]e", "contact": "@[a-z0-9.-]+[.][a-z]", "list": r"(?m)^\s*[-*|]", "number": "[0-9]{3}"}


def with_topic(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``topic``, the first of ``TOPICS`` that the text fits, or ``prose``."""
    topic = F.lit("prose")
    for name, pattern in reversed(TOPICS.items()):
        topic = F.when(F.col(text).rlike(pattern), name).otherwise(topic)
    return docs.withColumn("topic", topic)


def tempered(cells: DataFrame, margin: str, temper: float = TEMPER) -> DataFrame:
    """``margin, share``: present token shares to the power of ``temper``, adding up to 1."""
    own = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(temper)).alias("share"))
    total = own.agg(F.sum("share").alias("total"))
    return own.join(F.broadcast(total)).select(margin, (F.col("share") / F.col("total")).alias("share"))


def completed(cells: DataFrame, margin: str, target: DataFrame) -> DataFrame:
    """``value, share`` for every value that ``cells`` has, adding up to 1.

    Values that ``target`` does not list keep their present share; the listed
    ones divide the rest as their shares say.
    """
    own = cells.groupBy(F.col(margin).alias("value")).agg(F.sum("tokens").alias("_tokens"))
    wanted = target.select(F.col(margin).alias("_value"), F.col("share").alias("_share"))
    both = own.join(wanted, F.col("value").eqNullSafe(F.col("_value")), "left")
    sums = both.agg(
        F.sum("_tokens").alias("_all"), F.sum(F.when(F.col("_share").isNotNull(), F.col("_tokens"))).alias("_listed"), F.sum("_share").alias("_shares")
    )
    listed = F.col("_share") / F.col("_shares") * F.col("_listed") / F.col("_all")
    return both.join(F.broadcast(sums)).select("value", F.coalesce(listed, F.col("_tokens") / F.col("_all")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``weight``, so that ``tokens * weight`` has the target shares of every margin.

    ``cells`` holds a column for each margin and ``tokens``; a target holds
    the margin's values and their ``share``; see ``completed`` for values that
    it leaves out.  Stops when every share is within one percent of its target.
    Targets may contradict each other where cells are missing: when the rounds
    that are left would not reach them at the present pace, the weights stay as
    they are and a warning says how far off the shares were.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    columns = [*cells.columns, "weight"]
    for margin, target in targets.items():
        shares = completed(cells, margin, target).select(F.col("value").alias(f"_of_{margin}"), F.col("share").alias(f"_share_{margin}"))
        cells = cells.join(shares, F.col(margin).eqNullSafe(F.col(f"_of_{margin}"))).drop(f"_of_{margin}")
    cells = stored(cells.withColumn("weight", F.lit(1.0)), "raking")
    before = float("inf")
    for _ in range(0, ROUNDS, ROUNDS_AT_ONCE):
        for _ in range(ROUNDS_AT_ONCE):
            gap = F.lit(0.0)
            for margin in targets:
                # Cells, not documents: a row for each combination of the margins' values.
                now = F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(margin))
                cells = cells.withColumn("_factor", F.col(f"_share_{margin}") * total / now).withColumn("weight", F.col("weight") * F.col("_factor"))
                cells = cells.withColumn("_gap", F.greatest(gap, F.abs(F.col("_factor") - 1)))
                gap = F.col("_gap")
        cells = stored(cells, "raking")
        off = cells.agg(F.max("_gap")).first()[0] or 0.0
        if off <= CLOSE_ENOUGH:
            return cells.select(columns)
        if off > SLOWEST * before:
            break
        before = off
    warnings.warn(f"the target shares contradict each other: a margin was {off:.0%} off when raking stopped")
    return cells.select(columns)


def mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``topic``, ``weight``, ``probability``, ``copies`` and ``sampled``; every row stays.

    ``copies`` is how often the sample holds the document, ``sampled`` whether
    it does, and ``probability`` how likely that was.
    Tokens are counted as words.  Null sources and languages are values of
    their own.  Documents without words weigh as much as their cell, and a
    cell without any word keeps all of its documents.  Columns of these names
    are replaced; rows with a null ``doc_id`` share one draw.
    """
    docs = with_topic(docs.drop("topic", "weight", "probability", "copies", "sampled"), text)
    words = F.coalesce(F.length(text) - F.length(F.replace(F.col(text), F.lit(" "), F.lit(""))) + 1, F.lit(0))
    cells = docs.groupBy(*MARGINS).agg(F.sum(words).cast("double").alias("tokens")).filter("tokens > 0")
    cells = stored(cells, "mixing-cells")
    weights = rake(cells, targets or {m: tempered(cells, m) for m in MARGINS})
    weights = weights.select(*[F.col(m).alias(f"_{m}") for m in MARGINS], "weight", F.least("weight", F.lit(1.0)).alias("probability"))
    same = [docs[m].eqNullSafe(F.col(f"_{m}")) for m in MARGINS]
    out = docs.join(weights, same, "left").drop(*[f"_{m}" for m in MARGINS])
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    weight = F.coalesce("weight", F.lit(1.0))
    copies = F.floor(weight) + (draw < weight - F.floor(weight)).cast("long")
    return out.withColumn("probability", F.coalesce("probability", F.lit(1.0))).withColumn("copies", copies).withColumn("sampled", F.col("copies") > 0)


def sample(docs: DataFrame, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` samples them, so that their tokens have the target shares."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mix(docs, targets).withColumn("_copy", copies).select(*docs.columns)
