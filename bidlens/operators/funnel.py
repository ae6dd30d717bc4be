"""Delivery funnel: nine measures from request to spend.

Two rule sets exist.  The *flat* rules are those of the SQL region report;
the *nested* rules are those of the list-based reports, which additionally
bound ``processnode`` to at most 3 for the request counts and require a bid
for wins and spend.  ``billed`` means ``iseffective = 1 AND isbilling = 1``.

All aggregations are single-pass ``groupBy`` aggregates of conditional sums,
so Spark combines partial sums before the shuffle: the shuffle carries one
row per group per task whatever the skew of the grouping keys.  Money is
summed first and divided by 1000 once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT_METRICS = ["ysrequest", "yxrequest", "adrequest", "cybid", "cybidsucc", "shows", "clicks"]
MONEY_METRICS = ["dspcost", "dspapy"]
METRICS = COUNT_METRICS + MONEY_METRICS
# Order of the nine measures in the list-based report.
SLOT_ORDER = ["ysrequest", "yxrequest", "adrequest", "cybid", "cybidsucc", "dspcost", "dspapy", "shows", "clicks"]
# Columns a funnel reads from the typed log.
FUNNEL_INPUTS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
]
RULES = ("flat", "nested")


def conditions(rules: str = "flat") -> dict[str, Column]:
    """The condition of each measure under ``rules`` ('flat' or 'nested')."""
    if rules not in RULES:
        raise ValueError(f"rules must be one of {RULES}, got {rules!r}")
    c = F.col
    request = c("requestmode") == 1
    billed = (c("iseffective") == 1) & (c("isbilling") == 1)
    won = billed & (c("iswin") == 1)
    cond = {
        "ysrequest": request & (c("processnode") >= 1),
        "yxrequest": request & (c("processnode") >= 2),
        "adrequest": request & (c("processnode") == 3),
        "cybid": billed & (c("isbid") == 1),
        "cybidsucc": won & (c("adorderid") != 0),
        "shows": (c("requestmode") == 2) & (c("iseffective") == 1),
        "clicks": (c("requestmode") == 3) & (c("iseffective") == 1),
        "dspcost": won,
        "dspapy": won,
    }
    if rules == "nested":
        cond["ysrequest"] = cond["ysrequest"] & (c("processnode") <= 3)
        cond["yxrequest"] = cond["yxrequest"] & (c("processnode") <= 3)
        cond["cybidsucc"] = cond["cybidsucc"] & (c("isbid") == 1)
        cond["dspcost"] = won & (c("isbid") == 1) & (c("adorderid") != 0)
        cond["dspapy"] = cond["dspcost"]
    return cond


_PRICE = {"dspcost": "winprice", "dspapy": "adpayment"}


def flag_columns(rules: str = "flat") -> list[Column]:
    """Per-row measures: 1/0 for counts, price/1000 or 0.0 for money."""
    cond = conditions(rules)
    cols = [F.when(cond[m], 1).otherwise(0).alias(m) for m in COUNT_METRICS]
    cols += [F.when(cond[m], F.col(_PRICE[m]) / 1000.0).otherwise(0.0).alias(m) for m in MONEY_METRICS]
    return cols


def with_request_flags(ad_log: DataFrame, rules: str = "flat") -> DataFrame:
    """Add raw, valid and ad request flags."""
    return ad_log.select("*", *flag_columns(rules)[:3])


def with_bid_measures(ad_log: DataFrame, rules: str = "flat") -> DataFrame:
    """Add bid and win flags, spend and cost."""
    fc = flag_columns(rules)
    return ad_log.select("*", fc[3], fc[4], fc[7], fc[8])


def with_exposure_flags(ad_log: DataFrame, rules: str = "flat") -> DataFrame:
    """Add impression and click flags."""
    fc = flag_columns(rules)
    return ad_log.select("*", fc[5], fc[6])


def funnel_flags(ad_log: DataFrame, keep: Sequence[str] = ("line_no",), rules: str = "flat") -> DataFrame:
    """One row per log row with the nine measures of that row."""
    return ad_log.select(*keep, *flag_columns(rules))


def aggregate_columns(rules: str = "flat", suffix: str = "") -> list[Column]:
    """Aggregate expressions for the nine measures (0, never null)."""
    cond = conditions(rules)
    cols = [F.sum(F.when(cond[m], 1).otherwise(0)).cast("long").alias(m + suffix) for m in COUNT_METRICS]
    cols += [
        (F.sum(F.when(cond[m], F.col(_PRICE[m])).otherwise(0.0)) / 1000.0).alias(m + suffix)
        for m in MONEY_METRICS
    ]
    return cols


def _zero_fill(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    # sum() over an empty input is null; a group always has rows, but the
    # whole-table aggregate of an empty log must still report zeros.
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(0 if c in COUNT_METRICS else 0.0)).alias(c) if c in METRICS else F.col(c)
            for c in cols
        ]
    )


def funnel(ad_log: DataFrame, by: Sequence[str | Column], rules: str = "flat") -> DataFrame:
    """The nine measures per group of ``by``."""
    return ad_log.groupBy(*by).agg(*aggregate_columns(rules))


def region_funnel(ad_log: DataFrame, rules: str = "flat") -> DataFrame:
    return funnel(ad_log, ["provincename", "cityname"], rules)


def app_funnel(ad_log: DataFrame, name_col: str = "appname", rules: str = "nested") -> DataFrame:
    return funnel(ad_log, [name_col], rules)


def funnel_vectors(ad_log: DataFrame, by: Sequence[str], rules: str = "nested") -> DataFrame:
    """The nine measures per group as one ``array<double>`` in slot order."""
    agg = funnel(ad_log, by, rules)
    return agg.select(*by, F.array(*[F.col(m).cast("double") for m in SLOT_ORDER]).alias("measures"))


def funnel_totals(ad_log: DataFrame) -> DataFrame:
    """Whole-log totals under both rule sets, one row per rule set, one scan."""
    both = ad_log.agg(*aggregate_columns("flat", "_flat"), *aggregate_columns("nested", "_nested"))
    rows = [
        F.struct(F.lit(r).alias("rules"), *[F.col(f"{m}_{r}").alias(m) for m in METRICS]) for r in RULES
    ]
    out = both.select(F.inline(F.array(*rows)))
    return _zero_fill(out, ["rules", *METRICS])


def funnel_rule_gap(ad_log: DataFrame, by: Sequence[str] = ("provincename", "cityname")) -> DataFrame:
    """Flat minus nested measures per group, computed in one aggregation."""
    flat, nested = conditions("flat"), conditions("nested")
    cols = [
        F.sum(F.when(flat[m], 1).otherwise(0) - F.when(nested[m], 1).otherwise(0)).cast("long").alias(m)
        for m in COUNT_METRICS
    ]
    for m in MONEY_METRICS:
        price = F.col(_PRICE[m])
        f = F.sum(F.when(flat[m], price).otherwise(0.0))
        n = F.sum(F.when(nested[m], price).otherwise(0.0))
        cols.append((f / 1000.0 - n / 1000.0).alias(m))
    return ad_log.groupBy(*by).agg(*cols)


def funnel_rollup(ad_log: DataFrame) -> DataFrame:
    """Flat funnel per city, per province and in total, in one aggregation.

    ``level`` is 'city', 'province' or 'all'.  Ingest never yields a null
    province or city, so a null key marks a subtotal row.
    """
    agg = ad_log.rollup("provincename", "cityname").agg(F.grouping_id().alias("_gid"), *aggregate_columns("flat"))
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "province").otherwise("all")
    return agg.select(level.alias("level"), "provincename", "cityname", *METRICS)


def sum_vectors_by_key(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Element-wise sum of number lists per key, cut to the key's shortest list.

    The lists are exploded to (key, position, value) rows and summed with a
    partial aggregate; the shortest length per key is a second small
    aggregate.  No key's lists are ever gathered into one value.
    """
    keys = list(keys)
    lengths = df.groupBy(*keys).agg(F.min(F.size(col)).alias("_n"))
    sums = (
        df.select(*keys, F.posexplode(col).alias("_pos", "_v"))
        .groupBy(*keys, "_pos")
        .agg(F.sum("_v").alias("_v"))
    )
    kept = sums.join(lengths, keys, "inner").filter(F.col("_pos") < F.col("_n"))
    summed = kept.groupBy(*keys).agg(F.collect_list(F.struct("_pos", "_v")).alias("_e"))
    vector = F.transform(F.array_sort(F.col("_e")), lambda e: e["_v"])
    return lengths.join(summed, keys, "left").select(*keys, F.coalesce(vector, F.array()).alias(col))
