"""Device identifiers and user keys.

A row is *identified* when any of its five device ids is not exactly ''.
Its *user key* is the first non-blank id, prefixed by the kind of id:
``TM`` imei, ``MC`` mac, ``ID`` idfa, ``OD`` openudid, ``AD`` androidid.
Ids are never trimmed; a row whose ids are all blank has a null key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.text import blank

# Device id columns in priority order with the prefix of each.
ID_PREFIXES = [("imei", "TM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AD")]
ID_COLUMNS = [c for c, _ in ID_PREFIXES]


def identified() -> Column:
    """True when any device id is not exactly ''."""
    out = None
    for name in ID_COLUMNS:
        cond = F.coalesce(F.col(name), F.lit("")) != ""
        out = cond if out is None else (out | cond)
    return out


def filter_identified(ad_log: DataFrame) -> DataFrame:
    return ad_log.filter(identified())


def user_key() -> Column:
    """The first non-blank device id with its prefix, or null."""
    return F.coalesce(*[F.when(~blank(F.col(c)), F.concat(F.lit(p), F.col(c))) for c, p in ID_PREFIXES])


def with_user_key(ad_log: DataFrame, out_col: str = "user_key") -> DataFrame:
    return ad_log.withColumn(out_col, user_key())


def identifier_list() -> Column:
    """All non-blank prefixed device ids of a row, in priority order."""
    return F.array_compact(
        F.array(*[F.when(~blank(F.col(c)), F.concat(F.lit(p), F.col(c))) for c, p in ID_PREFIXES])
    )


def user_key_sources(ad_log: DataFrame) -> DataFrame:
    """Rows and distinct users per key source ('TM' … 'AD', or 'none')."""
    keyed = ad_log.select(user_key().alias("user_key"))
    source = F.coalesce(F.substring("user_key", 1, 2), F.lit("none"))
    return keyed.groupBy(source.alias("source")).agg(
        F.count("*").alias("lines"), F.count_distinct("user_key").alias("users")
    )


def users_by_region(ad_log: DataFrame, by=("provincename", "cityname")) -> DataFrame:
    """Exact distinct users and their lines per region (rows without a key left out)."""
    keyed = ad_log.select(*by, user_key().alias("user_key")).filter(F.col("user_key").isNotNull())
    return keyed.groupBy(*by).agg(F.count_distinct("user_key").alias("users"), F.count("*").alias("lines"))


def approx_users_by_region(ad_log: DataFrame, by=("provincename", "cityname"), rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per region (relative error ``rsd``)."""
    keyed = ad_log.select(*by, user_key().alias("user_key")).filter(F.col("user_key").isNotNull())
    return keyed.groupBy(*by).agg(F.approx_count_distinct("user_key", rsd).cast("double").alias("users_est"))


def identifier_links(ad_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Identifiers and the links between identifiers seen on one row.

    Each row links every identifier to its first one, which connects them
    all; links and identifiers are de-duplicated before they are returned,
    so a device seen on many rows contributes one link per partner.
    """
    ids = ad_log.select(identifier_list().alias("ids")).filter(F.size("ids") > 0)
    nodes = ids.select(F.explode("ids").alias("id")).distinct()
    links = (
        ids.filter(F.size("ids") > 1)
        .select(F.col("ids")[0].alias("src"), F.explode(F.slice("ids", 2, 4)).alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    return nodes, links


def group_sizes(groups: DataFrame, id_col: str = "identifier", group_col: str = "group_key") -> DataFrame:
    """Per identity group: its identifiers in all and per kind of device id.

    A device has at most one id of each kind, so a group with many ids of
    one kind is a hub (a shared or made-up id) that merges unrelated users.
    Counted with a partial aggregate, so a huge group costs one row per
    task in the shuffle.
    """
    kind = F.substring(F.col(id_col), 1, 2)
    return groups.groupBy(group_col).agg(
        F.count("*").alias("identifiers"),
        *[F.sum(F.when(kind == p, 1).otherwise(0)).cast("long").alias(f"{c}s") for c, p in ID_PREFIXES],
    )
