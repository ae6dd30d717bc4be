"""Audience questions over the log and the stored profiles.

Which impression a click followed, who comes back after a first visit, who
resembles the users that click, and what one person does across devices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidlens.operators.identity import user_key
from bidlens.session import checkpoint_root
from bidlens.tables import stored

HOUR = 3600
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def request_time(text: str = "requestdate") -> Column:
    """``text`` as a zone-less time; null unless it reads 'yyyy-MM-dd HH:mm:ss'."""
    return F.when(F.col(text).rlike(_TIME), F.col(text).try_cast("timestamp_ntz"))


def _seconds(time: Column) -> Column:
    """Seconds since 1970 on a clock without zones."""
    days = F.unix_date(F.to_date(time)).cast("long")
    return days * 86400 + F.hour(time) * HOUR + F.minute(time) * 60 + F.second(time)


def effective(mode: int) -> Column:
    """Rows of one request mode (2: impression, 3: click) that count."""
    return (F.col("requestmode") == mode) & (F.col("iseffective") == 1)


def click_impressions(ad_log: DataFrame) -> DataFrame:
    """Each click with the latest impression of its user and platform that is not later.

    Events are ordered within an hour only; the last impression of earlier
    hours comes from one row per hour.  A user with very many events is thus
    spread over the hours in which they fall.
    """
    keys = ["user_key", "adplatformproviderid"]
    events = ad_log.filter(effective(2) | effective(3)).select(
        "line_no", user_key().alias("user_key"), "adplatformproviderid",
        (F.col("requestmode") == 3).alias("click"), _seconds(request_time()).alias("at"),
    ).filter(F.col("user_key").isNotNull() & F.col("at").isNotNull()).dropDuplicates(["line_no"])
    events = events.withColumn("hour", F.floor(F.col("at") / HOUR)).withColumn(
        "shown", F.when(~F.col("click"), F.struct("at", "line_no"))
    )
    # Of one second, impressions come first, the greatest line last.
    in_hour = Window.partitionBy(*keys, "hour").orderBy("at", "click", "line_no").rowsBetween(Window.unboundedPreceding, 0)
    clicks = events.withColumn("latest", F.last("shown", ignorenulls=True).over(in_hour)).filter("click")
    earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(*keys, "hour").agg(F.max("shown").alias("shown")).select(
        F.col("user_key").alias("_user"), F.col("adplatformproviderid").alias("_platform"), F.col("hour").alias("_hour"),
        F.last("shown", ignorenulls=True).over(earlier).alias("before"),
    ).filter("before is not null")
    same = (F.col("user_key") == F.col("_user")) & F.col("adplatformproviderid").eqNullSafe(F.col("_platform")) & (F.col("hour") == F.col("_hour"))
    found = clicks.join(hours, same, "left").withColumn("shown", F.coalesce("latest", "before"))
    return found.select(
        "line_no", *keys, F.col("shown.line_no").alias("impression_line_no"), (F.col("at") - F.col("shown.at")).alias("delay_s")
    )


def user_retention(ad_log: DataFrame) -> DataFrame:
    """``first_day, days_after, users``: how many users of each first day have a line on a later one."""
    days = ad_log.select(user_key().alias("user_key"), F.to_date(request_time()).alias("day")).dropna().distinct()
    first = F.min("day").over(Window.partitionBy("user_key"))
    seen = days.withColumn("first_day", first).withColumn("days_after", F.date_diff("day", "first_day"))
    return seen.groupBy("first_day", "days_after").agg(F.count("*").alias("users"))


def lookalike_scores(store: DataFrame, seeds: DataFrame) -> DataFrame:
    """``user_key, score``: cosine between each other user's tags and the seeds' summed unit vectors.

    Null if the user's weights are all zero or no seed has a weight.
    """
    checkpoint_root(store.sparkSession)
    weights = store.filter("user_key is not null").groupBy("user_key", "tag").agg(F.sum("weight").cast("double").alias("w"))
    norms = weights.groupBy("user_key").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    seeds = seeds.select("user_key").distinct()
    unit = weights.join(seeds, "user_key", "left_semi").join(norms.filter("norm > 0"), "user_key")
    # Written out: the join below may then split a tag that most users have.
    target = unit.groupBy("tag").agg(F.sum(F.col("w") / F.col("norm")).alias("t")).checkpoint()
    length = target.agg(F.sqrt(F.sum(F.col("t") * F.col("t")))).scalar()
    others = weights.join(seeds, "user_key", "left_anti")
    dots = others.join(target, "tag").groupBy("user_key").agg(F.sum(F.col("w") * F.col("t")).alias("dot"))
    users = norms.join(seeds, "user_key", "left_anti").join(dots, "user_key", "left").withColumn("length", length)
    score = F.when((F.col("norm") > 0) & (F.col("length") > 0), F.coalesce("dot", F.lit(0.0)) / F.col("norm") / F.col("length"))
    return users.select("user_key", score.alias("score"))


def unified_profiles(profiles: DataFrame, groups: DataFrame) -> DataFrame:
    """Tag weights and users per identity group, from ``user_key, tag, weight`` and ``identifier, group_key``."""
    own = profiles.join(groups, profiles["user_key"] == groups["identifier"])
    return own.groupBy("group_key", "tag").agg(F.sum("weight").alias("weight"), F.count("*").alias("users"))


def reach_plan(reach: DataFrame, apps: int = 20) -> DataFrame:
    """Up to ``apps`` apps, each adding the most users that the apps before it don't reach.

    ``reach`` holds ``appid`` and ``user_key``.  Returns ``rank, appid, users,
    new_users, total_users``; ties go to the smaller ``appid``.  Each step
    counts the users that are left and then leaves out those of the chosen app,
    so the table shrinks quickly and only the choice reaches Spark's driver.
    """
    spark = reach.sparkSession
    left = stored(reach.select("appid", "user_key").distinct(), "reach")
    users = stored(left.groupBy("appid").agg(F.count("*").alias("users")), "reach-users")
    plan: list[tuple[int, str, int, int]] = []
    for rank in range(1, apps + 1):
        best = left.groupBy("appid").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "appid").first()
        if best is None:
            break
        plan.append((rank, best["appid"], best["n"], sum(p[2] for p in plan) + best["n"]))
        # Every user of the app that is still here was not reached before.
        reached = left.filter(F.col("appid") == best["appid"]).select("user_key")
        left = stored(left.join(reached, "user_key", "left_anti").select("appid", "user_key"), "reach")
    chosen = spark.createDataFrame(plan, "rank int, appid string, new_users long, total_users long")
    return users.join(F.broadcast(chosen), "appid").select("rank", "appid", "users", "new_users", "total_users")
