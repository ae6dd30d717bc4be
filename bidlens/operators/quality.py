"""Data-quality views of the raw log: rejects, parse failures, replays, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.numbers import double_text_valid, int_text_valid
from bidlens.sources.ad_log import AD_LOG_FIELDS, raw_fields

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
LATE_AFTER_SECONDS = 3600


def numeric_parse_failures(lines: DataFrame) -> DataFrame:
    """Per numeric field: empty texts and non-empty texts its rule turns into zero.

    All 37 fields are counted in one aggregation over the kept lines and
    then unpivoted, so the log is scanned once.
    """
    raw = raw_fields(lines, keep=[])
    aggs = []
    names = []
    for name, code in AD_LOG_FIELDS:
        if code not in "id":
            continue
        c = F.col(name)
        valid = int_text_valid(c) if code == "i" else double_text_valid(c)
        names.append(name)
        aggs.append(F.sum(F.when(c == "", 1).otherwise(0)).alias(f"{name}__empty"))
        aggs.append(F.sum(F.when((c != "") & ~valid, 1).otherwise(0)).alias(f"{name}__invalid"))
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("field"),
                F.coalesce(F.col(f"{n}__empty"), F.lit(0)).cast("long").alias("empty"),
                F.coalesce(F.col(f"{n}__invalid"), F.lit(0)).cast("long").alias("invalid"),
            )
            for n in names
        ]
    )
    return wide.select(F.inline(rows))


def replayed_lines(lines: DataFrame) -> DataFrame:
    """Line numbers delivered more than once, with their number of copies."""
    return lines.groupBy("line_no").agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)


EVENT_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def event_time(c: Column | str = "requestdate") -> Column:
    """The request time as a zone-less timestamp, or null when the text is not
    ``yyyy-MM-dd HH:mm:ss`` (or names no real time, such as hour 24 or 30 February).

    The fields are assembled directly, so the result never depends on the
    session time zone; arrival times are zone-less too, so delays are plain
    differences.
    """
    c = F.col(c) if isinstance(c, str) else c

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    secs = F.substring(c, 18, 2).cast("decimal(8,6)")
    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), secs)
    return F.when(c.rlike(EVENT_TIME_SHAPE) & (part(18, 2) < 60), made)


def hour_start(t: Column) -> Column:
    """The start of the hour of a zone-less timestamp, computed without a time zone."""
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def delay_seconds(received: Column, event: Column) -> Column:
    """Whole seconds from ``event`` to ``received``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", event, received)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def is_late(received: Column, event: Column, seconds: int = LATE_AFTER_SECONDS) -> Column:
    return received > event + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def late_arrivals(ad_log: DataFrame) -> DataFrame:
    """Per event day: lines, late lines and the greatest delay in whole seconds."""
    timed = ad_log.select("received_at", event_time().alias("event_time")).filter(F.col("event_time").isNotNull())
    delay = delay_seconds(F.col("received_at"), F.col("event_time"))
    return timed.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count("*").alias("lines"),
        F.sum(F.when(is_late(F.col("received_at"), F.col("event_time")), 1).otherwise(0)).cast("long").alias("late"),
        F.max(delay).cast("long").alias("max_delay_s"),
    )
