"""The ad log: raw comma-separated lines and the typed 85-column table.

A raw record is one line of at least 85 comma-separated fields with no
header and no quoting (a comma inside quotes still splits).  Ingest keeps
lines with at least 85 parts, ignores extra trailing fields, and turns each
field into its declared type with the number rules of
``bidlens.functions.numbers``: bad numbers become 0 or 0.0, text stays as
written.  Parsing is one narrow projection, so it pipelines with the scan
and Catalyst prunes every field a query does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.functions.columns import computed_once
from bidlens.functions.numbers import parse_double, parse_int
from bidlens.sources.text_log import read_text_log

# The 85 positional fields of a log record, in order, with their types
# (s = string, i = int, d = double).
AD_LOG_FIELD_SPEC = """
sessionid s, advertisersid i, adorderid i, adcreativeid i, adplatformproviderid i,
sdkversion s, adplatformkey s, putinmodeltype i, requestmode i, adprice d,
adppprice d, requestdate s, ip s, appid s, appname s,
uuid s, device s, client i, osversion s, density s,
pw i, ph i, longs s, lat s, provincename s,
cityname s, ispid i, ispname s, networkmannerid i, networkmannername s,
iseffective i, isbilling i, adspacetype i, adspacetypename s, devicetype i,
processnode i, apptype i, district s, paymode i, isbid i,
bidprice d, winprice d, iswin i, cur s, rate d,
cnywinprice d, imei s, mac s, idfa s, openudid s,
androidid s, rtbprovince s, rtbcity s, rtbdistrict s, rtbstreet s,
storeurl s, realip s, isqualityapp i, bidfloor d, aw i,
ah i, imeimd5 s, macmd5 s, idfamd5 s, openudidmd5 s,
androididmd5 s, imeisha1 s, macsha1 s, idfasha1 s, openudidsha1 s,
androididsha1 s, uuidunknow s, userid s, iptype i, initbidprice d,
adpayment d, agentrate d, lomarkrate d, adxrate d, title s,
keywords s, tagid s, callbackdate s, channelid s, mediatype i
"""

_TYPES = {"s": T.StringType(), "i": T.IntegerType(), "d": T.DoubleType()}

AD_LOG_FIELDS: list[tuple[str, str]] = [
    (name, code) for name, code in (item.split() for item in AD_LOG_FIELD_SPEC.replace("\n", " ").split(",") if item.strip())
]
N_FIELDS = len(AD_LOG_FIELDS)
FIELD_INDEX = {name: i for i, (name, _) in enumerate(AD_LOG_FIELDS)}
INT_FIELDS = [n for n, c in AD_LOG_FIELDS if c == "i"]
DOUBLE_FIELDS = [n for n, c in AD_LOG_FIELDS if c == "d"]
NUMERIC_FIELDS = [n for n, c in AD_LOG_FIELDS if c in "id"]

AD_LOG_SCHEMA = T.StructType([T.StructField(n, _TYPES[c], False) for n, c in AD_LOG_FIELDS])

# Raw lines as the collector delivers them.
LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

# Columns of the raw line carried through ingest next to the 85 fields.
LINE_COLUMNS = ["line_no", "received_at"]


def read_log_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan raw log lines.

    ``fmt='text'`` reads plain text files (one record per line, as
    ``(line_no, file, value)``); the default reads a Parquet table of
    ``(line_no, received_at, value)``.  The CSV reader is never used: it
    honours quotes and turns empty fields into null.
    """
    if fmt == "text":
        return read_text_log(spark, path)
    return spark.read.parquet(path)


def field_parts(value: Column) -> Column:
    """All comma-separated parts of a record, empty ones included."""
    return F.split(value, ",", -1)


def field_count(value: Column) -> Column:
    return F.size(field_parts(value))


def filter_complete_lines(lines: DataFrame, min_fields: int = N_FIELDS) -> DataFrame:
    """Keep lines with at least ``min_fields`` comma-separated parts."""
    return lines.filter(field_count(F.col("value")) >= min_fields)


def rejected_lines(lines: DataFrame, min_fields: int = N_FIELDS) -> DataFrame:
    """Lines that ingest drops, with their part count (an empty line has 1)."""
    n = field_count(F.col("value"))
    keep = [c for c in LINE_COLUMNS if c in lines.columns]
    return lines.select(*keep, "value", n.cast("int").alias("n_fields")).filter(
        F.col("n_fields") < min_fields
    )


def _typed(part: Column, code: str) -> Column:
    if code == "i":
        return parse_int(part)
    if code == "d":
        return parse_double(part)
    return F.coalesce(part, F.lit(""))


def split_lines(lines: DataFrame, keep: list[str], min_fields: int = N_FIELDS) -> DataFrame:
    """Kept lines with their parts in ``_parts``, split exactly once per line.

    The split is produced with ``computed_once``: filters that later test
    parsed fields (service box, device ids, ...) are not pushed below it, so
    Catalyst never copies the split into those filters and each line is
    split once however many predicates use it.
    """
    split = computed_once(_parts=field_parts(F.col("value")))
    return lines.select(*keep, split).filter(F.size("_parts") >= min_fields)


def raw_fields(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Kept lines split into the 85 named text fields, before typing."""
    keep = [c for c in (keep if keep is not None else LINE_COLUMNS) if c in lines.columns]
    return split_lines(lines, keep).select(
        *keep,
        *[F.get(F.col("_parts"), i).alias(name) for i, (name, _) in enumerate(AD_LOG_FIELDS)],
    )


def parse_ad_log(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw lines to the typed ad log.

    ``keep`` names columns of ``lines`` to carry along (by default
    ``line_no`` and ``received_at`` when present).  Each field is one array
    access plus its type rule; Catalyst drops the fields a query never uses.
    """
    keep = [c for c in (keep if keep is not None else LINE_COLUMNS) if c in lines.columns]
    return split_lines(lines, keep).select(
        *keep,
        *[
            _typed(F.get(F.col("_parts"), i), code).alias(name)
            for i, (name, code) in enumerate(AD_LOG_FIELDS)
        ],
    )


def write_ad_log(ad_log: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the typed log as Snappy-compressed Parquet."""
    ad_log.write.mode(mode).option("compression", "snappy").parquet(path)


def read_ad_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan a typed log written by ``write_ad_log``."""
    return spark.read.parquet(path)
