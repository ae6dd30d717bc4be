"""Profile tags: one log row to an ordered list of tags.

Each tagger is a column of ``array<string>`` computed from one row, so the
whole list is built in a single narrow projection after the side tables
have been joined in.  Every tag weighs 1; repeats are kept.

Order of the list: slot type (LC), slot name (LN), channel (CN), province
(ZP), city (ZC), app (App), operating system, network, carrier, keywords
(K), then the business districts of the row's geohash cell (unprefixed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.text import blank, split_keep_empty
from bidlens.operators.apps import fill_app_names
from bidlens.operators.geo import with_cell_areas
from bidlens.operators.identity import filter_identified, user_key
from bidlens.session import checkpoint_root

def _empty() -> Column:
    return F.array().cast("array<string>")


# Operating system codes by client value; any other value is D00010004.
OS_TAGS = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_OTHER = "D00010004"
# Network codes by exact network name; any other name is D00020005.
NETWORK_TAGS = {"wifi": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER = "D00020005"
# Carrier codes by carrier name (China Mobile, Unicom, Telecom); others D00030004.
CARRIER_TAGS = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER = "D00030004"

KEYWORD_MIN_LEN = 3
KEYWORD_MAX_LEN = 8


def _one(c: Column) -> Column:
    """A single optional tag as a 0- or 1-element array."""
    return F.when(c.isNotNull(), F.array(c)).otherwise(_empty())


def _lookup(c: Column, table: dict, other: str) -> Column:
    m = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return F.coalesce(F.try_element_at(m, c), F.lit(other))


def tag_slot_type(c: Column | str = "adspacetype") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return _one(F.when(c >= 0, F.format_string("LC%02d", c)))


def tag_slot_name(c: Column | str = "adspacetypename") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return _one(F.when(~blank(c), F.concat(F.lit("LN"), c)))


def tag_channel(c: Column | str = "adplatformproviderid") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.array(F.concat(F.lit("CN"), c.cast("string")))


def tag_region() -> Column:
    return F.array(F.concat(F.lit("ZP"), F.col("provincename")), F.concat(F.lit("ZC"), F.col("cityname")))


def tag_app(c: Column | str = "app_name") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.array(F.concat(F.lit("App"), c))


def tag_os(c: Column | str = "client") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.array(_lookup(c, OS_TAGS, OS_OTHER))


def tag_network(c: Column | str = "networkmannername", ignore_case: bool = False) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    if ignore_case:
        table = {k.lower(): v for k, v in NETWORK_TAGS.items()}
        return F.array(_lookup(F.lower(c), table, NETWORK_OTHER))
    return F.array(_lookup(c, NETWORK_TAGS, NETWORK_OTHER))


def tag_carrier(c: Column | str = "ispname") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.array(_lookup(c, CARRIER_TAGS, CARRIER_OTHER))


def keyword_candidates(c: Column | str = "keywords") -> Column:
    """Keyword parts of the allowed length (code points), in order, repeats kept."""
    c = F.col(c) if isinstance(c, str) else c
    n = F.length
    return F.filter(split_keep_empty(c, "|"), lambda w: (n(w) >= KEYWORD_MIN_LEN) & (n(w) <= KEYWORD_MAX_LEN))


def tag_keywords(stop: Sequence[str], c: Column | str = "keywords") -> Column:
    """``K`` + each allowed keyword not in ``stop`` (a bounded word list).

    With more than a handful of words, Catalyst turns the membership test
    into a hash-set lookup, so each keyword costs one probe however many
    stop words there are.
    """
    c = F.col(c) if isinstance(c, str) else c
    words = sorted(set(stop))
    if words:
        kept = F.filter(keyword_candidates(c), lambda w: ~w.isin(*words))
    else:
        kept = keyword_candidates(c)
    return F.transform(kept, lambda w: F.concat(F.lit("K"), w))


def remove_stopwords(words: DataFrame, stopwords: DataFrame, col: str = "word") -> DataFrame:
    """Rows of ``words`` whose ``col`` is not a stop word (exact, case-sensitive).

    An anti join: adaptive execution broadcasts the stop words when small and
    shuffles both sides otherwise.
    """
    stop = stopwords.select(F.col("word").alias(col)).distinct()
    return words.join(stop, col, "left_anti")


def keyword_counts(ad_log: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Occurrences of every allowed keyword over all rows, stop words removed.

    Candidate words are exploded to rows, anti-joined with the stop words and
    counted with a partial aggregate, so a very common word costs one row per
    task in the shuffle.
    """
    words = ad_log.select(F.explode(keyword_candidates()).alias("word"))
    return remove_stopwords(words, stopwords).groupBy("word").agg(F.count("*").alias("occurrences"))


def tag_business_areas(c: Column | str = "areas") -> Column:
    """The cell's district names, unprefixed; none when the cell has no entry."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, _empty())


def apply_taggers(df: DataFrame, taggers: Sequence[Column], out_col: str = "tags", base: str | None = None) -> DataFrame:
    """Concatenate the arrays produced by ``taggers`` (after ``base`` if given) into ``out_col``.

    A tagger is any ``array<string>`` column over the row's columns; side
    data must be joined in beforehand.  A null array counts as empty.
    """
    parts = ([F.coalesce(F.col(base), _empty())] if base else []) + [F.coalesce(t, _empty()) for t in taggers]
    return df.withColumn(out_col, F.concat(*parts))


def fixed_tags() -> Column:
    """The tags that need no side table besides the filled app name."""
    return F.concat(
        tag_slot_type(), tag_slot_name(), tag_channel(), tag_region(), tag_app(), tag_os(), tag_network(), tag_carrier()
    )


def _with_keyword_tags(df: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Add ``_kw``: the keyword tags of each row, stop words removed.

    A row's keyword tags depend only on its keywords text.  The candidate words
    of each distinct text are anti-joined with the stop words and gathered per
    text, so a list is as long as one text allows.
    """
    checkpoint_root(df.sparkSession)
    texts = df.select(F.col("keywords").alias("_kw_text")).filter(F.length("_kw_text") > 0).distinct()
    words = texts.select("_kw_text", F.posexplode(keyword_candidates("_kw_text")).alias("_pos", "word"))
    lists = (
        remove_stopwords(words, stopwords)
        .groupBy("_kw_text")
        .agg(F.array_sort(F.collect_list(F.struct("_pos", "word"))).alias("_w"))
        .select("_kw_text", F.transform("_w", lambda e: F.concat(F.lit("K"), e["word"])).alias("_kw"))
        .checkpoint()  # written lists let the join split a frequent text
    )
    # Rows without keywords never match; their line number deals them out evenly.
    has_text = F.length(df["keywords"]) > 0
    key = F.when(has_text, df["keywords"]).otherwise(df["line_no"].cast("string"))
    joined = df.join(lists, has_text & (key == lists["_kw_text"]), "left")
    return joined.withColumn("_kw", F.coalesce("_kw", _empty())).drop("_kw_text")


# Log columns that ``event_tags`` reads (the device ids, the tagged fields,
# the coordinates and the line number).
TAG_INPUT_COLUMNS = [
    "line_no", "imei", "mac", "idfa", "openudid", "androidid", "adspacetype", "adspacetypename",
    "adplatformproviderid", "provincename", "cityname", "appid", "appname", "client", "networkmannername",
    "ispname", "keywords", "longs", "lat",
]


def tag_input(ad_log: DataFrame) -> DataFrame:
    """Identified rows with only the columns tagging reads."""
    return filter_identified(ad_log).select(*TAG_INPUT_COLUMNS)


def _keyed_rows(ad_log: DataFrame, app_dict: DataFrame, geo_cache: DataFrame) -> DataFrame:
    """Rows with a user key, their app name filled and their cell's districts."""
    rows = filter_identified(ad_log).withColumn("user_key", user_key()).filter(F.col("user_key").isNotNull())
    return with_cell_areas(fill_app_names(rows, app_dict), geo_cache)


def user_tags(ad_log: DataFrame, app_dict: DataFrame, stopwords: DataFrame, geo_cache: DataFrame) -> DataFrame:
    """``user_key, tag``: a row for each tag that ``event_tags`` lists.

    For counting, where the order within a line does not matter: stop words
    leave by one anti join with a static table, in batches and in streams.
    """
    rows = _keyed_rows(ad_log, app_dict, geo_cache)
    # Tags that are no keywords never match; the user's key deals them out evenly.
    plain = F.transform(
        F.concat(fixed_tags(), tag_business_areas()),
        lambda t: F.struct(t.alias("tag"), F.col("user_key").alias("_word"), F.lit(False).alias("_is_keyword")),
    )
    keywords = F.transform(
        keyword_candidates(),
        lambda w: F.struct(F.concat(F.lit("K"), w).alias("tag"), w.alias("_word"), F.lit(True).alias("_is_keyword")),
    )
    tags = rows.select("user_key", F.inline(F.concat(plain, keywords)))
    stop = stopwords.select(F.col("word").alias("_stop")).distinct()
    return tags.join(stop, F.col("_is_keyword") & (F.col("_word") == F.col("_stop")), "left_anti").select("user_key", "tag")


def event_tags(
    ad_log: DataFrame,
    app_dict: DataFrame,
    stopwords: DataFrame,
    geo_cache: DataFrame,
    keep: Sequence[str] = ("line_no",),
    extra_taggers: Sequence[Column] = (),
) -> DataFrame:
    """Identified rows with their user key and ordered tag list.

    Rows whose ids are all blank (no user key) are dropped.  District tags
    come from ``geo_cache`` for in-bounds rows only.
    """
    rows = _with_keyword_tags(_keyed_rows(ad_log, app_dict, geo_cache), stopwords)
    tags = F.concat(fixed_tags(), F.col("_kw"), tag_business_areas(), *[F.coalesce(t, _empty()) for t in extra_taggers])
    return rows.select(*keep, "user_key", tags.alias("tags"))
