from pyspark.sql import functions as F

from bidlens.operators.identity import user_key
from bidlens.operators.tags import event_tags
from bidlens.sources.ad_log import parse_ad_log
from tests.helpers import lines_df, record


def sides(spark, stop=("电视剧",), cache=(("ws96fm", ["A区", "B区"]),), dict_rows=(("app.1", "字典名"),)):
    app_dict = spark.createDataFrame(list(dict_rows), "appid string, appname string")
    stopwords = spark.createDataFrame([(w,) for w in stop], "word string")
    geo_cache = spark.createDataFrame(list(cache), "geohash string, areas array<string>")
    return app_dict, stopwords, geo_cache


def tags_of(spark, values, **kw):
    log = parse_ad_log(lines_df(spark, values))
    return {r.line_no: (r.user_key, r.tags) for r in event_tags(log, *sides(spark, **kw)).collect()}


SAMPLE = dict(
    adspacetype=2, adspacetypename="插屏", adplatformproviderid=100002, provincename="上海市", cityname="上海市",
    appname="马上赚钱", appid="app.1", client=1, networkmannername="Wifi", ispname="未知", keywords="",
    longs="114.367382561", lat="25.827816529", imei="im1", mac="m1", idfa="f1", openudid="o1", androidid="a1",
)


def test_sample_record_tags(spark):
    got = tags_of(spark, [record(**SAMPLE)])
    key, tags = got[0]
    assert key == "TMim1"
    assert tags == [
        "LC02", "LN插屏", "CN100002", "ZP上海市", "ZC上海市", "App马上赚钱",
        "D00010001", "D00020005", "D00030004", "A区", "B区",
    ]


def test_keywords_stopwords_and_lengths(spark):
    got = tags_of(spark, [record(imei="x", keywords="ab|abc|abc|abcdefgh|abcdefghi|电视剧|", longs="0", lat="0")])
    tags = got[0][1]
    assert [t for t in tags if t.startswith("K")] == ["Kabc", "Kabc", "Kabcdefgh"]


def test_slot_type_padding_and_negative(spark):
    got = tags_of(spark, [record(imei="x", adspacetype=123), record(imei="y", adspacetype=-1)])
    assert got[0][1][0] == "LC123"
    assert not any(t.startswith("LC") for t in got[1][1])


def test_blank_app_name_filled_from_dictionary_or_other(spark):
    got = tags_of(spark, [record(imei="x", appid="app.1", appname=" "), record(imei="y", appid="nope", appname="")])
    assert "App字典名" in got[0][1] and "App其他" in got[1][1]


def test_whitespace_only_ids_have_no_key(spark):
    log = parse_ad_log(lines_df(spark, [record(imei=" "), record(imei=" ", mac="m")]))
    keys = [r.k for r in log.orderBy("line_no").select(user_key().alias("k")).collect()]
    assert keys == [None, "MCm"]
    got = tags_of(spark, [record(imei=" "), record(imei=" ", mac="m")])
    assert list(got) == [1]


def test_out_of_box_row_has_no_district_tags(spark):
    got = tags_of(spark, [record(imei="x", longs="153", lat="25.8")], cache=(("ws96fm", ["A区"]),))
    assert "A区" not in got[0][1]


def test_keyword_order_repeats_and_stop_words(spark):
    got = tags_of(spark, [record(imei="x", keywords="abc|电视剧|abcd|abc"), record(imei="y", keywords="")])
    assert [t for t in got[0][1] if t.startswith("K")] == ["Kabc", "Kabcd", "Kabc"]
    assert not [t for t in got[1][1] if t.startswith("K")]


def test_lines_without_keywords_are_dealt_out_evenly(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    log = parse_ad_log(lines_df(spark, [record(imei="x", keywords=k) for k in [""] * 400 + ["abc", "7"]]))
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        app_dict, stopwords, geo_cache = map(F.broadcast, sides(spark))
        rows = event_tags(log, app_dict, stopwords, geo_cache).withColumn("part", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [r.line_no for r in rows if any(t.startswith("K") for t in r.tags)] == [400]
    parts = [r.part for r in rows]
    assert len(parts) == 402 and max(map(parts.count, set(parts))) < 200
