import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from bidlens.functions.numbers import coerce_double_columns, coerce_int_columns
from bidlens.operators import poi
from bidlens.operators.graph import attach_components
from bidlens.operators.tags import apply_taggers, remove_stopwords, tag_network
from bidlens.plans.common import ad_log, ingest_log
from bidlens.sources import sinks
from bidlens.sources.ad_log import parse_ad_log, read_ad_log, write_ad_log
from bidlens.sources.dictionaries import app_dict_conflicts, load_app_dict, load_stopwords
from tests.helpers import lines_df, record, rows_of


def test_typed_log_round_trip(spark, tmp_dir):
    log = parse_ad_log(lines_df(spark, [record(requestmode=2, appname="名"), record(winprice="1e3")]))
    write_ad_log(log, f"{tmp_dir}/log")
    back = read_ad_log(spark, f"{tmp_dir}/log")
    assert rows_of(back.collect()) == rows_of(log.collect())
    with pytest.raises(AnalysisException):
        write_ad_log(log, f"{tmp_dir}/log")


def test_lines_appended_after_an_ingest_are_read(spark, tmp_dir):
    path = f"{tmp_dir}/bid_log_lines.parquet"
    lines_df(spark, [record(requestmode=1), record(requestmode=3)]).write.parquet(path)
    typed = ingest_log(spark, tmp_dir)
    assert rows_of(read_ad_log(spark, typed).collect()) == rows_of(ad_log(spark, tmp_dir).collect())
    lines_df(spark, [record(requestmode=2)]).write.mode("append").parquet(path)
    assert sorted(r.requestmode for r in ad_log(spark, tmp_dir).collect()) == [1, 2, 3]


def test_json_report_single_file_and_no_overwrite(spark, tmp_dir):
    df = spark.createDataFrame([("p", "", 2), ("", "c", 1)], "provincename string, cityname string, counts long")
    sinks.write_report_json(df, f"{tmp_dir}/r")
    import os

    parts = [f for f in os.listdir(f"{tmp_dir}/r") if f.startswith("part-")]
    assert len(parts) == 1
    with pytest.raises(AnalysisException):
        sinks.write_report_json(df, f"{tmp_dir}/r")


def test_partitioned_json_reads_empty_names_back_as_null(spark, tmp_dir):
    schema = "provincename string, cityname string, counts long"
    df = spark.createDataFrame([("p", "", 2), ("", "c", 1), ("p", "c", 5)], schema)
    sinks.write_partitioned_json(df, f"{tmp_dir}/x", ["provincename", "cityname"])
    back = sinks.read_partitioned_json(spark, f"{tmp_dir}/x", spark.createDataFrame([], schema).schema)
    got = sorted((r.provincename or "-", r.cityname or "-", r.counts) for r in back.collect())
    assert got == [("-", "c", 1), ("p", "-", 2), ("p", "c", 5)]


def test_versioned_table_keeps_old_version_current_until_commit(spark, tmp_dir):
    t = f"{tmp_dir}/cache"
    assert sinks.read_current_version(spark, t) is None
    sinks.write_new_version(spark.createDataFrame([(1,)], "x int"), t)
    sinks.write_new_version(sinks.read_current_version(spark, t).withColumn("x", F.col("x") + 1), t)
    assert sinks.committed_versions(spark, t) == [1, 2]
    assert sinks.read_current_version(spark, t).first().x == 2


def test_query_log_view(spark):
    log = parse_ad_log(lines_df(spark, [record(provincename="A"), record(provincename="A"), record(provincename="B")]))
    got = sinks.query_log(log, "SELECT provincename, count(*) AS n FROM log GROUP BY provincename ORDER BY 1").collect()
    assert [(r.provincename, r.n) for r in got] == [("A", 2), ("B", 1)]


def test_app_dictionary_rules(spark):
    lines = spark.createDataFrame(
        [(0, "1\tfirst\tc\td\tapp.a"), (1, "short\trow"), (2, ""), (3, "2\tsecond\tc\td\tapp.a\textra"),
         (4, "3\t \tc\td\tapp.b")],
        "line_no long, value string",
    )
    assert {r.appid: r.appname for r in load_app_dict(lines).collect()} == {"app.a": "second", "app.b": " "}
    assert {r.appid: r.appname for r in load_app_dict(lines, order_by=None).collect()}["app.a"] == "second"
    conflicts = [(r.appid, r.names, r.lines) for r in app_dict_conflicts(lines).collect()]
    assert conflicts == [("app.a", ["first", "second"], 2)]


def test_stopwords_exact(spark):
    lines = spark.createDataFrame([("abc",), ("abc ",), ("ABC",), ("abc",), ("",), (" ",)], "value string")
    words = sorted(r.word for r in load_stopwords(lines).collect())
    assert words == ["", " ", "ABC", "abc", "abc "]
    cand = spark.createDataFrame([("abc",), ("abd",), ("ABC",), ("x",)], "word string")
    assert sorted(r.word for r in remove_stopwords(cand, load_stopwords(lines)).collect()) == ["abd", "x"]


def test_coercions_and_taggers(spark):
    df = spark.createDataFrame([("12", "1.5", "Wifi", "3")], "a string, b string, net string, devicetype string")
    out = coerce_double_columns(coerce_int_columns(df, ["a", "devicetype"]), ["b"]).first()
    assert (out.a, out.b, out.devicetype) == (12, 1.5, 3)
    tagged = apply_taggers(df, [tag_network(F.col("net")), tag_network(F.col("net"), ignore_case=True),
                                F.array(F.concat(F.lit("DT"), F.col("devicetype")))])
    assert tagged.first().tags == ["D00020005", "D00020001", "DT3"]


def test_named_areas_and_attach(spark):
    df = spark.createDataFrame([("A",), ("[]",), (None,)], "businessarea string")
    assert [r.businessarea for r in poi.filter_named_areas(df).collect()] == ["A"]
    v = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    c = spark.createDataFrame([(1, 1), (3, 1)], "id long, component long")
    assert [(r.id, r.component) for r in attach_components(v, c).collect()] == [(1, 1)]
