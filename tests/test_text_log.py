import pytest
from pyspark.sql import functions as F

from bidlens.plans import profiles, reports
from bidlens.sources import text_log
from bidlens.tables import LOG_LINES, read_table
from tests.helpers import rows_of


def write(path, text):
    with open(path, "wb") as fh:
        fh.write(text.encode())


def test_lines_are_numbered_by_file_and_place(spark, tmp_dir):
    write(f"{tmp_dir}/b.log", "b1\n\n  b3 \r\nb4\rb5")
    write(f"{tmp_dir}/a +1.log", 'a1,"x\ny"\n')
    write(f"{tmp_dir}/c.log", "")
    write(f"{tmp_dir}/é.log", "z" * 100_000 + "\n")
    got = sorted(map(tuple, text_log.read_text_log(spark, tmp_dir).collect()))
    assert got == [
        (1, "a +1.log", 'a1,"x'), (2, "a +1.log", 'y"'), (3, "b.log", "b1"), (4, "b.log", ""), (5, "b.log", "  b3 "), (6, "b.log", "b4"), (7, "b.log", "b5"),
        (8, "é.log", "z" * 100_000),
    ]


def test_files_cut_into_many_splits(spark, tmp_dir):
    ends = ["\n", "\r\n", "\r"]
    for name in "pq":
        write(f"{tmp_dir}/{name}.log", "".join(f"{name}{k}" + "." * (k % 40) + ends[k % 3] for k in range(3000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = text_log.load_text_log(spark, f"{tmp_dir}/*.log", f"{tmp_dir}/table").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [r.value.rstrip(".") for r in sorted(rows, key=lambda r: r.line_no)] == [f"{n}{k}" for n in "pq" for k in range(3000)]


def test_text_is_not_shuffled(spark, tmp_dir):
    write(f"{tmp_dir}/a.log", "a\nb\n")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = text_log.read_text_log(spark, tmp_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_numbers_that_do_not_add_up_are_refused(spark, tmp_dir, monkeypatch):
    gap = spark.createDataFrame([(1, "a", "x"), (3, "a", "y")], "line_no long, file string, value string")
    monkeypatch.setattr(text_log, "read_text_log", lambda *_: gap)
    with pytest.raises(text_log.LinesChanged):
        text_log.load_text_log(spark, tmp_dir, f"{tmp_dir}/table")


def test_jobs_start_from_text_files(spark, sf0001, tmp_dir):
    lines = read_table(spark, sf0001, LOG_LINES)
    lines.repartition(5).select("value").write.text(f"{tmp_dir}/{LOG_LINES}")
    for name in ("app_catalog_lines", "stopword_lines", "geo_cache"):
        read_table(spark, sf0001, name).write.parquet(f"{tmp_dir}/{name}.parquet")
    for job in (reports.region_funnel_report, profiles.user_profiles_by_name, reports.app_funnel_filled):
        assert rows_of(job(spark, tmp_dir).collect()) == rows_of(job(spark, sf0001).collect())
    log = reports.ingest_ad_log(spark, tmp_dir)
    assert log.select(F.count_distinct("line_no")).first()[0] == log.count()
