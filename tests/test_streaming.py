import datetime as dt

from pyspark.sql import functions as F

from bidlens.operators import funnel as fn
from bidlens.sources.ad_log import parse_ad_log
from bidlens.sources.dictionaries import load_app_dict
from bidlens.streaming import jobs
from bidlens.streaming.changelog import BASE_DIR
from tests.helpers import T0, lines_df, record, rows_of


def arrivals(spark, folder, start, values):
    received = [T0 + dt.timedelta(minutes=start + i) for i in range(len(values))]
    lines_df(spark, values, received).coalesce(1).write.parquet(folder)


def test_region_funnel_stream_survives_restart_with_compaction(spark, tmp_dir):
    batches = [
        [record(provincename="P", cityname="C", requestmode=1, processnode=3)],
        [record(provincename="P", cityname="C", requestmode=2, iseffective=1), "short,line"],
        [record(provincename="Q", cityname="", requestmode=3, iseffective=1, winprice=5)],
        [record(provincename="P", cityname="C", iseffective=1, isbilling=1, iswin=1, winprice=2000, adpayment=10)],
    ]
    src, out, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    for k in (0, 1):
        arrivals(spark, f"{src}/slice-{k}", k * 10, batches[k])
    jobs.run_region_funnel_stream(spark, f"{src}/slice-*/*.parquet", out, ckpt, compact_every=1)
    for k in (2, 3):
        arrivals(spark, f"{src}/slice-{k}", k * 10, batches[k])
    got = jobs.run_region_funnel_stream(spark, f"{src}/slice-*/*.parquet", out, ckpt, compact_every=1)
    everything = [v for b in batches for v in b]
    want = fn.region_funnel(parse_ad_log(lines_df(spark, everything)), "flat")
    assert rows_of(got.collect()) == rows_of(want.collect())
    import os

    assert os.path.isdir(f"{out}/{BASE_DIR}")


def test_hourly_counts_leave_out_late_and_unreadable_lines(spark, tmp_dir):
    on_time = record(requestmode=1, requestdate="2026-03-01 00:10:00")
    late = record(requestmode=1, requestdate="2026-02-28 20:00:00")
    bad = record(requestmode=2, requestdate="2026-03-0100:10:00")
    shows = record(requestmode=2, requestdate="2026-03-01 00:59:59")
    src = f"{tmp_dir}/in"
    arrivals(spark, f"{src}/slice-0", 30, [on_time, late, bad, shows])
    got = jobs.run_hourly_request_counts(spark, f"{src}/slice-*/*.parquet", f"{tmp_dir}/out", f"{tmp_dir}/ckpt")
    rows = [(r.window_start, r.requests, r.shows, r.clicks) for r in got.collect()]
    assert rows == [(dt.datetime(2026, 3, 1, 0, 0), 1, 1, 0)]


def test_profile_stream_with_many_stop_words(spark, tmp_dir):
    """Made-up lines in two arrivals; more stop words than a plan could hold as constants."""
    src, out, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    stop = spark.range(10_001).select(F.concat(F.lit("w"), F.col("id").cast("string")).alias("word"))
    apps = load_app_dict(spark.createDataFrame([(1, "1\tShop\tc\td\ta1")], "line_no long, value string"), order_by="line_no")
    cache = spark.createDataFrame([], "geohash string, areas array<string>")
    run = lambda: jobs.run_profiles_stream(spark, f"{src}/slice-*/*.parquet", out, ckpt, apps, stop, cache)
    arrivals(spark, f"{src}/slice-0", 0, [record(imei="x", appid="a1", keywords="w77|good|good"), record(keywords="good")])
    run()
    arrivals(spark, f"{src}/slice-1", 10, [record(imei="x", appid="a1", keywords="w10000|good|w10001")])
    weights = {r.tag: r.weight for r in run().filter("user_key = 'TMx'").collect()}
    assert {t: n for t, n in weights.items() if t.startswith("K")} == {"Kgood": 3, "Kw10001": 1}
    assert weights["AppShop"] == 2
