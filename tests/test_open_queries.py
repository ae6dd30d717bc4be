"""Queries without a fixed result, checked against brute force or bounds."""

import random

import duckdb

from bidlens.operators import profiles as pr
from bidlens.operators.segments import profile_vectors, tag_segments
from bidlens.plans import profiles, quality
from bidlens.plans.common import ad_log
from bidlens.plans.duck import with_parsed_log


def test_custom_tag_rules_append_to_event_tags(spark, sf0001):
    base = {r.line_no: r.tags for r in profiles.event_tags(spark, sf0001).collect()}
    custom = profiles.custom_tag_rules(spark, sf0001).collect()
    log = {r.line_no: r for r in ad_log(spark, sf0001).select("line_no", "devicetype", "title").collect()}
    assert len(custom) == sum(1 for _ in profiles.event_tags(spark, sf0001).collect())
    for r in custom:
        row = log[r.line_no]
        extra = [f"DT{row.devicetype}"] + ([f"TT{row.title[0]}"] if row.title else [])
        assert r.tags == base[r.line_no] + extra


def test_segments_separate_distinct_audiences(spark):
    rows = []
    for i in range(12):
        tags = ["Kgame", "Kplay", "LC02"] if i % 2 == 0 else ["Kshop", "Kbuy", "ZP上海"]
        rows += [(f"u{i}", "d1", t, 3 + i) for t in tags]
    store = spark.createDataFrame(rows, pr.STORE_SCHEMA)
    seg = {r.user_key: r.segment for r in tag_segments(store, k=2).collect()}
    even = {seg[f"u{i}"] for i in range(0, 12, 2)}
    odd = {seg[f"u{i}"] for i in range(1, 12, 2)}
    assert len(even) == 1 and len(odd) == 1 and even != odd


def test_segments_find_known_groups_among_many_tags(spark):
    """Made-up users of five groups; a group's users draw from 100 tags of its own and share a few tags with everyone."""
    r = random.Random(5)
    rows = []
    for i in range(400):
        tags = r.sample([f"K{i % 5}-{t}" for t in range(100)], 25) + ["LC01", "D00010001", "ZP上海"]
        rows += [(f"u{i}", r.choice(["d1", "d2"]), t, r.randint(1, 50)) for t in tags] + [(f"u{i}", "d1", f"only-{i}", 500)]
    store = spark.createDataFrame(rows, pr.STORE_SCHEMA)
    vectors = profile_vectors(store).collect()
    assert {v.features.size for v in vectors} == {503} and all(abs(v.features.norm(2) - 1) < 1e-9 for v in vectors)
    seg = {x.user_key: x.segment for x in tag_segments(store, k=5).collect()}
    found = {frozenset(u for u in seg if seg[u] == s) for s in set(seg.values())}
    assert found == {frozenset(f"u{i}" for i in range(g, 400, 5)) for g in range(5)}


def test_a_user_without_shared_tags_has_a_segment(spark):
    store = spark.createDataFrame([("a", "d", "x", 1), ("b", "d", "x", 1), ("c", "d", "own", 1)], pr.STORE_SCHEMA)
    assert len({r.user_key: r.segment for r in tag_segments(store, k=2).collect()}) == 3


def test_segments_cover_every_stored_user(spark, sf0001):
    seg = profiles.user_tag_clusters(spark, sf0001).collect()
    con = duckdb.connect()
    users = con.execute(f"SELECT count(DISTINCT user_key) FROM read_parquet('{sf0001}/profile_store.parquet')").fetchall()[0][0]
    assert len(seg) == users == len({r.user_key for r in seg})


def test_estimates_within_bounds(spark, sf001):
    est = {(r.provincename, r.cityname): r.users_est for r in quality.approx_devices_by_region(spark, sf001).collect()}
    exact = {(r.provincename, r.cityname): r.users for r in quality.users_by_region(spark, sf001).collect()}
    assert set(est) == set(exact) and all(abs(est[k] - n) <= 0.05 * n for k, n in exact.items())
    tags = {r.tag: r.users_est for r in profiles.approx_tag_audience(spark, sf001).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW profile_store AS SELECT * FROM read_parquet('{sf001}/profile_store.parquet')")
    want = dict(con.execute("SELECT tag, count(DISTINCT user_key) FROM profile_store GROUP BY tag").fetchall())
    assert set(tags) == set(want) and all(abs(tags[k] - n) <= 0.05 * n for k, n in want.items())


def test_quantile_ranks_within_one_percent(spark, sf001):
    got = {(r.provincename, r.cityname): r for r in quality.winprice_quantiles_by_region(spark, sf001).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW bid_log_lines AS SELECT * FROM read_parquet('{sf001}/bid_log_lines.parquet')")
    sql = with_parsed_log(
        "SELECT provincename, cityname, list_sort(list(winprice)) FROM log WHERE iseffective = 1 AND isbilling = 1 "
        "AND iswin = 1 AND NOT isnan(winprice) GROUP BY provincename, cityname"
    )
    groups = con.execute(sql).fetchall()
    assert len(groups) == len(got)
    for prov, city, prices in groups:
        r, n = got[(prov, city)], len(prices)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_log_sql_query_default_and_custom(spark, sf0001):
    from bidlens.plans.reports import log_sql_query

    rows = ad_log(spark, sf0001).select("provincename", "requestmode").collect()
    want = {}
    for r in rows:
        lines, requests = want.get(r.provincename, (0, 0))
        want[r.provincename] = (lines + 1, requests + (r.requestmode == 1))
    got = {r.provincename: (r.lines, r.requests) for r in log_sql_query(spark, sf0001).collect()}
    assert got == want
    n = log_sql_query(spark, sf0001, "SELECT count(*) AS n FROM log WHERE iswin = 1").first().n
    assert n == sum(1 for r in ad_log(spark, sf0001).select("iswin").collect() if r.iswin == 1)
