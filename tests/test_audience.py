import math

from bidlens.functions.geohash import with_geohash
from bidlens.operators import audience
from bidlens.operators.geo import neighbour_resolver
from bidlens.sources.ad_log import parse_ad_log
from tests.helpers import lines_df, record


def _event(mode, time, imei="a", platform=1):
    return record(requestmode=mode, iseffective=1, requestdate=time, imei=imei, adplatformproviderid=platform)


def test_clicks_find_the_latest_impression(spark):
    lines = [
        _event(2, "2026-03-01 10:00:00"),
        _event(2, "2026-03-01 10:59:50"),
        _event(2, "2026-03-01 10:59:50"),  # a tie: the greater line counts
        _event(3, "2026-03-01 10:59:50"),
        _event(3, "2026-03-02 11:00:00"),  # its impression lies hours back
        _event(3, "2026-03-01 09:00:00"),  # before any impression
        _event(3, "2026-03-01 12:00:00", platform=2),
        _event(3, "2026-03-01 12:00:00", imei=""),
        _event(3, "01.03.2026 12:00"),
    ]
    log = parse_ad_log(lines_df(spark, lines))
    rows = audience.click_impressions(log.union(log)).collect()
    assert sorted((r.line_no, r.impression_line_no, r.delay_s) for r in rows if r.delay_s is not None) == [(3, 2, 0), (4, 2, 86410)]
    assert sorted(r.line_no for r in rows if r.delay_s is None) == [5, 6]


def test_retention_counts_users_once_a_day(spark):
    lines = [_event(1, f"2026-03-{d} 23:59:59", u) for d, u in [("01", "a"), ("01", "a"), ("03", "a"), ("01", "b"), ("03", "c"), ("31", "")]]
    rows = audience.user_retention(parse_ad_log(lines_df(spark, lines))).collect()
    assert sorted((r.first_day.day, r.days_after, r.users) for r in rows) == [(1, 0, 2), (1, 2, 1), (3, 0, 1)]


def test_lookalikes_are_scored_by_cosine(spark):
    store = spark.createDataFrame(
        [("s", "x", 3), ("s", "y", 4), ("same", "x", 30), ("same", "y", 40), ("half", "x", 1), ("half", "x", 1), ("none", "z", 5), ("zero", "x", 0)],
        "user_key string, tag string, weight long",
    )
    seeds = spark.createDataFrame([("s",), ("s",), ("unknown",)], "user_key string")
    scores = {r.user_key: r.score for r in audience.lookalike_scores(store, seeds).collect()}
    assert scores.keys() == {"same", "half", "none", "zero"} and scores["zero"] is None and scores["none"] == 0.0
    assert math.isclose(scores["same"], 1.0) and math.isclose(scores["half"], 0.6)
    assert all(r.score is None for r in audience.lookalike_scores(store, seeds.limit(0)).collect())


def test_profiles_merge_by_identity_group(spark):
    profiles = spark.createDataFrame([("a", "x", 2), ("b", "x", 3), ("b", "y", 1), ("c", "x", 1)], "user_key string, tag string, weight long")
    groups = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c"), ("d", "a")], "identifier string, group_key string")
    rows = audience.unified_profiles(profiles, groups).collect()
    assert sorted(map(tuple, rows)) == [("a", "x", 5, 2), ("a", "y", 1, 1), ("c", "x", 1, 1)]


def test_neighbouring_cells_answer(spark):
    width, height = 360 / 2**15, 180 / 2**15
    lon, lat = -180 + 26900.5 * width, -90 + 23600.5 * height
    at = [("mid", 0, 0, None), ("corner", 1, -1, ["b", None, "a"]), ("edge", -1, 0, ["b", "B"]), ("far", 2, 0, ["no"])]
    cells = with_geohash(
        spark.createDataFrame([(n, lon + i * width, lat + j * height, a) for n, i, j, a in at], "name string, lon_deg double, lat_deg double, areas array<string>"),
        "lat_deg", "lon_deg",
    )
    answers = neighbour_resolver(cells.filter("name <> 'mid'"))(cells.filter("name = 'mid'")).collect()
    assert [r.areas for r in answers] == [["B", "a", "b"]]
    alone = neighbour_resolver(cells.limit(0))(cells.filter("name = 'mid'")).collect()
    assert [r.areas for r in alone] == [[]]
