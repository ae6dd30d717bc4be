import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidlens.functions.geohash import BASE32, with_geohash
from bidlens.operators import geo, poi
from bidlens.sources.ad_log import parse_ad_log
from tests.helpers import lines_df, record


def bisect_geohash(lat: float, lon: float, precision: int = 6) -> str:
    lat_r, lon_r = [-90.0, 90.0], [-180.0, 180.0]
    bits, out, even = [], [], True
    while len(out) < precision:
        r, v = (lon_r, lon) if even else (lat_r, lat)
        mid = (r[0] + r[1]) / 2
        if v >= mid:
            bits.append(1)
            r[0] = mid
        else:
            bits.append(0)
            r[1] = mid
        even = not even
        if len(bits) == 5:
            out.append(BASE32[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def hashes(spark, points, precision=6):
    df = spark.createDataFrame(points, "lat double, lon double")
    return [r.g for r in with_geohash(df, "lat", "lon", "g", precision).collect()]


def test_known_geohashes(spark):
    pts = [(57.64911, 10.40744), (42.605, -5.603), (39.991957, 116.310003), (25.827816529, 114.367382561)]
    assert hashes(spark, pts) == ["u4pruy", "ezs42s", "wx4ew8", "ws96fm"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.floats(-89.999, 89.999), st.floats(-179.999, 179.999)), min_size=1, max_size=30),
       st.integers(1, 9))
def test_geohash_matches_bisection(spark, pts, precision):
    # Include exact slice edges, where rounding would otherwise decide the cell.
    pts = pts + [(0.0, 0.0), (45.0, 90.0), (-45.0, -90.0), (22.5, 11.25)]
    got = hashes(spark, pts, precision)
    assert got == [bisect_geohash(a, o, precision) for a, o in pts]


def test_service_box_is_strict(spark):
    values = [record(longs=lo, lat=la) for lo, la in [("73", "30"), ("153", "30"), ("100", "3"), ("100", "53"),
                                                      ("100.5", "30.5"), ("", "30"), ("NaN", "30"), ("abc", "30")]]
    pts = geo.filter_in_bounds(parse_ad_log(lines_df(spark, values)))
    assert [r.line_no for r in pts.collect()] == [4]


def test_missing_cells_refresh_and_rerun(spark):
    values = [
        record(imei="a", longs="114.367382561", lat="25.827816529"),    # ws96fm, cached empty
        record(imei="b", longs="116.310003", lat="39.991957"),           # wx4ew8, absent
        record(imei="c", longs="116.310004", lat="39.991956"),           # same cell, larger point
        record(imei="", longs="100.1", lat="30.1"),                      # no user key: not counted
    ]
    pts = geo.identified_points(parse_ad_log(lines_df(spark, values)))
    cache = spark.createDataFrame([("ws96fm", []), ("other", ["X"])], "geohash string, areas array<string>")
    missing = {r.geohash: r for r in geo.missing_cells(pts, cache).collect()}
    assert set(missing) == {"ws96fm", "wx4ew8"}
    assert missing["ws96fm"].cached_empty and not missing["wx4ew8"].cached_empty
    assert (missing["wx4ew8"].lon_deg, missing["wx4ew8"].lat_deg) == (116.310003, 39.991957)
    replies = spark.createDataFrame(
        [
            (1, "wx4ew8", "2026-03-01 00:00:00", '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"old"}]}}}'),
            (2, "wx4ew8", "2026-03-02 00:00:00", '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[],{"name":"new"}]}}}'),
            (3, "ws96fm", "2026-03-02 00:00:00", '{"status":"0"}'),
        ],
        "reply_id long, geohash string, fetched_at string, body string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    resolver = geo.stored_answer_resolver(replies)
    new = geo.merge_geo_cache(cache, geo.resolve_missing_cells(pts, cache, resolver))
    got = {r.geohash: r.areas for r in new.collect()}
    assert got == {"ws96fm": [], "wx4ew8": ["new"], "other": ["X"]}
    again = geo.merge_geo_cache(new, geo.resolve_missing_cells(pts, new, resolver))
    assert {r.geohash: r.areas for r in again.collect()} == got


REPLIES = [
    '{"status":"1","regeocode":{"pois":[{"businessarea":"A","type":"food;cafe"},{"businessarea":"B","type":"food;"}]}}',
    '{"status":1,"regeocode":{"pois":[{"businessarea":[],"type":"shop"},{"businessarea":"A","type":"shop"}]}}',
    '{"status":"1","regeocode":{"pois":[]}}',
    '{"status":"0"}',
    '{"status":"1","regeocode":{"pois":[{"businessarea":"Z","type":"x"}',
]


def replies_df(spark, bodies=REPLIES):
    return spark.createDataFrame([(i, f"c{i}", b) for i, b in enumerate(bodies)], "reply_id long, geohash string, body string")


def test_poi_reports(spark):
    r = replies_df(spark)
    assert [(x.businessarea, x.poi_count) for x in poi.first_area_report(r).collect()] == [("A", 2)]
    assert sorted((x.businessarea, x.poi_count) for x in poi.poi_area_counts(r).collect()) == [("A", 2), ("B", 1)]
    ordered = [(x.poi_type, x.counts) for x in poi.sort_by_count(poi.poi_type_counts(r)).collect()]
    assert ordered == [("cafe", 1), ("food", 2), ("shop", 2)]


def test_reply_outcomes_and_areas(spark):
    bodies = [
        json.dumps({"status": "1", "regeocode": {"addressComponent": {"businessAreas": [[], {"name": "n"}]}}}),
        json.dumps({"status": "1", "regeocode": {"addressComponent": {"businessAreas": [[]]}}}),
        json.dumps({"status": "2", "regeocode": {"addressComponent": {"businessAreas": [{"name": "a,b"}, {"name": None}]}}}),
        json.dumps({"info": "no status", "regeocode": {"addressComponent": {"businessAreas": [{"name": "m"}]}}}),
        '{"status":"1","regeocode":{',
    ]
    r = replies_df(spark, bodies)
    areas = {x.reply_id: x.areas for x in poi.reply_business_areas(r).collect()}
    assert areas == {0: ["n"], 1: [], 2: ["a,b"], 3: [], 4: []}
    outcomes = {x.outcome: x.replies for x in poi.reply_status_counts(r).collect()}
    assert outcomes == {"success": 2, "other": 1, "missing": 1, "malformed": 1}


def test_only_real_strings_count_in_mixed_lists(spark):
    # Replies made up for this test: values of other JSON types where strings belong.
    pois = [{"businessarea": "A", "type": []}, "x", {"businessarea": 12, "type": 7}, {"businessarea": {}, "type": {}},
            {"businessarea": [], "type": "food;;cafe;"}, {"type": ""}, {"businessarea": "A", "type": ";"}]
    bodies = [
        json.dumps({"status": 1, "regeocode": {"pois": pois}}),
        json.dumps({"status": "1", "regeocode": {"pois": pois[2:]}}),
        json.dumps({"status": "1", "regeocode": {"pois": {}, "addressComponent": []}}),
    ]
    r = replies_df(spark, bodies)
    assert [(x.reply_id, x.businessarea, x.poi_count) for x in poi.first_area_report(r).collect()] == [(0, "A", 7)]
    assert [tuple(x) for x in poi.poi_area_counts(r).collect()] == [("A", 3)]
    assert sorted(tuple(x) for x in poi.poi_type_counts(r).collect()) == [("", 4), ("cafe", 2), ("food", 2)]


def test_a_body_is_valid_only_as_a_whole(spark):
    good = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"n"},{"name":5},"m"]}}}'
    broken = [good + " x", good + "]", good + "}", good + ",1", good + ',"a":1', good.replace('"', "'"), "", " "]
    r = replies_df(spark, [good, f" {good}\n", "[]", '"x"', "null", '{"status":[]}', *broken])
    outcomes = {x.outcome: x.replies for x in poi.reply_status_counts(r).collect()}
    assert outcomes == {"success": 2, "missing": 3, "other": 1, "malformed": len(broken)}
    areas = [x.areas for x in poi.reply_business_areas(r).orderBy("reply_id").collect()]
    assert areas == [["n"], ["n"]] + [[]] * (4 + len(broken))


def test_second_refresh_only_asks_for_empty_or_unanswered_cells(spark, sf0001):
    from bidlens import tables
    from bidlens.plans.common import ad_log

    pts = geo.identified_points(ad_log(spark, sf0001))
    cache = tables.read_table(spark, sf0001, "geo_cache").select("geohash", "areas")
    replies = tables.read_table(spark, sf0001, "geocode_replies")
    resolver = geo.stored_answer_resolver(replies)
    new = geo.merge_geo_cache(cache, geo.resolve_missing_cells(pts, cache, resolver))
    again = {r.geohash: r.cached_empty for r in geo.missing_cells(pts, new).collect()}
    answered = {r.geohash for r in geo.latest_answers(replies).collect()}
    empty_now = {r.geohash for r in new.filter(F.size("areas") == 0).collect()}
    for cell, cached_empty in again.items():
        assert (cell in empty_now and cached_empty) or cell not in answered
