import os

import pytest

from bidlens.operators.geo import resolve_missing_cells
from bidlens.plans.geo import refreshed_cache
from bidlens.sources.geocoder import asking_resolver, logged_answers

CACHE = "geohash string, areas array<string>"


def asker(folder, last=None):
    """A geocoder that notes each question as a file and breaks down at the cell ``last``."""
    def ask(cell, lon, lat):
        if cell == last:
            raise ConnectionError("line is down")
        with open(f"{folder}/{cell}", "a") as fh:
            fh.write("?")
        return None if cell.endswith("9") else [] if cell.endswith("8") else [f"{cell} {lon:.0f}"]

    return ask


def questions(folder):
    return {name: os.path.getsize(f"{folder}/{name}") for name in os.listdir(folder)}


def test_a_run_that_broke_down_asks_no_answered_cell_again(spark, tmp_dir):
    os.mkdir(asked := f"{tmp_dir}/asked")
    points = spark.createDataFrame([(f"c{k:02d}", 100.0 + k, 30.0) for k in range(40)] * 2, "geohash string, lon_deg double, lat_deg double")
    cache = spark.createDataFrame([("c00", ["known"]), ("c01", [])], CACHE)
    log = f"{tmp_dir}/log"
    with pytest.raises(Exception, match="line is down"):
        resolve_missing_cells(points, cache, asking_resolver(asker(asked, last="c20"), log, cells_per_task=1))
    answered = {r.geohash for r in logged_answers(spark, log).collect()}
    assert answered and "c20" not in answered
    before = questions(asked)
    got = {r.geohash: r.areas for r in resolve_missing_cells(points, cache, asking_resolver(asker(asked), log, cells_per_task=1)).collect()}
    assert got == {c: [] if c[-1] == "8" else [f"{c} {100 + int(c[1:])}"] for c in (f"c{k:02d}" for k in range(1, 40)) if c[-1] != "9"}
    assert all(questions(asked)[c] == before[c] for c in answered)


def test_the_geo_cache_is_refreshed_by_asking(spark, sf0001, tmp_dir):
    os.mkdir(asked := f"{tmp_dir}/asked")
    resolver = asking_resolver(asker(asked), f"{tmp_dir}/log")
    first = refreshed_cache(spark, sf0001, f"{tmp_dir}/cache", resolver=resolver)
    assert questions(asked) and set(questions(asked).values()) == {1}
    named = {r.geohash for r in first.collect() if r.areas and r.areas[0].startswith(r.geohash)}
    assert named == {c for c in questions(asked) if c[-1] not in "89"}
