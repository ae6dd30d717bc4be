import pytest
from pyspark.sql import functions as F

from bidlens.operators.audience import reach_plan
from bidlens.operators.identity import identifier_list, user_key
from bidlens.plans import audience, erasure
from bidlens.plans.common import ad_log
from bidlens.tables import read_table


def greedy(reach, apps):
    users, covered, out = {}, set(), []
    for app, user in reach:
        users.setdefault(app, set()).add(user)
    while len(out) < apps:
        left = [(-len(u - covered), a) for a, u in users.items() if u - covered]
        if not left:
            break
        n, app = min(left)
        covered |= users[app]
        out.append((len(out) + 1, app, len(users[app]), -n, len(covered)))
    return out


def test_reach_plan_of_small_tables(spark):
    rows = [("a", 1), ("a", 2), ("a", 3), ("b", 3), ("b", 4), ("c", 4), ("c", 1), ("B", 5), ("a", 1)]
    df = spark.createDataFrame([(a, str(u)) for a, u in rows], "appid string, user_key string")
    assert sorted(map(tuple, reach_plan(df).collect())) == greedy(rows, 20) == [(1, "a", 3, 3, 3), (2, "B", 1, 1, 4), (3, "b", 2, 1, 5)]
    assert reach_plan(df.limit(0)).count() == 0


def test_reach_plan_of_a_log(spark, sf0001):
    log = ad_log(spark, sf0001).select("appid", user_key().alias("u")).filter("u is not null and appid <> ''").collect()
    assert sorted(map(tuple, audience.app_reach_plan(spark, sf0001).collect())) == greedy([tuple(r) for r in log], 20)


def test_erasure_of_log_and_profiles(spark, sf0001, tmp_dir, monkeypatch):
    lines = ad_log(spark, sf0001).select("line_no", identifier_list().alias("ids"), user_key().alias("key")).collect()
    store = [tuple(r) for r in read_table(spark, sf0001, "profile_store").select("user_key", "day", "tag", "weight").collect()]
    listed = {i for r in lines for i in r.ids if i.endswith("7")} | {store[0][0]}
    gone = {r.key for r in lines if listed & set(r.ids)} | listed
    names = spark.createDataFrame([(i,) for i in [*listed, "TMnobody", None]], "identifier string")
    out = f"{tmp_dir}/erased"
    got = sorted(map(tuple, erasure.erase_devices(spark, sf0001, names, out).collect()))
    assert got == sorted(r for r in store if r[0] not in gone) and 0 < len(got) < len(store)
    log, profiles = erasure.erased_tables(spark, out)
    assert sorted(r.line_no for r in log.select("line_no").collect()) == sorted(r.line_no for r in lines if not listed & set(r.ids))
    # Once more, with another device, and with a failure before both tables count.
    more = spark.createDataFrame([(got[0][0],)], "identifier string")

    def fails(*_):
        raise OSError("disk full")

    with monkeypatch.context() as m:
        m.setattr(erasure, "write_new_version", fails)
        with pytest.raises(OSError):
            erasure.erase_devices(spark, sf0001, more, out)
    assert erasure.erased_tables(spark, out)[1].count() == len(got)
    again = erasure.erase_devices(spark, sf0001, more, out)
    assert again.filter(F.col("user_key") == got[0][0]).isEmpty() and again.count() < len(got)
