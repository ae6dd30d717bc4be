import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidlens.operators import graph as g
from bidlens.operators import profiles as pr
from bidlens.sources.store import ProfileStore


def tagged(spark, rows):
    return spark.createDataFrame(rows, "line_no long, user_key string, tags array<string>")


def test_merge_by_name_and_by_position(spark):
    t = tagged(spark, [(1, "u", ["a", "b", "c"]), (2, "u", ["a", "x"])])
    by_name = {(r.tag, r.weight) for r in pr.user_profiles(t).collect()}
    assert by_name == {("a", 2), ("b", 1), ("c", 1), ("x", 1)}
    pos = [(r.pos, r.tag, r.weight) for r in pr.user_profiles_positional(t).orderBy("pos").collect()]
    assert pos == [(1, "a", 2), (2, "b", 2)]
    rev = tagged(spark, [(2, "u", ["a", "b", "c"]), (1, "u", ["a", "x"])])
    assert [(r.tag, r.weight) for r in pr.user_profiles_positional(rev).orderBy("pos").collect()] == [("a", 2), ("x", 2)]
    empty = tagged(spark, [(1, "v", []), (2, "v", ["a"])])
    assert pr.user_profiles_positional(empty).count() == 0


def test_render_and_maps(spark):
    store = spark.createDataFrame([("u", "d1", "b", 3), ("u", "d1", "a,(x)", 10)], pr.STORE_SCHEMA)
    assert pr.profile_text(store).first().tags_text == "(a,(x),10),(b,3)"
    assert pr.profile_maps(store).first().tags == {"a,(x)": 10, "b": 3}


def test_upsert_replaces_only_returning_users_of_the_day(spark, tmp_dir):
    rows = [("u1", "d1", "t", 1), ("u1", "d1", "old", 1), ("u2", "d1", "t", 2), ("u1", "d2", "t", 3)]
    store = ProfileStore(spark, f"{tmp_dir}/store", spark.createDataFrame(rows, pr.STORE_SCHEMA))
    new = spark.createDataFrame([("u1", "d1", "new", 5)], pr.STORE_SCHEMA)
    store.upsert(new, "d1")
    once = sorted(tuple(r) for r in store.read().collect())
    assert once == sorted([("u1", "d1", "new", 5), ("u2", "d1", "t", 2), ("u1", "d2", "t", 3)])
    store.upsert(new, "d1")
    assert sorted(tuple(r) for r in store.read().collect()) == once
    assert dict(store.read().dtypes)["day"] == "string"


def test_failed_upsert_keeps_the_day(spark, tmp_dir):
    store = ProfileStore(spark, f"{tmp_dir}/store", spark.createDataFrame([("u1", "d1", "t", 1)], pr.STORE_SCHEMA))
    store.upsert(spark.createDataFrame([("u2", "d1", "t", 2)], pr.STORE_SCHEMA), "d1")
    before = sorted(tuple(r) for r in store.read().collect())
    bad = spark.createDataFrame([("u1", "d1", "t", 5)], pr.STORE_SCHEMA).withColumn("weight", F.raise_error(F.lit("lost")).cast("long"))
    with pytest.raises(Exception, match="lost"):
        store.upsert(bad, "d1")
    assert sorted(tuple(r) for r in store.read().collect()) == before == [("u1", "d1", "t", 1), ("u2", "d1", "t", 2)]


RECORDED = [(1, 133), (2, 133), (6, 133), (9, 133), (6, 138), (16, 138), (21, 138), (44, 138), (5, 158), (7, 158)]


def components(spark, vertices, edges, **kwargs):
    v = spark.createDataFrame([(i,) for i in vertices], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    return {r.id: r.component for r in g.connected_components(v, e, **kwargs).collect()}


def test_recorded_graph(spark):
    ids = [1, 2, 5, 6, 7, 9, 16, 21, 44, 133, 138, 158]
    got = components(spark, ids, RECORDED)
    assert {i for i, c in got.items() if c == 1} == {1, 2, 6, 9, 16, 21, 44, 133, 138}
    assert {i for i, c in got.items() if c == 5} == {5, 7, 158}


def test_isolated_self_loop_repeats_edge_only_and_chain(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    random.Random(3).shuffle(chain)
    edges = [(1, 1), (2, 3), (3, 2), (2, 3), (50, 60)] + chain
    got = components(spark, [1, 2, 3, 4, 50], edges)
    assert got[1] == 1 and got[4] == 4 and got[3] == 2 and got[60] == 50
    assert all(got[i] == 100 for i in range(100, 401))


def union_find(n_ids, edges):
    parent = list(range(n_ids))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in range(n_ids)}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=60))
def test_components_match_union_find(spark, edges):
    # Finished components are set aside on every pruning round here.
    got = components(spark, list(range(41)), edges, set_aside=True)
    assert got == union_find(41, edges)


def test_finished_components_set_aside_match_union_find(spark):
    # Many pairs and small stars finish in the first rounds and are set
    # aside, while a shuffled chain and a tree keep merging past round 4.
    rng = random.Random(11)
    n = 1200
    ids = list(range(n))
    rng.shuffle(ids)
    edges = [(ids[i], ids[i + 1]) for i in range(0, 300, 2)]
    edges += [(ids[300 + 5 * k], ids[300 + 5 * k + j]) for k in range(40) for j in range(1, 5)]
    edges += [(ids[i], ids[i + 1]) for i in range(500, 900)]
    edges += [(ids[rng.randrange(900, i)], ids[i]) for i in range(901, 1150)]
    edges += [(b, a) for a, b in edges[:20]] + edges[:5]
    rng.shuffle(edges)
    assert g.MAX_ROUNDS > 4
    want = union_find(n, edges)
    assert components(spark, list(range(n)), edges, set_aside=True) == want
    assert components(spark, list(range(n)), edges) == want


def test_rounds_limit_raises(spark):
    chain = [(i, i + 1) for i in range(200)]
    random.Random(5).shuffle(chain)
    v = spark.createDataFrame([(0,)], "id long")
    e = spark.createDataFrame(chain, "src long, dst long")
    try:
        g.connected_components(v, e, max_rounds=1).collect()
    except g.ComponentsDidNotConverge:
        return
    raise AssertionError("a long chain cannot settle in one round")


def test_members_and_sizes(spark):
    v = spark.createDataFrame([(1, "b", None), (2, "a", 30), (3, "b", 20), (9, "z", 1)], "id long, name string, age int")
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (3, 4), (4, 4)], "src long, dst long")
    comps = g.connected_components(v, e)
    members = {r.component: [(m.name, m.age) for m in r.members] for r in g.component_members(v, comps).collect()}
    assert members == {1: [("a", 30), ("b", None), ("b", 20)], 9: [("z", 1)]}
    sizes = {r.component: (r.vertices, r.edge_rows) for r in g.component_sizes(comps, e).collect()}
    assert sizes == {1: (4, 5), 9: (1, 0)}
    vs = g.graph_vertices(v, e)
    assert vs.filter(F.col("id") == 4).first().name is None and vs.count() == 5


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.lists(st.sampled_from(["a", "b", "c", "d"]), max_size=6)),
                min_size=1, max_size=20),
       st.integers(1, 5))
def test_profiles_keep_total_weight_whatever_the_partitioning(spark, rows, parts):
    t = tagged(spark, [(i, u, tags) for i, (u, tags) in enumerate(rows)])
    total = sum(len(tags) for _, tags in rows)
    a = {(r.user_key, r.tag): r.weight for r in pr.user_profiles(t).collect()}
    b = {(r.user_key, r.tag): r.weight for r in pr.user_profiles(t.repartition(parts)).collect()}
    assert a == b and sum(a.values()) == total


def test_daily_profile_job_rerun_leaves_the_same_store(spark, sf0001, tmp_dir):
    from bidlens.plans.profiles import build_daily_profiles

    first, store = build_daily_profiles(spark, sf0001, "20260307", tmp_dir)
    once = sorted(tuple(r) for r in store.read().collect())
    again, store = build_daily_profiles(spark, sf0001, "20260307", tmp_dir)
    assert sorted(tuple(r) for r in store.read().collect()) == once
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in first.collect())


def test_identity_group_sizes_count_ids_per_kind(spark):
    from bidlens.operators.identity import group_sizes

    rows = [("TMa", "IDx"), ("IDx", "IDx"), ("MCm", "IDx"), ("MCn", "IDx"), ("ADq", "ADq")]
    groups = spark.createDataFrame(rows, "identifier string, group_key string")
    got = {r.group_key: tuple(r)[1:] for r in group_sizes(groups).collect()}
    assert got == {"IDx": (4, 1, 2, 1, 0, 0), "ADq": (1, 0, 0, 0, 0, 1)}
