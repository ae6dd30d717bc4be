"""Hubs and day-to-day merging of connected components."""

import random

from pyspark.sql import functions as F

from bidlens.operators import graph as g


def frames(spark, ids, edges):
    return spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(edges, "src long, dst long")


def labels(df):
    return {r.id: r.component for r in df.collect()}


def hub_graph(n=3000, hubs=(1500, 4)):
    """Two vertices on half of all edges each, some chains between their neighbours, and pairs apart."""
    r = random.Random(8)
    edges = [(h, r.randrange(n)) for h in hubs for _ in range(n // 2)]
    edges += [(k, k + 1) for k in range(0, n // 3)] + [(k, k + 1) for k in range(n, n + 400, 2)]
    r.shuffle(edges)
    return edges


def test_hubs_change_no_label(spark):
    v, e = frames(spark, range(10), hub_graph())
    assert labels(g.connected_components(v, e, hub_edges=20)) == labels(g.connected_components(v, e))


def test_a_hubs_edges_are_spread_over_tasks(spark):
    # One vertex has half of all edges.
    n = 8000
    edges = spark.range(n).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).cast("long").alias("u"), (F.col("id") + n).alias("v")).repartition(8).checkpoint()
    least = edges.groupBy(F.col("u").alias("x")).agg(F.min("v").alias("m"), F.count("*").alias("edges"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = lambda hub_edges: [r[1] for r in g._with_least(edges, "u", least, hub_edges, n // 2).groupBy(F.spark_partition_id()).count().collect()]
        together, spread = rows(n), rows(100)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(together) == sum(spread) == n
    assert max(together) > 4 * sorted(together)[len(together) // 2]
    assert max(spread) < 2 * sorted(spread)[len(spread) // 2]


def test_merging_days_equals_a_full_run(spark):
    r = random.Random(9)
    days = [[(r.randrange(300), r.randrange(300)) for _ in range(60)] for _ in range(4)]
    days[2] = []
    known = spark.createDataFrame([], "id long, component long")
    seen = []
    for k, edges in enumerate(days):
        alone, new = frames(spark, [1000 + k, 5], edges)
        before = labels(known)
        merged, replaced = g.merge_components(known, alone, new)
        known, seen = merged.checkpoint(), seen + edges
        want = labels(g.connected_components(*frames(spark, [5, *range(1000, 1001 + k)], seen)))
        assert labels(known) == want
        gone = {c: want[c] for c in set(before.values()) if want[c] != c}
        assert {x.old: x.new for x in replaced.collect()} == gone
        again, none = g.merge_components(known, alone, new)
        assert labels(again) == want and none.count() == 0
