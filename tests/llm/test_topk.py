import random

from pyspark.sql import functions as F

from bidlens.llm import topk
from bidlens.llm.topk import quantised, top_k


def test_matches_brute_force_with_ties_and_odd_vectors(spark):
    r = random.Random(3)
    rows = [(i, [r.choice([-1.0, -0.5, 0.0, 0.25, 0.5]) for _ in range(6)]) for i in range(300)]
    odd = [(1000, None), (1010, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (1020, [float("nan")] * 6), (1030, [float("inf")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    ints = {i: [int(256 * x // 1) for x in v] for i, v in rows}
    got = {}
    for x in top_k(quantised(df), lambda i: i % 10 == 0).collect():
        got.setdefault(x.query_id, {})[x["rank"]] = (-x.score, x.vec_id)
    assert set(got) == set(range(0, 300, 10))
    for q, found in got.items():
        want = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:5]
        assert [found[k] for k in range(1, 6)] == want


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [-1.0])], "vec_id long, embedding array<float>")
    assert [tuple(x) for x in top_k(quantised(df), lambda i: i == 0).collect()] == [(0, 1, 1, -65536)]
    assert top_k(quantised(df.limit(0)), lambda i: i == 0).count() == 0


def test_no_block_is_broadcast(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTORS_IN_BLOCK", 8)
    monkeypatch.setattr(topk, "QUERIES_IN_BLOCK", 4)
    df = spark.range(400).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 7, F.col("id") % 5 - 2).alias("embedding"))
    found = top_k(df, lambda i: i % 5 == 0)
    assert len(found.collect()) == 80 * 5
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
