import random

from pyspark.sql import functions as F

from bidlens.operators.ordering import numbered
from bidlens.tables import stored


def test_positions_equal_a_sort_of_each_group(spark):
    r = random.Random(1)
    # One group holds most rows; null is a group of its own.
    rows = [(r.choice(["big"] * 8 + ["b", "", None]), k) for k in r.sample(range(5000), 2000)] + [("one", None)]
    got = {(x.g, x.k): (x.position, x.total) for x in numbered(spark.createDataFrame(rows, "g string, k long"), ["k"], ["g"]).collect()}
    assert len(got) == len(rows)
    for g in {g for g, _ in rows}:
        own = sorted(k for h, k in rows if h == g and k is not None) or [None]
        assert [got[g, k] for k in own] == [(i, len(own)) for i in range(len(own))]


def test_positions_of_all_rows_and_of_none(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("é",)], "word string")
    assert [x.word for x in sorted(numbered(df, ["word"]).collect(), key=lambda x: x.position)] == [None, "a", "b", "é"]
    assert numbered(df.limit(0), ["word"]).count() == 0


def test_stored_rows_keep_their_size_estimate_small(spark):
    df = spark.range(10).withColumnRenamed("id", "a")
    for _ in range(12):
        df = stored(df.join(df.select(F.col("a").alias("b")), F.col("a") == F.col("b")).select("a"), "loop")
    assert df.count() == 10
    assert int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1_000_000
