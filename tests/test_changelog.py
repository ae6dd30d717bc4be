import os

from pyspark.sql import functions as F

from bidlens.streaming.changelog import BASE_DIR, _writer, read_latest, start_changelog, state_on_disk


def test_disk_use_stays_level_over_many_batches(spark, tmp_dir):
    out, sizes = f"{tmp_dir}/out", []
    write = _writer(out, ["k"], compact_every=5)
    for batch in range(100):
        write(spark.createDataFrame([(batch % 7, batch), (7, batch)], "k int, n int").coalesce(1), batch)
        sizes.append(len(os.listdir(out)) + (len(os.listdir(f"{out}/{BASE_DIR}")) if batch >= 5 else 0))
    assert max(sizes[50:]) <= max(sizes[:50]) <= 14
    want = {k: max(b for b in range(100) if b % 7 == k) for k in range(7)} | {7: 99}
    assert {r.k: r.n for r in read_latest(spark, out, ["k"]).collect()} == want


def test_a_run_leaves_what_earlier_runs_wrote(spark, tmp_dir):
    out = f"{tmp_dir}/out"
    rows = spark.createDataFrame([(1, 1)], "k int, n int")
    first = _writer(out, ["k"], compact_every=2)
    first(rows, 0)
    second = _writer(out, ["k"], compact_every=2)
    for batch in range(1, 9):
        second(rows, batch)
    assert {"batch_id=0", "batch_id=8"} <= set(os.listdir(out)) and "batch_id=3" not in os.listdir(out)


def test_state_larger_than_its_memory(spark, tmp_dir):
    """Groups of about 40 MB with 4 MB of memory for all state."""
    n, limits = 150_000, {"boundedMemoryUsage": "true", "maxMemoryUsageMB": "4"}
    # Text that does not compress well.
    wide = F.concat(*[F.sha2(F.concat(F.col("id").cast("string"), F.lit(part)), 512) for part in "ab"])
    spark.range(n).select(wide.alias("k")).write.parquet(f"{tmp_dir}/in/a")
    spark.range(n // 2).select(wide.alias("k")).write.parquet(f"{tmp_dir}/in/b")
    for key, value in limits.items():
        spark.conf.set(f"spark.sql.streaming.stateStore.rocksdb.{key}", value)
    try:
        counts = spark.readStream.schema("k string").option("maxFilesPerTrigger", 8).parquet(f"{tmp_dir}/in/*").groupBy("k").agg(F.count("*").alias("n"))
        with state_on_disk(spark):
            query = start_changelog(counts, f"{tmp_dir}/out", f"{tmp_dir}/ckpt", ["k"])
        query.awaitTermination()
    finally:
        for key in limits:
            spark.conf.unset(f"spark.sql.streaming.stateStore.rocksdb.{key}")
    state = query.lastProgress["stateOperators"][0]
    assert state["numRowsTotal"] == n and any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert state["customMetrics"]["rocksdbSstFileSize"] > 8 << 20
    assert "Rocks" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass", "")
    got = {r.n: r["count"] for r in read_latest(spark, f"{tmp_dir}/out", ["k"]).groupBy("n").count().collect()}
    assert got == {1: n - n // 2, 2: n // 2}
