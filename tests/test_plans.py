"""Plan shape: pruned scans, no Python evaluation, broadcast-able lookups."""

from bidlens import tables
from bidlens.plans import geo, profiles, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_funnel_scan_reads_only_the_line_number_and_text(spark, sf0001):
    # The one-file table scans in one task, so it is spread on its line
    # number before parsing; no other column is read.
    text = plan_text(reports.region_funnel_report(spark, sf0001))
    assert "ReadSchema: struct<line_no:bigint,value:string>" in text
    assert "hashpartitioning(line_no" in text
    assert "PartialAggregate" in text or "HashAggregate" in text


def test_spread_shuffles_only_narrow_scans(spark):
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, 1, cores * 2)
    assert tables.spread(wide, "id") is wide
    narrow = tables.spread(spark.range(0, 1000, 1, 1), "id")
    assert narrow.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in narrow.collect()) == list(range(1000))


def test_no_python_evaluation_in_core_jobs(spark, sf0001):
    for job in (reports.region_funnel_report, reports.app_funnel_filled, profiles.event_tags, geo.missing_geo_cells):
        text = plan_text(job(spark, sf0001))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__


def test_store_reads_prune_to_needed_columns(spark, sf0001):
    text = plan_text(profiles.top_tags(spark, sf0001))
    assert "ReadSchema: struct<tag:string,weight:bigint>" in text


def test_dictionary_join_is_broadcast_at_run_time(spark, sf0001):
    df = reports.app_funnel_filled(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final
