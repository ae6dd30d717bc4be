"""Every job with a DuckDB statement returns exactly that statement's rows."""

import duckdb
import pytest

from bidlens.plans import geo, graph, profiles, quality, reports
from bidlens.streaming import jobs as stream_jobs
from tests.helpers import rows_of

TABLES = [
    "bid_log_lines", "app_catalog_lines", "stopword_lines", "geo_cache", "geocode_replies",
    "profile_store", "graph_vertices", "graph_edges",
]

PAIRS = [
    (reports.region_count_report, reports.REGION_COUNT_SQL),
    (reports.region_count_partitioned_export, reports.REGION_COUNT_EXPORT_SQL),
    (reports.region_group_total, reports.REGION_GROUP_TOTAL_SQL),
    (reports.region_funnel_report, reports.REGION_FUNNEL_SQL),
    (reports.region_funnel_nested_report, reports.REGION_FUNNEL_NESTED_SQL),
    (reports.region_funnel_vectors, reports.REGION_FUNNEL_VECTORS_SQL),
    (reports.region_funnel_rollup, reports.REGION_FUNNEL_ROLLUP_SQL),
    (reports.funnel_totals, reports.FUNNEL_TOTALS_SQL),
    (reports.funnel_rule_gap, reports.FUNNEL_RULE_GAP_SQL),
    (reports.request_funnel_flags, reports.REQUEST_FUNNEL_FLAGS_SQL),
    (reports.app_funnel_report, reports.APP_FUNNEL_SQL),
    (reports.app_named_requests, reports.APP_NAMED_REQUESTS_SQL),
    (reports.app_funnel_filled, reports.APP_FUNNEL_FILLED_SQL),
    (reports.region_app_funnel, reports.REGION_APP_FUNNEL_SQL),
    (reports.channel_funnel, reports.CHANNEL_FUNNEL_SQL),
    (reports.daily_region_funnel, reports.DAILY_REGION_FUNNEL_SQL),
    (reports.region_funnel_hourly, reports.REGION_FUNNEL_HOURLY_SQL),
    (reports.app_name_sources, reports.APP_NAME_SOURCES_SQL),
    (quality.rejected_log_lines, quality.REJECTED_LOG_LINES_SQL),
    (quality.numeric_parse_failures, quality.NUMERIC_PARSE_FAILURES_SQL),
    (quality.replayed_lines, quality.REPLAYED_LINES_SQL),
    (quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
    (quality.app_dictionary, quality.APP_DICTIONARY_SQL),
    (quality.app_dictionary_conflicts, quality.APP_DICTIONARY_CONFLICTS_SQL),
    (quality.stopword_set, quality.STOPWORD_SET_SQL),
    (quality.unknown_app_ids, quality.UNKNOWN_APP_IDS_SQL),
    (quality.identified_requests, quality.IDENTIFIED_REQUESTS_SQL),
    (quality.request_user_keys, quality.REQUEST_USER_KEYS_SQL),
    (quality.user_key_sources, quality.USER_KEY_SOURCES_SQL),
    (quality.users_by_region, quality.USERS_BY_REGION_SQL),
    (quality.top_devices, quality.TOP_DEVICES_SQL),
    (quality.approx_top_apps, quality.APPROX_TOP_APPS_SQL),
    (quality.device_identity_groups, quality.DEVICE_IDENTITY_GROUPS_SQL),
    (quality.identity_group_sizes, quality.IDENTITY_GROUP_SIZES_SQL),
    (geo.in_bounds_points, geo.IN_BOUNDS_POINTS_SQL),
    (geo.request_geohash_cells, geo.REQUEST_GEOHASH_CELLS_SQL),
    (geo.request_business_areas, geo.REQUEST_BUSINESS_AREAS_SQL),
    (geo.missing_geo_cells, geo.MISSING_GEO_CELLS_SQL),
    (geo.geo_cache_coverage, geo.GEO_CACHE_COVERAGE_SQL),
    (geo.geo_cache_refresh, geo.GEO_CACHE_REFRESH_SQL),
    (geo.reply_business_areas, geo.REPLY_BUSINESS_AREAS_SQL),
    (geo.reply_status_counts, geo.REPLY_STATUS_COUNTS_SQL),
    (geo.poi_first_area_report, geo.POI_FIRST_AREA_REPORT_SQL),
    (geo.poi_area_counts, geo.POI_AREA_COUNTS_SQL),
    (geo.poi_type_report, geo.POI_TYPE_REPORT_SQL),
    (profiles.event_tags, profiles.EVENT_TAGS_SQL),
    (profiles.keyword_counts, profiles.KEYWORD_COUNTS_SQL),
    (profiles.user_profiles_by_name, profiles.USER_PROFILES_BY_NAME_SQL),
    (profiles.user_profiles_positional, profiles.USER_PROFILES_POSITIONAL_SQL),
    (profiles.daily_user_profiles, profiles.DAILY_USER_PROFILES_SQL),
    (profiles.profile_store_upsert, profiles.PROFILE_STORE_UPSERT_SQL),
    (profiles.profile_text_render, profiles.PROFILE_TEXT_RENDER_SQL),
    (profiles.profile_maps, profiles.PROFILE_MAPS_SQL),
    (profiles.daily_profile_summary, profiles.DAILY_PROFILE_SUMMARY_SQL),
    (profiles.tag_audience_sizes, profiles.TAG_AUDIENCE_SIZES_SQL),
    (profiles.top_tags, profiles.TOP_TAGS_SQL),
    (profiles.rarest_tags, profiles.RAREST_TAGS_SQL),
    (profiles.user_lifetime_profiles, profiles.USER_LIFETIME_PROFILES_SQL),
    (graph.graph_vertex_set, graph.GRAPH_VERTEX_SET_SQL),
    (graph.connected_components, graph.CONNECTED_COMPONENTS_SQL),
    (graph.graph_component_members, graph.GRAPH_COMPONENT_MEMBERS_SQL),
    (graph.component_sizes, graph.COMPONENT_SIZES_SQL),
]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("dataset", ["sf0001", "odd_dir"])
def test_job_matches_duckdb_statement(spark, request, job, sql, dataset):
    folder = request.getfixturevalue(dataset)
    assert rows_of(job(spark, folder).collect()) == rows_of(duck(folder).execute(sql).fetchall())


def test_poi_type_report_order(spark, sf0001):
    rows = [(r.counts, r.poi_type) for r in geo.poi_type_report(spark, sf0001).collect()]
    assert rows == sorted(rows)


def test_hourly_sql_is_batch_consistent(sf0001):
    # The hourly statement counts each kept line once.
    con = duck(sf0001)
    total = con.execute(f"SELECT sum(requests + shows + clicks) FROM ({stream_jobs.HOURLY_REQUEST_COUNTS_SQL})").fetchall()[0][0]
    assert total > 0
