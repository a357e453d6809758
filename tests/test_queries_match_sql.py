"""Test each query against its reference SQL on the typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farehouse.queries import (
    demand,
    history,
    incremental,
    monitoring,
    get_queries_by_name,
    network,
    quality,
    reconciliation,
    revenue,
    star,
    streams,
    warehouse,
)
from tests.comparing import assert_same_rows, run_sql

SQL_BY_QUERY = {
    warehouse.run_monthly_load: warehouse.LOAD_METRICS_SQL,
    warehouse.load_warehouse: warehouse.WAREHOUSE_KEY_RANGES_SQL,
    warehouse.validate_warehouse: warehouse.VALIDATION_CHECKS_SQL,
    warehouse.recreate_warehouse_layers: warehouse.RECREATED_RELATIONS_SQL,
    warehouse.warehouse_refresh_rollback: warehouse.VISIBLE_AFTER_REFRESHES_SQL,
    warehouse.resume_monthly_load: warehouse.RESUMED_TASKS_SQL,
    warehouse.backfill_months: warehouse.MONTHLY_VERDICTS_SQL,
    warehouse.check_published_report: warehouse.REPORT_VERDICTS_SQL,
    incremental.guarded_fact_writes: incremental.DELIVERY_OUTCOMES_SQL,
    history.recover_cross_month_trips: history.CROSS_MONTH_TRIPS_SQL,
    history.retire_old_trips: history.REPORT_AFTER_ARCHIVAL_SQL,
    history.zone_version_history: history.ZONE_VERSIONS_SQL,
    star.dim_date: star.DIM_DATE_SQL,
    star.dim_vendor: star.DIM_VENDOR_SQL,
    star.dim_payment_type: star.DIM_PAYMENT_TYPE_SQL,
    star.dim_location: star.DIM_LOCATION_SQL,
    star.dim_location_without_lookup: star.LOCATIONS_WITHOUT_LOOKUP_SQL,
    star.fact_trips: star.FACT_ROWS_SQL,
    star.daily_report: star.DAILY_REPORT_SQL,
    star.fact_access_paths: star.POINT_LOOKUPS_SQL,
    star.wide_trip_export: star.WIDE_TRIPS_SQL,
    quality.quality_report: quality.RULE_FAILURES_SQL,
    quality.configured_quality_report: quality.RANGE_CHECK_FAILURES_SQL,
    quality.staging_profile: quality.MEASURE_PROFILE_SQL,
    quality.rejected_trips: quality.REJECTED_TRIPS_SQL,
    quality.quality_by_day_and_vendor: quality.FAILURES_BY_DAY_AND_VENDOR_SQL,
    quality.quality_rule_overlap: quality.RULE_OVERLAP_SQL,
    quality.foreign_key_orphans: quality.ORPHAN_KEYS_SQL,
    quality.primary_key_violations: quality.KEY_VIOLATIONS_SQL,
    quality.column_violations: quality.COLUMN_VIOLATIONS_SQL,
    incremental.extend_dimensions: incremental.EXTENDED_MEMBERS_SQL,
    incremental.append_new_trips: incremental.APPENDED_TRIPS_SQL,
    incremental.compact_fact: incremental.COMPACTED_DAYS_SQL,
    incremental.upsert_trip_corrections: incremental.CORRECTED_FACT_SQL,
    incremental.reload_days: incremental.RELOADED_DAYS_SQL,
    incremental.refresh_daily_report: incremental.RESTATEMENT_LOG_SQL,
    incremental.upsert_zone_revisions: incremental.REVISED_LOCATIONS_SQL,
    reconciliation.reconcile_layers: reconciliation.LAYER_RECONCILIATION_SQL,
    reconciliation.reconcile_feed: reconciliation.FILE_AND_FEED_PAIRS_SQL,
    reconciliation.duplicate_trips: reconciliation.DUPLICATE_TRIPS_SQL,
    reconciliation.near_duplicate_trips: reconciliation.NEAR_DUPLICATE_TRIPS_SQL,
    reconciliation.net_revenue_after_reversals: reconciliation.NET_REVENUE_SQL,
    monitoring.amount_mismatches: monitoring.AMOUNT_MISMATCHES_SQL,
    monitoring.route_amount_outliers: monitoring.ROUTE_OUTLIERS_SQL,
    monitoring.monthly_amount_drift: monitoring.AMOUNT_DRIFT_SQL,
    monitoring.zone_lookup_gaps: monitoring.LOOKUP_GAPS_SQL,
    monitoring.feed_lateness: monitoring.FEED_LATENESS_SQL,
    monitoring.vendor_reporting_gaps: monitoring.REPORTING_GAPS_SQL,
    revenue.borough_flows: revenue.BOROUGH_FLOWS_SQL,
    revenue.borough_revenue_as_of: revenue.BOROUGH_REVENUE_AS_OF_SQL,
    revenue.revenue_cube: revenue.REVENUE_CUBE_SQL,
    revenue.calendar_rollup: revenue.CALENDAR_ROLLUP_SQL,
    revenue.payment_mix_by_day: revenue.PAYMENT_MIX_SQL,
    revenue.top_routes_per_day: revenue.TOP_ROUTES_SQL,
    demand.weekly_demand_profile: demand.WEEKLY_DEMAND_SQL,
    demand.zone_daily_trend: demand.ZONE_TREND_SQL,
    demand.route_duration_percentiles: demand.DURATION_PERCENTILES_SQL,
    demand.peak_trips_in_progress: demand.PEAK_TRIPS_SQL,
    demand.zone_hourly_balance: demand.HOURLY_BALANCE_SQL,
    streams.stream_staging_ingest: streams.STAGED_RECORDS_SQL,
    streams.stream_quality_report: streams.FAILURES_BY_DELIVERY_SQL,
    streams.stream_daily_report: streams.FEED_DAILY_REPORT_SQL,
    streams.stream_warehouse_load: streams.FEED_KEY_RANGES_SQL,
    streams.stream_distinct_trips: streams.DISTINCT_TRIPS_SQL,
    streams.stream_trip_upserts: streams.LATEST_TRIPS_SQL,
    streams.stream_borough_windows: streams.BOROUGH_WINDOWS_SQL,
    streams.stream_reversal_matches: streams.REVERSAL_MATCHES_SQL,
    streams.stream_zone_busy_spells: streams.ZONE_SESSIONS_SQL,
    network.zone_catchments: network.CATCHMENTS_SQL,
}

# Columns the reference SQL cannot reproduce. They are covered by the job tests.
IGNORED_COLUMNS = {
    quality.quality_report: ["check_datetime", "comment"],
    star.fact_trips: ["trip_id", "load_datetime"],
    incremental.append_new_trips: ["trip_id"],
}


@pytest.fixture(scope="module")
def on_all_deliveries(request, spark, typical, awkward, empty):
    """Yield a function returning a query's results by dataset. Runs are concurrent, which also tests isolation."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    data_dirs = (typical, awkward, empty)
    futures = {
        query: {path: pool.submit(run_query, query, path) for path in data_dirs}
        for query in queries
    }
    yield lambda query: {
        path: future.result() for path, future in futures.pop(query).items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(on_all_deliveries, query):
    for data_dir, result in on_all_deliveries(query).items():
        assert_same_rows(
            result.drop_columns(IGNORED_COLUMNS.get(query, [])),
            run_sql(data_dir, SQL_BY_QUERY[query]),
        )


@pytest.mark.parametrize(
    "query",
    [query for query in get_queries_by_name().values() if query not in SQL_BY_QUERY],
)
def test_query_without_reference_sql_has_same_schema_on_all_datasets(
    on_all_deliveries, query
):
    typical, edge_case, empty = on_all_deliveries(query).values()
    assert typical.num_rows > 0 and edge_case.num_rows > 0
    for result in (edge_case, empty):
        assert (result.column_names, result.schema.types) == (
            typical.column_names,
            typical.schema.types,
        )
