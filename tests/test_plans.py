"""Test the physical plan properties that determine how the queries scale."""

import re

import pytest
from pyspark.sql import functions as F

from farehouse.functions.clock import utc_now
from farehouse.jobs.backfill import filter_by_file_month
from farehouse.jobs.incremental import find_existing_fingerprints
from farehouse.jobs.staging import load_staging
from farehouse.operators import numbering
from farehouse.plans import quality
from farehouse.plans.fact import fact_trips
from farehouse.plans.rules import build_trip_rules, filter_valid_trips
from farehouse.queries import demand, monitoring, reconciliation, revenue
from farehouse.queries.inputs import InputTables
from farehouse.schema import FACT, STAGING
from farehouse.session import override_conf, override_conf_if_unset
from tests.samples import JANUARY


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    "query",
    [
        demand.peak_trips_in_progress,
        demand.route_duration_percentiles,
        demand.weekly_demand_profile,
        demand.zone_daily_trend,
        demand.zone_hourly_balance,
        monitoring.vendor_reporting_gaps,
        reconciliation.duplicate_trips,
        reconciliation.near_duplicate_trips,
        reconciliation.net_revenue_after_reversals,
        reconciliation.reconcile_feed,
        revenue.borough_flows,
        revenue.borough_revenue_as_of,
        revenue.calendar_rollup,
        revenue.payment_mix_by_day,
        revenue.revenue_cube,
        revenue.top_routes_per_day,
    ],
)
def test_reports_scan_trips_once_without_single_partition_or_cross_join(
    spark, awkward, query
):
    plan = get_final_plan(query(spark, awkward))
    assert len(re.findall(r"FileScan parquet \[vendorid", plan)) == 1 + (
        query is reconciliation.reconcile_feed
    )
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|Python|store_and_fwd_flag",
        plan,
    )


def test_top_routes_applies_window_group_limit_before_shuffle(spark, awkward):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(revenue.top_routes_per_day(spark, awkward)),
    )


def test_quality_reports_evaluate_all_rules_in_one_scan(spark, awkward):
    inputs = InputTables(spark, awkward)
    rule_report_df = quality.build_quality_report(
        inputs.staged(), build_trip_rules(JANUARY), utc_now()
    )
    range_report_df = quality.build_range_check_report(
        inputs.staged(), inputs.table("quality_rules")
    )
    with override_conf_if_unset(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        scans = [
            re.findall(r"FileScan parquet .*raw_trips", get_final_plan(df))
            for df in (rule_report_df, range_report_df)
        ]
    # No configured range check references passenger_count, so the column is pruned from that report's scan.
    assert [
        ["passenger_count" in scan for scan in report_scans] for report_scans in scans
    ] == [[True], [False]]


def test_validation_filters_are_pushed_down_to_staging_scan(spark, store, awkward):
    load_staging(store, InputTables(spark, awkward).path("raw_trips"))
    with override_conf_if_unset(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        pushed_filters = get_executed_plan(
            filter_valid_trips(store.read(STAGING), JANUARY)
        ).split("PushedFilters")[1]
    assert (
        "GreaterThan(trip_distance,0" in pushed_filters
        and "LessThan(tpep_dropoff_datetime,2024-02-01" in pushed_filters
    )


def test_fact_id_assignment_and_clustering_shuffle_trips_once(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(numbering, "MAX_SLICE_ROWS", 20)
    fact_df = fact_trips(InputTables(spark, awkward).trips(), utc_now())
    plan = spark._jvm.PythonSQLUtils.explainString(
        fact_df._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*tolls_amount", plan)) == 1
    assert "SinglePartition" not in plan


def test_point_lookups_skip_most_fact_rows(spark, store, data):
    two_day_pickup = F.expr(
        "pickup_datetime - make_dt_interval((day(pickup_datetime) - 1) div 2 * 2)"
    )
    trips_df = (
        InputTables(spark, str(data / "sf0.1"))
        .trips()
        .withColumn("pickup_datetime", two_day_pickup)
    )
    # Scale down the Parquet page size in proportion to the small test files.
    with override_conf_if_unset(spark, {"parquet.page.row.count.limit": "100"}):
        fact_df = store.replace(FACT, fact_trips(trips_df, utc_now()))
    trip_count = fact_df.count()
    assert (
        count_scanned_rows(fact_df.where("pickup_date_id = 20240102").select("trip_id"))
        < 0.6 * trip_count
    )
    for predicate in (
        "payment_type_id = 2",
        "pickup_location_id = 13",
        "dropoff_location_id = 124",
    ):
        assert (
            count_scanned_rows(fact_df.where(predicate).select("trip_id"))
            < 0.35 * trip_count
        )


@pytest.mark.parametrize("slice_rows", [400, 2_000, 6_000])
def test_fact_partition_skew_is_bounded(spark, typical, monkeypatch, slice_rows):
    monkeypatch.setattr(numbering, "MAX_SLICE_ROWS", slice_rows)
    fact_df = fact_trips(InputTables(spark, typical).trips(), utc_now()).withColumn(
        "task", F.spark_partition_id()
    )
    sizes = {
        task: size
        for task, size, _ in fact_df.groupBy("task")
        .agg(F.count("*"), F.max("trip_id"))
        .collect()
    }
    assert sorted(sizes) == list(range(len(sizes))) and max(
        sizes.values()
    ) <= 1.5 * sum(sizes.values()) / len(sizes)


def test_backfill_month_filter_is_pushed_down_to_archive_scan(spark, awkward):
    with override_conf_if_unset(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        pushed_filters = get_executed_plan(
            filter_by_file_month(
                InputTables(spark, awkward).table("trip_archive"), [JANUARY]
            )
        ).split("PushedFilters")[1]
    assert (
        "GreaterThanOrEqual(file_month,2024-01-01)" in pushed_filters
        and "LessThanOrEqual(file_month,2024-01-31)" in pushed_filters
    )


def test_small_append_shuffles_only_matching_existing_trips(spark, awkward):
    snapshot = InputTables(spark, awkward).stored(FACT).current()
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            find_existing_fingerprints(
                snapshot, snapshot.read(FACT).where("trip_id < 3")
            )
        )
    assert (
        "Exchange hashpartitioning" not in plan.partition("BroadcastHashJoin")[2]
        and "LeftSemi" in plan
    )
