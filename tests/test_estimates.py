"""Check that each approximate query is within its documented error bound of the exact result."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from farehouse.plans.sketches import QUANTILE_MEASURES, find_frequent_routes
from farehouse.queries import estimates
from farehouse.queries import shared_sql as sql
from tests.comparing import rows, run_sql, sorted_rows


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data, awkward):
    return str(data / "sf0.1") if request.param == "large" else awkward


def query_exact_rows(data_dir, query):
    return sorted_rows(
        run_sql(
            data_dir,
            f"WITH {sql.FILE_CTES}, {sql.FEED_CTES}, {sql.ARCHIVE_CTES} {query}",
        )
    )


def test_approx_distinct_trips_within_error_bound(spark, data_dir):
    expected = query_exact_rows(
        data_dir,
        f"""SELECT pickup_date, count(*), count(DISTINCT ({sql.FINGERPRINT}))
        FROM (FROM trips UNION ALL BY NAME FROM feed_trips) GROUP BY ALL""",
    )
    actual = rows(estimates.approx_distinct_trips(spark, data_dir))
    distinct_counts = [row[2] for row in expected]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(distinct_counts, rel=0.03, abs=3)
    assert [row[3] for row in actual] == pytest.approx(
        list(accumulate(distinct_counts)), rel=0.03, abs=3
    )


def test_approx_quantiles_within_rank_error_bound(spark, data_dir):
    sorted_values = {
        (vendor, measure): values
        for measure, column in QUANTILE_MEASURES.items()
        for vendor, values in query_exact_rows(
            data_dir,
            f"SELECT vendor_id, list_sort(list({column})) FROM trips GROUP BY ALL",
        )
    }
    actual = rows(estimates.approx_trip_quantiles(spark, data_dir))
    assert len(actual) == 3 * len(sorted_values)
    for vendor, measure, percentile, count, estimate in actual:
        values = sorted_values[vendor, measure]
        min_rank = (2 * percentile - 1) * count // 200
        max_rank = -(-(2 * percentile + 1) * count // 200)
        assert count == len(values)
        assert (
            values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, count) - 1]
        )


def assert_heavy_routes(actual, exact_counts):
    total = sum(exact_counts.values())
    estimated = {(pickup, dropoff): trips for pickup, dropoff, trips in actual}
    assert len(estimated) == len(actual) > 0
    assert {
        route for route, trips in exact_counts.items() if trips >= 0.002 * total
    } <= set(estimated)
    assert all(exact_counts[route] >= 0.001 * total for route in estimated)
    assert all(
        abs(trips - exact_counts[route]) <= 0.0005 * total
        for route, trips in estimated.items()
    )


def test_approx_heavy_routes_within_error_bound(spark, data_dir):
    union_sql = "FROM rows_of_file UNION ALL BY NAME FROM rows_of_archive"
    routes = query_exact_rows(
        data_dir, f"SELECT {sql.ROUTE}, count(*) FROM ({union_sql}) GROUP BY ALL"
    )
    exact_counts = {route[:2]: route[2] for route in routes if None not in route}
    assert_heavy_routes(
        rows(estimates.approx_heavy_routes(spark, data_dir)), exact_counts
    )


def test_heavy_routes_when_cardinality_far_exceeds_sketch_capacity(spark):
    origin = F.when(F.col("id") % 2 == 0, -F.col("id")).otherwise(
        F.floor(F.sqrt(F.col("id") % 90_001))
    )
    staged_df = (
        spark.range(400_000, numPartitions=3)
        .select(origin, F.lit(1))
        .toDF(*sql.ROUTE.split(", "))
    )
    exact_counts = {
        route[:2]: route[2]
        for route in rows(staged_df.groupBy(*staged_df.columns).count())
    }
    assert_heavy_routes(rows(find_frequent_routes(staged_df)), exact_counts)


def test_approx_already_loaded_has_no_false_negatives_and_bounded_false_positives(
    spark, data_dir
):
    fingerprint_sql = f"({sql.FINGERPRINT})::VARCHAR"
    loaded = {
        fingerprint
        for (fingerprint,) in query_exact_rows(
            data_dir, f"SELECT {fingerprint_sql} FROM trips"
        )
    }
    feed_fingerprints = dict(
        query_exact_rows(
            data_dir, f"SELECT record_id, {fingerprint_sql} FROM feed_trips"
        )
    )
    actual = rows(estimates.approx_already_loaded(spark, data_dir))
    assert [record_id for record_id, _ in actual] == list(feed_fingerprints)

    positives = {
        feed_fingerprints[record_id]
        for record_id, maybe_loaded in actual
        if maybe_loaded is True
    }
    negatives = {
        feed_fingerprints[record_id]
        for record_id, maybe_loaded in actual
        if maybe_loaded is False
    }
    assert positives | negatives == set(feed_fingerprints.values())
    assert not negatives & (loaded | positives)
    assert len(positives - loaded) <= max(
        10, 0.02 * len(set(feed_fingerprints.values()) - loaded)
    )
