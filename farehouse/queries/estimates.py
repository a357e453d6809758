"""Approximate queries that use sketches with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.jobs.extracts import (
    probe_fingerprint_filter,
    store_daily_sketches,
    store_fingerprint_filter,
)
from farehouse.plans import sketches
from farehouse.queries.inputs import InputTables, create_scratch_store


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and month-to-date distinct trip counts across the monthly file and the feed, to within 3%."""
    inputs = InputTables(spark, data_dir)
    sources = {"raw_trips": inputs.trips(), "trip_feed": inputs.feed_trips()}
    return sketches.estimate_distinct_trips(
        store_daily_sketches(create_scratch_store(spark), sources)
    )


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of total amount, distance and duration per vendor, within 0.5% rank error."""
    return sketches.estimate_trip_quantiles(InputTables(spark, data_dir).trips())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent routes in the monthly file and archive: all with at least 0.2% of rows, and none below 0.1%."""
    inputs = InputTables(spark, data_dir)
    return sketches.find_frequent_routes(
        inputs.staged().unionByName(inputs.staged("trip_archive"))
    )


def approx_already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid feed records that may already be in the fact table, with no false negatives and few false positives."""
    inputs = InputTables(spark, data_dir)
    store = create_scratch_store(spark)
    store_fingerprint_filter(store, inputs.trips())
    return probe_fingerprint_filter(store, inputs.feed_trips())
