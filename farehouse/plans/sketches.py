"""Approximate aggregations using sketches whose size does not depend on the number of trips."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.arithmetic import MEASURE_TYPE, all_not_null
from farehouse.functions.fingerprint import ROUTE_COLUMNS, short_hash
from farehouse.operators.frames import explode_records
from farehouse.operators.summaries import find_frequent_values, merger
from farehouse.plans.revenue import report_date

# 2^16 registers: at most 64 KB per sketch, with a standard error of 0.4%.
HLL_BITS = 16

# A KLL sketch of this size has a maximum rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 4_096
QUANTILE_MEASURES = {
    "total": "total_amount",
    "distance": "trip_distance",
    "duration": "trip_duration_minutes",
}


def daily_fingerprint_sketches(trips: DataFrame) -> DataFrame:
    """Return the exact `row_count` and a HyperLogLog `sketch` of trip fingerprints per pickup date."""
    hashes = trips.select(report_date(), short_hash().alias("hash"), merger())
    partial_sketches = hashes.groupBy("report_date", "merger").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("hash", HLL_BITS).alias("sketch"),
    )
    return _merge_sketches_by_day(partial_sketches)


def _merge_sketches_by_day(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("report_date").agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_trips(sketches: DataFrame) -> DataFrame:
    """Estimate daily and month-to-date distinct trip counts from the daily sketches of any number of sources."""
    month_to_date = Window.partitionBy(F.trunc("report_date", "month")).orderBy(
        "report_date"
    )
    return _merge_sketches_by_day(sketches).select(
        "report_date",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("distinct_trips"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(month_to_date)).alias(
            "distinct_trips_to_date"
        ),
    )


def estimate_trip_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles per vendor and measure. Each estimate is a value observed for that vendor."""
    # Scale to integer ten-thousandths before sketching to keep the values exact.
    scaled_measures = (
        (F.col(column) * 10_000).cast("bigint").alias(name)
        for name, column in QUANTILE_MEASURES.items()
    )
    vendor_sketches = (
        trips.select("vendor_id", merger(), *scaled_measures)
        .groupBy("vendor_id", "merger")
        .agg(
            F.count("*").alias("trips_count"),
            *(
                F.kll_sketch_agg_bigint(name, QUANTILE_SKETCH_SIZE).alias(name)
                for name in QUANTILE_MEASURES
            ),
        )
        .groupBy("vendor_id")
        .agg(
            F.sum("trips_count").alias("trips_count"),
            *(
                F.kll_merge_agg_bigint(name, QUANTILE_SKETCH_SIZE).alias(name)
                for name in QUANTILE_MEASURES
            ),
        )
    )

    def get_quantile(measure: str, percent: int) -> Column:
        return (
            F.kll_sketch_get_quantile_bigint(measure, F.lit(percent / 100))
            * Decimal("0.0001")
        ).cast(MEASURE_TYPE)

    estimates = explode_records(
        {
            "measure": measure,
            "percent": percent,
            "trips_count": F.col("trips_count"),
            "estimate": get_quantile(measure, percent),
        }
        for measure in QUANTILE_MEASURES
        for percent in percentiles
    )
    return vendor_sketches.select("vendor_id", estimates)


def find_frequent_routes(staged: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return routes whose estimated row count is at least `min_share` of all rows that have both locations."""
    heavy_hitters = find_frequent_values(
        staged.where(all_not_null(ROUTE_COLUMNS)),
        F.concat_ws(">", *ROUTE_COLUMNS),
        min_share,
    )
    location_ids = (
        F.split("value", ">")[i].cast("bigint").alias(name)
        for i, name in enumerate(ROUTE_COLUMNS)
    )
    return heavy_hitters.select(
        *location_ids, F.col("estimate").alias("estimated_trips")
    )
