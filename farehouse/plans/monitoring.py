"""Anomaly detection for meter and source data faults that row-level rules cannot catch."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.arithmetic import (
    MEASURE_SUM_TYPE,
    all_not_null,
    safe_divide,
    sum_or_zero,
)
from farehouse.functions.clock import elapsed_micros, elapsed_whole_seconds
from farehouse.functions.fingerprint import ROUTE_COLUMNS, TRIP_KEY_COLUMNS
from farehouse.operators.frames import explode_records, materialize
from farehouse.operators.joins import lookup_join
from farehouse.operators.numbering import get_top_n_per_group
from farehouse.operators.running import (
    compute_exact_percentiles,
    build_histogram,
    compute_histogram_percentiles,
)
from farehouse.operators.timelines import find_gaps
from farehouse.schema import STAGED_DROPOFF, STAGED_PICKUP, ZONE_ATTRIBUTES

# The amounts that make up a trip's total.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
DRIFT_BIN_EDGES = (0, 10, 15, 20, 30, 50, 100)

# Amounts have four decimal places, so a bucket of this width holds at most a million distinct values.
_AMOUNT_BUCKET_WIDTH = 100.0
_HOUR_SECONDS = 3_600
_DAY_SECONDS = 86_400


def amount_mismatches(
    staged: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Summarize rows whose total differs from the sum of their charges, by vendor and exact difference."""
    charge_sum = sum(F.coalesce(name, F.lit(0)) for name in CHARGE_COLUMNS)
    rows_with_total = staged.where(F.col("total_amount").isNotNull())
    difference = (
        (F.col("total_amount") - charge_sum).cast(MEASURE_SUM_TYPE).alias("difference")
    )
    differences = rows_with_total.groupBy("vendor_id", difference).agg(
        F.count("*").alias("row_count"),
        F.min(STAGED_PICKUP).alias("first_pickup"),
        F.max(STAGED_PICKUP).alias("last_pickup"),
    )
    vendor_counts = rows_with_total.groupBy(F.col("vendor_id").alias("vendor")).count()
    mismatches = differences.where(F.abs("difference") > tolerance)
    joined = mismatches.join(
        vendor_counts, F.col("vendor_id").eqNullSafe(F.col("vendor"))
    )
    return joined.select(
        *differences.columns, safe_divide("row_count", "count").alias("vendor_share")
    )


def find_route_amount_outliers(
    trips: DataFrame, min_trips: int = 5, reach: int = 3
) -> DataFrame:
    """Return trips whose total is more than `reach` interquartile ranges outside their route's exact quartiles."""
    percentiles = {"lower_quartile": 25, "upper_quartile": 75}
    quartiles = compute_exact_percentiles(
        trips, ROUTE_COLUMNS, "total_amount", percentiles, _AMOUNT_BUCKET_WIDTH
    )
    routes = materialize(
        quartiles.where(F.col("row_count") >= min_trips).drop("row_count")
    )
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    in_range = F.col("total_amount").between(
        q1 - reach * (q3 - q1), q3 + reach * (q3 - q1)
    )
    return (
        lookup_join(trips, routes, ROUTE_COLUMNS, "inner")
        .where(~in_range)
        .select(*TRIP_KEY_COLUMNS, "total_amount", *percentiles)
    )


def compute_monthly_amount_drift(
    staged: DataFrame, bin_edges: Sequence[int] = DRIFT_BIN_EDGES
) -> DataFrame:
    """Compute the population stability index (PSI) of each `load_month`'s totals against the prior loaded month."""
    bins = range(len(bin_edges) + 1)
    bin_no = sum((F.col("total_amount") >= edge).cast("int") for edge in bin_edges)
    binned = staged.where(F.col("total_amount").isNotNull()).select(
        "load_month", bin_no.alias("bin_no")
    )
    shares = F.array(
        *(
            (F.count_if(F.col("bin_no") == n) + 1) / (F.count("*") + len(bins))
            for n in bins
        )
    )
    monthly_shares = binned.groupBy("load_month").agg(
        F.count("*").alias("row_count"), shares.alias("shares")
    )
    # An unpartitioned window is safe here because there is only one row per month.
    window = Window.orderBy("load_month")
    psi_terms = F.zip_with(
        "shares", F.lag("shares").over(window), lambda p, q: (p - q) * F.log(p / q)
    )
    return monthly_shares.select(
        "load_month",
        "row_count",
        F.lag("load_month").over(window).alias("previous_month"),
        F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias(
            "stability_index"
        ),
    )


def find_zone_lookup_gaps(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip locations with missing, conflicting or incomplete lookup entries, with trip counts and revenue."""
    endpoints = explode_records(
        {"location_id": F.col(name), "is_pickup": name == "pickup_location_id"}
        for name in ROUTE_COLUMNS
    )
    traffic = (
        trips.select("total_amount", endpoints)
        .groupBy("location_id")
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
            sum_or_zero(F.when(F.col("is_pickup"), F.col("total_amount"))).alias(
                "pickup_revenue"
            ),
        )
    )
    lookup_stats = (
        zones.distinct()
        .groupBy("location_id")
        .agg(
            F.count("*").alias("descriptions"),
            F.bool_and(all_not_null(ZONE_ATTRIBUTES)).alias("complete"),
        )
    )
    problem = (
        F.when(F.col("descriptions").isNull(), "unlisted")
        .when(F.col("descriptions") > 1, "conflicting")
        .when(~F.col("complete"), "incomplete")
    )
    joined = traffic.join(lookup_stats, "location_id", "left")
    return joined.select(
        "location_id", problem.alias("problem"), "pickups", "dropoffs", "pickup_revenue"
    ).dropna()


def compute_feed_lateness(records: DataFrame) -> DataFrame:
    """Summarize the delay between dropoff and receipt of feed records for each vendor."""
    delay = F.col("delay")
    delays = records.select(
        "vendor_id", elapsed_whole_seconds(STAGED_DROPOFF, "received_at").alias("delay")
    )
    conditions = {
        "early_records": delay < 0,
        "over_hour_records": delay > _HOUR_SECONDS,
        "over_day_records": delay > _DAY_SECONDS,
    }
    percentiles = {"median_delay_seconds": 50, "p99_delay_seconds": 99}
    count_aggs = [
        F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    ]
    histogram = build_histogram(delays, ["vendor_id"], "delay")
    vendor_stats = compute_histogram_percentiles(
        histogram, ["vendor_id"], "delay", percentiles, _DAY_SECONDS, count_aggs
    )
    return vendor_stats.withColumnRenamed("row_count", "record_count")


def find_vendor_reporting_gaps(trips: DataFrame, limit: int = 10) -> DataFrame:
    """Return each vendor's longest gaps between consecutive pickups, breaking ties by earliest start."""
    gaps = find_gaps(trips, ["vendor_id"], "pickup_datetime")
    gaps = gaps.withColumn("micros", elapsed_micros("gap_start", "gap_end"))
    longest_gaps = get_top_n_per_group(
        gaps, ["vendor_id"], [F.desc("micros"), "gap_start"], limit, "gap_rank"
    )
    seconds = (F.col("micros") * Decimal("0.000001")).cast("decimal(20,6)")
    return longest_gaps.select(
        "vendor_id", "gap_rank", "gap_start", "gap_end", seconds.alias("gap_seconds")
    )
