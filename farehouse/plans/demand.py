"""Taxi demand metrics by location and time.

Window functions here run on rows already aggregated by zone and hour or day, so the date range bounds their size.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions import clock
from farehouse.functions.arithmetic import MEASURE_SUM_TYPE, exact_mean, safe_divide
from farehouse.functions.fingerprint import ROUTE_COLUMNS
from farehouse.operators.frames import explode_records
from farehouse.operators.running import compute_exact_percentiles
from farehouse.operators.timelines import (
    compute_daily_peak_concurrency,
    build_partial_sessions,
    merge_sessions,
)
from farehouse.period import Period
from farehouse.plans.dimensions import with_borough
from farehouse.plans.revenue import (
    report_date,
    trip_revenue_rollup_aggs,
    trip_revenue_aggs,
)

# Durations have two decimal places, so a bucket this many minutes wide holds at most 100,000 distinct values.
DURATION_BUCKET_WIDTH = 1_000

_SESSION_BOUND_NAMES = {"first_at": "first_pickup", "last_at": "last_pickup"}


def build_weekly_demand_profile(trips: DataFrame, period: Period) -> DataFrame:
    """Count trips by pickup zone, weekday and hour, and average them over the weekday's occurrences in the period."""
    weekdays = [day.isoweekday() % 7 for day in period.days()]
    occurrences = F.get(
        F.lit([weekdays.count(weekday) for weekday in range(7)]), "day_of_week"
    )
    pickups = trips.select(
        "pickup_location_id",
        clock.day_of_week("pickup_datetime").alias("day_of_week"),
        F.hour("pickup_datetime").alias("pickup_hour"),
        clock.is_weekend("pickup_datetime").alias("is_weekend"),
        "total_amount",
    )
    return pickups.groupBy(
        "pickup_location_id", "day_of_week", "pickup_hour", "is_weekend"
    ).agg(
        F.count("*").alias("trips_count"),
        safe_divide(F.count("*"), occurrences).alias("trips_per_day"),
        exact_mean("total_amount").alias("avg_trip_amount"),
    )


def compute_zone_daily_trend(trips: DataFrame, period: Period) -> DataFrame:
    """Compute daily totals, a 7-day moving average, week-over-week change and cumulative revenue per pickup zone.

    Every day of the period is included, with zero totals for days without trips.
    """
    daily_totals = trips.groupBy("pickup_location_id", report_date()).agg(
        F.struct(*trip_revenue_aggs()).alias("day")
    )
    # One map per zone, with at most one entry per day of the period.
    totals_by_zone = daily_totals.groupBy("pickup_location_id").agg(
        F.map_from_entries(F.collect_list(F.struct("report_date", "day"))).alias("days")
    )
    day_metrics = F.try_element_at("days", "report_date")
    daily_series = totals_by_zone.withColumn(
        "report_date", F.explode(period.calendar())
    ).select(
        "pickup_location_id",
        "report_date",
        *(
            F.coalesce(day_metrics[name], F.lit(0)).alias(name)
            for name in ("trips_count", "total_revenue")
        ),
    )
    zone_window = Window.partitionBy("pickup_location_id").orderBy("report_date")
    return daily_series.withColumns(
        {
            "avg_trips_7d": F.avg("trips_count").over(
                zone_window.rowsBetween(-6, Window.currentRow)
            ),
            "week_change": F.col("trips_count")
            - F.lag("trips_count", 7).over(zone_window),
            "revenue_to_date": F.sum("total_revenue")
            .over(zone_window)
            .cast(MEASURE_SUM_TYPE),
        }
    )


def explode_trip_events(trips: DataFrame) -> DataFrame:
    """Explode each trip into a departure row and an arrival row with `location_id`, `moment` and `arrives`."""
    return trips.select(
        explode_records(
            {
                "location_id": F.col(f"{prefix}_location_id"),
                "moment": F.col(f"{prefix}_datetime"),
                "arrives": is_arrival,
            }
            for prefix, is_arrival in (("pickup", False), ("dropoff", True))
        )
    )


def compute_zone_hourly_balance(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per zone and hour, with each zone's running total of net arrivals."""
    hourly_counts = (
        explode_trip_events(trips)
        .groupBy("location_id", clock.hour_start("moment").alias("hour_start"))
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
    )
    zone_window = Window.partitionBy("location_id").orderBy("hour_start")
    return hourly_counts.withColumn(
        "running_balance",
        F.sum(F.col("arrivals") - F.col("departures")).over(zone_window),
    )


def compute_route_duration_percentiles(
    trips: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute `trips_count` and the exact duration percentiles `p<percent>_minutes` per route."""
    percents_by_name = {f"p{percent}_minutes": percent for percent in percents}
    route_percentiles = compute_exact_percentiles(
        trips,
        ROUTE_COLUMNS,
        "trip_duration_minutes",
        percents_by_name,
        DURATION_BUCKET_WIDTH,
    )
    return route_percentiles.withColumnRenamed("row_count", "trips_count")


def compute_peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent trips and the time it is first reached."""
    return compute_daily_peak_concurrency(
        trips, "pickup_datetime", "dropoff_datetime"
    ).toDF("report_date", "peak_trips", "peak_at")


def is_late_record(allowed_lateness: timedelta) -> Column:
    """Return whether a feed record was received more than `allowed_lateness` after its pickup."""
    return clock.elapsed_micros(
        "pickup_datetime", "received_at"
    ) > allowed_lateness // timedelta(microseconds=1)


def borough_windows(
    trips: DataFrame,
    zones: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Aggregate trips and revenue per pickup borough over sliding windows of pickup time.

    `window_duration` must be a multiple of `slide_duration`. Trips are pre-aggregated by zone and slide interval, so
    only those totals are joined to the lookup and replicated for each window.
    """
    by_slide = trips.groupBy(
        "pickup_location_id",
        F.window("pickup_datetime", slide_duration)["start"].alias("step_start"),
    )
    slide_totals = with_borough(by_slide.agg(*trip_revenue_aggs()), zones, "pickup")
    by_window = slide_totals.groupBy(
        F.window("step_start", window_duration, slide_duration)["start"].alias(
            "window_start"
        ),
        "pickup_borough",
    )
    return by_window.agg(*trip_revenue_rollup_aggs())


def build_partial_zone_sessions(trips: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate trips by zone and time slot into partial sessions for `busy_spells`."""
    measures = {"trips_count": F.lit(1), "total_revenue": F.col("total_amount")}
    partial_sessions = build_partial_sessions(
        trips, ["pickup_location_id"], "pickup_datetime", gap_seconds, measures
    )
    return partial_sessions.drop("slot").withColumnsRenamed(_SESSION_BOUND_NAMES)


def busy_spells(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge partial and previously merged sessions into per-zone pickup sessions with no gap over `gap_seconds`."""
    renamed = partial_sessions.withColumnsRenamed(
        {
            pickup_name: generic_name
            for generic_name, pickup_name in _SESSION_BOUND_NAMES.items()
        }
    )
    sessions = merge_sessions(
        renamed, ["pickup_location_id"], gap_seconds, ["trips_count", "total_revenue"]
    )
    return sessions.withColumnsRenamed(_SESSION_BOUND_NAMES)
