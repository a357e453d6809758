"""Trip volume and revenue reports.

Trips are pre-aggregated by key before joining, so that a high-volume zone does not skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.arithmetic import exact_mean, exact_sum, safe_divide
from farehouse.functions.clock import calendar_date, date_from_key
from farehouse.functions.fingerprint import ROUTE_COLUMNS
from farehouse.functions.labels import fill_unknown
from farehouse.operators.frames import explode_records
from farehouse.operators.joins import as_of_join
from farehouse.operators.numbering import get_top_n_per_group
from farehouse.period import Period
from farehouse.plans.dimensions import with_borough

# The daily report over the star schema. Written in SQL because the catalog stores it as a view.
_DAILY_SUMS_SQL = """
SELECT dates.full_date AS report_date, trips_count, total_revenue, miles, minutes
FROM (
    SELECT
        pickup_date_id AS date_id,
        count(*) AS trips_count,
        sum(total_amount) AS total_revenue,
        sum(trip_distance) AS miles,
        sum(trip_duration_minutes) AS minutes
    FROM {fact}
    GROUP BY pickup_date_id
) AS days
JOIN {dim_date} AS dates USING (date_id)
"""
_WITH_ARCHIVED_SQL = """
SELECT
    report_date,
    sum(trips_count) AS trips_count,
    CAST(sum(total_revenue) AS DECIMAL(28, 4)) AS total_revenue,
    sum(miles) AS miles,
    sum(minutes) AS minutes
FROM ({days} UNION ALL SELECT * FROM {retired})
GROUP BY report_date
"""
_DAILY_REPORT_SQL = """
SELECT
    report_date,
    trips_count,
    total_revenue,
    CAST(total_revenue AS DOUBLE) / trips_count AS avg_trip_amount,
    CAST(miles AS DOUBLE) / trips_count AS avg_trip_distance,
    CAST(minutes AS DOUBLE) / trips_count AS avg_trip_duration_minutes
FROM ({days})
ORDER BY report_date
"""

_GRAIN_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def report_date() -> Column:
    """Return the pickup date as `report_date`. Each trip is attributed entirely to that date."""
    return calendar_date("pickup_datetime").alias("report_date")


def trip_revenue_aggs() -> list[Column]:
    """Return aggregate expressions for `trips_count` and `total_revenue` over trips."""
    return [
        F.count("*").alias("trips_count"),
        exact_sum("total_amount").alias("total_revenue"),
    ]


def trip_revenue_rollup_aggs() -> list[Column]:
    """Return expressions that roll up pre-aggregated `trips_count` and `total_revenue`."""
    return [
        F.sum("trips_count").alias("trips_count"),
        exact_sum("total_revenue").alias("total_revenue"),
    ]


def build_daily_report_sql(fact: str, dim_date: str, retired: str | None = None) -> str:
    """Build the daily report query over the named relations.

    `retired` names a relation holding the `compute_daily_sums` output for archived trips that are not in `fact`.
    """
    sums_sql = _DAILY_SUMS_SQL.format(fact=fact, dim_date=dim_date)
    return _DAILY_REPORT_SQL.format(
        days=(
            _WITH_ARCHIVED_SQL.format(days=sums_sql, retired=retired)
            if retired
            else sums_sql
        )
    )


def daily_report(
    fact: DataFrame, dim_date: DataFrame, retired: DataFrame | None = None
) -> DataFrame:
    """Return the trip count, revenue and per-trip averages for each pickup date, ordered by date."""
    tables = {"fact": fact, "dim_date": dim_date} | (
        {} if retired is None else {"retired": retired}
    )
    return fact.sparkSession.sql(
        build_daily_report_sql(*(f"{{{name}}}" for name in tables)), **tables
    )


def compute_daily_sums(fact: DataFrame) -> DataFrame:
    """Compute the daily report's additive measures per pickup date: trip count, revenue, `miles` and `minutes`."""
    daily_sums = fact.groupBy("pickup_date_id").agg(
        *trip_revenue_aggs(),
        F.sum("trip_distance").alias("miles"),
        F.sum("trip_duration_minutes").alias("minutes"),
    )
    return daily_sums.select(
        date_from_key("pickup_date_id").alias("report_date"), *daily_sums.columns[1:]
    )


def compute_daily_totals(trips: DataFrame) -> DataFrame:
    """Compute the `daily_report` rows directly from trips, unordered. Supports streaming DataFrames."""
    return trips.groupBy(report_date()).agg(
        *trip_revenue_aggs(),
        exact_mean("total_amount").alias("avg_trip_amount"),
        exact_mean("trip_distance").alias("avg_trip_distance"),
        exact_mean("trip_duration_minutes").alias("avg_trip_duration_minutes"),
    )


def compute_deltas_by_load(records: DataFrame) -> DataFrame:
    """Compute `added_trips` and `added_revenue` per load date (the day records were received) and report date."""
    return records.groupBy(
        calendar_date("received_at").alias("load_date"), report_date()
    ).agg(
        F.count("*").alias("added_trips"),
        exact_sum("total_amount").alias("added_revenue"),
    )


def build_restatement_log(deltas: DataFrame) -> DataFrame:
    """Add the report's running totals as of each load, and flag loads that restate a previously reported date."""
    window = Window.partitionBy("report_date").orderBy("load_date")
    running_trips = F.sum("added_trips").over(window)
    running_revenue = F.sum("added_revenue").over(window)
    return deltas.withColumns(
        {
            "trips_count": running_trips,
            "total_revenue": running_revenue,
            "avg_trip_amount": safe_divide(running_revenue, running_trips),
            "is_restatement": running_trips > F.col("added_trips"),
        }
    )


def compute_daily_payment_mix(trips: DataFrame) -> DataFrame:
    """Compute the trip count, share of daily trips, revenue and tip-to-fare ratio per day and payment type."""
    has_fare_and_tip = (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull()
    tips, fares = (
        F.sum(F.when(has_fare_and_tip, F.col(name)))
        for name in ("tip_amount", "fare_amount")
    )
    payment_mix = trips.groupBy(report_date(), "payment_type_id").agg(
        *trip_revenue_aggs(), safe_divide(tips, fares).alias("tip_rate")
    )
    share = safe_divide(
        "trips_count", F.sum("trips_count").over(Window.partitionBy("report_date"))
    )
    return payment_mix.select(
        "report_date",
        "payment_type_id",
        "trips_count",
        share.alias("trip_share"),
        "total_revenue",
        "tip_rate",
    )


def get_top_routes_per_day(trips: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top routes by revenue, breaking ties by ascending location ids."""
    routes = trips.groupBy(report_date(), *ROUTE_COLUMNS).agg(*trip_revenue_aggs())
    ranked = get_top_n_per_group(
        routes,
        ["report_date"],
        [F.desc("total_revenue"), *ROUTE_COLUMNS],
        limit,
        "route_rank",
    )
    return ranked.select(
        "report_date", "route_rank", *ROUTE_COLUMNS, "trips_count", "total_revenue"
    )


def calendar_rollup(trips: DataFrame) -> DataFrame:
    """Roll up totals by month, quarter and year, each with the immediately preceding calendar period's revenue."""
    periods = explode_records(
        {
            "grain": grain,
            "months": months,
            "period_start": F.trunc("report_date", grain),
        }
        for grain, months in _GRAIN_MONTHS.items()
    )
    totals = (
        trips.groupBy(report_date())
        .agg(*trip_revenue_aggs())
        .select("*", periods)
        .groupBy("grain", "months", "period_start")
        .agg(*trip_revenue_rollup_aggs(), F.count("*").alias("active_days"))
    )
    window = Window.partitionBy("grain").orderBy("period_start")
    is_consecutive = F.add_months(
        F.lag("period_start").over(window), "months"
    ) == F.col("period_start")
    previous_revenue = F.when(
        is_consecutive, F.lag("total_revenue").over(window)
    ).alias("previous_revenue")
    return totals.select(
        "grain",
        "period_start",
        "trips_count",
        "active_days",
        "total_revenue",
        previous_revenue,
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, revenue, averages and share of the origin's trips per origin-destination borough pair."""
    routes = trips.groupBy(*ROUTE_COLUMNS).agg(
        *trip_revenue_aggs(),
        F.sum("trip_distance").alias("miles"),
        F.sum("trip_duration_minutes").alias("minutes"),
    )
    routes_with_boroughs = with_borough(
        with_borough(routes, zones, "pickup"), zones, "dropoff"
    )
    flows = routes_with_boroughs.groupBy("pickup_borough", "dropoff_borough").agg(
        *trip_revenue_rollup_aggs(),
        safe_divide(F.sum("total_revenue"), F.sum("trips_count")).alias(
            "avg_trip_amount"
        ),
        safe_divide(F.sum("miles"), F.sum("trips_count")).alias("avg_trip_distance"),
        safe_divide(F.sum("minutes"), F.sum("trips_count")).alias(
            "avg_trip_duration_minutes"
        ),
    )
    origin_trip_count = F.sum("trips_count").over(Window.partitionBy("pickup_borough"))
    return flows.withColumn(
        "origin_share", safe_divide("trips_count", origin_trip_count)
    )


def revenue_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Cube trip count, revenue and distinct routes by vendor, payment type and pickup borough. Null means all."""
    routes = trips.groupBy("vendor_id", "payment_type_id", *ROUTE_COLUMNS).agg(
        *trip_revenue_aggs()
    )
    cube = with_borough(routes, zones, "pickup").cube(
        "vendor_id", "payment_type_id", "pickup_borough"
    )
    return cube.agg(
        *trip_revenue_rollup_aggs(),
        F.count_distinct(*ROUTE_COLUMNS).alias("distinct_routes"),
    )


def compute_borough_revenue_as_of(
    trips: DataFrame, zones: DataFrame, revisions: DataFrame, period: Period
) -> DataFrame:
    """Compute daily revenue by borough, using each pickup zone's borough as of the pickup time."""
    versions = revisions.select(
        F.col("location_id").alias("pickup_location_id"),
        "effective_at",
        "revision_id",
        fill_unknown(F.col("borough")).alias("revised_borough"),
    )
    joined = as_of_join(
        trips,
        versions,
        key="pickup_location_id",
        at="pickup_datetime",
        effective="effective_at",
        issued="revision_id",
        period=period,
    )
    by_zone = joined.groupBy(
        report_date(), "pickup_location_id", "revised_borough"
    ).agg(*trip_revenue_aggs())
    borough = F.coalesce("revised_borough", "pickup_borough")
    revised_trip_count = F.when(
        F.col("revised_borough").isNotNull(), F.col("trips_count")
    ).otherwise(0)
    return (
        with_borough(by_zone, zones, "pickup")
        .groupBy(F.col("report_date").alias("pickup_date"), borough.alias("borough"))
        .agg(
            *trip_revenue_rollup_aggs(),
            F.sum(revised_trip_count).alias("revised_trips"),
        )
    )
