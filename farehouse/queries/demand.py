"""Queries that report taxi demand by location and time."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans import demand
from farehouse.queries import shared_sql as sql
from farehouse.queries.inputs import PERIOD, InputTables


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average demand by pickup zone, day of week and hour."""
    return demand.build_weekly_demand_profile(
        InputTables(spark, data_dir).trips(), PERIOD
    )


WEEKLY_DEMAND_SQL = f"""
WITH {sql.FILE_CTES}
SELECT
    pickup_location_id,
    dayofweek(pickup_date)::INTEGER AS day_of_week,
    hour(pickup_datetime)::INTEGER AS pickup_hour,
    day_of_week IN (0, 6) AS is_weekend,
    count(*) AS trips_count,
    count(*) / if(day_of_week IN (1, 2, 3), 5, 4) AS trips_per_day,
    avg(total_amount) AS avg_trip_amount
FROM trips
GROUP BY pickup_location_id, day_of_week, pickup_hour
"""


def zone_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series per pickup zone with a moving average, weekly change and cumulative revenue."""
    return demand.compute_zone_daily_trend(InputTables(spark, data_dir).trips(), PERIOD)


ZONE_TREND_SQL = f"""
WITH {sql.FILE_CTES},
series AS (
    SELECT
        pickup_location_id, pickup_date AS report_date, count(total_amount) AS trips_count,
        coalesce(sum(total_amount), 0)::DECIMAL(28, 4) AS total_revenue
    FROM (
        SELECT pickup_location_id, DATE '2024-01-01' + unnest(range(31))::INTEGER AS pickup_date
        FROM (SELECT DISTINCT pickup_location_id FROM trips)
    )
    LEFT JOIN trips USING (pickup_location_id, pickup_date)
    GROUP BY ALL
)
SELECT
    *,
    avg(trips_count) OVER (timeline ROWS 6 PRECEDING) AS avg_trips_7d,
    trips_count - lag(trips_count, 7) OVER timeline AS week_change,
    (sum(total_revenue) OVER timeline)::DECIMAL(28, 4) AS revenue_to_date
FROM series
WINDOW timeline AS (PARTITION BY pickup_location_id ORDER BY report_date)
"""


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact p50, p90 and p99 trip durations per route, which are robust to outliers from stuck meters."""
    return demand.compute_route_duration_percentiles(
        InputTables(spark, data_dir).trips()
    )


DURATION_PERCENTILES_SQL = f"""
WITH {sql.FILE_CTES}
SELECT
    {sql.ROUTE},
    n AS trips_count,
    durations[(50 * n + 99) // 100] AS p50_minutes,
    durations[(90 * n + 99) // 100] AS p90_minutes,
    durations[(99 * n + 99) // 100] AS p99_minutes
FROM (SELECT {sql.ROUTE}, count(*) AS n, list_sort(list(trip_duration_minutes)) AS durations FROM trips GROUP BY ALL)
"""


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day, a lower bound on the required fleet size."""
    return demand.compute_peak_concurrent_trips(InputTables(spark, data_dir).trips())


PEAK_TRIPS_SQL = f"""
WITH {sql.FILE_CTES},
changes(moment, step) AS (
    SELECT pickup_datetime, 1 FROM trips
    UNION ALL SELECT dropoff_datetime, -1 FROM trips
    UNION ALL SELECT unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01', INTERVAL 1 DAY)), 0
),
levels AS (SELECT moment, (sum(sum(step)) OVER (ORDER BY moment))::BIGINT AS under_way FROM changes GROUP BY moment)
SELECT
    moment::DATE AS report_date,
    max(under_way) AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
WHERE under_way > 0
GROUP BY ALL
"""


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrivals and departures by zone and hour to identify taxi surpluses and shortages."""
    return demand.compute_zone_hourly_balance(InputTables(spark, data_dir).trips())


HOURLY_BALANCE_SQL = f"""
WITH {sql.FILE_CTES}
SELECT
    location_id,
    date_trunc('hour', moment) AS hour_start,
    count(*) FILTER (step < 0) AS departures,
    count(*) FILTER (step > 0) AS arrivals,
    (sum(sum(step)) OVER (PARTITION BY location_id ORDER BY hour_start))::BIGINT AS running_balance
FROM (
    SELECT pickup_location_id AS location_id, pickup_datetime AS moment, -1 AS step FROM trips
    UNION ALL SELECT dropoff_location_id, dropoff_datetime, 1 FROM trips
)
GROUP BY location_id, hour_start
"""
