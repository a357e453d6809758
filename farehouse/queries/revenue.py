"""Revenue reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.frames import union_all
from farehouse.plans import revenue
from farehouse.queries import shared_sql as sql
from farehouse.queries.inputs import PERIOD, InputTables


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts, revenue and trip averages by pickup and dropoff borough."""
    inputs = InputTables(spark, data_dir)
    return revenue.borough_flows(inputs.trips(), inputs.zones())


BOROUGH_FLOWS_SQL = f"""
WITH {sql.FILE_CTES}, {sql.ZONES_CTE}, {sql.LOCATIONS_CTE}
SELECT
    origin.borough AS pickup_borough, destination.borough AS dropoff_borough, {sql.TOTALS}, {sql.AVERAGES},
    count(*) / sum(count(*)) OVER (PARTITION BY origin.borough) AS origin_share
FROM trips
JOIN locations AS origin ON origin.location_id = pickup_location_id
JOIN locations AS destination ON destination.location_id = dropoff_location_id
GROUP BY origin.borough, destination.borough
"""


def borough_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue by pickup borough, using the zone revision in effect at pickup time."""
    inputs = InputTables(spark, data_dir)
    return revenue.compute_borough_revenue_as_of(
        inputs.trips(), inputs.zones(), inputs.zone_revisions(), PERIOD
    )


BOROUGH_REVENUE_AS_OF_SQL = f"""
WITH {sql.FILE_CTES}, {sql.ZONES_CTE}, {sql.LOCATIONS_CTE},
revisions AS (
    SELECT locationid, effective_at, {sql.ZONE_ATTRIBUTES}
    FROM zone_revisions
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY locationid, effective_at)
)
SELECT
    pickup_date, coalesce(revisions.borough, locations.borough) AS borough, {sql.TOTALS},
    count(revisions.borough) AS revised_trips
FROM trips
JOIN locations ON location_id = pickup_location_id
ASOF LEFT JOIN revisions ON locationid = pickup_location_id AND effective_at <= pickup_datetime
GROUP BY ALL
"""


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of trip counts, revenue and distinct routes by vendor, payment type and pickup borough."""
    inputs = InputTables(spark, data_dir)
    return revenue.revenue_cube(inputs.trips(), inputs.zones())


REVENUE_CUBE_SQL = f"""
WITH {sql.FILE_CTES}, {sql.ZONES_CTE}, {sql.LOCATIONS_CTE}
SELECT
    vendor_id, payment_type_id, borough AS pickup_borough, {sql.TOTALS},
    count(DISTINCT ({sql.ROUTE})) AS distinct_routes
FROM trips JOIN locations ON location_id = pickup_location_id
GROUP BY CUBE (vendor_id, payment_type_id, borough)
HAVING trips_count > 0
"""


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up archived and current-month trips by month, quarter and year, with prior-period revenue."""
    inputs = InputTables(spark, data_dir)
    return revenue.calendar_rollup(union_all([inputs.archive_trips(), inputs.trips()]))


CALENDAR_ROLLUP_SQL = f"""
WITH {sql.FILE_CTES}, {sql.ARCHIVE_CTES},
periods AS (
    SELECT
        grain, date_trunc(grain, pickup_date)::DATE AS period_start, count(*) AS trips_count,
        count(DISTINCT pickup_date) AS active_days, sum(total_amount)::DECIMAL(28, 4) AS total_revenue
    FROM (
        SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM (FROM trips UNION ALL BY NAME FROM archive_trips)
    )
    GROUP BY ALL
)
SELECT periods.*, previous.total_revenue AS previous_revenue
FROM periods
LEFT JOIN periods AS previous
    ON previous.grain = periods.grain AND previous.period_start = date_trunc(periods.grain, periods.period_start - 1)
"""


def payment_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trip counts, revenue and tip rate by payment type."""
    return revenue.compute_daily_payment_mix(InputTables(spark, data_dir).trips())


PAYMENT_MIX_SQL = f"""
WITH {sql.FILE_CTES}
SELECT
    pickup_date AS report_date,
    payment_type_id,
    count(*) AS trips_count,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_date) AS trip_share,
    sum(total_amount)::DECIMAL(28, 4) AS total_revenue,
    sum(tip_amount) FILTER (fare_amount > 0) / sum(fare_amount) FILTER (fare_amount > 0 AND tip_amount IS NOT NULL)
        AS tip_rate
FROM trips
GROUP BY pickup_date, payment_type_id
"""


def top_routes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by revenue for each day."""
    return revenue.get_top_routes_per_day(InputTables(spark, data_dir).trips())


TOP_ROUTES_SQL = f"""
WITH {sql.FILE_CTES}
SELECT
    report_date,
    (row_number() OVER (PARTITION BY report_date ORDER BY total_revenue DESC, {sql.ROUTE}))::INTEGER AS route_rank,
    * EXCLUDE (report_date)
FROM (SELECT pickup_date AS report_date, {sql.ROUTE}, {sql.TOTALS} FROM trips GROUP BY ALL)
QUALIFY route_rank <= 10
"""
