"""Queries that build and read individual star schema tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from farehouse.jobs.extracts import export_wide_trips
from farehouse.operators.frames import materialize
from farehouse.plans import dimensions
from farehouse.plans.fact import run_point_lookups
from farehouse.queries import shared_sql as sql
from farehouse.queries.inputs import (
    InputTables,
    create_scratch_store,
    scratch_warehouse,
)
from farehouse.schema import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_PAYMENT_TYPE,
    DIM_VENDOR,
    FACT,
    STAR_SCHEMA_TABLES,
)
from farehouse.sources.paths import create_scratch_folder
from farehouse.sources.zones import read_zone_lookup

LOOKUPS = {
    "pickup_date_id": 20240115,
    "payment_type_id": 2,
    "pickup_location_id": 13,
    "dropoff_location_id": 124,
}


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the date dimension, covering the pickup and dropoff dates of valid trips."""
    return create_scratch_store(spark).replace(
        DIM_DATE, dimensions.dim_date(InputTables(spark, data_dir).trips())
    )


DIM_DATE_SQL = f"""
WITH {sql.FILE_CTES}
SELECT
    strftime(full_date, '%Y%m%d')::INTEGER AS date_id,
    full_date,
    year(full_date)::INTEGER AS year,
    quarter(full_date)::INTEGER AS quarter,
    month(full_date)::INTEGER AS month,
    day(full_date)::INTEGER AS day,
    dayofweek(full_date)::INTEGER AS day_of_week,
    rpad(dayname(full_date), 9, ' ') AS day_name,
    isodow(full_date) >= 6 AS is_weekend
FROM (SELECT pickup_date AS full_date FROM trips UNION SELECT dropoff_datetime::DATE FROM trips)
"""


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the vendor dimension, with the ID and name of every vendor in staging."""
    return create_scratch_store(spark).replace(
        DIM_VENDOR, dimensions.dim_vendor(InputTables(spark, data_dir).staged())
    )


DIM_VENDOR_SQL = f"""
WITH {sql.FILE_CTES}
SELECT DISTINCT vendor_id, {sql.VENDOR_NAME} FROM rows_of_file WHERE vendor_id IS NOT NULL
"""


def dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the payment type dimension, with the ID and name of every payment type in staging."""
    payment_types = dimensions.dim_payment_type(InputTables(spark, data_dir).staged())
    return create_scratch_store(spark).replace(DIM_PAYMENT_TYPE, payment_types)


DIM_PAYMENT_TYPE_SQL = f"""
WITH {sql.FILE_CTES}
SELECT DISTINCT payment_type_id, {sql.PAYMENT_TYPE_NAME} FROM rows_of_file WHERE payment_type_id IS NOT NULL
"""


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the location dimension: all staged pickup and dropoff zones, enriched from the zone lookup."""
    inputs = InputTables(spark, data_dir)
    return create_scratch_store(spark).replace(
        DIM_LOCATION, dimensions.dim_location(inputs.staged(), inputs.zones())
    )


DIM_LOCATION_SQL = (
    f"WITH {sql.FILE_CTES}, {sql.ZONES_CTE}, {sql.LOCATIONS_CTE} FROM locations"
)


def dim_location_without_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension without a lookup file, logging a warning and defaulting attributes to Unknown."""
    store = create_scratch_store(spark)
    zones = read_zone_lookup(spark, str(store.root / "zone_lookup.csv"))
    return store.replace(
        DIM_LOCATION,
        dimensions.dim_location(InputTables(spark, data_dir).staged(), zones),
    )


LOCATIONS_WITHOUT_LOOKUP_SQL = f"""
WITH {sql.FILE_CTES}, {sql.ZONES_CTE}, {sql.LOCATIONS_CTE}
SELECT location_id, 'Unknown' AS borough, 'Unknown' AS zone, 'Unknown' AS service_zone FROM locations
"""


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: valid trips with a surrogate key, dimension keys, measures, duration and fingerprint."""
    return InputTables(spark, data_dir).stored(FACT).read(FACT)


FACT_ROWS_SQL = rf"""
WITH {sql.FILE_CTES}
SELECT
    vendor_id, pickup_date_id, dropoff_date_id, payment_type_id, {sql.ROUTE}, pickup_datetime, dropoff_datetime,
    passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount, trip_duration_minutes,
    md5(regexp_replace(
        concat_ws(
            '|', vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, {sql.ROUTE},
            payment_type_id, fare_amount, total_amount
        ),
        '(\.[0-9]+?)0+(\||$)', '\1\2', 'g'
    )) AS source_row_hash
FROM trips
"""


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily trip counts, revenue and trip averages from the catalog view over the fact and date tables."""
    with scratch_warehouse(spark) as warehouse:
        InputTables(spark, data_dir).stored(DIM_DATE, FACT, into=warehouse)
        return materialize(warehouse.read_report())


DAILY_REPORT_SQL = f"""
WITH {sql.FILE_CTES}
SELECT pickup_date AS report_date, {sql.TOTALS}, {sql.AVERAGES} FROM trips GROUP BY ALL ORDER BY report_date
"""


def fact_access_paths(
    spark: SparkSession, data_dir: str, lookups: Mapping[str, int] = LOOKUPS
) -> DataFrame:
    """Write the fact table in its layout for selective reads and run one point lookup per column in `lookups`."""
    return run_point_lookups(fact_trips(spark, data_dir), lookups)


POINT_LOOKUPS_SQL = f"WITH {sql.FILE_CTES}" + " UNION ALL ".join(f"""
    SELECT
        '{column}' AS filter_column, {value}::BIGINT AS filter_value, {sql.TOTALS},
        min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
    FROM trips
    WHERE {column} = {value}""" for column, value in LOOKUPS.items())


def wide_trip_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export a denormalized fact table, replacing its six dimension keys with weekdays and names."""
    star_tables = (
        InputTables(spark, data_dir)
        .stored(*STAR_SCHEMA_TABLES)
        .current()
        .read_all(STAR_SCHEMA_TABLES)
    )
    return export_wide_trips(
        star_tables, folder or str(create_scratch_folder(spark) / "wide_trips")
    )


WIDE_TRIPS_SQL = f"""
WITH {sql.FILE_CTES}, {sql.ZONES_CTE}, {sql.LOCATIONS_CTE}
SELECT
    pickup_datetime, dropoff_datetime,
    dayofweek(pickup_datetime)::INTEGER AS pickup_day_of_week,
    dayofweek(dropoff_datetime)::INTEGER AS dropoff_day_of_week,
    {sql.VENDOR_NAME}, {sql.PAYMENT_TYPE_NAME},
    origin.borough AS pickup_borough, origin.zone AS pickup_zone,
    destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
    trip_distance, total_amount
FROM trips
JOIN locations AS origin ON origin.location_id = pickup_location_id
JOIN locations AS destination ON destination.location_id = dropoff_location_id
"""
