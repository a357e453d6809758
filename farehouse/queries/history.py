"""Queries over the full warehouse history: out-of-period trip recovery, retention and zone versioning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.clock import date_from_key
from farehouse.functions.fingerprint import TRIP_KEY_COLUMNS
from farehouse.jobs.recovery import recover_out_of_period_trips
from farehouse.jobs.retention import archive_trips
from farehouse.jobs.star import build_release_report
from farehouse.jobs.zone_history import store_zone_history, count_trips_by_zone_version
from farehouse.period import PerRowMonth
from farehouse.queries import shared_sql as sql
from farehouse.queries.inputs import PERIOD, InputTables, create_scratch_store
from farehouse.schema import COLD_TRIPS, DIM_DATE, FACT, STAR_SCHEMA_TABLES
from farehouse.sources.trips import FILE_ROW

RETENTION_DATE = date(2023, 7, 1)

_ALL_MONTHS_CTES = f"{sql.FILE_CTES}, {sql.ARCHIVE_CTES}, all_rows AS (FROM rows_of_archive UNION ALL BY NAME FROM rows_of_file)"


def recover_cross_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all months, recover trips rejected only for being outside their file's month, and return their outcomes."""
    inputs = InputTables(spark, data_dir)
    staged = inputs.all_months()
    outcomes = recover_out_of_period_trips(
        inputs.built_from(staged, PerRowMonth(), *STAR_SCHEMA_TABLES),
        staged,
        inputs.zones(),
        FILE_ROW,
    )
    return outcomes.select(
        "load_month", *TRIP_KEY_COLUMNS, "payment_type_id", "total_amount", "outcome"
    )


CROSS_MONTH_TRIPS_SQL = f"""
WITH {_ALL_MONTHS_CTES}, printed AS (SELECT *, ({sql.FINGERPRINT})::VARCHAR AS fingerprint FROM all_rows)
SELECT
    load_month, {sql.IDENTITY}, payment_type_id, total_amount,
    CASE
        WHEN date_trunc('month', pickup_date) NOT IN (SELECT load_month FROM all_rows) THEN 'out_of_range'
        WHEN fingerprint IN (SELECT fingerprint FROM printed WHERE valid) THEN 'already_loaded'
        ELSE 'recovered'
    END AS outcome
FROM printed
WHERE failed_rules = 'period'
"""


def retire_old_trips(
    spark: SparkSession, data_dir: str, before: date = RETENTION_DATE
) -> DataFrame:
    """Load all months, archive trips older than `before`, and return the daily report with fact and cold row counts."""
    inputs = InputTables(spark, data_dir)
    store = inputs.built_from(inputs.all_months(), PerRowMonth(), DIM_DATE, FACT)
    archive_trips(store, before)
    report = result = build_release_report(store.current())
    for name, table in (("fact_rows", FACT), ("cold_rows", COLD_TRIPS)):
        trips_by_date = store.read(table).groupBy(
            date_from_key("pickup_date_id").alias("report_date")
        )
        result = result.join(
            trips_by_date.agg(F.count("*").alias(name)), "report_date", "left"
        ).fillna(0, name)
    return result.select("report_date", "fact_rows", "cold_rows", *report.columns[1:])


REPORT_AFTER_ARCHIVAL_SQL = f"""
WITH {_ALL_MONTHS_CTES}
SELECT
    pickup_date AS report_date,
    count(*) FILTER (pickup_date >= DATE '{RETENTION_DATE}') AS fact_rows,
    count(*) FILTER (pickup_date < DATE '{RETENTION_DATE}') AS cold_rows,
    {sql.TOTALS}, {sql.AVERAGES}
FROM all_rows WHERE valid GROUP BY pickup_date
"""


def zone_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the SCD Type 2 zone history and each trip's pickup and dropoff zone versions.

    Return each version with its validity period and trip counts.
    """
    inputs = InputTables(spark, data_dir)
    store = create_scratch_store(spark)
    store_zone_history(
        store, inputs.staged(), inputs.zones(), inputs.zone_revisions(), PERIOD
    )
    return count_trips_by_zone_version(store.current())


_VERSION_TRIP_COUNTS_SQL = ", ".join(f"""(
        SELECT count(*) FROM trips
        WHERE {endpoint}_location_id = location_id AND coalesce({endpoint}_datetime >= valid_from, true)
            AND coalesce({endpoint}_datetime < valid_to, true)
    ) AS {endpoint}s""" for endpoint in ("pickup", "dropoff"))

ZONE_VERSIONS_SQL = f"""
WITH {sql.FILE_CTES}, {sql.ZONES_CTE},
known AS (
    SELECT unnest([{sql.ROUTE}]) AS location_id FROM rows_of_file
    UNION SELECT locationid FROM zone_lookup UNION SELECT locationid FROM zone_revisions
),
stated AS (
    SELECT location_id, NULL::TIMESTAMP AS valid_from, coalesce(COLUMNS(['borough', 'zone', 'service_zone']), 'Unknown')
    FROM known LEFT JOIN zones USING (location_id) WHERE location_id IS NOT NULL
    UNION ALL
    SELECT locationid, effective_at, {sql.ZONE_ATTRIBUTES} FROM zone_revisions
    QUALIFY row_number() OVER (PARTITION BY locationid, effective_at ORDER BY revision_id DESC) = 1
),
changes AS (
    FROM stated QUALIFY [borough, zone, service_zone] IS DISTINCT FROM
        lag([borough, zone, service_zone]) OVER (PARTITION BY location_id ORDER BY valid_from NULLS FIRST)
),
versions AS (
    SELECT location_id, (row_number() OVER in_turn)::INTEGER AS version_no, valid_from,
        lead(valid_from) OVER in_turn AS valid_to, borough, zone, service_zone
    FROM changes WINDOW in_turn AS (PARTITION BY location_id ORDER BY valid_from NULLS FIRST)
)
SELECT *, {_VERSION_TRIP_COUNTS_SQL} FROM versions
"""
