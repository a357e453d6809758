"""Data quality queries that validate source rows against rules and constraints."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.clock import utc_now
from farehouse.functions.fingerprint import TRIP_KEY_COLUMNS
from farehouse.jobs.extracts import audit_range_checks, quarantine_rejected
from farehouse.jobs.star import find_incoming_orphans, check_no_orphans
from farehouse.operators.constraints import (
    ConstraintViolation,
    check_column_constraints,
    check_primary_key,
)
from farehouse.operators.frames import materialize, union_all
from farehouse.plans import quality
from farehouse.plans.rules import build_trip_rules, with_fact_names
from farehouse.plans.staging import STORE_AND_FWD_COLUMN
from farehouse.queries import shared_sql as sql
from farehouse.queries.inputs import PERIOD, InputTables, create_scratch_store
from farehouse.schema import (
    AUDIT,
    DIM_LOCATION,
    DIMENSIONS,
    STAGED_DROPOFF,
    STAGED_PICKUP,
    STAGING,
)

log = logging.getLogger(__name__)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly file's audit report: the row count and failure counts for the six rules."""
    audit = quality.build_quality_report(
        InputTables(spark, data_dir).staged(), build_trip_rules(PERIOD), utc_now()
    )
    return create_scratch_store(spark).replace(AUDIT, audit)


RULE_FAILURES_SQL = f"""
WITH {sql.FILE_CTES}
SELECT
    check_id, check_name, CASE WHEN check_id = 1 THEN 'INFO' WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END
        AS check_status,
    checked_rows, failed_rows
FROM (
    SELECT
        unnest(range(1, 8)) AS check_id,
        unnest({["row_count", *sql.RULES]}) AS check_name,
        count(*) AS checked_rows,
        unnest([0, {", ".join(f"sum(bad_{rule}::INTEGER)" for rule in sql.RULES)}])::BIGINT AS failed_rows
    FROM rows_of_file
)
"""


def configured_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the range checks in `quality_rules` on the monthly file, then write and return the audit report."""
    inputs = InputTables(spark, data_dir)
    return audit_range_checks(
        create_scratch_store(spark), inputs.staged(), inputs.table("quality_rules")
    )


_MEASURE_NAMES = [
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]
_UNPIVOTED_MEASURES_CTE = f"""
cells AS (
    SELECT unnest({_MEASURE_NAMES}) AS measure, unnest([{", ".join(_MEASURE_NAMES)}]) AS value
    FROM (SELECT *, ratecode_id AS ratecodeid FROM rows_of_file)
)"""

RANGE_CHECK_FAILURES_SQL = f"""
WITH {sql.FILE_CTES}, {_UNPIVOTED_MEASURES_CTE},
counted AS (
    SELECT
        rule_id,
        check_name,
        if(
            column_name IN {_MEASURE_NAMES},
            count(measure) FILTER (
                value < TRY_CAST(min_value::VARCHAR AS DECIMAL(18, 4))
                OR value > TRY_CAST(max_value::VARCHAR AS DECIMAL(18, 4))
                OR (value IS NULL AND null_fails)
            ),
            NULL
        ) AS failed_rows
    FROM quality_rules LEFT JOIN cells ON measure = column_name
    GROUP BY rule_id, check_name, column_name
)
SELECT
    rule_id,
    check_name,
    CASE WHEN failed_rows = 0 THEN 'PASS' WHEN failed_rows > 0 THEN 'FAIL' ELSE 'ERROR' END AS check_status,
    (SELECT count(*) FROM raw_trips) AS checked_rows,
    failed_rows
FROM counted
"""


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the twelve measures: null, zero, negative and distinct counts, plus min, max and mean."""
    return quality.profile_measures(InputTables(spark, data_dir).staged())


MEASURE_PROFILE_SQL = f"""
WITH {sql.FILE_CTES}, {_UNPIVOTED_MEASURES_CTE}
SELECT
    column_name,
    count(measure) - count(value) AS null_rows,
    count(*) FILTER (value = 0) AS zero_rows,
    count(*) FILTER (value < 0) AS negative_rows,
    count(DISTINCT value) AS distinct_values,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value
FROM unnest({_MEASURE_NAMES}) AS measures(column_name) LEFT JOIN cells ON measure = column_name
GROUP BY ALL
"""


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the rows excluded from the fact table, listing every rule each row fails."""
    rejected = quarantine_rejected(
        create_scratch_store(spark), InputTables(spark, data_dir).staging_rows(), PERIOD
    )
    return with_fact_names(rejected).select(
        *TRIP_KEY_COLUMNS,
        "payment_type_id",
        "passenger_count",
        "trip_distance",
        "total_amount",
        "failed_rules",
    )


REJECTED_TRIPS_SQL = f"""
WITH {sql.FILE_CTES}
SELECT {sql.IDENTITY}, payment_type_id, passenger_count, trip_distance, total_amount, failed_rules
FROM rows_of_file
WHERE NOT valid
"""


def quality_by_day_and_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures of each rule by pickup date and vendor."""
    return quality.summarize_quality_by_day_and_vendor(
        InputTables(spark, data_dir).staged(), build_trip_rules(PERIOD)
    )


FAILURES_BY_DAY_AND_VENDOR_SQL = f"""
WITH {sql.FILE_CTES}
SELECT
    pickup_date, vendor_id, count(*) AS checked_rows, {sql.FAILURE_COUNTS},
    count(*) FILTER (NOT valid) AS rejected_rows, rejected_rows / checked_rows AS rejected_share
FROM rows_of_file
GROUP BY pickup_date, vendor_id
"""


def quality_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row counts and amounts by combination of failed rules, to show the impact of relaxing a rule."""
    return quality.compute_rule_overlap(
        InputTables(spark, data_dir).staged(), build_trip_rules(PERIOD)
    )


RULE_OVERLAP_SQL = f"""
WITH {sql.FILE_CTES}
SELECT
    if(valid, 'none', failed_rules) AS failed_rules,
    count(*) AS row_count,
    count(*) / (SELECT count(*) FROM raw_trips) AS row_share,
    sum(total_amount)::DECIMAL(28, 4) AS total_sum
FROM rows_of_file
GROUP BY 1
"""


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed foreign keys missing from the month's dimensions, and warn if they would block an append."""
    inputs = InputTables(spark, data_dir)
    orphans = materialize(
        find_incoming_orphans(
            inputs.stored(*DIMENSIONS).current(), inputs.feed_records()
        )
    )
    try:
        check_no_orphans(orphans)
    except ConstraintViolation as exc:
        log.warning("%s", exc)
    return orphans


ORPHAN_KEYS_SQL = f"""
WITH {sql.FILE_CTES}, {sql.FEED_CTES},
key_values AS (
    SELECT in_feed, valid, foreign_key, regexp_replace(foreign_key, 'pickup_|dropoff_', '') AS dimension, id
    FROM (SELECT *, false AS in_feed FROM rows_of_file UNION ALL BY NAME SELECT *, true AS in_feed FROM rows_of_feed)
    UNPIVOT (id FOR foreign_key IN (vendor_id, payment_type_id, {sql.ROUTE}, pickup_date_id, dropoff_date_id))
)
SELECT foreign_key, id AS orphan_value, count(*) AS orphan_rows
FROM key_values
ANTI JOIN (FROM key_values WHERE NOT in_feed AND (valid OR dimension <> 'date_id')) USING (dimension, id)
WHERE in_feed
GROUP BY ALL
"""


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the trip key, feed record ID and zone lookup ID are unique and non-null."""
    inputs = InputTables(spark, data_dir)
    feed = with_fact_names(inputs.feed_records())
    reports = {
        ("raw_trips", "trip"): check_primary_key(
            with_fact_names(inputs.staged()), TRIP_KEY_COLUMNS
        ),
        ("trip_feed", "trip"): check_primary_key(feed, TRIP_KEY_COLUMNS),
        ("trip_feed", "record_id"): check_primary_key(feed, ["record_id"]),
        ("zone_lookup", "locationid"): check_primary_key(
            inputs.table("zone_lookup"), ["locationid"]
        ),
    }
    return union_all(
        report.select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_name"), "*"
        )
        for (table, key), report in reports.items()
    )


_SOURCE_KEY_COLUMNS = (
    "vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid"
)

KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT
        '{table}' AS table_name,
        '{key}' AS key_name,
        (SELECT count(*) FROM {table}) AS checked_rows,
        (SELECT count(*) FROM {table}) - coalesce(sum(copies), 0)::BIGINT AS null_key_rows,
        count(*) FILTER (copies > 1) AS repeated_keys,
        coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows,
        (SELECT count(*) FROM {table}) = count(*) AS holds
    FROM (SELECT {columns}, count(*) AS copies FROM {table} GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL"""
    for table, key, columns in (
        ("raw_trips", "trip", _SOURCE_KEY_COLUMNS),
        ("trip_feed", "trip", _SOURCE_KEY_COLUMNS),
        ("trip_feed", "record_id", "record_id"),
        ("zone_lookup", "locationid", "locationid"),
    )
)


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source values that would violate the warehouse's NOT NULL and maximum length constraints."""
    inputs = InputTables(spark, data_dir)
    flag_max_length = {STORE_AND_FWD_COLUMN: STAGING.max_lengths[STORE_AND_FWD_COLUMN]}
    constraints = {
        "raw_trips": ((STAGED_PICKUP, STAGED_DROPOFF), flag_max_length),
        "raw_trips_text": ((), flag_max_length),
        "zone_lookup": ((), DIM_LOCATION.max_lengths),
        "zone_revisions": ((), DIM_LOCATION.max_lengths),
    }
    return union_all(
        check_column_constraints(inputs.table(table), required, max_lengths).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, (required, max_lengths) in constraints.items()
    )


COLUMN_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        *(
            f"""
            SELECT
                '{table}' AS table_name, '{column}' AS column_name, 'max_length' AS rule, {limit} AS allowed_length,
                count(*) AS checked_rows, count(*) FILTER (length({column}) > {limit}) AS violating_rows,
                max(length({column}))::INTEGER AS longest
            FROM {table}"""
            for tables, limits in (
                (("raw_trips", "raw_trips_text"), {"store_and_fwd_flag": 10}),
                (
                    ("zone_lookup", "zone_revisions"),
                    {"borough": 100, "zone": 255, "service_zone": 100},
                ),
            )
            for table in tables
            for column, limit in limits.items()
        ),
        *(
            f"""
            SELECT 'raw_trips', '{column}', 'not_null', NULL, count(*), count(*) - count({column}), NULL
            FROM raw_trips"""
            for column in ("tpep_pickup_datetime", "tpep_dropoff_datetime")
        ),
    ]
)
