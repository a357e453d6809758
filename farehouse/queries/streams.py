"""Queries that replay the stored feed through a streaming job and return its final output.

The feed is split into three batches, and the job is stopped and restarted between them.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from farehouse.plans.fact import compute_key_ranges
from farehouse.queries import shared_sql as sql
from farehouse.queries.inputs import PERIOD, InputTables, create_scratch_store
from farehouse.schema import STAR_SCHEMA_TABLES
from farehouse.sources.store import Snapshot
from farehouse.sources.tables import Table
from farehouse.streaming import ingest, live_reports, reversals
from farehouse.streaming.feed import replay, split_by_received_time

REPLAY_CUTOFF_DATES = (date(2024, 1, 11), date(2024, 1, 22))


def _replay_feed(
    inputs: InputTables,
    job: Callable[..., Sequence[DataStreamWriter]],
    *job_args: object,
) -> Snapshot:
    store = create_scratch_store(inputs.spark)
    batches = split_by_received_time(inputs.table("trip_feed"), REPLAY_CUTOFF_DATES)
    replay(batches, lambda records: job(records, store, *job_args))
    return store.current()


def _read_without_partition_column(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read a table and drop its partition column, which is only used for storage layout."""
    return snapshot.read(table).drop(table.partition_by)


def stream_staging_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed files as they arrive and return the staging table, with each record written exactly once."""
    return _replay_feed(InputTables(spark, data_dir), ingest.stream_to_staging).read(
        ingest.FEED_STAGING
    )


STAGED_RECORDS_SQL = f"""
WITH {sql.FEED_CTES}
SELECT record_id, received_at, {sql.STAGED_COLUMNS}, source_file FROM rows_of_feed
"""


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streaming records and return rule failure counts and a pass/fail status per source file."""
    return _read_without_partition_column(
        _replay_feed(
            InputTables(spark, data_dir), live_reports.audit_deliveries, PERIOD
        ),
        live_reports.DELIVERY_AUDIT,
    )


FAILURES_BY_DELIVERY_SQL = f"""
WITH {sql.FEED_CTES}
SELECT source_file, count(*) AS checked_rows, {sql.FAILURE_COUNTS}, if(bool_and(valid), 'PASS', 'FAIL') AS check_status
FROM rows_of_feed
GROUP BY ALL
"""


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily report from the feed, applying late-arriving trips to their pickup date."""
    return _read_without_partition_column(
        _replay_feed(InputTables(spark, data_dir), live_reports.report_daily, PERIOD),
        live_reports.LIVE_REPORT,
    )


FEED_DAILY_REPORT_SQL = f"""
WITH {sql.FEED_CTES}
SELECT pickup_date AS report_date, {sql.TOTALS}, {sql.AVERAGES} FROM feed_trips GROUP BY ALL
"""


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load a star schema from the feed and return each table's row count and key range."""
    inputs = InputTables(spark, data_dir)
    return compute_key_ranges(
        _replay_feed(
            inputs, ingest.stream_to_star_schema, inputs.zones(), PERIOD
        ).read_all(STAR_SCHEMA_TABLES)
    )


FEED_KEY_RANGES_SQL = (
    f"WITH {sql.FEED_CTES} {sql.STAR_KEY_RANGES.format(rows='rows_of_feed')}"
)


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid feed records, returning one row per fingerprint."""
    return _replay_feed(
        InputTables(spark, data_dir), ingest.deduplicate_trips, PERIOD
    ).read(ingest.DISTINCT_TRIPS)


DISTINCT_TRIPS_SQL = (
    f"WITH {sql.FEED_CTES} SELECT DISTINCT {sql.FINGERPRINT} FROM feed_trips"
)


def stream_trip_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert resends, corrections and reversals, returning each trip's latest version and version count."""
    return _read_without_partition_column(
        _replay_feed(InputTables(spark, data_dir), ingest.upsert_latest_trips),
        ingest.LATEST_TRIPS,
    )


LATEST_TRIPS_SQL = f"""
WITH {sql.FEED_CTES}
SELECT
    {sql.IDENTITY}, record_id, received_at, payment_type_id, tip_amount, total_amount,
    count(*) OVER trip AS versions, min(received_at) OVER trip AS first_received_at
FROM rows_of_feed
WHERE COLUMNS('vendor_id|_datetime|_location_id') IS NOT NULL
WINDOW trip AS (PARTITION BY {sql.IDENTITY})
QUALIFY row_number() OVER (trip ORDER BY received_at DESC, record_id DESC) = 1
"""


def stream_borough_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by borough in one-hour sliding windows, dropping records over six hours late."""
    inputs = InputTables(spark, data_dir)
    return _read_without_partition_column(
        _replay_feed(inputs, live_reports.follow_boroughs, inputs.zones(), PERIOD),
        live_reports.BOROUGH_WINDOWS,
    )


BOROUGH_WINDOWS_SQL = f"""
WITH {sql.FEED_CTES}, {sql.ZONES_CTE}
SELECT
    time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(lead_minutes) AS window_start,
    coalesce(borough, 'Unknown') AS pickup_borough,
    {sql.TOTALS}
FROM (SELECT *, unnest([0, 15, 30, 45]) AS lead_minutes FROM feed_trips)
LEFT JOIN zones ON location_id = pickup_location_id
WHERE received_at <= pickup_datetime + INTERVAL 6 HOUR
GROUP BY ALL
"""


def stream_reversal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reversal to all matching charges from the preceding seven days, keeping unmatched reversals."""
    return reversals.read_reversal_matches(
        _replay_feed(InputTables(spark, data_dir), reversals.match_reversals)
    )


REVERSAL_MATCHES_SQL = f"""
WITH {sql.FEED_CTES},
pairs AS (
    SELECT
        reversal.record_id, charge.record_id AS charge_record_id,
        (epoch_us(reversal.received_at) - epoch_us(charge.received_at)) // 1000000 AS wait_seconds
    FROM rows_of_feed AS reversal JOIN rows_of_feed AS charge USING ({sql.IDENTITY})
    WHERE charge.total_amount = -reversal.total_amount
        AND reversal.received_at BETWEEN charge.received_at AND charge.received_at + INTERVAL 168 HOUR
)
SELECT record_id AS reversal_record_id, charge_record_id, -total_amount AS reversed_amount, wait_seconds
FROM rows_of_feed LEFT JOIN pairs USING (record_id)
WHERE total_amount < 0
"""


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each zone's pickups into session windows with a ten-minute inactivity gap."""
    return _read_without_partition_column(
        _replay_feed(
            InputTables(spark, data_dir), live_reports.stream_zone_sessions, PERIOD
        ),
        live_reports.ZONE_SESSIONS,
    )


ZONE_SESSIONS_SQL = f"""
WITH {sql.FEED_CTES},
marked AS (
    SELECT *, pickup_datetime > lag(pickup_datetime) OVER in_zone + INTERVAL 10 MINUTE AS breaks
    FROM feed_trips
    WINDOW in_zone AS (PARTITION BY pickup_location_id ORDER BY pickup_datetime)
)
SELECT pickup_location_id, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup, {sql.TOTALS}
FROM (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS spell
    FROM marked
)
GROUP BY pickup_location_id, spell
"""
