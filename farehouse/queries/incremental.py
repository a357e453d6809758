"""Queries that build part of a warehouse and then apply incremental updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.clock import date_key
from farehouse.functions.fingerprint import TRIP_KEY_COLUMNS
from farehouse.jobs import deliveries, incremental, star
from farehouse.jobs.compaction import compact
from farehouse.operators.frames import union_all
from farehouse.period import Period
from farehouse.plans.dimensions import (
    DIMENSION_KEY_COLUMNS,
    dimension_label,
    find_first_member_records,
)
from farehouse.queries import shared_sql as sql
from farehouse.queries.inputs import (
    MID_MONTH,
    PERIOD,
    InputTables,
    create_scratch_store,
)
from farehouse.schema import DIM_LOCATION, FACT, STAR_SCHEMA_TABLES, TRIP_LINEAGE
from farehouse.sources.store import Snapshot, TableStore, parse_partition_value
from farehouse.streaming.feed import split_by_received_time

SECOND_WEEK = Period(date(2024, 1, 8), date(2024, 1, 15))

_OUTPUT_COLUMNS = (*TRIP_KEY_COLUMNS, "payment_type_id", "tip_amount", "total_amount")
_OUTPUT_COLUMNS_SQL = ", ".join(_OUTPUT_COLUMNS)


def extend_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new vendors, payment types and locations from the feed into the dimensions.

    Return all dimension members, with the ID of the first feed record that references each new one.
    """
    inputs = InputTables(spark, data_dir)
    store = inputs.stored(*DIMENSION_KEY_COLUMNS)
    records = inputs.feed_records()

    def read_members(snapshot: Snapshot) -> DataFrame:
        return union_all(
            df.select(
                F.lit(dimension_label(table)).alias("dimension"),
                F.col(*table.key).alias("member_id"),
            )
            for table, df in snapshot.read_all(DIMENSION_KEY_COLUMNS).items()
        )

    join_keys = ["dimension", "member_id"]
    new_members = find_first_member_records(records).join(
        read_members(store.current()), join_keys, "left_anti"
    )
    with store.publishing() as txn:
        star.extend_dimensions(
            txn, records, inputs.zones(), PERIOD, list(DIMENSION_KEY_COLUMNS)
        )
    is_new = F.col("first_record_id").isNotNull().alias("is_new")
    return (
        read_members(store.current())
        .join(new_members, join_keys, "left")
        .select(*join_keys, is_new, "first_record_id")
    )


EXTENDED_MEMBERS_SQL = """
SELECT
    dimension,
    member_id,
    bool_and(record_id IS NOT NULL) AS is_new,
    if(is_new, min(record_id), NULL) AS first_record_id
FROM (
    SELECT
        unnest(['vendor', 'payment_type', 'location', 'location']) AS dimension,
        unnest([vendorid, payment_type, pulocationid, dolocationid]) AS member_id,
        record_id
    FROM (FROM raw_trips UNION ALL BY NAME FROM trip_feed)
)
WHERE member_id IS NOT NULL
GROUP BY dimension, member_id
"""


def _read_fact_with_lineage(snapshot: Snapshot) -> DataFrame:
    """Left-join `record_id` and `change` onto the fact table. Trip IDs below the lowest in the lineage skip the join."""
    fact = snapshot.read(FACT)
    lineage = snapshot.read(TRIP_LINEAGE).select("trip_id", "record_id", "change")
    min_lineage_trip_id = lineage.agg(F.min("trip_id")).first()[0] or star.next_trip_id(
        snapshot
    )
    predates_lineage = F.col("trip_id") < min_lineage_trip_id
    return union_all(
        [
            fact.where(~predates_lineage).join(lineage, "trip_id", "left"),
            fact.where(predates_lineage),
        ]
    )


def _build_fact_and_append_feed(inputs: InputTables) -> TableStore:
    store = inputs.stored(*STAR_SCHEMA_TABLES)
    incremental.append_new_trips(store, inputs.feed_records(), inputs.zones(), PERIOD)
    return store


def append_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed trips whose fingerprint is not in the month's fact table and return them with their new IDs."""
    store = _build_fact_and_append_feed(InputTables(spark, data_dir))
    appended = _read_fact_with_lineage(store.current()).where(
        F.col("change").isNotNull()
    )
    return appended.select("record_id", "trip_id", *_OUTPUT_COLUMNS)


APPENDED_TRIPS_SQL = f"""
WITH {sql.FILE_CTES}, {sql.FEED_CTES}
SELECT record_id, {_OUTPUT_COLUMNS_SQL}
FROM (FROM trips UNION ALL BY NAME FROM feed_trips)
QUALIFY record_id IS NOT NULL AND row_number() OVER (PARTITION BY {sql.FINGERPRINT} ORDER BY record_id NULLS FIRST) = 1
"""


def guarded_fact_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed file with referential integrity checks, then extend the dimensions and retry rejected files."""
    inputs = InputTables(spark, data_dir)
    store = inputs.stored(*STAR_SCHEMA_TABLES)
    records = inputs.feed_records()

    def summarize_attempt(attempt: int, outcomes: DataFrame) -> DataFrame:
        with_counts = outcomes.join(
            deliveries.stored_rows(store.current(), records), "source_file", "left"
        )
        return with_counts.select(F.lit(attempt).alias("attempt"), "*").fillna(
            0, "stored_rows"
        )

    outcomes = deliveries.load_deliveries(store, records, PERIOD)
    first_attempt = summarize_attempt(1, outcomes)
    rejected = deliveries.filter_records_by_outcome(records, outcomes, "refused")
    with store.publishing() as txn:
        star.extend_dimensions(txn, rejected, inputs.zones(), PERIOD)
    return first_attempt.union(
        summarize_attempt(2, deliveries.load_deliveries(store, rejected, PERIOD))
    )


DELIVERY_OUTCOMES_SQL = f"""
WITH {sql.FILE_CTES}, {sql.FEED_CTES},
known AS (
    SELECT unnest(['vendor', 'payment', 'zone', 'zone', 'date', 'date']) AS kind, unnest([
        vendor_id, payment_type_id, {sql.ROUTE}, if(valid, pickup_date_id, NULL), if(valid, dropoff_date_id, NULL)
    ]) AS id
    FROM rows_of_file
),
needed AS (
    SELECT record_id, unnest(['vendor', 'payment', 'zone', 'zone', 'date', 'date']) AS kind,
        unnest([vendor_id, payment_type_id, {sql.ROUTE}, pickup_date_id, dropoff_date_id]) AS id
    FROM feed_trips
),
offers AS (
    SELECT source_file, count(*) FILTER (valid) AS offered_rows,
        count(*) FILTER (record_id IN (SELECT record_id FROM needed ANTI JOIN known USING (kind, id))) AS orphan_rows
    FROM rows_of_feed GROUP BY source_file
)
SELECT 1 AS attempt, *, if(orphan_rows > 0, 'refused', 'committed') AS outcome,
    if(orphan_rows > 0, 0, offered_rows) AS stored_rows
FROM offers
UNION ALL
SELECT 2, source_file, offered_rows, 0, 'committed', offered_rows FROM offers WHERE orphan_rows > 0
"""


def compact_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to the month's fact table, compact the fragmented partitions and return daily totals."""
    store = _build_fact_and_append_feed(InputTables(spark, data_dir))
    compacted_date_keys = [
        int(parse_partition_value(partition_dir))
        for partition_dir in compact(store, FACT)
    ]
    is_compacted = date_key("report_date").isin(compacted_date_keys).alias("compacted")
    return star.build_release_report(store.current()).select(
        "report_date", is_compacted, "trips_count", "total_revenue"
    )


COMPACTED_DAYS_SQL = f"""
WITH {sql.FILE_CTES}
SELECT pickup_datetime::DATE AS report_date, count(record_id) NOT IN (0, count(*)) AS compacted, {sql.TOTALS}
FROM (FROM trips UNION ALL BY NAME FROM ({APPENDED_TRIPS_SQL}))
GROUP BY ALL
"""


def upsert_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed records into the month's fact table and return all fact rows with their `change` type."""
    inputs = InputTables(spark, data_dir)
    store = inputs.stored(*STAR_SCHEMA_TABLES)
    incremental.merge_corrections(store, inputs.feed_records(), inputs.zones(), PERIOD)
    merged = _read_fact_with_lineage(store.current())
    return merged.select(*_OUTPUT_COLUMNS, "record_id", "change").fillna(
        {"change": "kept"}
    )


CORRECTED_FACT_SQL = f"""
WITH {sql.FILE_CTES}, {sql.FEED_CTES},
latest AS (
    FROM rows_of_feed
    QUALIFY row_number() OVER (PARTITION BY {sql.IDENTITY} ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT {_OUTPUT_COLUMNS_SQL}, record_id, 'updated' AS change FROM latest SEMI JOIN trips USING ({sql.IDENTITY}) WHERE valid
UNION ALL
SELECT {_OUTPUT_COLUMNS_SQL}, record_id, 'inserted' FROM latest ANTI JOIN trips USING ({sql.IDENTITY}) WHERE valid
UNION ALL
SELECT {_OUTPUT_COLUMNS_SQL}, NULL, 'kept' FROM trips ANTI JOIN latest USING ({sql.IDENTITY})
"""


def reload_days(
    spark: SparkSession, data_dir: str, days: Period = SECOND_WEEK
) -> DataFrame:
    """Build the fact table from the feed, overwrite `days` from the monthly file and return daily totals."""
    inputs = InputTables(spark, data_dir)
    store = inputs.stored(*STAR_SCHEMA_TABLES, source="trip_feed")
    incremental.reload_days(
        store, inputs.path("raw_trips"), inputs.zones(), PERIOD, days
    )
    is_reloaded = days.contains(F.col("report_date").cast("timestamp_ntz")).alias(
        "reloaded"
    )
    return star.build_release_report(store.current()).select(
        "report_date", is_reloaded, "trips_count", "total_revenue"
    )


RELOADED_DAYS_SQL = f"""
WITH {sql.FILE_CTES}, {sql.FEED_CTES}
SELECT pickup_date AS report_date, reloaded, {sql.TOTALS}
FROM (SELECT *, true AS reloaded FROM trips UNION ALL BY NAME SELECT *, false AS reloaded FROM feed_trips)
WHERE reloaded = (pickup_date BETWEEN DATE '2024-01-08' AND DATE '2024-01-14')
GROUP BY ALL
"""


def refresh_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply daily feed loads to a stored report in two batches and return the change log by load and report date."""
    store = create_scratch_store(spark)
    for batch in split_by_received_time(
        InputTables(spark, data_dir).feed_records(), [MID_MONTH]
    ):
        incremental.apply_report_loads(store, batch, PERIOD)
    return store.read(incremental.REPORT_LOG).drop("added_revenue")


RESTATEMENT_LOG_SQL = f"""
WITH {sql.FEED_CTES}
SELECT
    received_at::DATE AS load_date,
    pickup_date AS report_date,
    count(*) AS added_trips,
    (sum(count(*)) OVER so_far)::BIGINT AS trips_count,
    (sum(sum(total_amount)) OVER so_far)::DECIMAL(28, 4) AS total_revenue,
    total_revenue / trips_count AS avg_trip_amount,
    row_number() OVER so_far > 1 AS is_restatement
FROM feed_trips
GROUP BY load_date, report_date
WINDOW so_far AS (PARTITION BY report_date ORDER BY load_date)
"""


def upsert_zone_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revisions effective by month end into the location dimension and return each location's `change` type."""
    inputs = InputTables(spark, data_dir)
    return incremental.apply_zone_revisions(
        inputs.stored(DIM_LOCATION), inputs.zone_revisions(), PERIOD.end
    )


REVISED_LOCATIONS_SQL = f"""
WITH {sql.FILE_CTES}, {sql.ZONES_CTE}, {sql.LOCATIONS_CTE},
latest AS (
    SELECT locationid AS location_id, {sql.ZONE_ATTRIBUTES}, revision_id
    FROM zone_revisions
    WHERE effective_at < TIMESTAMP '2024-02-01'
    QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY effective_at DESC, revision_id DESC) = 1
)
SELECT
    latest.*,
    CASE
        WHEN held.location_id IS NULL THEN 'inserted'
        WHEN (held.borough, held.zone, held.service_zone) = (latest.borough, latest.zone, latest.service_zone)
            THEN 'unchanged'
        ELSE 'updated'
    END AS change
FROM latest LEFT JOIN locations AS held USING (location_id)
UNION ALL
SELECT *, NULL, 'unchanged' FROM locations ANTI JOIN latest USING (location_id)
"""
