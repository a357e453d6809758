"""Streaming jobs that ingest trips. Each takes the staged records from `read_feed` and returns its sinks."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farehouse.functions.arithmetic import all_not_null
from farehouse.functions.clock import calendar_date, utc_now
from farehouse.functions.fingerprint import TRIP_KEY_COLUMNS
from farehouse.jobs.star import append_fact, extend_dimensions
from farehouse.jobs.warehouse import SETUP_NUMBER
from farehouse.operators.frames import (
    cached,
    collect_bounded,
    distinct_values,
    union_all,
)
from farehouse.operators.joins import lookup_join
from farehouse.period import Period
from farehouse.plans.reconciliation import FINGERPRINT_COLUMNS
from farehouse.plans.rules import filter_valid_trips, with_fact_names
from farehouse.schema import (
    FACT,
    INGESTION_COLUMNS,
    INGESTION_ORDER,
    STAGED_DROPOFF,
    STAGED_PICKUP,
    TRIP_COLUMNS,
    get_fact_columns,
)
from farehouse.sources.store import Transaction, TableStore, parse_partition_value
from farehouse.sources.tables import Table
from farehouse.streaming.sinks import append_to_table, publish_batches

_CORRECTABLE = ("payment_type_id", "tip_amount", "total_amount")

FEED_STAGING = Table(
    "staging",
    "stg_feed_records",
    {**INGESTION_COLUMNS, **TRIP_COLUMNS, "source_file": "string"},
)
DISTINCT_TRIPS = Table("dwh", "distinct_trips", get_fact_columns(*FINGERPRINT_COLUMNS))
_LATEST_TRIP_COLUMNS = {
    **get_fact_columns(*TRIP_KEY_COLUMNS),
    **INGESTION_COLUMNS,
    **get_fact_columns(*_CORRECTABLE),
    "versions": "bigint",
    "first_received_at": "timestamp_ntz",
}
LATEST_TRIPS = Table(
    "dwh",
    "latest_trips",
    {**_LATEST_TRIP_COLUMNS, "stretch": "int"},
    key=TRIP_KEY_COLUMNS,
    partition_by="stretch",
)

# Pickup dates are bucketed modulo this value, so outlier dates cannot create an unbounded number of partitions.
NUM_DAY_BUCKETS = 366
FOLDER_ROWS = 2_000_000
_MINUTES_PER_DAY = 1_440


def stream_to_staging(records: DataFrame, store: TableStore) -> list[DataStreamWriter]:
    """Append every record to the feed's staging table."""
    return [append_to_table(records, store, FEED_STAGING)]


def stream_to_star_schema(
    records: DataFrame, store: TableStore, zones: DataFrame, period: Period
) -> list[DataStreamWriter]:
    """Load the star schema incrementally, committing each batch's new dimension members and facts atomically.

    If the warehouse is reinitialized, the stream restarts from the first file.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        with cached(batch):
            extend_dimensions(txn, batch, zones, period)
            append_fact(txn, filter_valid_trips(batch, period), utc_now(), "record_id")

    projected_df = records.select(
        "record_id",
        STAGED_PICKUP,
        STAGED_DROPOFF,
        *(c for c in TRIP_COLUMNS if c in FACT.columns),
    )
    stream_name = f"star_schema_{store.current().notes.get(SETUP_NUMBER, 0)}"
    return [
        publish_batches(projected_df, store, stream_name, process_batch, period=period)
    ]


def deduplicate_trips(
    records: DataFrame, store: TableStore, period: Period
) -> list[DataStreamWriter]:
    """Deduplicate valid trips by fingerprint, appending each in the batch where it first appears.

    `dropDuplicates` would shuffle all duplicates of a trip to one task. An aggregation combines them map-side, and a
    fingerprint is new exactly when its first-seen and last-seen batches are the same.
    """
    trips = filter_valid_trips(records, period).withColumn(
        "batch_time", F.current_timestamp()
    )
    fingerprints = trips.groupBy(*FINGERPRINT_COLUMNS).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append(DISTINCT_TRIPS, batch.where("is_new"))

    return [
        publish_batches(
            fingerprints, store, DISTINCT_TRIPS.name, process_batch, "update", period
        )
    ]


def upsert_latest_trips(
    records: DataFrame, store: TableStore
) -> list[DataStreamWriter]:
    """Upsert the latest record for each trip, regardless of arrival order.

    The target table is the only state. Each batch is aggregated by trip key and looked up in the affected day buckets.
    Only partition directories with a matching key are rewritten. Each covers a time range within a day and holds
    about `FOLDER_ROWS` trips.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        with cached(_merge_trip_versions(batch)) as updates_df:
            day_buckets = set(distinct_values(updates_df, _day_bucket()))
            folders = [
                name
                for name in txn.folders(LATEST_TRIPS)
                if int(parse_partition_value(name)) // _MINUTES_PER_DAY in day_buckets
            ]
            existing_df = txn.read_folders(LATEST_TRIPS, folders, folder="folder")
            matched_df = lookup_join(
                existing_df,
                updates_df.select(*TRIP_KEY_COLUMNS),
                TRIP_KEY_COLUMNS,
                "left_semi",
            )
            matched_folders = distinct_values(matched_df, "folder")
            with cached(
                _merge_trip_versions(
                    union_all(
                        [updates_df, txn.read_folders(LATEST_TRIPS, matched_folders)]
                    )
                )
            ) as merged_df:
                txn.drop(LATEST_TRIPS, matched_folders)
                txn.append(
                    LATEST_TRIPS,
                    merged_df.withColumn(
                        "stretch", _time_partition_key(merged_df)
                    ).hint("rebalance", "stretch"),
                )

    trips = with_fact_names(records).where(all_not_null(TRIP_KEY_COLUMNS))
    versions = trips.withColumns(
        {"versions": F.lit(1), "first_received_at": F.col("received_at")}
    )
    return [
        publish_batches(
            versions.select(*_LATEST_TRIP_COLUMNS),
            store,
            LATEST_TRIPS.name,
            process_batch,
        )
    ]


def _merge_trip_versions(versions: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per trip with its latest values, version count and first receipt time."""
    trips = versions.groupBy(*TRIP_KEY_COLUMNS).agg(
        F.max(F.struct(*INGESTION_ORDER, *_CORRECTABLE)).alias("latest"),
        F.sum("versions").alias("versions"),
        F.min("first_received_at").alias("first_received_at"),
    )
    return trips.select("*", "latest.*").drop("latest")


def _day_bucket() -> Column:
    return F.pmod(F.unix_date(calendar_date("pickup_datetime")), F.lit(NUM_DAY_BUCKETS))


def _time_partition_key(trips: DataFrame) -> Column:
    """Build a partition key from the day bucket and time of day, splitting larger buckets into more time ranges."""
    bucket_sizes = dict(
        collect_bounded(trips.groupBy(_day_bucket()).count(), NUM_DAY_BUCKETS)
    )
    split_counts = (
        min(math.ceil(bucket_sizes.get(bucket, 1) / FOLDER_ROWS), _MINUTES_PER_DAY)
        for bucket in range(NUM_DAY_BUCKETS)
    )
    num_splits = F.get(
        F.expr(f"array({', '.join(map(str, split_counts))})"), _day_bucket()
    )
    minute_of_day = F.hour("pickup_datetime") * 60 + F.minute("pickup_datetime")
    return (
        _day_bucket() * _MINUTES_PER_DAY
        + F.floor(minute_of_day * num_splits / _MINUTES_PER_DAY)
    ).cast("int")
