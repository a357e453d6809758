"""Load deliveries into staging."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.clock import utc_now, time_slot, timestamp_ntz_literal
from farehouse.operators.frames import union_all
from farehouse.operators.numbering import get_top_n
from farehouse.period import Period
from farehouse.plans.staging import (
    conform_trips,
    fatal_conversion_condition,
    stage_feed,
    stage_trips,
)
from farehouse.schema import (
    INGESTION_COLUMNS,
    INGESTION_ORDER,
    STAGED_PICKUP,
    STAGING,
    TRIP_COLUMNS,
)
from farehouse.sources.database import Database
from farehouse.sources.store import Transaction, TableStore
from farehouse.sources.tables import Table
from farehouse.sources.trips import (
    FILE_PATH,
    FILE_ROW,
    FILE_METADATA_COLUMNS,
    read_trip_files,
)

log = logging.getLogger(__name__)

# Fatal rows from the latest delivery. The table uses that delivery's schema, so repaired rows can be staged.
QUARANTINE = Table("staging", "quarantined_rows", {})
MIXED_STAGING = Table(
    "staging", "stg_mixed_trips", {**TRIP_COLUMNS, "source_table": "string"}
)
# A copy of the rows staged by a trial load of the feed, with their ingestion metadata and arrival sequence number.
TRIAL_RECEIPTS = Table(
    "staging",
    "stg_trial_trips",
    {**INGESTION_COLUMNS, "arrival_no": "bigint", **STAGING.columns},
)


class StagingPolicy(NamedTuple):
    """Options for staging a delivery.

    A row is fatal if it has a non-integer id, a measure that is not a number or, with `check_flag`, a flag that is too
    long. Any fatal row rejects the whole delivery, unless `quarantine` routes such rows to the quarantine table.
    `max_rows` limits a trial load to the first rows in file order.
    """

    max_rows: int | None = None
    check_flag: bool = False
    quarantine: bool = False


DEFAULT_POLICY = StagingPolicy()


class StagingCounts(NamedTuple):
    """The raw, quarantined and staged row counts of a delivery."""

    raw_rows: int
    fatal_rows: int
    staged_rows: int


class DeliveryRejected(ValueError):
    """Raised when a delivery contains values that cannot be cast to the staging schema."""

    def __init__(self, raw_rows: int, fatal_rows: int):
        super().__init__(
            f"{fatal_rows} of {raw_rows} delivered rows hold a value that staging cannot take"
        )
        self.raw_rows = raw_rows
        self.fatal_rows = fatal_rows


def load_staging(
    store: TableStore, path: str, policy: StagingPolicy = DEFAULT_POLICY
) -> StagingCounts:
    """Overwrite the staging table with the delivery at `path`. Rows that fail quality rules are staged too."""
    raw_trips = read_trip_files(store.spark, path)
    with store.publishing() as txn:
        fatal_rows = stage_delivery(txn, raw_trips, policy)
    staged_rows = txn.read(STAGING).count()
    raw_rows = (
        fatal_rows + staged_rows if policy.max_rows is None else raw_trips.count()
    )
    counts = StagingCounts(raw_rows, fatal_rows, staged_rows)
    log.info("Staged %s: %s", path, counts)
    return counts


def stage_delivery(
    txn: Transaction, raw_trips: DataFrame, policy: StagingPolicy = DEFAULT_POLICY
) -> int:
    """Stage the output of `read_trip_files` in an open transaction, and return the number of quarantined rows."""
    if policy.max_rows is not None and raw_trips.count() > policy.max_rows:
        first_rows = get_top_n(
            raw_trips, [FILE_PATH, FILE_ROW], F.col(FILE_PATH), policy.max_rows, "_rank"
        )
        raw_trips = first_rows.drop("_rank")

    is_fatal = fatal_conversion_condition(raw_trips.schema, policy.check_flag)
    txn.clear(QUARANTINE)
    txn.clear(TRIAL_RECEIPTS)
    if policy.quarantine and is_fatal is not None:
        fatal_rows = _quarantine_rows(txn, raw_trips.where(is_fatal))
        accepted = raw_trips.where(~is_fatal)
    else:
        fatal_rows = 0
        accepted = validate_delivery(raw_trips, policy.check_flag)
    txn.replace(STAGING, stage_trips(accepted, utc_now()))
    return fatal_rows


def validate_delivery(raw_trips: DataFrame, check_flag: bool = False) -> DataFrame:
    """Return the delivery unchanged, or raise `DeliveryRejected`. Skip the scan if its schema rules out fatal rows."""
    is_fatal = fatal_conversion_condition(raw_trips.schema, check_flag)
    if is_fatal is not None and (fatal_rows := raw_trips.where(is_fatal).count()):
        raise DeliveryRejected(raw_trips.count(), fatal_rows)
    return raw_trips


def _quarantine_rows(txn: Transaction, df: DataFrame) -> int:
    quarantine_table = replace(
        QUARANTINE, columns=dict(df.drop(*FILE_METADATA_COLUMNS).dtypes)
    )
    txn.append(quarantine_table, df)
    return txn.read(quarantine_table).count()


def stage_mixed_layouts(store: TableStore, paths: Mapping[str, str]) -> DataFrame:
    """Overwrite the mixed staging table with the union of the named deliveries, each conformed from its own schema."""
    conformed_dfs = (
        conform_trips(
            validate_delivery(read_trip_files(store.spark, path)),
            [F.lit(name).alias("source_table")],
        )
        for name, path in paths.items()
    )
    return store.replace(MIXED_STAGING, union_all(conformed_dfs))


def stage_first_records(
    store: TableStore, feed: DataFrame, max_rows: int | None
) -> DataFrame:
    """Overwrite staging with the first `max_rows` feed records (all if None) in ingestion order, valid or not."""
    first_records = get_top_n(
        stage_feed(feed),
        INGESTION_ORDER,
        time_slot("received_at", 3_600),
        max_rows,
        "arrival_no",
    )
    staged = first_records.withColumn("load_datetime", timestamp_ntz_literal(utc_now()))
    with store.publishing() as txn:
        txn.clear(QUARANTINE)
        txn.replace_all({STAGING: staged, TRIAL_RECEIPTS: staged})
    return txn.read(TRIAL_RECEIPTS)


def load_staging_database(
    spark: SparkSession, path: str, database: Database, table: str = STAGING.name
) -> None:
    """Replace the rows of a staging table in a relational database with the delivery at `path`."""
    database.replace_rows(
        table, stage_trips(validate_delivery(read_trip_files(spark, path)), utc_now())
    )


def build_pickup_predicates(period: Period, num_ranges: int) -> Sequence[str]:
    """Build index-friendly SQL predicates for up to `num_ranges` pickup time ranges, plus one for null pickups."""
    days = period.days()
    pickup_column = f'"{STAGED_PICKUP}"'
    boundaries = [
        f"'{day} 00:00:00'"
        for day in sorted(
            {days[len(days) * n // num_ranges] for n in range(1, num_ranges)}
        )
    ]
    lower_bounds = [
        f"{pickup_column} IS NOT NULL",
        *(f"{pickup_column} >= {boundary}" for boundary in boundaries),
    ]
    upper_bounds = [
        *(f" AND {pickup_column} < {boundary}" for boundary in boundaries),
        "",
    ]
    return [
        *(lower + upper for lower, upper in zip(lower_bounds, upper_bounds)),
        f"{pickup_column} IS NULL",
    ]
