"""Incremental warehouse updates. Only the affected date partitions are read or rewritten.

`records` are rows of the live feed, conformed by `stage_feed`.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.arithmetic import MEASURE_SUM_TYPE, all_not_null
from farehouse.functions.clock import date_key, utc_now
from farehouse.functions.fingerprint import TRIP_KEY_COLUMNS, row_hash
from farehouse.jobs.retention import check_days_not_archived
from farehouse.jobs.staging import validate_delivery
from farehouse.jobs.star import (
    append_fact,
    append_fact_rows,
    extend_dimensions,
    next_trip_id,
)
from farehouse.operators.frames import distinct_values, materialize, union_all
from farehouse.operators.joins import IdBitmap, lookup_join
from farehouse.operators.merge import get_first_per_key, get_latest_per_key
from farehouse.period import Period
from farehouse.plans.dimensions import apply_location_revisions
from farehouse.plans.fact import (
    cluster_for_write,
    select_fact_inputs,
    fact_trips,
    with_date_keys,
)
from farehouse.plans.revenue import compute_deltas_by_load, build_restatement_log
from farehouse.plans.rules import is_valid, filter_valid_trips, with_fact_names
from farehouse.plans.staging import conform_trips
from farehouse.schema import (
    DIM_LOCATION,
    FACT,
    INGESTION_ORDER,
    STAGED_PICKUP,
    TRIP_LINEAGE,
)
from farehouse.sources.store import Transaction, Snapshot, TableStore
from farehouse.sources.tables import Table
from farehouse.sources.trips import FILE_ROW, read_trip_files

_REPORT_METRIC_COLUMNS = {
    "trips_count": "bigint",
    "total_revenue": MEASURE_SUM_TYPE,
    "avg_trip_amount": "double",
}
_LOAD_DELTA_COLUMNS = {
    "load_date": "date",
    "report_date": "date",
    "added_trips": "bigint",
    "added_revenue": MEASURE_SUM_TYPE,
}
CURRENT_REPORT = Table(
    "mart", "daily_report_current", {"report_date": "date", **_REPORT_METRIC_COLUMNS}
)
REPORT_LOG = Table(
    "mart",
    "daily_report_log",
    {**_LOAD_DELTA_COLUMNS, **_REPORT_METRIC_COLUMNS, "is_restatement": "boolean"},
)


class DaysOutsidePeriod(ValueError):
    """Raised when the days to reload fall outside the load period."""


def append_new_trips(
    store: TableStore, records: DataFrame, zones: DataFrame, period: Period
) -> None:
    """Append valid records whose fingerprint is not in the fact table, deduplicated by lowest `record_id`."""
    hashed_trips = select_fact_inputs(
        filter_valid_trips(records, period), *INGESTION_ORDER
    ).withColumn("source_row_hash", row_hash())
    candidates = materialize(
        get_first_per_key(hashed_trips, ["source_row_hash"], ["record_id"])
    )
    with store.publishing() as txn:
        new_trips = candidates.join(
            find_existing_fingerprints(txn, candidates), "source_row_hash", "left_anti"
        )
        extend_dimensions(txn, records, zones, period)
        append_records(txn, new_trips)


def find_existing_fingerprints(snapshot: Snapshot, candidates: DataFrame) -> DataFrame:
    """Return the `source_row_hash` values of the materialized candidates that are already in the fact table.

    Fact rows are shuffled only if the candidates are too large to broadcast.
    """
    fact_hashes = _read_affected_partitions(snapshot, candidates).select(
        "source_row_hash"
    )
    return lookup_join(
        fact_hashes,
        candidates.select("source_row_hash"),
        ["source_row_hash"],
        "left_semi",
    ).distinct()


def merge_corrections(
    store: TableStore, records: DataFrame, zones: DataFrame, period: Period
) -> None:
    """Upsert each trip's latest record, replacing all its existing rows, or delete them if the record is invalid.

    Only trips within the period are affected. A record is skipped if it has already been merged or a later record
    for the same trip has been applied. The merge is therefore idempotent, and batches of the feed can be applied in
    any order.
    """
    flagged = with_fact_names(records.withColumn("valid", is_valid(period)))
    in_period = period.contains(F.col("pickup_datetime")) & period.contains(
        F.col("dropoff_datetime")
    )
    flagged = select_fact_inputs(
        flagged.where(all_not_null(TRIP_KEY_COLUMNS) & in_period),
        "valid",
        *INGESTION_ORDER,
    )
    candidates = materialize(
        get_latest_per_key(flagged, TRIP_KEY_COLUMNS, INGESTION_ORDER)
    )
    with store.publishing() as txn:
        unapplied = _filter_unapplied_records(txn, candidates)
        existing = _read_affected_partitions(txn, unapplied).select(
            "trip_id", *TRIP_KEY_COLUMNS
        )
        superseded = materialize(
            lookup_join(
                existing,
                unapplied.select(*TRIP_KEY_COLUMNS),
                TRIP_KEY_COLUMNS,
                "left_semi",
            )
        )
        _remove_trips(txn, superseded)

        updates = (
            superseded.select(*TRIP_KEY_COLUMNS)
            .distinct()
            .withColumn("change", F.lit("updated"))
        )
        upserts = (
            unapplied.where("valid")
            .join(updates, list(TRIP_KEY_COLUMNS), "left")
            .fillna({"change": "inserted"})
        )
        extend_dimensions(txn, records, zones, period)
        deletes = with_date_keys(unapplied.where("NOT valid")).withColumn(
            "change", F.lit("withdrawn")
        )
        lineage = union_all([_assign_ids_and_append(txn, upserts), deletes]).withColumn(
            "merged", F.lit(True)
        )
        txn.append(
            TRIP_LINEAGE,
            TRIP_LINEAGE.project(lineage).hint("rebalance", "pickup_date_id"),
        )


def _remove_trips(txn: Transaction, trips: DataFrame) -> None:
    """Delete trips by rewriting their date partitions. Fact rows are not shuffled if the ids can be broadcast."""
    date_keys = _get_pickup_date_keys(trips)
    trip_id = F.col("trip_id")
    deleted_ids = IdBitmap.of(trips, trip_id)
    remaining_trips = deleted_ids.filter(
        txn.read(FACT, date_keys), trip_id, inside=False
    )
    txn.replace(
        FACT,
        cluster_for_write(remaining_trips, gather=not deleted_ids.blocks.small),
        date_keys,
    )


def _filter_unapplied_records(snapshot: Snapshot, candidates: DataFrame) -> DataFrame:
    if not snapshot.folders(TRIP_LINEAGE):
        return candidates
    lineage = snapshot.read(TRIP_LINEAGE, _get_pickup_date_keys(candidates))
    lineage = lookup_join(
        lineage, candidates.select(*TRIP_KEY_COLUMNS), TRIP_KEY_COLUMNS, "left_semi"
    )
    last_applied = lineage.groupBy(*TRIP_KEY_COLUMNS).agg(
        F.max(F.struct(*INGESTION_ORDER, "merged")).alias("applied")
    )
    is_stale = F.struct(*INGESTION_ORDER, F.lit(True).alias("merged")) <= F.col(
        "applied"
    )
    joined = candidates.join(last_applied, list(TRIP_KEY_COLUMNS), "left")
    return materialize(joined.where(~is_stale.eqNullSafe(True)).drop("applied"))


def reload_days(
    store: TableStore, trip_path: str, zones: DataFrame, period: Period, days: Period
) -> None:
    """Overwrite the fact partitions in `days` with a delivery's valid trips. Days without any are left empty."""
    if days.start < period.start or days.end > period.end:
        raise DaysOutsidePeriod(
            f"The days to reload must lie between {period.start} and {period.days()[-1]}"
        )
    staged = conform_trips(
        validate_delivery(read_trip_files(store.spark, trip_path)), [FILE_ROW]
    )
    staged = staged.where(days.contains(F.col(STAGED_PICKUP)))
    with store.publishing() as txn:
        check_days_not_archived(txn, days.date_keys())
        extend_dimensions(txn, staged, zones, period)
        for table in (FACT, TRIP_LINEAGE):
            txn.clear(table, days.date_keys())
        append_fact(txn, filter_valid_trips(staged, period), utc_now(), FILE_ROW)


def apply_zone_revisions(
    store: TableStore, revisions: DataFrame, before: date
) -> DataFrame:
    """Merge revisions effective before the given date into the location dimension, and return each row's outcome."""
    with store.publishing() as txn:
        revised = materialize(
            apply_location_revisions(txn.read(DIM_LOCATION), revisions, before)
        )
        txn.replace(DIM_LOCATION, revised)
    return revised


def apply_report_loads(store: TableStore, records: DataFrame, period: Period) -> None:
    """Incrementally update the daily report and its log. Each load must contain all records received on one day.

    The log stores each load's deltas, so earlier trips are never reread. Reapplying a load replaces its previous
    entries, and loads can be applied in any order.
    """
    new_deltas = materialize(
        compute_deltas_by_load(filter_valid_trips(records, period))
    )
    with store.publishing() as txn:
        retained_deltas = (
            txn.read(REPORT_LOG)
            .select(*_LOAD_DELTA_COLUMNS)
            .join(new_deltas, "load_date", "left_anti")
        )
        txn.replace(
            REPORT_LOG, build_restatement_log(retained_deltas.unionByName(new_deltas))
        )
        txn.replace(
            CURRENT_REPORT,
            get_latest_per_key(txn.read(REPORT_LOG), ["report_date"], ["load_date"]),
        )


def append_records(txn: Transaction, trips: DataFrame) -> None:
    """Append valid feed records to the fact table without deduplicating, and record their lineage."""
    fact_rows = _assign_ids_and_append(
        txn, trips.withColumn("change", F.lit("inserted"))
    )
    txn.append(TRIP_LINEAGE, fact_rows.withColumn("merged", F.lit(False)))


def _get_pickup_date_keys(trips: DataFrame) -> list[int]:
    return distinct_values(trips, date_key("pickup_datetime"))


def _read_affected_partitions(snapshot: Snapshot, trips: DataFrame) -> DataFrame:
    """Read the fact partitions for the pickup dates of the incoming trips."""
    date_keys = _get_pickup_date_keys(trips)
    check_days_not_archived(snapshot, date_keys)
    return snapshot.read(FACT, date_keys)


def _assign_ids_and_append(txn: Transaction, records: DataFrame) -> DataFrame:
    # Materialize the assigned ids so that the fact and lineage tables get the same values.
    lineage_columns = [*INGESTION_ORDER, "change"]
    trips = materialize(select_fact_inputs(records, *lineage_columns))
    fact_rows = materialize(
        fact_trips(
            trips,
            utc_now(),
            first_id=next_trip_id(txn),
            spread=["record_id"],
            keep=lineage_columns,
        )
    )
    append_fact_rows(txn, fact_rows)
    return fact_rows
