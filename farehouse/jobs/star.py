"""Build and append to the star schema, enforcing its constraints."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import utc_now
from farehouse.operators.constraints import (
    ConstraintViolation,
    enforce_constraints,
    find_foreign_key_orphans,
    get_foreign_key_targets,
)
from farehouse.operators.frames import union_all
from farehouse.operators.merge import insert_if_absent
from farehouse.period import Period, Timeframe
from farehouse.plans.census import StagingCounts
from farehouse.plans.dimensions import build_dimensions
from farehouse.plans.fact import fact_trips, with_date_keys
from farehouse.plans.revenue import daily_report, compute_daily_sums
from farehouse.plans.rules import Rule, filter_valid_trips, with_fact_names
from farehouse.schema import (
    AUDIT,
    COLD_TRIPS,
    DIM_DATE,
    DIMENSIONS,
    FACT,
    ARCHIVED_DAILY_TOTALS,
    STAGING,
    STAR_SCHEMA_TABLES,
    TRIP_LINEAGE,
)
from farehouse.sources.store import Transaction, Snapshot, TableStore, run_concurrently
from farehouse.sources.tables import Table
from farehouse.sources.zones import read_zone_lookup

log = logging.getLogger(__name__)

POSITION_COLUMN = "_position"
_LAST_TRIP_ID = "last_trip_id"


def load_warehouse(
    store: TableStore, zone_path: str, period: Period, extra_rules: Sequence[Rule] = ()
) -> None:
    """Rebuild the audit table, the four dimensions and the fact table from the staging table.

    Failed quality rules do not stop the load, and `extra_rules` are audited without filtering rows from the fact
    table. A constraint violation or any other error aborts the transaction.
    """
    with store.publishing() as txn:
        rebuild_star(txn, zone_path, period, extra_rules)
    log.info("Published the star schema in %s", store.root)


def rebuild_star(
    draft: Transaction, zone_path: str, period: Period, extra_rules: Sequence[Rule] = ()
) -> None:
    """Run the `load_warehouse` rebuild in an open transaction.

    Staging is scanned to compute its counts, to build the fact table, and to count the rows in each fact slice.
    """
    spark, load_time = draft.store.spark, utc_now()
    staged = draft.read(STAGING, position=POSITION_COLUMN)
    staging_counts = StagingCounts(staged, period, extra_rules)

    def write_fact() -> None:
        replace_fact(
            draft,
            filter_valid_trips(staged, period),
            load_time,
            POSITION_COLUMN,
            staging_counts.day_sizes(),
        )

    def write_audit_and_dimensions() -> None:
        draft.replace_all(
            staging_counts.tables(read_zone_lookup(spark, zone_path), load_time)
        )
        enforce_constraints(draft.read_all([AUDIT, *DIMENSIONS]))

    run_concurrently(spark, [write_fact, write_audit_and_dimensions])
    enforce_constraints(draft.read_all(STAR_SCHEMA_TABLES), only=[FACT])


def replace_fact(
    draft: Transaction,
    trips: DataFrame,
    load_time: datetime,
    spread: str,
    day_sizes: DataFrame | None = None,
) -> None:
    """Overwrite the fact table with `trips`, with ids from 1. `spread` names a column that distinguishes duplicates.

    This is part of a rebuild, which checks the constraints once all its tables are written.
    """
    draft.clear(FACT)
    reset_trip_state(draft)
    _write_fact_rows(
        draft, fact_trips(trips, load_time, spread=[spread], day_sizes=day_sizes)
    )


def append_fact(
    draft: Transaction, trips: DataFrame, load_time: datetime, spread: str
) -> DataFrame:
    """Assign the next unused ids to `trips` and append them to the fact table via `append_fact_rows`."""
    return append_fact_rows(
        draft,
        fact_trips(trips, load_time, first_id=next_trip_id(draft), spread=[spread]),
    )


def next_trip_id(snapshot: Snapshot) -> int:
    """Return the next unused trip id. Ids are never reused, even after their trips are deleted or reloaded."""
    return snapshot.notes.get(_LAST_TRIP_ID, 0) + 1


def reset_trip_state(draft: Transaction) -> None:
    """Restart the trip id sequence at 1, and clear the lineage and archive tables of the previous trips."""
    draft.notes[_LAST_TRIP_ID] = 0
    for table in (TRIP_LINEAGE, COLD_TRIPS, ARCHIVED_DAILY_TOTALS):
        draft.clear(table)


def append_fact_rows(draft: Transaction, fact_rows: DataFrame) -> DataFrame:
    """Append fact rows whose ids start at `next_trip_id`, and return them read back from storage.

    Used by every append, merge, reload and streaming batch. Raises `ConstraintViolation` if the new rows or the
    dimensions violate a constraint. Existing trips are not scanned, since ids above the high-water mark cannot collide.
    """
    first_id = next_trip_id(draft)
    written = _write_fact_rows(draft, fact_rows)
    unused_id = F.when(F.col("trip_id") >= first_id, F.col("trip_id"))
    enforce_constraints(
        {**draft.read_all(DIMENSIONS), FACT: written.withColumn("trip_id", unused_id)}
    )
    return written


def _write_fact_rows(draft: Transaction, fact_rows: DataFrame) -> DataFrame:
    written = draft.read_folders(FACT, draft.append(FACT, fact_rows))
    draft.notes[_LAST_TRIP_ID] = max(
        next_trip_id(draft) - 1, written.agg(F.max("trip_id")).first()[0] or 0
    )
    return written


def extend_dimensions(
    draft: Transaction,
    staged: DataFrame,
    zones: DataFrame,
    period: Timeframe,
    tables: Sequence[Table] = DIMENSIONS,
) -> None:
    """Insert missing dimension members referenced by the staged rows. Existing members are not updated."""
    incoming_dims = build_dimensions(staged, zones, period)
    draft.replace_all(
        {
            table: insert_if_absent(draft.read(table), incoming_dims[table], table.key)
            for table in tables
        }
    )


def find_incoming_orphans(snapshot: Snapshot, staged: DataFrame) -> DataFrame:
    """Return the staged values of the fact table's six foreign keys that have no matching dimension row."""
    return find_foreign_key_orphans(
        with_date_keys(with_fact_names(staged)),
        get_foreign_key_targets(FACT, snapshot.read_all(DIMENSIONS)),
    )


def check_no_orphans(orphans: DataFrame) -> None:
    """Raise `ConstraintViolation` if the result of `find_incoming_orphans` is not empty."""
    if orphan_counts := sorted(
        orphans.groupBy("foreign_key").agg(F.sum("orphan_rows")).collect()
    ):
        reasons = ", ".join(
            f"{row_count} rows with an unknown {key}"
            for key, row_count in orphan_counts
        )
        raise ConstraintViolation(f"Append refused: {reasons}")


def build_release_report(snapshot: Snapshot) -> DataFrame:
    """Build the daily report from a snapshot's fact table, date dimension and archived daily totals."""
    archived_totals = (
        snapshot.read(ARCHIVED_DAILY_TOTALS)
        if snapshot.folders(ARCHIVED_DAILY_TOTALS)
        else None
    )
    return daily_report(snapshot.read(FACT), snapshot.read(DIM_DATE), archived_totals)


def read_daily_sums(snapshot: Snapshot) -> DataFrame:
    """Return the union of the fact table's daily sums and the archived daily totals."""
    return union_all(
        [compute_daily_sums(snapshot.read(FACT)), snapshot.read(ARCHIVED_DAILY_TOTALS)]
    )
