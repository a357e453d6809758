"""Archive old trips from the fact table while preserving their totals in the daily report."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import functions as F

from farehouse.plans.revenue import compute_daily_sums
from farehouse.schema import COLD_TRIPS, FACT, ARCHIVED_DAILY_TOTALS
from farehouse.sources.store import Snapshot, TableStore, parse_partition_value


class DaysArchived(ValueError):
    """Raised when a job would need to compare or replace trips that are in cold storage."""


def archive_trips(store: TableStore, cutoff_date: date) -> None:
    """Move trips picked up before `cutoff_date` to cold storage, and add their sums to the archived daily totals.

    Only the affected partitions are read, and no others are rewritten. The move and the totals commit atomically, so
    a failure cannot lose or double-count a trip. Rerunning with the same or a later cutoff adds to the archive.
    """
    fact_date_keys = {
        int(parse_partition_value(folder)) for folder in store.current().folders(FACT)
    }
    if not (
        expired_date_keys := [
            key for key in fact_date_keys if key < int(f"{cutoff_date:%Y%m%d}")
        ]
    ):
        return
    with store.publishing() as txn:
        archived_trips = txn.read_folders(
            COLD_TRIPS, txn.append(COLD_TRIPS, txn.read(FACT, expired_date_keys))
        )
        txn.clear(FACT, expired_date_keys)
        daily_sums = txn.read(ARCHIVED_DAILY_TOTALS).unionByName(
            compute_daily_sums(archived_trips)
        )
        sum_exprs = (F.sum(name).alias(name) for name in daily_sums.columns[1:])
        txn.replace(
            ARCHIVED_DAILY_TOTALS, daily_sums.groupBy("report_date").agg(*sum_exprs)
        )


def check_days_not_archived(snapshot: Snapshot, date_keys: Collection[int]) -> None:
    """Raise `DaysArchived` if any of these pickup dates has trips in cold storage, to prevent double counting."""
    if folders := snapshot.folders(COLD_TRIPS, date_keys):
        raise DaysArchived(
            f"The trips of {min(map(parse_partition_value, folders))} have been retired and cannot be changed"
        )
