"""Backfill the warehouse from an archive of monthly files."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.arithmetic import any_of, exact_sum
from farehouse.functions.clock import utc_now
from farehouse.jobs.retention import check_days_not_archived
from farehouse.jobs.staging import validate_delivery
from farehouse.jobs.star import (
    POSITION_COLUMN,
    append_fact,
    extend_dimensions,
    build_release_report,
)
from farehouse.operators.constraints import enforce_constraints
from farehouse.operators.frames import distinct_values
from farehouse.period import PerRowMonth, Period
from farehouse.plans.quality import build_quality_report
from farehouse.plans.rules import build_trip_rules, filter_valid_trips
from farehouse.plans.staging import load_month, stage_trips
from farehouse.schema import AUDIT, DIM_DATE, FACT, STAGING, TRIP_LINEAGE
from farehouse.sources.store import Snapshot, TableStore
from farehouse.sources.tables import Table
from farehouse.sources.trips import read_trip_files
from farehouse.sources.zones import read_zone_lookup


def _make_monthly_table(table: Table) -> Table:
    return replace(
        table,
        name=f"{table.name}_by_month",
        columns={"load_month": "date", **table.columns},
        key=("load_month", *table.key) if table.key else (),
        partition_by="load_month",
    )


MONTHLY_STAGING = _make_monthly_table(STAGING)
MONTHLY_AUDIT = _make_monthly_table(AUDIT)


def backfill_months(
    store: TableStore,
    archive_path: str,
    zone_path: str,
    months: Sequence[date] | None = None,
) -> None:
    """Load the given months from an archive (all by default), overwriting existing data for those months.

    Each row is validated against its source file's month, given by `file_month`, so trips outside that month are
    rejected. All months share the same few scans and are committed in one transaction.
    """
    load_time = utc_now()
    zones_df = read_zone_lookup(store.spark, zone_path)
    archive_df = read_trip_files(store.spark, archive_path)
    if months is None:
        months = distinct_values(archive_df, load_month())
    periods = [Period.month(month.year, month.month) for month in months]
    months = [period.start for period in periods]
    date_keys = [key for period in periods for key in period.date_keys()]
    incoming_df = stage_trips(
        validate_delivery(filter_by_file_month(archive_df, periods)),
        load_time,
        [load_month()],
    )

    with store.publishing() as txn:
        check_days_not_archived(txn, date_keys)
        txn.replace(MONTHLY_STAGING, incoming_df, months)
        staged_df = txn.read(MONTHLY_STAGING, months, position=POSITION_COLUMN)
        txn.replace(
            MONTHLY_AUDIT,
            build_quality_report(
                staged_df, build_trip_rules(PerRowMonth()), load_time, ["load_month"]
            ),
            months,
        )
        txn.clear(TRIP_LINEAGE, date_keys)
        if txn.folders(FACT, date_keys):
            txn.clear(FACT, date_keys)
            txn.replace(
                DIM_DATE,
                txn.read(DIM_DATE).where(~F.trunc("full_date", "month").isin(months)),
            )
        extend_dimensions(txn, staged_df, zones_df, PerRowMonth())
        append_fact(
            txn,
            filter_valid_trips(staged_df, PerRowMonth()),
            load_time,
            POSITION_COLUMN,
        )
        enforce_constraints(txn.read_all([MONTHLY_AUDIT]))


def filter_by_file_month(archive_df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Filter to the given file months. Range predicates on the raw column are pushed down to skip other months."""
    return archive_df.where(
        any_of(
            F.col("file_month").between(period.start, period.days()[-1])
            for period in periods
        )
    )


def get_monthly_load_status(snapshot: Snapshot) -> DataFrame:
    """Return stored row counts and revenue per backfilled month. `passed` is true if the month has trips."""
    staging_counts_df = (
        snapshot.read(MONTHLY_STAGING)
        .groupBy("load_month")
        .agg(F.count("*").alias("staging_rows"))
    )
    report_totals_df = (
        build_release_report(snapshot)
        .groupBy(F.trunc("report_date", "month").alias("load_month"))
        .agg(
            F.sum("trips_count").alias("fact_rows"),
            F.count("*").alias("mart_rows"),
            exact_sum("total_revenue").alias("total_revenue"),
        )
    )
    status_df = staging_counts_df.join(report_totals_df, "load_month", "left").fillna(
        0, ["fact_rows", "mart_rows"]
    )
    return status_df.withColumn("passed", F.col("fact_rows") > 0)
