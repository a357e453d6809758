"""Streaming jobs that maintain live reports. Each takes the staged records from `read_feed` and returns its sinks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farehouse.functions.arithmetic import MEASURE_SUM_TYPE
from farehouse.functions.clock import calendar_date, date_key
from farehouse.functions.fingerprint import TRIP_KEY_COLUMNS
from farehouse.operators.frames import cached, distinct_values, union_all
from farehouse.operators.joins import SkewAwareLookup
from farehouse.period import Period
from farehouse.plans.demand import (
    borough_windows,
    build_partial_zone_sessions,
    busy_spells,
    is_late_record,
)
from farehouse.plans.quality import summarize_quality_by_file
from farehouse.plans.revenue import compute_daily_totals, trip_revenue_rollup_aggs
from farehouse.plans.rules import build_trip_rules, filter_valid_trips
from farehouse.schema import INGESTION_COLUMNS, get_fact_columns
from farehouse.sources.store import Transaction, TableStore
from farehouse.sources.tables import Table
from farehouse.streaming.sinks import publish_batches, overwrite_period_partition

_ZONE = "pickup_location_id"
_TOTAL_COLUMNS = {"trips_count": "bigint", "total_revenue": MEASURE_SUM_TYPE}

DELIVERY_AUDIT = Table(
    "dwh",
    "delivery_quality_results",
    {
        "source_file": "string",
        "checked_rows": "bigint",
        "failed_time_order": "bigint",
        "failed_period": "bigint",
        "failed_distance": "bigint",
        "failed_total_amount": "bigint",
        "failed_passengers": "bigint",
        "failed_required_ids": "bigint",
        "check_status": "string",
        "period": "string",
    },
    partition_by="period",
)
LIVE_REPORT = Table(
    "mart",
    "daily_report_live",
    {
        "report_date": "date",
        **_TOTAL_COLUMNS,
        "avg_trip_amount": "double",
        "avg_trip_distance": "double",
        "avg_trip_duration_minutes": "double",
        "period": "string",
    },
    partition_by="period",
)
BOROUGH_WINDOWS = Table(
    "mart",
    "borough_windows",
    {
        "window_start": "timestamp_ntz",
        "pickup_borough": "string",
        **_TOTAL_COLUMNS,
        "date_id": "int",
    },
    partition_by="date_id",
)
LATE_RECORDS = Table(
    "staging",
    "late_records",
    {**INGESTION_COLUMNS, **get_fact_columns(*TRIP_KEY_COLUMNS, "total_amount")},
)
ZONE_SESSIONS = Table(
    "mart",
    "zone_busy_spells",
    {
        _ZONE: "bigint",
        "first_pickup": "timestamp_ntz",
        "last_pickup": "timestamp_ntz",
        **_TOTAL_COLUMNS,
        "date_id": "int",
    },
    partition_by="date_id",
)


def audit_deliveries(
    records: DataFrame, store: TableStore, period: Period
) -> list[DataStreamWriter]:
    """Maintain failure counts per source file for the six data quality rules, evaluated against the period."""
    return [
        overwrite_period_partition(
            summarize_quality_by_file(records, build_trip_rules(period)),
            store,
            DELIVERY_AUDIT,
            period,
        )
    ]


def report_daily(
    records: DataFrame, store: TableStore, period: Period
) -> list[DataStreamWriter]:
    """Maintain the daily report. A late-arriving trip updates the totals for its pickup date."""
    return [
        overwrite_period_partition(
            compute_daily_totals(filter_valid_trips(records, period)),
            store,
            LIVE_REPORT,
            period,
        )
    ]


def follow_boroughs(
    records: DataFrame,
    store: TableStore,
    zones: DataFrame,
    period: Period,
    allowed_delay: timedelta = timedelta(hours=6),
) -> list[DataStreamWriter]:
    """Aggregate demand per borough over sliding one-hour windows.

    Records received more than `allowed_delay` after pickup are routed to `LATE_RECORDS`. Each batch is read once and
    its totals are merged into the existing totals for the affected dates.
    """
    is_late = is_late_record(allowed_delay)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        with cached(batch), cached(
            borough_windows(batch.where(~is_late), zones)
        ) as batch_totals:
            txn.append(LATE_RECORDS, batch.where(is_late))
            date_keys = distinct_values(batch_totals, date_key("window_start"))
            combined_df = union_all(
                [txn.read(BOROUGH_WINDOWS, date_keys), batch_totals]
            )
            merged_totals = combined_df.groupBy("window_start", "pickup_borough").agg(
                *trip_revenue_rollup_aggs()
            )
            _overwrite_date_partitions(
                txn, BOROUGH_WINDOWS, merged_totals, "window_start", date_keys
            )

    trips = LATE_RECORDS.project(filter_valid_trips(records, period))
    return [
        publish_batches(
            trips, store, BOROUGH_WINDOWS.name, process_batch, period=period
        )
    ]


def stream_zone_sessions(
    records: DataFrame, store: TableStore, period: Period, gap_seconds: int = 600
) -> list[DataStreamWriter]:
    """Sessionize each zone's pickups within the period. A late-arriving trip may merge two sessions.

    Each batch is pre-aggregated by zone and time slot before the shuffle to avoid skew from hot zones such as airports.
    It is merged only with existing sessions in the same zones on dates within `gap_seconds` of its pickups. Only the
    date partitions in which an affected session starts are rewritten.
    """
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    dates_within_gap = F.sequence(
        calendar_date(F.col("first_pickup") - gap),
        calendar_date(F.col("last_pickup") + gap),
    )
    overlap_conditions = [
        F.col("day").between(
            calendar_date("first_pickup"), calendar_date("last_pickup")
        )
    ]

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        with cached(build_partial_zone_sessions(batch, gap_seconds)) as new_sessions:
            zone_day_lookup = SkewAwareLookup.measured(
                new_sessions.select(
                    _ZONE, F.explode(dates_within_gap).alias("day")
                ).distinct()
            )
            affected_sessions = zone_day_lookup.join(
                txn.read(ZONE_SESSIONS, period.date_keys()),
                [_ZONE],
                "left_semi",
                overlap_conditions,
            )
            with cached(
                union_all([affected_sessions, new_sessions])
            ) as partial_sessions:
                date_keys = distinct_values(partial_sessions, date_key("first_pickup"))
                unaffected_sessions = zone_day_lookup.join(
                    txn.read(ZONE_SESSIONS, date_keys),
                    [_ZONE],
                    "left_anti",
                    overlap_conditions,
                )
                sessions = union_all(
                    [unaffected_sessions, busy_spells(partial_sessions, gap_seconds)]
                )
                _overwrite_date_partitions(
                    txn, ZONE_SESSIONS, sessions, "first_pickup", date_keys
                )

    trips = filter_valid_trips(records, period).select(
        _ZONE, "pickup_datetime", "total_amount"
    )
    return [
        publish_batches(trips, store, ZONE_SESSIONS.name, process_batch, period=period)
    ]


def _overwrite_date_partitions(
    txn: Transaction,
    table: Table,
    df: DataFrame,
    timestamp_column: str,
    date_keys: list[int],
) -> None:
    txn.replace(
        table,
        df.withColumn("date_id", date_key(timestamp_column)).hint(
            "rebalance", "date_id"
        ),
        date_keys,
    )
