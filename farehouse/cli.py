"""Command-line interface: `python -m farehouse <command> ...`. Each job is a subcommand that a scheduler can run."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from farehouse.jobs import (
    backfill,
    compaction,
    deliveries,
    extracts,
    incremental,
    recovery,
    retention,
    staging,
    star,
    validation,
    zone_history,
)
from farehouse.jobs.monthly_load import LoadFailed, MonthlyLoad
from farehouse.jobs.warehouse import Warehouse
from farehouse.operators.constraints import ConstraintViolation, build_constraint_report
from farehouse.period import Period
from farehouse.plans import (
    demand,
    monitoring,
    network,
    quality,
    reconciliation,
    revenue,
)
from farehouse.plans.rules import Rule
from farehouse.plans.staging import stage_feed
from farehouse.queries import get_queries_by_name
from farehouse.schema import (
    AUDIT,
    DIM_DATE,
    DIM_LOCATION,
    FACT,
    ARCHIVED_DAILY_TOTALS,
    STAGING,
    STAR_SCHEMA_TABLES,
)
from farehouse.session import build_session
from farehouse.sources.database import Database
from farehouse.sources.store import Snapshot, WriteConflictError
from farehouse.sources.zones import conform_zones, read_zone_lookup
from farehouse.streaming import ingest, live_reports, reversals
from farehouse.streaming.feed import read_feed, run_streams

log = logging.getLogger("farehouse")

# Errors with self-explanatory messages. The command exits with status 1 and no traceback.
_EXPECTED_ERRORS = (
    ConstraintViolation,
    FileExistsError,
    FileNotFoundError,
    LoadFailed,
    WriteConflictError,
    incremental.DaysOutsidePeriod,
    retention.DaysArchived,
    staging.DeliveryRejected,
    validation.ValidationFailed,
)

# Stream name -> (job function, arguments it requires besides the records and the store).
STREAMS = {
    "staging": (ingest.stream_to_staging, ()),
    "warehouse": (ingest.stream_to_star_schema, ("zones", "period")),
    "distinct-trips": (ingest.deduplicate_trips, ("period",)),
    "latest-trips": (ingest.upsert_latest_trips, ()),
    "quality": (live_reports.audit_deliveries, ("period",)),
    "daily-report": (live_reports.report_daily, ("period",)),
    "borough-windows": (live_reports.follow_boroughs, ("zones", "period")),
    "busy-spells": (live_reports.stream_zone_sessions, ("period",)),
    "reversals": (reversals.match_reversals, ()),
}

# Report name -> (report function, input warehouse tables).
REPORTS = {
    "amount-mismatches": (monitoring.amount_mismatches, (STAGING,)),
    "borough-flows": (revenue.borough_flows, (FACT, DIM_LOCATION)),
    "calendar-rollup": (revenue.calendar_rollup, (FACT,)),
    "catchments": (network.find_zone_catchments, (FACT,)),
    "daily": (revenue.daily_report, (FACT, DIM_DATE, ARCHIVED_DAILY_TOTALS)),
    "duplicates": (reconciliation.duplicate_trips, (FACT,)),
    "duration-percentiles": (demand.compute_route_duration_percentiles, (FACT,)),
    "flow-rank": (network.compute_zone_pagerank, (FACT,)),
    "hourly-balance": (demand.compute_zone_hourly_balance, (FACT,)),
    "near-duplicates": (reconciliation.near_duplicate_trips, (FACT,)),
    "outliers": (monitoring.find_route_amount_outliers, (FACT,)),
    "payment-mix": (revenue.compute_daily_payment_mix, (FACT,)),
    "peaks": (demand.compute_peak_concurrent_trips, (FACT,)),
    "profile": (quality.profile_measures, (STAGING,)),
    "reporting-gaps": (monitoring.find_vendor_reporting_gaps, (FACT,)),
    "revenue-cube": (revenue.revenue_cube, (FACT, DIM_LOCATION)),
    "top-routes": (revenue.get_top_routes_per_day, (FACT,)),
    "travel-times": (network.compute_zone_travel_times, (FACT,)),
}


def month(text: str) -> Period:
    """Parse a month in YYYY-MM format, such as '2024-01'."""
    month_start = datetime.strptime(text, "%Y-%m")
    return Period.month(month_start.year, month_start.month)


def parse_assignment(text: str) -> tuple[str, str]:
    """Parse 'name=value'. The value may contain equals signs."""
    name, value = text.split("=", 1)
    return name, value


_ASSIGNMENT_OPTIONS = {"type": parse_assignment, "action": "append", "default": []}
_ARGUMENTS = {
    "--warehouse": {
        "required": True,
        "metavar": "FOLDER",
        "help": "the warehouse's root on shared storage",
    },
    "--prefix": {"default": "", "help": "put before the catalog's layer names"},
    "--month": {
        "required": True,
        "type": month,
        "dest": "period",
        "metavar": "YYYY-MM",
        "help": "the period",
    },
    "--trips": {
        "required": True,
        "metavar": "PATH",
        "help": "a Parquet delivery of trips",
    },
    "--feed": {
        "required": True,
        "metavar": "PATH",
        "help": "Parquet records of the live feed",
    },
    "--zones": {
        "required": True,
        "metavar": "PATH",
        "help": "the zone lookup, as CSV or Parquet; may be missing",
    },
    "--revisions": {
        "required": True,
        "metavar": "PATH",
        "help": "Parquet notices that restate zones",
    },
    "--max-rows": {
        "type": int,
        "metavar": "N",
        "help": "stage only the first N rows, as a trial",
    },
    "--check-flag": {
        "action": "store_true",
        "help": "treat a flag of over 10 characters as fatal",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set fatal rows aside instead of refusing the delivery",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the tasks that the last run with these inputs finished",
    },
    "--rule": {
        **_ASSIGNMENT_OPTIONS,
        "metavar": "NAME=SQL",
        "help": "also audit the rows that meet this condition",
    },
    "--conf": {
        **_ASSIGNMENT_OPTIONS,
        "metavar": "KEY=VALUE",
        "help": "a Spark setting",
    },
    "--only": {
        "type": month,
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "load these months instead of all",
    },
    "--days": {
        "required": True,
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '5 minutes' or so",
    },
    "--files-per-batch": {
        "type": int,
        "metavar": "N",
        "help": "limit the size of a batch",
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "write the result to this new Parquet folder instead of showing it",
    },
    "--preview-rows": {
        "type": int,
        "default": 100,
        "metavar": "N",
        "help": "show this many rows without --output",
    },
    "--to": {
        "required": True,
        "metavar": "FOLDER",
        "help": "the folder that is to hold the export",
    },
    "--before": {
        "required": True,
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "the first day that stays",
    },
    "streams": {"nargs": "+", "choices": list(STREAMS)},
    "report": {
        "choices": list(REPORTS),
        "metavar": "REPORT",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "Spark SQL over the layers staging, dwh and mart"},
    "name": {
        "choices": sorted(get_queries_by_name()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "a folder of delivered tables"},
}
_WAREHOUSE_ARGS = ("--warehouse", "--prefix")
_OUTPUT_ARGS = ("--output", "--preview-rows")
_STAGING_ARGS = ("--trips", "--max-rows", "--check-flag", "--quarantine")


def _command(*arguments: str) -> Callable[[Callable], Callable]:
    def decorator(method: Callable) -> Callable:
        method.arguments = arguments
        return method

    return decorator


class Commands:
    """CLI commands, one per method. Each docstring is used as help text, and `_command` declares the arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.warehouse = (
            Warehouse(spark, args.warehouse, args.prefix)
            if "warehouse" in args
            else None
        )

    @_command(*_WAREHOUSE_ARGS)
    def setup(self) -> None:
        """Recreate the warehouse with three layers, seven empty tables and the report view."""
        self.warehouse.recreate()

    @_command(*_WAREHOUSE_ARGS, *_STAGING_ARGS, "--zones", "--month", "--resume")
    def monthly_load(self) -> None:
        """Run stage, build and validate in order."""
        load = MonthlyLoad(
            self.args.trips, self.args.zones, self.args.period, self._staging_policy()
        )
        load.run(self.warehouse, self.args.resume)

    @_command(*_WAREHOUSE_ARGS, *_STAGING_ARGS)
    def stage(self) -> None:
        """Overwrite the staging table with a delivery."""
        staging.load_staging(self.warehouse, self.args.trips, self._staging_policy())

    @_command(*_WAREHOUSE_ARGS, "--zones", "--month", "--rule")
    def build(self) -> None:
        """Rebuild the audit, dimension and fact tables from staging."""
        extra_rules = [
            Rule.failing_where(name, condition, condition)
            for name, condition in self.args.rule
        ]
        star.load_warehouse(
            self.warehouse, self.args.zones, self.args.period, extra_rules
        )

    @_command(*_WAREHOUSE_ARGS, "--month")
    def validate(self) -> None:
        """Fail unless the warehouse contains trips, all within this month, and the report view shows them."""
        validation.validate_warehouse(self.warehouse, self.args.period)

    @_command("--trips")
    def stage_database(self) -> None:
        """Overwrite the staging table in the database configured by spark.farehouse.jdbc.*."""
        staging.load_staging_database(
            self.spark, self.args.trips, Database.from_settings(self.spark)
        )

    @_command(*_WAREHOUSE_ARGS, "--trips", "--zones", "--only", *_OUTPUT_ARGS)
    def backfill(self) -> None:
        """Backfill months from an archive and show each month's load status."""
        months = [period.start for period in self.args.only] if self.args.only else None
        backfill.backfill_months(
            self.warehouse, self.args.trips, self.args.zones, months
        )
        self._present(
            backfill.get_monthly_load_status(self.warehouse.current()).orderBy(
                "load_month"
            )
        )

    @_command(*_WAREHOUSE_ARGS, "--feed", "--zones", "--month")
    def append(self) -> None:
        """Append feed trips whose fingerprint is not already in the fact table."""
        incremental.append_new_trips(
            self.warehouse, self._records(), self._zones(), self.args.period
        )

    @_command(*_WAREHOUSE_ARGS, "--feed", "--month", *_OUTPUT_ARGS)
    def offer(self) -> None:
        """Append each feed delivery atomically, or reject it if it references a missing dimension key."""
        outcomes_df = deliveries.load_deliveries(
            self.warehouse, self._records(), self.args.period
        )
        self._present(outcomes_df.orderBy("source_file"))

    @_command(*_WAREHOUSE_ARGS, "--feed", "--zones", "--month")
    def extend_dimensions(self) -> None:
        """Add the feed's new dates, vendors, payment types and locations so rejected deliveries can be retried."""
        with self.warehouse.publishing() as txn:
            star.extend_dimensions(
                txn, self._records(), self._zones(), self.args.period
            )

    @_command(*_WAREHOUSE_ARGS, "--zones", *_OUTPUT_ARGS)
    def recover(self) -> None:
        """Append backfilled trips that were rejected only for falling outside their file's month."""
        staged_df = self._loaded().read(
            backfill.MONTHLY_STAGING, position=star.POSITION_COLUMN
        )
        self._present(
            recovery.recover_out_of_period_trips(
                self.warehouse, staged_df, self._zones(), star.POSITION_COLUMN
            ).drop(star.POSITION_COLUMN)
        )

    @_command(*_WAREHOUSE_ARGS, "--before")
    def retire(self) -> None:
        """Archive old trips to cold storage. Archived days remain in the daily report."""
        retention.archive_trips(self.warehouse, self.args.before)

    @_command(*_WAREHOUSE_ARGS, "--feed", "--zones", "--month")
    def merge(self) -> None:
        """Apply each trip's latest feed record as an update, insert or delete."""
        incremental.merge_corrections(
            self.warehouse, self._records(), self._zones(), self.args.period
        )

    @_command(*_WAREHOUSE_ARGS, "--trips", "--zones", "--month", "--days")
    def reload_days(self) -> None:
        """Overwrite a date range of the fact table with a delivery's trips."""
        first_day, last_day = self.args.days
        date_range = Period(first_day, last_day + timedelta(days=1))
        incremental.reload_days(
            self.warehouse, self.args.trips, self._zones(), self.args.period, date_range
        )

    @_command(*_WAREHOUSE_ARGS, "--revisions", "--month")
    def revise_zones(self) -> None:
        """Apply the zone revisions effective by the end of the month."""
        incremental.apply_zone_revisions(
            self.warehouse, self._revisions(), self.args.period.end
        )

    @_command(*_WAREHOUSE_ARGS, "--zones", "--revisions", "--month")
    def version_zones(self) -> None:
        """Store the zone history (SCD Type 2), and the staged trips with the versions valid at pickup and dropoff."""
        staged_df = self._loaded().read(STAGING)
        zone_history.store_zone_history(
            self.warehouse,
            staged_df,
            self._zones(),
            self._revisions(),
            self.args.period,
        )

    @_command(*_WAREHOUSE_ARGS, *_OUTPUT_ARGS)
    def constraints(self) -> None:
        """Count the stored rows that violate each key, NOT NULL and length constraint."""
        self._present(
            build_constraint_report(
                self._loaded().read_all([AUDIT, *STAR_SCHEMA_TABLES])
            )
        )

    @_command(*_WAREHOUSE_ARGS)
    def compact(self) -> None:
        """Compact tables and partitions fragmented by appends and streams. Stop the streams first."""
        for name, table in self._loaded().written_tables().items():
            if folders := compaction.compact(self.warehouse, table):
                log.info("Compacted %s into %d folders", name, len(folders))

    @_command(*_WAREHOUSE_ARGS, "--to")
    def export(self) -> None:
        """Export the denormalized trips table to a folder for analysts, overwriting any previous export."""
        extracts.export_wide_trips(
            self._loaded().read_all(STAR_SCHEMA_TABLES), self.args.to
        )

    @_command(
        "streams",
        *_WAREHOUSE_ARGS,
        "--feed",
        "--zones",
        "--month",
        "--every",
        "--files-per-batch",
    )
    def stream(self) -> None:
        """Run streams over the files that have arrived in the feed folder since their last run."""
        records_df = read_feed(self.spark, self.args.feed, self.args.files_per_batch)
        available_args = {"zones": self._zones(), "period": self.args.period}
        sinks = []
        for job, required_args in (STREAMS[name] for name in self.args.streams):
            sinks += job(
                records_df,
                self.warehouse,
                **{arg: available_args[arg] for arg in required_args},
            )
        run_streams(self.spark, sinks, self.args.every)

    @_command("statement", *_WAREHOUSE_ARGS, *_OUTPUT_ARGS)
    def sql(self) -> None:
        """Query the warehouse."""
        self._loaded()
        self.warehouse.expose()
        self._present(self.spark.sql(self.args.statement))

    @_command("report", *_WAREHOUSE_ARGS, *_OUTPUT_ARGS)
    def report(self) -> None:
        """Compute a report from the stored tables."""
        build_report, tables = REPORTS[self.args.report]
        self._present(build_report(*self._loaded().read_all(tables).values()))

    @_command("name", "data_dir", *_OUTPUT_ARGS)
    def query(self) -> None:
        """Run a predefined query over a folder of source tables."""
        self._present(
            get_queries_by_name()[self.args.name](self.spark, self.args.data_dir)
        )

    def _loaded(self) -> Snapshot:
        snapshot = self.warehouse.current()
        if snapshot.number == 0:
            raise FileNotFoundError(
                f"Nothing has been loaded into {self.warehouse.root}"
            )
        return snapshot

    def _staging_policy(self) -> staging.StagingPolicy:
        return staging.StagingPolicy(
            self.args.max_rows, self.args.check_flag, self.args.quarantine
        )

    def _records(self) -> DataFrame:
        return stage_feed(
            staging.validate_delivery(self.spark.read.parquet(self.args.feed))
        )

    def _zones(self) -> DataFrame:
        return read_zone_lookup(self.spark, self.args.zones)

    def _revisions(self) -> DataFrame:
        return conform_zones(self.spark.read.parquet(self.args.revisions))

    def _present(self, result_df: DataFrame) -> None:
        if self.args.output:
            result_df.write.parquet(self.args.output)
        else:
            result_df.show(self.args.preview_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farehouse", description="Load, check and query a cab-trip warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if hasattr(method, "arguments"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__, description=method.__doc__
            )
            subparser.set_defaults(run=method)
            for argument in (*method.arguments, "--conf"):
                subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    commands = Commands(
        spark or build_session(f"farehouse {args.command}", dict(args.conf)), args
    )
    start_time = time.perf_counter()
    try:
        args.run(commands)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    log.info("%s finished in %.1f s", args.command, time.perf_counter() - start_time)
    return 0
