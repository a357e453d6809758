"""Input tables and scratch storage shared by the queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.clock import utc_now
from farehouse.jobs.star import replace_fact
from farehouse.jobs.warehouse import Warehouse
from farehouse.period import PerRowMonth, Period, Timeframe
from farehouse.plans.dimensions import build_dimensions
from farehouse.plans.rules import filter_valid_trips
from farehouse.plans.staging import conform_trips, load_month, stage_feed, stage_trips
from farehouse.schema import DIM_LOCATION, FACT
from farehouse.sources.paths import create_scratch_folder, generate_unique_name
from farehouse.sources.store import TableStore, run_concurrently
from farehouse.sources.tables import Table
from farehouse.sources.trips import FILE_ROW, read_trip_files
from farehouse.sources.zones import conform_zones, read_zone_lookup

PERIOD = Period.month(2024, 1)
MID_MONTH = date(2024, 1, 16)


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty table store that exists for the lifetime of the Spark application."""
    return TableStore(spark, create_scratch_folder(spark))


@contextmanager
def scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a scratch warehouse with its own catalog databases, which are dropped on exit."""
    warehouse = Warehouse(
        spark, create_scratch_folder(spark), prefix=f"scratch_{generate_unique_name()}_"
    )
    try:
        yield warehouse
    finally:
        for database in warehouse.databases:
            spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


class InputTables:
    """Reader for a directory containing these Parquet tables, each named `<table>.parquet`:

    - `raw_trips`: the official monthly file; `raw_trips_text`: trip data exported as text
    - `trip_archive`: earlier monthly files; `trip_feed`: live feed records
    - `zone_lookup`, `zone_csv_lines`: two versions of the zone lookup; `zone_revisions`: later zone updates
    - `quality_rules`: range checks configured by an operator
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table_name))

    def staged(self, table_name: str = "raw_trips") -> DataFrame:
        return conform_trips(self.table(table_name))

    def staging_rows(self) -> DataFrame:
        """Read the monthly file with the full staging schema."""
        return stage_trips(
            read_trip_files(self.spark, self.path("raw_trips")), utc_now()
        )

    def trips(self) -> DataFrame:
        return filter_valid_trips(self.staged(), PERIOD)

    def feed_records(self) -> DataFrame:
        return stage_feed(self.table("trip_feed"))

    def feed_trips(self) -> DataFrame:
        return filter_valid_trips(self.feed_records(), PERIOD)

    def archive(self) -> DataFrame:
        return conform_trips(self.table("trip_archive"), [load_month()])

    def archive_trips(self) -> DataFrame:
        return filter_valid_trips(self.archive(), PerRowMonth())

    def all_months(self) -> DataFrame:
        """Union the archive and the monthly file, including each row's `load_month` and file row index."""
        archive, latest = (
            read_trip_files(self.spark, self.path(name))
            for name in ("trip_archive", "raw_trips")
        )
        latest = conform_trips(
            latest, [F.lit(PERIOD.start).alias("load_month"), FILE_ROW]
        )
        return conform_trips(archive, [load_month(), FILE_ROW]).unionByName(latest)

    def zones(self) -> DataFrame:
        return read_zone_lookup(self.spark, self.path("zone_lookup"))

    def zone_revisions(self) -> DataFrame:
        return conform_zones(self.table("zone_revisions"))

    def stored(
        self, *tables: Table, source: str = "raw_trips", into: TableStore | None = None
    ) -> TableStore:
        """Build the given star schema tables directly from the `source` table and return the store."""
        staged = conform_trips(
            read_trip_files(self.spark, self.path(source)), [FILE_ROW]
        )
        return self.built_from(staged, PERIOD, *tables, into=into)

    def built_from(
        self,
        staged: DataFrame,
        period: Timeframe,
        *tables: Table,
        into: TableStore | None = None,
    ) -> TableStore:
        """Build the given star schema tables from `staged`, which must include `FILE_ROW`, and return the store."""
        store = into or create_scratch_store(self.spark)
        write_tasks = []
        with store.publishing() as txn:
            if FACT in tables:
                write_tasks.append(
                    partial(
                        replace_fact,
                        txn,
                        filter_valid_trips(staged, period),
                        utc_now(),
                        FILE_ROW,
                    )
                )
            if dimension_tables := [table for table in tables if table is not FACT]:
                zones = (
                    self.zones()
                    if DIM_LOCATION in dimension_tables
                    else DIM_LOCATION.empty(self.spark)
                )
                dimensions = build_dimensions(staged, zones, period)
                write_tasks += [
                    partial(txn.replace, table, dimensions[table])
                    for table in dimension_tables
                ]
            run_concurrently(self.spark, write_tasks)
        return store
