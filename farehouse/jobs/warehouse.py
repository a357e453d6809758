"""Expose the warehouse to SQL users as three catalog layers, kept in sync with the table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.jobs.star import reset_trip_state
from farehouse.operators.frames import union_all
from farehouse.plans.revenue import build_daily_report_sql
from farehouse.schema import (
    AUDIT,
    DIM_DATE,
    FACT,
    ARCHIVED_DAILY_TOTALS,
    STAGING,
    STAR_SCHEMA_TABLES,
)
from farehouse.sources.catalog import Catalog, drop_relation, to_sql_literal
from farehouse.sources.paths import StoragePath
from farehouse.sources.store import Snapshot, TableStore
from farehouse.sources.tables import Table

LAYERS = ("staging", "dwh", "mart")
BACKING_LAYER = "farehouse_backing"

# Always registered. Dimensions precede the fact table, so queries never see a trip before its dimension rows.
CORE_TABLES = (STAGING, AUDIT, *STAR_SCHEMA_TABLES)

# Snapshot metadata keys changed by `Warehouse.recreate`: the monthly load checkpoint and the setup counter.
LOAD_PROGRESS = "monthly_load"
SETUP_NUMBER = "setup_no"


class Warehouse(TableStore):
    """A store that registers its tables in the catalog as `<layer>.<table>`, along with the `mart.daily_report` view.

    A commit first prepares the snapshot's backing relations. It then swaps each public relation in one statement (the
    report's fact table and date dimension switch together) and finally records the snapshot. If any step fails, the
    swaps are rolled back. `prefix` is prepended to the layer names so that warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str | StoragePath, prefix: str = ""):
        super().__init__(spark, root)
        if not f"{prefix}dwh".isidentifier():
            raise ValueError(
                f"A layer prefix may hold only letters, digits and underscores, got {prefix!r}"
            )
        self.prefix = prefix
        self._catalog = Catalog(spark, prefix + BACKING_LAYER)
        self._shown: dict[str, object] = {}

    @property
    def report_view(self) -> str:
        return f"{self.prefix}mart.daily_report"

    @property
    def databases(self) -> list[str]:
        return [self.prefix + layer for layer in (*LAYERS, BACKING_LAYER)]

    def name_of(self, table: Table) -> str:
        return f"{self.prefix}{table.layer}.{table.name}"

    def expose(self) -> None:
        """Create any missing layer databases, and point every table and the report view at the current snapshot."""
        with self._publishing:
            self._shown.clear()
            snapshot = self.current()
            self._show(snapshot, snapshot)

    def read_report(self) -> DataFrame:
        """Read the daily report view, populating the catalog first if the view does not exist."""
        if not self.spark.catalog.tableExists(self.report_view):
            self.expose()
        return self.spark.table(self.report_view)

    def recreate(self) -> None:
        """Reset to seven empty core tables and the view. Any interrupted load and the star schema stream restart too.

        The fact table's lineage and archive tables are also cleared. Other tables in the store are unchanged.
        """
        with self.publishing() as txn:
            for table in CORE_TABLES:
                txn.clear(table)
                self._shown.pop(self.name_of(table), None)
                drop_relation(self.spark, self.name_of(table))
            reset_trip_state(txn)
            txn.notes.pop(LOAD_PROGRESS, None)
            txn.notes[SETUP_NUMBER] = txn.notes.get(SETUP_NUMBER, 0) + 1

    def relations(self) -> DataFrame:
        """List the catalog relations in the three layers, with their column and row counts."""

        def describe_relation(layer: str, name: str, table_type: str) -> DataFrame:
            df = self.spark.table(f"{self.prefix}{layer}.{name}")
            return df.agg(
                F.lit(layer).alias("layer"),
                F.lit(name).alias("relation_name"),
                F.lit(table_type == "VIEW").alias("is_view"),
                F.lit(len(df.columns)).alias("column_count"),
                F.count("*").alias("row_count"),
            )

        return union_all(
            describe_relation(layer, relation.name, relation.tableType)
            for layer in LAYERS
            for relation in self.spark.catalog.listTables(self.prefix + layer)
            if not relation.isTemporary
        )

    def _commit(self, snapshot: Snapshot, write_file: Callable[[], None]) -> None:
        try:
            self._show(snapshot, self.current())
            write_file()
        except BaseException:
            self._show(self.current(), snapshot)
            raise

    def _show(self, snapshot: Snapshot, previous: Snapshot) -> None:
        is_first_sync = not self._shown
        if is_first_sync:
            for database in self.databases:
                # Keep the database location separate from the data, so dropping the database does not delete it.
                location = to_sql_literal(self.root / f"catalog/{database}")
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
                )

        swaps = []
        tables = (
            {table.name: table for table in CORE_TABLES}
            | previous.written_tables()
            | snapshot.written_tables()
        )
        for table in tables.values():
            name = self.name_of(table)
            folders = snapshot.folders(table)
            if self._shown.get(name) != folders:
                swaps.append(
                    (
                        name,
                        folders,
                        self._catalog.statements(snapshot, table, name, previous),
                    )
                )
        sources = [
            FACT,
            DIM_DATE,
            *(
                [ARCHIVED_DAILY_TOTALS]
                if snapshot.folders(ARCHIVED_DAILY_TOTALS)
                else []
            ),
        ]
        if self._shown.get(self.report_view) != (
            folders := [snapshot.folders(table) for table in sources]
        ):
            report_sql = build_daily_report_sql(
                *(
                    f"({self._catalog.prepare(snapshot, table, previous)})"
                    for table in sources
                )
            )
            swaps.append(
                (
                    self.report_view,
                    folders,
                    [f"CREATE OR REPLACE VIEW {self.report_view} AS {report_sql}"],
                )
            )

        for name, folders, statements in swaps:
            self._shown[name] = None
            for statement in statements:
                self.spark.sql(statement)
            self._shown[name] = folders
        if is_first_sync:
            self._catalog.drop_strays()
