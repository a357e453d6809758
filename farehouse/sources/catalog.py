"""Register a snapshot's tables in the Spark catalog so they can be queried with SQL.

The catalog entries are external: creating, relocating or dropping one never modifies the data.
"""

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from farehouse.sources.paths import generate_unique_name
from farehouse.sources.store import WRITE_ID, Snapshot
from farehouse.sources.tables import Table


def to_sql_literal(value: object) -> str:
    """Format a value as an escaped Spark SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_relation_type(spark: SparkSession, name: str) -> str | None:
    """VIEW, TABLE or None. A managed table is refused, because its files would go with it when it is dropped."""
    if not spark.catalog.tableExists(name):
        return None
    table_type = spark.catalog.getTable(name).tableType
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is a managed table that this warehouse did not create"
        )
    return "VIEW" if table_type == "VIEW" else "TABLE"


def drop_relation(spark: SparkSession, name: str) -> None:
    if relation_type := get_relation_type(spark, name):
        spark.sql(f"DROP {relation_type} {name}")


@dataclass
class _BackingTable:
    """An internal table with one partition per data folder."""

    name: str
    ddl: str
    folders: set[str] = field(default_factory=set)


class Catalog:
    """Switches public relations between snapshots, using a single statement per relation.

    A relation is an external table while its data is in one unpartitioned folder, and is switched by changing its
    location. Once it needs partitions, it becomes a view over a backing table in the internal database. Each table
    has two backing tables (double buffering); the inactive one is updated with only the folders that have changed.
    """

    def __init__(self, spark: SparkSession, internal_database: str):
        self.spark = spark
        self.hidden = internal_database
        self._backings: dict[str, list[_BackingTable]] = {}

    def prepare(
        self, snapshot: Snapshot, table: Table, active_snapshot: Snapshot
    ) -> str:
        """Return a query for `table` as of `snapshot`, leaving the relations that serve `active_snapshot` unchanged."""
        folders = set(snapshot.folders(table))
        if not folders:
            null_columns = (
                f"CAST(NULL AS {sql_type}) AS `{column}`"
                for column, sql_type in table.columns.items()
            )
            return f"SELECT {', '.join(null_columns)} WHERE false"
        backing_tables = self._backings.setdefault(table.name, [])
        backing_table = next(
            (t for t in backing_tables if (t.ddl, t.folders) == (table.ddl, folders)),
            None,
        )
        if backing_table is None:
            inactive_table = next(
                (
                    t
                    for t in backing_tables
                    if t.folders != set(active_snapshot.folders(table))
                ),
                None,
            )
            if inactive_table:
                # Stop tracking the table until the update completes, so a partially updated one is never reused.
                backing_tables.remove(inactive_table)
            backing_table = self._filled(inactive_table, snapshot, table)
            backing_tables.append(backing_table)
        return f"SELECT {', '.join(f'`{column}`' for column in table.columns)} FROM {backing_table.name}"

    def statements(
        self, snapshot: Snapshot, table: Table, name: str, active_snapshot: Snapshot
    ) -> list[str]:
        """Prepare a backing table if needed, and return the SQL that points `name` at `table` as of `snapshot`."""
        relation_type = get_relation_type(self.spark, name)
        folders = snapshot.folders(table)
        drop_sql = [f"DROP TABLE {name}"] if relation_type == "TABLE" else []
        if (
            relation_type == "VIEW"
            or len(folders) > 1
            or (folders and table.partition_by)
        ):
            return [
                *drop_sql,
                f"CREATE OR REPLACE VIEW {name} AS {self.prepare(snapshot, table, active_snapshot)}",
            ]
        table_path = snapshot.store.home(table)
        location = to_sql_literal(
            table_path / folders[0] if folders else (table_path / "empty").mkdir()
        )
        if relation_type and self.spark.table(name).dtypes == list(
            table.columns.items()
        ):
            return [f"ALTER TABLE {name} SET LOCATION {location}"]
        return [
            *drop_sql,
            f"CREATE TABLE {name} ({table.ddl}) USING parquet LOCATION {location}",
        ]

    def drop_strays(self) -> None:
        """Drop backing tables orphaned by earlier processes or failures. Call only when no view references them."""
        tracked_names = {
            t.name.lower()
            for backing_tables in self._backings.values()
            for t in backing_tables
        }
        for row in self.spark.sql(f"SHOW TABLES IN {self.hidden}").collect():
            if (
                not row.isTemporary
                and (name := f"{self.hidden}.{row.tableName}".lower())
                not in tracked_names
            ):
                drop_relation(self.spark, name)

    def _filled(
        self, backing_table: _BackingTable | None, snapshot: Snapshot, table: Table
    ) -> _BackingTable:
        table_path = snapshot.store.home(table)
        folders = set(snapshot.folders(table))
        if backing_table is None or backing_table.ddl != table.ddl:
            backing_table = _BackingTable(
                f"{self.hidden}.{table.name}_{generate_unique_name()}", table.ddl
            )
            partition_keys = ", ".join(filter(None, [WRITE_ID, table.partition_by]))
            self.spark.sql(
                f"CREATE TABLE {backing_table.name} ({table.ddl}, {WRITE_ID} string) USING parquet"
                f" PARTITIONED BY ({partition_keys}) LOCATION {to_sql_literal((table_path / 'empty').mkdir())}"
            )
        if to_drop := sorted(backing_table.folders - folders):
            self.spark.sql(
                f"ALTER TABLE {backing_table.name} DROP {', '.join(map(_format_partition_spec, to_drop))}"
            )
        if to_add := sorted(folders - backing_table.folders):
            clauses = (
                f"{_format_partition_spec(folder)} LOCATION {to_sql_literal(f'{table_path}/{folder}')}"
                for folder in to_add
            )
            self.spark.sql(f"ALTER TABLE {backing_table.name} ADD {' '.join(clauses)}")
        backing_table.folders = folders
        return backing_table


def _format_partition_spec(folder: str) -> str:
    key_value_pairs = (part.split("=") for part in folder.split("/"))
    return f"PARTITION ({', '.join(f'{key} = {to_sql_literal(value)}' for key, value in key_value_pairs)})"
