"""Atomic commits across a set of Parquet tables, using the write-audit-publish pattern.

Every write goes to a new folder, `<layer>/<table>/write_id=<id>[/<partition>]`. A *snapshot* is defined by a small
versioned JSON manifest listing each table's columns and folders, and readers see the latest one. A job that fails
before writing the manifest therefore has no visible effect, and running queries never lose their files.

A store supports a single writer process. Jobs in that process, such as several streams, may run concurrently as long
as they modify different tables. This module never deletes committed folders; see `superseded_folders`.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.session import CODEGEN_CONF, override_conf_if_unset
from farehouse.sources.paths import OwnedFolder, StoragePath
from farehouse.sources.tables import Table

WRITE_ID = "write_id"
MAX_FILE_ROWS = 8_000_000


def parse_partition_value(folder: str) -> str:
    """Extract the partition value from a partition folder name."""
    return folder.rpartition("=")[2]


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> None:
    """Run independent steps as concurrent jobs, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()


class WriteConflictError(RuntimeError):
    """Raised when another job commits a change to the same table first. The failed job can safely be retried."""


class Snapshot:
    """A point-in-time view of a store's tables and job metadata (`notes`)."""

    def __init__(
        self,
        store: TableStore,
        version: int,
        tables: dict[str, dict],
        notes: dict[str, Any],
    ):
        self.store = store
        self.number = version
        self.tables = tables
        self.notes = notes

    def written_tables(self) -> dict[str, Table]:
        """Return each written table's definition as recorded at write time, without constraints."""
        return {
            name: Table(name=name, **entry["layout"])
            for name, entry in self.tables.items()
        }

    def folders(self, table: Table, partitions: Collection | None = None) -> list[str]:
        folders = (
            self.tables[table.name]["folders"] if table.name in self.tables else []
        )
        if partitions is None:
            return folders
        partition_values = {str(value) for value in partitions}
        return [
            folder
            for folder in folders
            if parse_partition_value(folder) in partition_values
        ]

    def read(
        self,
        table: Table,
        partitions: Collection | None = None,
        position: str | None = None,
    ) -> DataFrame:
        """Read a table, or only the given partitions. Return an empty DataFrame if it was never written.

        `position` names an extra column holding each row's index in its file, to distinguish duplicate rows.
        """
        return self.read_folders(table, self.folders(table, partitions), position)

    def read_all(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        return {table: self.read(table) for table in tables}

    def read_folders(
        self,
        table: Table,
        folders: list[str],
        position: str | None = None,
        folder: str | None = None,
    ) -> DataFrame:
        """Read the given folders of a table. `folder` names an extra column holding each row's source folder."""
        spark = self.store.spark
        table_path = str(self.store.home(table))
        if folders:
            reader = spark.read.schema(f"{table.ddl}, {WRITE_ID} string").option(
                "basePath", table_path
            )
            df = reader.parquet(*(f"{table_path}/{name}" for name in folders))
            row_index = F.col("_metadata.row_index")
        else:
            df = table.empty(spark).withColumn(WRITE_ID, F.lit(""))
            row_index = F.lit(0)
        metadata_columns = [row_index.alias(position)] if position else []
        if folder:
            path_segments = (
                F.concat(F.lit(f"{key}="), key)
                for key in (WRITE_ID, table.partition_by)
                if key
            )
            metadata_columns.append(F.concat_ws("/", *path_segments).alias(folder))
        return df.select(*table.columns, *metadata_columns)


class Transaction(Snapshot):
    """An uncommitted snapshot. It can read its own writes, which are invisible to other readers until commit."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.store, base.number + 1, dict(base.tables), dict(base.notes)
        )
        self.base = base
        self._made: list[OwnedFolder] = []

    def append(self, table: Table, df: DataFrame) -> list[str]:
        """Append rows to a table and return the folders written."""
        target = self.store.home(table).new_folder(f"{WRITE_ID}=")
        self._made.append(target)
        writer = table.project(df).write.option("maxRecordsPerFile", MAX_FILE_ROWS)
        writer.parquet(str(target), partitionBy=table.partition_by)
        if table.partition_by:
            new_folders = [
                f"{target.name}/{name}" for name in target.names() if "=" in name
            ]
        else:
            new_folders = [target.name]
        self._list(table, self.folders(table) + new_folders)
        return new_folders

    def clear(self, table: Table, partitions: Collection | None = None) -> None:
        """Logically delete all of a table's data, or only the given partitions."""
        self.drop(table, self.folders(table, partitions))

    def drop(self, table: Table, folders: Collection[str]) -> None:
        """Remove the given folders from this snapshot without deleting their files."""
        if to_drop := set(folders):
            self._list(
                table,
                [folder for folder in self.folders(table) if folder not in to_drop],
            )

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection | None = None
    ) -> None:
        """Overwrite a table or the given partitions, including those with no rows in `df`."""
        self.clear(table, partitions)
        self.append(table, df)

    def replace_all(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        run_concurrently(
            self.store.spark,
            (partial(self.replace, *item) for item in table_dfs.items()),
        )

    def discard(self) -> None:
        for folder in self._made:
            folder.remove()

    def _list(self, table: Table, folders: list[str]) -> None:
        layout = {
            "layer": table.layer,
            "columns": dict(table.columns),
            "partition_by": table.partition_by,
        }
        self.tables[table.name] = {"layout": layout, "folders": folders}


class TableStore:
    """Parquet tables under one root folder, with atomic multi-table commits."""

    def __init__(self, spark: SparkSession, root: str | StoragePath):
        self.spark = spark
        self.root = StoragePath(spark, str(root)).absolute()
        manifest_names = (
            name for name in (self.root / "releases").names() if name.endswith(".json")
        )
        self.new_draft: Callable[[Snapshot], Transaction] = Transaction
        self._publishing = Lock()
        self._latest = max(
            (int(name.removesuffix(".json")) for name in manifest_names), default=0
        )

    def home(self, table: Table) -> StoragePath:
        return self.root / f"{table.layer}/{table.name}"

    def current(self) -> Snapshot:
        version = self._latest
        while self._release_file(version + 1).exists():
            version += 1
        self._latest = version
        if version == 0:
            return Snapshot(self, 0, tables={}, notes={})
        return Snapshot(
            self, version, **json.loads(self._release_file(version).read_text())
        )

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        return self.current().read(table, partitions)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction and return the committed data."""
        with self.publishing() as txn:
            txn.replace(table, df)
        return txn.read(table)

    @contextmanager
    def publishing(self) -> Iterator[Transaction]:
        """Yield a transaction that commits on success and rolls back on error."""
        txn = self.new_draft(self.current())
        try:
            with override_conf_if_unset(self.spark, CODEGEN_CONF):
                yield txn
        except BaseException:
            txn.discard()
            raise
        with self._publishing:
            self._publish(txn)

    def superseded_folders(self, table: Table) -> list[str]:
        """Return the write folders not referenced by the current snapshot, for a retention policy to expire."""
        table_path = self.home(table)
        in_use = {folder.partition("/")[0] for folder in self.current().folders(table)}
        return [
            f"{table_path}/{name}"
            for name in table_path.names()
            if name.startswith(WRITE_ID) and name not in in_use
        ]

    def _publish(self, txn: Transaction) -> None:
        latest = self.current()
        manifest_path = self._release_file(latest.number + 1)
        content = None
        try:
            tables = _three_way_merge(txn.base.tables, txn.tables, latest.tables)
            notes = _three_way_merge(txn.base.notes, txn.notes, latest.notes)
            content = json.dumps({"tables": tables, "notes": notes}, indent=1)
            self._commit(
                Snapshot(self, latest.number + 1, tables, notes),
                partial(manifest_path.create_text, content),
            )
        except BaseException as error:
            # If interrupted just after writing the manifest, the transaction is committed and its folders must be kept.
            if not (manifest_path.exists() and manifest_path.read_text() == content):
                txn.discard()
            if isinstance(error, FileExistsError):
                raise WriteConflictError(
                    f"Another process is writing to {self.root}"
                ) from error
            raise

    def _commit(self, snapshot: Snapshot, write_manifest: Callable[[], None]) -> None:
        write_manifest()

    def _release_file(self, version: int) -> StoragePath:
        return self.root / f"releases/{version:08}.json"


def _three_way_merge(base: dict, pending: dict, latest: dict) -> dict:
    """Apply a transaction's changes to `latest`. Raise WriteConflictError if another job changed the same keys."""
    changed_keys = {
        key for key in base.keys() | pending.keys() if pending.get(key) != base.get(key)
    }
    if conflicts := sorted(
        key for key in changed_keys if latest.get(key) != base.get(key)
    ):
        raise WriteConflictError(
            f"Changed by another job in the meantime: {', '.join(conflicts)}"
        )
    merged = {**latest, **{key: pending.get(key) for key in changed_keys}}
    return {key: value for key, value in sorted(merged.items()) if value is not None}
