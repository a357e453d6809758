"""Fault injection helpers for verifying, on your own storage and data, that a failed load leaves tables intact."""

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from functools import partial
from typing import TypeVar

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.jobs.warehouse import Warehouse
from farehouse.sources.paths import create_scratch_folder
from farehouse.sources.store import Transaction, Snapshot, TableStore
from farehouse.sources.tables import Table

AnyStore = TypeVar("AnyStore", bound=TableStore)


class SimulatedOutage(RuntimeError):
    """Raised when an injected write failure is triggered."""


def with_simulated_outage(store: AnyStore, table: Table) -> AnyStore:
    """Return a shallow copy of a store or warehouse in which the Spark tasks that write `table` fail."""
    failing_store = copy(store)
    failing_store.new_draft = partial(_OutageDraft, table)
    return failing_store


class _OutageDraft(Transaction):
    def __init__(self, failing_table: Table, base_snapshot: Snapshot):
        super().__init__(base_snapshot)
        self.failing_table = failing_table

    def append(self, table: Table, df: DataFrame) -> list[str]:
        if table is not self.failing_table:
            return super().append(table, df)
        outage = SimulatedOutage(f"Rehearsed outage while writing {table.name}")
        try:
            super().append(
                table, df.withColumn(df.columns[-1], F.raise_error(str(outage)))
            )
        except SparkRuntimeException as error:
            raise outage from error
        # An empty DataFrame never evaluates `raise_error`, so fail explicitly.
        raise outage

    def discard(self) -> None:
        """Skip cleanup to simulate a crash, leaving orphaned files that readers and the next run must ignore."""


@contextmanager
def override_report_view(
    warehouse: Warehouse, wrong_report: DataFrame
) -> Iterator[None]:
    """Temporarily point the report view at `wrong_report`, without modifying any stored table."""
    folder = create_scratch_folder(warehouse.spark)
    wrong_report.write.parquet(str(folder), mode="append")
    try:
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.report_view} AS SELECT * FROM parquet.`{folder}`"
        )
        yield
    finally:
        warehouse.expose()
        folder.remove()
