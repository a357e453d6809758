"""Gather what appends have scattered. No row changes."""

from collections import Counter

from pyspark.sql import DataFrame

from farehouse.plans.fact import cluster_for_write
from farehouse.schema import FACT
from farehouse.sources.store import TableStore, parse_partition_value
from farehouse.sources.tables import Table


def compact(store: TableStore, table: Table) -> list[str]:
    """Rewrite each partition that lies in several folders, or the table if it has none. Returns the new folders."""
    partition = parse_partition_value if table.partition_by else lambda folder: None
    folder_counts = Counter(map(partition, store.current().folders(table)))
    scattered = [value for value, folders in folder_counts.items() if folders > 1]
    if not scattered:
        return []
    partitions = scattered if table.partition_by else None
    with store.publishing() as draft:
        rows = draft.read(table, partitions)
        draft.clear(table, partitions)
        return draft.append(table, _rebalance_by_partition(table, rows))


def _rebalance_by_partition(table: Table, rows: DataFrame) -> DataFrame:
    if table.name == FACT.name:
        return cluster_for_write(rows)
    # Reading already packs small files together, so only partitions call for a shuffle.
    return rows.hint("rebalance", table.partition_by) if table.partition_by else rows
