"""Exactly-once streaming sinks that write to a `TableStore`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farehouse.period import Period
from farehouse.sources.store import Transaction, TableStore
from farehouse.sources.tables import Table


def publish_batches(
    stream_df: DataFrame,
    store: TableStore,
    stream_name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
    period: Period | None = None,
) -> DataStreamWriter:
    """Run `process_batch` in one transaction per micro-batch. `stream_name` and `period` identify the stream.

    Each commit records the batch ID, so a batch that Spark replays after a crash is not applied twice. The checkpoint
    is kept in the store because batch IDs are only meaningful relative to it.
    """
    stream_name = f"{stream_name}_{period.label}" if period else stream_name
    last_batch_key = f"last_batch:{stream_name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if store.current().notes.get(last_batch_key, -1) >= batch_id:
            # Already committed, but the batch must still run to update the query's state store.
            batch.write.save(format="noop", mode="append")
            return
        with store.publishing() as txn:
            process_batch(txn, batch)
            txn.notes[last_batch_key] = batch_id

    checkpoint_path = str(store.root / f"streams/{stream_name}")
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(commit_batch)
    )


def append_to_table(
    stream_df: DataFrame, store: TableStore, table: Table
) -> DataStreamWriter:
    """Append a stream's rows to a table."""
    return publish_batches(
        table.project(stream_df),
        store,
        table.name,
        lambda txn, batch: txn.append(table, batch),
    )


def overwrite_period_partition(
    aggregated_df: DataFrame, store: TableStore, table: Table, period: Period
) -> DataStreamWriter:
    """Overwrite the period's partition with the complete result of a small streaming aggregation on each batch."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.replace(
            table,
            batch.withColumn(table.partition_by, F.lit(period.label)),
            [period.label],
        )

    return publish_batches(
        aggregated_df, store, table.name, process_batch, "complete", period
    )
