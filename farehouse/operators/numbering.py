"""Gap-free row numbering without moving all rows to a single partition."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.operators.frames import collect_bounded, create_local_df, materialize

# Aim for one task per core, within bounds that give well-sized Parquet files.
MIN_SLICE_ROWS = 5_000
MAX_SLICE_ROWS = 4_000_000

# The slice count is at most the group count plus the task count, which bounds the broadcast sizes.
MAX_TASKS = 500_000
MAX_GROUPS = 1_000_000


def assign_sequential_ids(
    rows: DataFrame,
    name: str,
    *,
    group: str,
    spread: Sequence[str],
    order: Sequence[str | Column],
    first: int = 1,
    slice_rows: int | None = None,
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Assign ids `first` to `first + N - 1` to N rows, in a single shuffle that also partitions them for writing.

    `group` must be a non-null, low-cardinality column such as a date. Each group takes a contiguous range of the N
    positions, which are split evenly into partitions of up to `slice_rows`. A hash of the `spread` columns gives a
    row its position within its group's range. A slice is one group's rows in one partition, and the slice counts
    determine each slice's starting id. The output is sorted by `group`, then by slice, then by `order`.

    `rows` is scanned more than once and must not change between scans; passing `group_sizes` saves one scan. Slices
    depend only on column values, so the ids stay unique when tasks are retried or the input is repartitioned.
    """
    group_counts = sorted(
        collect_bounded(
            rows.groupBy(group).count() if group_sizes is None else group_sizes,
            MAX_GROUPS,
        )
    )
    row_count = max(1, sum(size for _, size in group_counts))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    slice_rows = slice_rows or min(
        max(math.ceil(row_count / parallelism), MIN_SLICE_ROWS), MAX_SLICE_ROWS
    )
    num_partitions = min(max(2, math.ceil(row_count / slice_rows)), MAX_TASKS)
    rows_per_partition = math.ceil(row_count / num_partitions)
    group_offsets = create_local_df(
        rows.sparkSession,
        [
            (*row, offset)
            for row, offset in zip(
                group_counts, accumulate((size for _, size in group_counts), initial=0)
            )
        ],
        f"{group} {rows.schema[group].dataType.simpleString()}, _size bigint, _offset bigint",
    )
    # Groups of up to half a partition are not split, which keeps each partition within 1.5x its target size.
    size = F.col("_size")
    position = F.when(
        2 * size > rows_per_partition, F.pmod(F.xxhash64(*spread), size)
    ).otherwise(F.shiftright(size, 1))
    partition_id = F.call_function(
        "div", F.col("_offset") + position, F.lit(rows_per_partition)
    ).cast("int")
    sliced = rows.join(F.broadcast(group_offsets), group).withColumn(
        "_task", partition_id
    )

    if any(2 * size > rows_per_partition for _, size in group_counts):
        preceding_window = (
            Window.partitionBy(group)
            .orderBy("_task")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_counts = sliced.groupBy(group, "_task", "_offset").count()
        slice_offsets = slice_counts.withColumn(
            "_offset",
            F.col("_offset") + F.zeroifnull(F.sum("count").over(preceding_window)),
        )
        sliced = sliced.drop("_offset").join(
            F.broadcast(slice_offsets.drop("count")), [group, "_task"], "left"
        )

    row_number = F.row_number().over(Window.partitionBy(group, "_task").orderBy(*order))
    sequential_id = (F.col("_offset") + (first - 1) + row_number).alias(name)
    return sliced.repartitionById(num_partitions, "_task").select(
        sequential_id, *rows.columns
    )


def rank_rows(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number all rows from 1 by the `order` columns, which should uniquely identify a row.

    The rows are range-partitioned, sorted and materialized, which fixes each row's position in its partition. The
    partition sizes then give each partition's offset.
    """
    sorted_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        collect_bounded(
            sorted_df.groupBy("_range").agg(F.min("_place"), F.count("*")), MAX_GROUPS
        )
    )
    first_ranks = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = create_local_df(
        rows.sparkSession,
        [
            (partition_id, rank - first_position)
            for (partition_id, first_position, _), rank in zip(
                partition_stats, first_ranks
            )
        ],
        "_range int, _shift bigint",
    )
    rank = F.col("_place") + F.col("_shift")
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        *rows.columns, rank.alias(name)
    )


def get_top_n(
    rows: DataFrame, order: Sequence[str], bucket: Column, limit: int | None, name: str
) -> DataFrame:
    """Return the first `limit` rows by `order` (all rows if None), with their rank in column `name`.

    `orderBy().limit()` would send `limit` rows from every input partition to a single task. Instead, rows are
    counted by `bucket`, a coarse non-null number or string that must be non-decreasing in `order`, and only the
    buckets that contain the first `limit` rows are sorted.
    """
    if limit is None:
        return rank_rows(rows, order, name)
    bucket_counts = (
        rows.groupBy(bucket.alias("band"))
        .count()
        .orderBy("band")
        .take(min(limit, MAX_GROUPS))
    )
    for (last_bucket, _), cumulative_count in zip(
        bucket_counts, accumulate(size for _, size in bucket_counts)
    ):
        if cumulative_count >= limit:
            rows = rows.where(bucket <= last_bucket)
            break
    return rank_rows(rows, order, name).where(F.col(name) <= limit)


def get_top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first `limit` rows per group with their rank. Spark applies a small limit before the shuffle too."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, rank).where(F.col(name) <= limit)
