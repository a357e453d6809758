"""Helpers for creating, combining, materializing and collecting DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.sources.paths import get_checkpoint_root

MAX_PARTITIONS = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row, computing them concurrently."""
    unioned = union_all(aggregates)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record. A record maps names to columns or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def get_distinct_keys(
    rows: DataFrame, key_cols: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Return the distinct non-null values across `key_cols`, using a single scan."""
    return (
        rows.select(F.explode(F.array(*key_cols)).alias(output_col))
        .where(F.col(output_col).isNotNull())
        .distinct()
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, truncating its lineage. The result survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a `with` block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, max_rows: int) -> list[Row]:
    """Collect a small DataFrame. If it exceeds `max_rows`, raise `ValueError` without collecting it in full."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} rows of ({', '.join(rows.columns)})"
        )
    return collected


def distinct_values(rows: DataFrame, column: str | Column) -> list:
    """Collect the distinct values of a low-cardinality column, such as a date, to list the partitions a job touches."""
    return [
        value
        for (value,) in collect_bounded(rows.select(column).distinct(), MAX_PARTITIONS)
    ]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow yields a local relation that needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
