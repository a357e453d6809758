"""Deduplicate rows by key and merge incoming rows into existing data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key by `order`, breaking ties on the remaining columns."""
    return _deduplicate_by_key(df, keys, order, F.min)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`, breaking ties on the remaining columns."""
    return _deduplicate_by_key(df, keys, order, F.max)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    # Unlike a ranking window, an aggregation shuffles only one row per input partition for a hot key.
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_cols)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def insert_if_absent(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all existing rows unchanged, plus one incoming row for each new key."""
    return existing.unionByName(
        get_first_per_key(incoming, keys).join(existing, list(keys), "left_anti")
    )
