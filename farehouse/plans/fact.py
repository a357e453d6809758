"""Construction, storage layout and queries for the trip fact table."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.arithmetic import exact_sum, z_order
from farehouse.functions.clock import date_key, duration_minutes, timestamp_ntz_literal
from farehouse.functions.fingerprint import ROUTE_COLUMNS, row_hash
from farehouse.operators.frames import union_all
from farehouse.operators.joins import SkewAwareLookup
from farehouse.operators.numbering import assign_sequential_ids
from farehouse.schema import DIMENSIONS, FACT
from farehouse.sources.tables import Table

# For each fact foreign key, a mapping from wide table columns to their source dimension columns.
_DIMENSION_ATTRIBUTES_BY_KEY = {
    "pickup_date_id": {"pickup_day_of_week": "day_of_week"},
    "dropoff_date_id": {"dropoff_day_of_week": "day_of_week"},
    "vendor_id": {"vendor_name": "vendor_name"},
    "payment_type_id": {"payment_type_name": "payment_type_name"},
    "pickup_location_id": {"pickup_borough": "borough", "pickup_zone": "zone"},
    "dropoff_location_id": {"dropoff_borough": "borough", "dropoff_zone": "zone"},
}


def with_date_keys(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            f"{role}_date_id": date_key(f"{role}_datetime")
            for role in ("pickup", "dropoff")
        }
    )


def select_fact_inputs(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the trip columns needed to build fact rows, plus `extra_columns`."""
    return trips.select(
        *(name for name in trips.columns if name in FACT.columns), *extra_columns
    )


def fact_sort_order() -> list[Column]:
    """Return the sort order for rows within a date partition's files.

    Partition pruning handles lookups by pickup date. This order covers the other three filter columns: it keeps
    the min/max ranges of payment type and both locations narrow, so that Parquet skips most row groups and pages.
    """
    return [F.col("payment_type_id"), z_order(*ROUTE_COLUMNS), F.col("pickup_datetime")]


def fact_trips(
    trips: DataFrame,
    load_time: datetime,
    *,
    first_id: int = 1,
    spread: Sequence[str] = (),
    keep: Sequence[str] = (),
    day_sizes: DataFrame | None = None,
) -> DataFrame:
    """Build one fact row per trip, with sequential ids from `first_id`, clustered for writing.

    `spread` lists columns that distinguish duplicates of a trip, so that heavy duplication does not skew one task.
    `keep` lists extra columns to append after the fact columns.
    `day_sizes` holds precomputed trip counts per `pickup_date_id`, if available.
    """
    trips_with_ids = assign_sequential_ids(
        trips.withColumn("pickup_date_id", date_key("pickup_datetime")),
        "trip_id",
        group="pickup_date_id",
        spread=["pickup_datetime", *ROUTE_COLUMNS, *spread],
        order=fact_sort_order(),
        first=first_id,
        group_sizes=day_sizes,
    )
    # Derive these after the shuffle to avoid shuffling the incompressible hash.
    derived_columns = {
        "dropoff_date_id": date_key("dropoff_datetime"),
        "trip_duration_minutes": duration_minutes(
            "pickup_datetime", "dropoff_datetime"
        ),
        "source_row_hash": row_hash(),
        "load_datetime": timestamp_ntz_literal(load_time),
    }
    return trips_with_ids.withColumns(derived_columns).select(*FACT.columns, *keep)


def cluster_for_write(fact: DataFrame, gather: bool = True) -> DataFrame:
    """Cluster existing fact rows for a rewrite. Rebalancing splits a large date partition across tasks.

    Set `gather=False` to skip the rebalance if rows are still partitioned as read, since each file holds one day.
    """
    by_day = fact.hint("rebalance", "pickup_date_id") if gather else fact
    return by_day.sortWithinPartitions("pickup_date_id", *fact_sort_order())


def run_point_lookups(fact: DataFrame, filters: Mapping[str, int]) -> DataFrame:
    """Summarize the trips matching each equality filter. Each uses a separate scan to allow predicate pushdown."""
    return union_all(
        fact.where(F.col(column) == value).agg(
            F.lit(column).alias("filter_column"),
            F.lit(value).cast("bigint").alias("filter_value"),
            F.count("*").alias("trips_count"),
            exact_sum("total_amount").alias("total_revenue"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
        for column, value in filters.items()
    )


def wide_trips(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Denormalize the fact table by resolving all six foreign keys to weekdays and names."""
    lookups = {
        dimension: SkewAwareLookup.measured(tables[dimension])
        for dimension in DIMENSIONS
    }
    wide = tables[FACT]
    for foreign_key, attributes in _DIMENSION_ATTRIBUTES_BY_KEY.items():
        dimension = FACT.foreign_keys[foreign_key]
        lookup = lookups[dimension].select(
            **{foreign_key: dimension.key[0]}, **attributes
        )
        wide = lookup.join(wide, [foreign_key])
    return wide


def compute_key_ranges(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's row count and its minimum and maximum key."""
    return union_all(
        df.agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(*table.key).cast("bigint").alias("min_key"),
            F.max(*table.key).cast("bigint").alias("max_key"),
        )
        for table, df in tables.items()
    )
