"""Normalize source trip data with varying schemas to the staging schema."""

from collections.abc import Sequence
from datetime import datetime
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from farehouse.functions.arithmetic import MEASURE_TYPE, any_of
from farehouse.functions.clock import timestamp_ntz_literal
from farehouse.functions.coercion import (
    CoercionResult,
    coerce_id,
    coerce_measure,
    coerce_text,
    coerce_timestamp,
)
from farehouse.operators.frames import explode_records
from farehouse.schema import (
    SOURCE_COLUMN_NAMES,
    INGESTION_COLUMNS,
    STAGING,
    TRIP_COLUMNS,
)
from farehouse.sources.trips import FILE_NAME

STORE_AND_FWD_COLUMN = "store_and_fwd_flag"

_COERCIONS = {
    "bigint": coerce_id,
    "timestamp_ntz": coerce_timestamp,
    MEASURE_TYPE: coerce_measure,
    "string": coerce_text,
}


def conform_trips(
    raw_df: DataFrame, extra_columns: Sequence[str | Column] = ()
) -> DataFrame:
    """Rename and cast trip columns to the staging schema and append `extra_columns`, in a single projection.

    Column names are matched case-insensitively. Missing columns become null and unknown columns are dropped.
    """
    coerced = _coerce_columns(raw_df.schema)
    return raw_df.select(
        *(result.value.alias(name) for name, result in coerced.items()), *extra_columns
    )


def fatal_conversion_condition(
    schema: StructType, check_flag_length: bool
) -> Column | None:
    """Return a predicate for rows with a value that cannot be staged, or None if the schema rules that out."""
    conditions = [
        result.fatal
        for result in _coerce_columns(schema).values()
        if result.fatal is not None
    ]
    if check_flag_length and (
        flag_field := _find_source_field(schema, STORE_AND_FWD_COLUMN)
    ):
        conditions.append(
            F.length(flag_field.name) > STAGING.max_lengths[STORE_AND_FWD_COLUMN]
        )
    return any_of(conditions).eqNullSafe(True) if conditions else None


def stage_trips(
    raw_df: DataFrame, load_time: datetime, extra_columns: Sequence[str | Column] = ()
) -> DataFrame:
    """Convert the output of `read_trip_files` to staging rows, adding the source file and load time."""
    lineage_columns = [
        F.col(FILE_NAME).alias("source_file"),
        timestamp_ntz_literal(load_time).alias("load_datetime"),
    ]
    return conform_trips(raw_df, [*lineage_columns, *extra_columns])


def stage_feed(feed_df: DataFrame) -> DataFrame:
    """Conform live feed records to the staging schema, keeping the record ID, received time and source file."""
    return conform_trips(feed_df, [*INGESTION_COLUMNS, "source_file"])


def load_month() -> Column:
    """Return the first day of an archive row's `file_month` as `load_month`."""
    return F.trunc("file_month", "month").alias("load_month")


def build_conversion_report(raw_df: DataFrame) -> DataFrame:
    """Report each staging column's source column and its counts of absent, lost and fatal values.

    A lost value is present in the source but silently coerced to null, such as a timestamp of 'bad' or a NaN fare.
    """

    def build_column_metrics(name: str, coerced: CoercionResult) -> dict:
        field = _find_source_field(raw_df.schema, name)
        is_absent = F.col(field.name).isNull() if field else F.lit(True)
        is_fatal = (
            F.lit(False) if coerced.fatal is None else coerced.fatal.eqNullSafe(True)
        )
        return {
            "column_name": name,
            "delivered_as": F.lit(
                f"{field.name} {field.dataType.simpleString()}" if field else None
            ).cast("string"),
            "checked_rows": F.count("*"),
            "absent_values": F.count_if(is_absent),
            "lost_values": F.count_if(~is_absent & coerced.value.isNull() & ~is_fatal),
            "fatal_values": F.count_if(is_fatal),
        }

    return raw_df.agg(
        explode_records(
            starmap(build_column_metrics, _coerce_columns(raw_df.schema).items())
        )
    )


def _coerce_columns(schema: StructType) -> dict[str, CoercionResult]:
    def coerce_column(name: str, sql_type: str) -> CoercionResult:
        if field := _find_source_field(schema, name):
            return _COERCIONS[sql_type](F.col(field.name), field.dataType)
        return CoercionResult(F.lit(None).cast(sql_type))

    return {
        name: coerce_column(name, sql_type) for name, sql_type in TRIP_COLUMNS.items()
    }


def _find_source_field(schema: StructType, name: str) -> StructField | None:
    matches = [
        field
        for field in schema
        if field.name.lower() in (name, SOURCE_COLUMN_NAMES.get(name))
    ]
    if len(matches) > 1:
        raise ValueError(
            f"The delivery has several columns for {name}: {[field.name for field in matches]}"
        )
    return matches[0] if matches else None
