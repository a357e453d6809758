"""Read the zone lookup from Parquet or CSV."""

import csv
import logging
import re
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.labels import null_if_missing
from farehouse.schema import DIM_LOCATION, ZONE_ATTRIBUTES
from farehouse.sources.paths import StoragePath

log = logging.getLogger(__name__)

# Maps warehouse column names to CSV header names.
CSV_COLUMN_NAMES = {
    "location_id": "LocationID",
    "borough": "Borough",
    "zone": "Zone",
    "service_zone": "service_zone",
}

# A field is either quoted, with inner quotes escaped by doubling, or contains no quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


class ZoneCsv(NamedTuple):
    zones: DataFrame
    malformed_lines: DataFrame


def conform_zones(raw_df: DataFrame) -> DataFrame:
    """Standardize the ID column of a zone lookup or its revisions, and replace missing-value markers with null."""
    attributes = {name: null_if_missing(F.col(name)) for name in ZONE_ATTRIBUTES}
    return raw_df.withColumns(
        {"location_id": F.col("locationid").cast("bigint"), **attributes}
    ).drop("locationid")


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup as CSV if `path` has a CSV extension, otherwise as Parquet.

    The result may contain duplicate IDs and null attributes. Trips can be loaded without zone names, so a missing
    lookup logs a warning and returns an empty DataFrame. Any other error is raised.
    """
    if not StoragePath(spark, path).matches_anything():
        log.warning(
            "No zone lookup at %s; locations will be described as Unknown", path
        )
        return DIM_LOCATION.empty(spark)
    if path.lower().rstrip("/").endswith((".csv", ".csv.gz")):
        return read_zone_csv(spark, path).zones
    return DIM_LOCATION.project(conform_zones(spark.read.parquet(path)))


def read_zone_csv(spark: SparkSession, path: str) -> ZoneCsv:
    """Parse a CSV file, or a directory of its consecutive parts, into zones and malformed lines.

    Columns are selected by header name. A line is malformed if its quoting is invalid, its field count differs
    from the header's or its ID is not an integer. If the header lacks a required column, every line is malformed.
    The file is read as text because Spark's CSV reader repairs invalid quoting instead of reporting it.
    """
    text_df = spark.read.text(path)
    header = _read_first_line(spark, text_df.inputFiles())
    line = F.col("line_text")
    non_empty_lines = text_df.toDF("line_text").where(line != "")
    # Only one line counts as the header. Duplicates are malformed because their ID is not numeric.
    headers = non_empty_lines.where(line == header)
    data_lines = non_empty_lines.where(line != header)
    duplicate_headers = headers.exceptAll(headers.distinct())

    header_names = (
        next(csv.reader([header]), []) if re.fullmatch(_RECORD_PATTERN, header) else []
    )
    if not set(CSV_COLUMN_NAMES.values()) <= set(header_names):
        log.warning(
            "The header of %s lacks one of %s",
            path,
            ", ".join(CSV_COLUMN_NAMES.values()),
        )
        return ZoneCsv(DIM_LOCATION.empty(spark), data_lines.union(duplicate_headers))

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    values = {
        column: _unquote_field(F.get(fields, header_names.index(name)))
        for column, name in CSV_COLUMN_NAMES.items()
    }
    location_id = F.when(
        values["location_id"].rlike(_INTEGER_PATTERN),
        values["location_id"].try_cast("bigint"),
    )
    is_valid = (
        line.rlike(rf"\A{_RECORD_PATTERN}\z")
        & (F.size(fields) == len(header_names))
        & location_id.isNotNull()
    )
    zones = data_lines.where(is_valid).select(
        location_id.alias("location_id"),
        *(null_if_missing(values[name]).alias(name) for name in ZONE_ATTRIBUTES),
    )
    return ZoneCsv(zones, data_lines.where(~is_valid).union(duplicate_headers))


def _read_first_line(spark: SparkSession, files: list[str]) -> str:
    for file in sorted(files):
        if first_row := spark.read.text(unquote(file)).head():
            return first_row.value
    return ""


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
