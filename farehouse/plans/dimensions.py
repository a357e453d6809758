"""Builders for the date, vendor, payment type and location dimensions.

Dates come from valid trips only. Vendors, payment types and locations come from all staged rows, so that the ids
of rejected rows can be looked up too.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions import clock, labels
from farehouse.functions.fingerprint import ROUTE_COLUMNS
from farehouse.operators.frames import get_distinct_keys, explode_records, union_all
from farehouse.operators.merge import get_first_per_key, get_latest_per_key
from farehouse.period import Timeframe
from farehouse.plans.rules import filter_valid_trips
from farehouse.schema import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_PAYMENT_TYPE,
    DIM_VENDOR,
    ZONE_ATTRIBUTES,
)
from farehouse.sources.tables import Table

# The staged foreign key columns that reference each non-date dimension.
DIMENSION_KEY_COLUMNS = {
    DIM_VENDOR: ("vendor_id",),
    DIM_PAYMENT_TYPE: ("payment_type_id",),
    DIM_LOCATION: ROUTE_COLUMNS,
}


def dim_date(trips: DataFrame) -> DataFrame:
    """Return the distinct pickup and dropoff dates with their calendar attributes. Gaps are not filled."""
    trip_dates = [
        clock.calendar_date("pickup_datetime"),
        clock.calendar_date("dropoff_datetime"),
    ]
    return get_distinct_keys(trips, trip_dates, "full_date").select(
        clock.date_key("full_date").alias("date_id"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        clock.day_of_week("full_date").alias("day_of_week"),
        clock.day_name("full_date").alias("day_name"),
        clock.is_weekend("full_date").alias("is_weekend"),
    )


def dim_vendor(staged: DataFrame) -> DataFrame:
    """Return the distinct staged vendor ids with their names."""
    return get_member_ids(staged, DIM_VENDOR).withColumn(
        "vendor_name", labels.vendor_name(F.col("vendor_id"))
    )


def dim_payment_type(staged: DataFrame) -> DataFrame:
    """Return the distinct staged payment type ids with their names."""
    name = labels.payment_type_name(F.col("payment_type_id"))
    return get_member_ids(staged, DIM_PAYMENT_TYPE).withColumn(
        "payment_type_name", name
    )


def dim_location(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each pickup or dropoff location with its zone attributes, or Unknown. Unused zones are excluded."""
    locations = get_member_ids(staged, DIM_LOCATION).join(
        clean_zone_lookup(zones), "location_id", "left"
    )
    return locations.fillna(labels.UNKNOWN, list(ZONE_ATTRIBUTES))


def build_dimensions(
    staged: DataFrame, zones: DataFrame, period: Timeframe
) -> dict[Table, DataFrame]:
    """Build all dimensions from the staged rows, keyed by table."""
    return {
        DIM_DATE: dim_date(filter_valid_trips(staged, period)),
        DIM_VENDOR: dim_vendor(staged),
        DIM_PAYMENT_TYPE: dim_payment_type(staged),
        DIM_LOCATION: dim_location(staged, zones),
    }


def get_member_ids(staged: DataFrame, dimension: Table) -> DataFrame:
    """Return the distinct ids across all staged columns that reference a dimension."""
    return get_distinct_keys(staged, DIMENSION_KEY_COLUMNS[dimension], *dimension.key)


def clean_zone_lookup(zones: DataFrame) -> DataFrame:
    """Fill null attributes with Unknown and deduplicate by location id, keeping the bytewise smallest row."""
    return get_first_per_key(
        zones.fillna(labels.UNKNOWN, list(ZONE_ATTRIBUTES)), ["location_id"]
    )


def with_borough(df: DataFrame, zones: DataFrame, role: str) -> DataFrame:
    """Add `<role>_borough` by joining on `<role>_location_id`. Intended for pre-aggregated rows."""
    location_col = f"{role}_location_id"
    borough_col = f"{role}_borough"
    boroughs = clean_zone_lookup(zones).select(
        F.col("location_id").alias(location_col), F.col("borough").alias(borough_col)
    )
    return df.join(boroughs, location_col, "left").fillna(labels.UNKNOWN, [borough_col])


def dimension_label(dimension: Table) -> str:
    return dimension.name.removeprefix("dim_")


def find_first_member_records(records: DataFrame) -> DataFrame:
    """Return the `first_record_id` that references each `dimension` and `member_id` in staged feed records."""
    member_refs = explode_records(
        {"dimension": dimension_label(dimension), "member_id": F.col(key_column)}
        for dimension, key_columns in DIMENSION_KEY_COLUMNS.items()
        for key_column in key_columns
    )
    by_member = (
        records.select("record_id", member_refs)
        .dropna()
        .groupBy("dimension", "member_id")
    )
    return by_member.agg(F.min("record_id").alias("first_record_id"))


def apply_location_revisions(
    locations: DataFrame, revisions: DataFrame, cutoff_date: date
) -> DataFrame:
    """Upsert each zone's latest revision effective before `cutoff_date` into the location dimension.

    Each row also has the `revision_id` applied, if any, and its `change`: inserted, updated or unchanged.
    """
    effective = revisions.where(
        F.col("effective_at") < clock.timestamp_ntz_literal(cutoff_date)
    )
    latest = get_latest_per_key(
        effective, ["location_id"], ["effective_at", "revision_id"]
    )
    revised_attributes = F.struct(
        *(labels.fill_unknown(F.col(name)).alias(name) for name in ZONE_ATTRIBUTES)
    )
    old = locations.select("location_id", F.struct(*ZONE_ATTRIBUTES).alias("old"))
    new = latest.select("location_id", revised_attributes.alias("new"), "revision_id")
    change_type = F.when(F.col("old").isNull(), "inserted").when(
        F.col("old") != F.col("new"), "updated"
    )
    return old.join(new, "location_id", "full").select(
        "location_id",
        *(F.coalesce("new", "old")[name].alias(name) for name in ZONE_ATTRIBUTES),
        "revision_id",
        change_type.otherwise("unchanged").alias("change"),
    )


def zone_versions(
    staged: DataFrame, zones: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Build the SCD Type 2 history of each known location, with `version_no`, `valid_from` and `valid_to`.

    Version 1 comes from the lookup and has a null `valid_from`. Revisions with the same effective time are
    deduplicated to the highest `revision_id`, and only an attribute change starts a new version. Revisions per
    location are low-volume, so they can be sorted in a single task.
    """
    location_ids = union_all(
        df.select("location_id")
        for df in (get_member_ids(staged, DIM_LOCATION), zones, revisions)
    )
    initial = (
        location_ids.dropna()
        .distinct()
        .join(clean_zone_lookup(zones), "location_id", "left")
    )
    updates = get_latest_per_key(
        revisions.dropna(subset="location_id"),
        ["location_id", "effective_at"],
        ["revision_id"],
    )
    history = union_all([initial, updates]).fillna(
        labels.UNKNOWN, list(ZONE_ATTRIBUTES)
    )
    window = Window.partitionBy("location_id").orderBy("effective_at")
    attributes = F.struct(*ZONE_ATTRIBUTES)
    changes = history.withColumn(
        "same", attributes.eqNullSafe(F.lag(attributes).over(window))
    ).where("NOT same")
    return changes.select(
        "location_id",
        F.row_number().over(window).alias("version_no"),
        F.col("effective_at").alias("valid_from"),
        F.lead("effective_at").over(window).alias("valid_to"),
        *ZONE_ATTRIBUTES,
    )
