"""Table definitions for staging and the star schema."""

from farehouse.functions.arithmetic import MEASURE_TYPE, MEASURE_SUM_TYPE, MINUTES_TYPE
from farehouse.functions.fingerprint import TRIP_KEY_COLUMNS
from farehouse.sources.tables import Table

STAGED_PICKUP = "tpep_pickup_datetime"
STAGED_DROPOFF = "tpep_dropoff_datetime"

# Trip columns from the source files, keyed by staging column name.
TRIP_COLUMNS = {
    "vendor_id": "bigint",
    STAGED_PICKUP: "timestamp_ntz",
    STAGED_DROPOFF: "timestamp_ntz",
    "passenger_count": MEASURE_TYPE,
    "trip_distance": MEASURE_TYPE,
    "ratecode_id": MEASURE_TYPE,
    "store_and_fwd_flag": "string",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "payment_type_id": "bigint",
    "fare_amount": MEASURE_TYPE,
    "extra": MEASURE_TYPE,
    "mta_tax": MEASURE_TYPE,
    "tip_amount": MEASURE_TYPE,
    "tolls_amount": MEASURE_TYPE,
    "improvement_surcharge": MEASURE_TYPE,
    "total_amount": MEASURE_TYPE,
    "congestion_surcharge": MEASURE_TYPE,
    "airport_fee": MEASURE_TYPE,
}
MEASURES = tuple(
    name for name, sql_type in TRIP_COLUMNS.items() if sql_type == MEASURE_TYPE
)

# Maps staging column names to source column names where they differ.
SOURCE_COLUMN_NAMES = {
    "vendor_id": "vendorid",
    "ratecode_id": "ratecodeid",
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
    "payment_type_id": "payment_type",
}

# Ingestion metadata that the live feed adds to each trip.
INGESTION_COLUMNS = {"record_id": "bigint", "received_at": "timestamp_ntz"}
INGESTION_ORDER = ("received_at", "record_id")

ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")

STAGING = Table(
    "staging",
    "stg_trips",
    {**TRIP_COLUMNS, "source_file": "string", "load_datetime": "timestamp_ntz"},
    max_lengths={"store_and_fwd_flag": 10, "source_file": 255},
)

DIM_DATE = Table(
    "dwh",
    "dim_date",
    {
        "date_id": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
    key=("date_id",),
    required=("full_date", "year", "quarter", "month", "day", "day_of_week"),
    max_lengths={"day_name": 20},
)

DIM_VENDOR = Table(
    "dwh",
    "dim_vendor",
    {"vendor_id": "bigint", "vendor_name": "string"},
    key=("vendor_id",),
    required=("vendor_name",),
    max_lengths={"vendor_name": 100},
)

DIM_PAYMENT_TYPE = Table(
    "dwh",
    "dim_payment_type",
    {"payment_type_id": "bigint", "payment_type_name": "string"},
    key=("payment_type_id",),
    required=("payment_type_name",),
    max_lengths={"payment_type_name": 100},
)

DIM_LOCATION = Table(
    "dwh",
    "dim_location",
    {
        "location_id": "bigint",
        "borough": "string",
        "zone": "string",
        "service_zone": "string",
    },
    key=("location_id",),
    max_lengths={"borough": 100, "zone": 255, "service_zone": 100},
)

FACT = Table(
    "dwh",
    "fact_trips",
    {
        "trip_id": "bigint",
        "vendor_id": "bigint",
        "pickup_date_id": "int",
        "dropoff_date_id": "int",
        "payment_type_id": "bigint",
        "pickup_location_id": "bigint",
        "dropoff_location_id": "bigint",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "passenger_count": MEASURE_TYPE,
        "trip_distance": MEASURE_TYPE,
        "fare_amount": MEASURE_TYPE,
        "tip_amount": MEASURE_TYPE,
        "tolls_amount": MEASURE_TYPE,
        "total_amount": MEASURE_TYPE,
        "trip_duration_minutes": MINUTES_TYPE,
        "source_row_hash": "string",
        "load_datetime": "timestamp_ntz",
    },
    key=("trip_id",),
    serial_key=True,
    required=("pickup_datetime", "dropoff_datetime"),
    max_lengths={"source_row_hash": 64},
    foreign_keys={
        "vendor_id": DIM_VENDOR,
        "pickup_date_id": DIM_DATE,
        "dropoff_date_id": DIM_DATE,
        "payment_type_id": DIM_PAYMENT_TYPE,
        "pickup_location_id": DIM_LOCATION,
        "dropoff_location_id": DIM_LOCATION,
    },
    partition_by="pickup_date_id",
)

AUDIT = Table(
    "dwh",
    "data_quality_results",
    {
        "check_id": "bigint",
        "check_name": "string",
        "check_status": "string",
        "checked_rows": "bigint",
        "failed_rows": "bigint",
        "check_datetime": "timestamp_ntz",
        "comment": "string",
    },
    key=("check_id",),
    required=("check_name", "check_status"),
    max_lengths={"check_name": 255, "check_status": 50},
)

# Change log of feed records applied to the fact table. Each entry references the row it `inserted` or `updated`, or
# no row if it is `withdrawn`. A `merged` record supersedes all earlier rows for its trip; an appended one does not.
TRIP_LINEAGE = Table(
    "dwh",
    "trip_origins",
    {
        "trip_id": "bigint",
        **INGESTION_COLUMNS,
        "change": "string",
        "merged": "boolean",
        **{name: FACT.columns[name] for name in (*TRIP_KEY_COLUMNS, "pickup_date_id")},
    },
    partition_by="pickup_date_id",
)

# Trips archived from the fact table to cold storage, and their aggregates for the daily report.
COLD_TRIPS = Table("dwh", "cold_trips", FACT.columns, partition_by="pickup_date_id")
ARCHIVED_DAILY_TOTALS = Table(
    "mart",
    "retired_days",
    {
        "report_date": "date",
        "trips_count": "bigint",
        "total_revenue": MEASURE_SUM_TYPE,
        "miles": MEASURE_SUM_TYPE,
        "minutes": "decimal(27,2)",
    },
)

DIMENSIONS = (DIM_DATE, DIM_VENDOR, DIM_PAYMENT_TYPE, DIM_LOCATION)
STAR_SCHEMA_TABLES = (*DIMENSIONS, FACT)


def get_fact_columns(*names: str) -> dict[str, str]:
    """Return the given fact columns and their types, for reuse in other table definitions."""
    return {name: FACT.columns[name] for name in names}
