"""Business keys and row fingerprints used to match and deduplicate trips."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")

# A trip's business key, which is stable across corrections and reversals.
TRIP_KEY_COLUMNS = ("vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE_COLUMNS)

# Fingerprint columns, in the order they are hashed. Tip and tolls are excluded.
FINGERPRINT_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    "fare_amount",
    "total_amount",
)
_MEASURE_COLUMNS = {"passenger_count", "trip_distance", "fare_amount", "total_amount"}


def _format_measure(column_name: str) -> Column:
    """Format a decimal without trailing zeros, keeping at least one decimal place: 1.0, 2.55."""
    trimmed = F.expr(f"trim(TRAILING '0' FROM string({column_name}))")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(
        trimmed
    )


def canonical_row_text() -> Column:
    """Concatenate the fingerprint columns with '|'. Nulls are skipped along with their separators."""
    parts = (
        (
            _format_measure(name)
            if name in _MEASURE_COLUMNS
            else F.col(name).cast("string")
        )
        for name in FINGERPRINT_COLUMNS
    )
    return F.concat_ws("|", *parts)


def row_hash() -> Column:
    """Return the MD5 fingerprint stored in the fact table: 32 hex digits that other systems can reproduce."""
    return F.md5(canonical_row_text())


def short_hash() -> Column:
    """Return a 64-bit fingerprint of a valid trip. Much cheaper than `row_hash`, and sufficient for sketches."""
    return F.xxhash64(*FINGERPRINT_COLUMNS)
