"""Track zone history (SCD Type 2), and link each pickup and dropoff to the zone version in effect at the time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.fingerprint import TRIP_KEY_COLUMNS
from farehouse.operators.frames import explode_records
from farehouse.operators.joins import as_of_join
from farehouse.period import Period
from farehouse.plans.dimensions import zone_versions
from farehouse.plans.rules import filter_valid_trips
from farehouse.schema import ZONE_ATTRIBUTES, get_fact_columns
from farehouse.sources.store import Snapshot, TableStore
from farehouse.sources.tables import Table

ZONE_VERSIONS = Table(
    "dwh",
    "zone_versions",
    {
        "location_id": "bigint",
        "version_no": "int",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        **dict.fromkeys(ZONE_ATTRIBUTES, "string"),
    },
    key=("location_id", "version_no"),
)
VERSIONED_TRIPS = Table(
    "dwh",
    "versioned_trips",
    {
        **get_fact_columns(*TRIP_KEY_COLUMNS, "total_amount"),
        "pickup_version_no": "int",
        "dropoff_version_no": "int",
    },
)

_TRIP_ENDPOINTS = ("pickup", "dropoff")


def store_zone_history(
    store: TableStore,
    staged: DataFrame,
    zones: DataFrame,
    revisions: DataFrame,
    period: Period,
) -> None:
    """Atomically overwrite the zone versions table and the table of valid trips with their two zone versions."""
    with store.publishing() as txn:
        txn.replace(ZONE_VERSIONS, zone_versions(staged, zones, revisions))
        later_versions = (
            txn.read(ZONE_VERSIONS)
            .where("version_no > 1")
            .select("location_id", "version_no", "valid_from")
        )
        trips = filter_valid_trips(staged, period)
        for endpoint in _TRIP_ENDPOINTS:
            location_column, version_column = (
                f"{endpoint}_location_id",
                f"{endpoint}_version_no",
            )
            versions = later_versions.toDF(location_column, version_column, "since")
            trips = as_of_join(
                trips,
                versions,
                key=location_column,
                at=f"{endpoint}_datetime",
                effective="since",
                issued=version_column,
                period=period,
            )
            trips = trips.drop("since").fillna({version_column: 1})
        txn.replace(VERSIONED_TRIPS, trips)


def count_trips_by_zone_version(snapshot: Snapshot) -> DataFrame:
    """Return every zone version with its `pickups` and `dropoffs` counts."""
    endpoints = explode_records(
        {
            "location_id": F.col(f"{endpoint}_location_id"),
            "version_no": F.col(f"{endpoint}_version_no"),
            "end": endpoint,
        }
        for endpoint in _TRIP_ENDPOINTS
    )
    count_exprs = (
        F.count_if(F.col("end") == endpoint).alias(f"{endpoint}s")
        for endpoint in _TRIP_ENDPOINTS
    )
    trip_counts = (
        snapshot.read(VERSIONED_TRIPS)
        .select(endpoints)
        .groupBy(*ZONE_VERSIONS.key)
        .agg(*count_exprs)
    )
    return (
        snapshot.read(ZONE_VERSIONS)
        .join(trip_counts, list(ZONE_VERSIONS.key), "left")
        .fillna(0, ["pickups", "dropoffs"])
    )
