"""Derived tables for analysts and downstream jobs: rejected rows, configured audits, the wide export and sketches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.fingerprint import short_hash
from farehouse.operators.bloom import BloomFilter
from farehouse.operators.frames import union_all
from farehouse.period import Period
from farehouse.plans.fact import wide_trips
from farehouse.plans.quality import build_range_check_report
from farehouse.plans.rules import rejected_trips
from farehouse.plans.sketches import daily_fingerprint_sketches
from farehouse.schema import FACT, STAGING, get_fact_columns
from farehouse.sources.paths import StoragePath
from farehouse.sources.store import MAX_FILE_ROWS, TableStore
from farehouse.sources.tables import Table

REJECTED = Table(
    "staging", "rejected_trips", {**STAGING.columns, "failed_rules": "string"}
)

CONFIGURED_AUDIT = Table(
    "dwh",
    "configured_quality_results",
    {
        "rule_id": "bigint",
        "check_name": "string",
        "check_status": "string",
        "checked_rows": "bigint",
        "failed_rows": "bigint",
    },
)

WIDE_TRIPS = Table(
    "mart",
    "wide_trips",
    {
        **get_fact_columns("pickup_datetime", "dropoff_datetime"),
        "pickup_day_of_week": "int",
        "dropoff_day_of_week": "int",
        "vendor_name": "string",
        "payment_type_name": "string",
        "pickup_borough": "string",
        "pickup_zone": "string",
        "dropoff_borough": "string",
        "dropoff_zone": "string",
        **get_fact_columns("trip_distance", "total_amount"),
    },
)
_EXPORT_MARKER = "_WIDE_TRIPS"

DAILY_SKETCHES = Table(
    "dwh",
    "daily_fingerprint_sketches",
    {
        "source_table": "string",
        "report_date": "date",
        "row_count": "bigint",
        "sketch": "binary",
    },
)

FINGERPRINT_FILTER = Table(
    "dwh", "fingerprint_filter", {"word_no": "bigint", "bits": "bigint"}
)
_FILTER_WORDS = "fingerprint_filter_words"


def quarantine_rejected(
    store: TableStore, staged: DataFrame, period: Period
) -> DataFrame:
    """Overwrite the rejected trips table with the staged rows excluded from the fact table and their failed rules."""
    return store.replace(REJECTED, rejected_trips(staged, period))


def audit_range_checks(
    store: TableStore, staged: DataFrame, checks: DataFrame
) -> DataFrame:
    """Run the user-configured range checks and overwrite their audit table."""
    return store.replace(CONFIGURED_AUDIT, build_range_check_report(staged, checks))


def export_wide_trips(
    star_tables: Mapping[Table, DataFrame], output_dir: str
) -> DataFrame:
    """Replace `output_dir` with an export of the denormalized trips table, and return the export read back.

    Files are written to a sibling directory that is renamed on completion. A previous export is preserved as
    `<output_dir>.replaced-<id>`. Raises `FileExistsError` if the directory is non-empty and is not an export.
    """
    spark = star_tables[FACT].sparkSession
    target = StoragePath(spark, output_dir).absolute()
    if target.names() and _EXPORT_MARKER not in target.names():
        raise FileExistsError(f"{target} holds something other than an export")
    temp_dir = target.parent().new_folder(f"{target.name}.pending-")
    try:
        WIDE_TRIPS.project(wide_trips(star_tables)).write.option(
            "maxRecordsPerFile", MAX_FILE_ROWS
        ).parquet(str(temp_dir))
        (temp_dir / _EXPORT_MARKER).create_text("")
        temp_dir.take_place_of(target)
    finally:
        temp_dir.remove()
    return spark.read.schema(WIDE_TRIPS.ddl).parquet(str(target))


def store_daily_sketches(
    store: TableStore, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Overwrite the daily sketches of the given trip sources, and return the sketches of all sources."""
    new_sketches = [
        daily_fingerprint_sketches(trips).withColumn("source_table", F.lit(name))
        for name, trips in sources.items()
    ]
    unchanged_sketches = store.read(DAILY_SKETCHES).where(
        ~F.col("source_table").isin(list(sources))
    )
    return store.replace(DAILY_SKETCHES, union_all([unchanged_sketches, *new_sketches]))


def store_fingerprint_filter(store: TableStore, trips: DataFrame) -> None:
    """Rebuild the Bloom filter of loaded trips. It is about a tenth of the size of their fingerprints."""
    bloom = BloomFilter.build(trips, short_hash())
    with store.publishing() as txn:
        txn.replace(FINGERPRINT_FILTER, bloom.words)
        txn.notes[_FILTER_WORDS] = bloom.word_count


def probe_fingerprint_filter(store: TableStore, trips: DataFrame) -> DataFrame:
    """Return each `record_id` with `maybe_loaded`, using only the stored Bloom filter (false positives are possible)."""
    snapshot = store.current()
    if _FILTER_WORDS not in snapshot.notes:
        raise ValueError(f"{store.root} holds no fingerprint filter yet")
    bloom = BloomFilter(
        snapshot.read(FINGERPRINT_FILTER), snapshot.notes[_FILTER_WORDS]
    )
    return bloom.screen(trips, short_hash(), "maybe_loaded", keep=["record_id"])
