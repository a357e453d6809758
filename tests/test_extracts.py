"""Tests for the contents and overwrite behavior of derived tables."""

import os
from datetime import date
from urllib.parse import urlparse

import pytest

from farehouse.jobs import extracts
from farehouse.plans.sketches import estimate_distinct_trips
from farehouse.queries.inputs import InputTables
from farehouse.schema import FACT, STAGING, STAR_SCHEMA_TABLES
from tests import samples
from tests.comparing import rows, values
from tests.samples import INVALID_ROWS, JANUARY, VALID_ROWS, trip, write_tables, zone


@pytest.fixture
def inputs(spark, tmp_path):
    tables = {"raw_trips": VALID_ROWS + INVALID_ROWS, "zone_lookup": [zone(1, "Alder")]}
    return InputTables(spark, write_tables(tmp_path / "in", **tables))


def test_quarantined_rows_include_all_staging_columns_and_failed_rules(store, inputs):
    rejected_df = extracts.quarantine_rejected(store, inputs.staging_rows(), JANUARY)
    assert rejected_df.columns == [*STAGING.columns, "failed_rules"]
    reasons = values(rejected_df, "failed_rules")
    assert len(reasons) == len(INVALID_ROWS)
    assert [reason for reason in reasons if "," in reason] == [
        "time_order,period",
        "total_amount,passengers",
    ]


def test_export_overwrites_only_a_previous_export(spark, store, inputs, tmp_path):
    star = (
        inputs.stored(*STAR_SCHEMA_TABLES, into=store)
        .current()
        .read_all(STAR_SCHEMA_TABLES)
    )
    export_dir = str(tmp_path / "export")
    with pytest.raises(FileExistsError):
        extracts.export_wide_trips(star, inputs.data_dir)
    assert extracts.export_wide_trips(star, export_dir).count() == len(VALID_ROWS)
    extracts.export_wide_trips(
        {**star, FACT: star[FACT].where("vendor_id = 6")}, export_dir
    )
    (overnight_trip,) = rows(spark.read.parquet(export_dir))
    assert overnight_trip[2:] == (
        5,
        6,
        "Unknown vendor 6",
        "Cash",
        "Alder",
        "Quay",
        "Unknown",
        "Unknown",
        8,
        40,
    )


def test_recomputing_sketches_overwrites_only_the_given_source(spark, store):
    early_trip = trip("01-01 08:00")
    late_trip = trip("01-01 09:00")
    initial_sources = {
        "file": samples.trips(spark, [early_trip]),
        "feed": samples.trips(spark, [early_trip, early_trip]),
    }
    extracts.store_daily_sketches(store, initial_sources)
    sketches_df = extracts.store_daily_sketches(
        store, {"feed": samples.trips(spark, [early_trip, late_trip, late_trip])}
    )
    assert rows(estimate_distinct_trips(sketches_df)) == [(date(2024, 1, 1), 4, 2, 2)]


def test_fingerprint_filter_is_required_and_uses_under_four_bytes_per_trip(
    spark, store, typical
):
    input_tables = InputTables(spark, typical)
    with pytest.raises(ValueError, match="no fingerprint filter"):
        extracts.probe_fingerprint_filter(store, input_tables.feed_trips())

    extracts.store_fingerprint_filter(store, input_tables.trips())
    files = store.read(extracts.FINGERPRINT_FILTER).inputFiles()
    assert (
        sum(os.path.getsize(urlparse(file).path) for file in files)
        < 4 * input_tables.trips().count()
    )
