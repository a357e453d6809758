"""Tests for failure handling and idempotency in out-of-period trip recovery and trip archival."""

from datetime import date

import pytest

from farehouse.jobs.backfill import backfill_months
from farehouse.jobs.drills import SimulatedOutage, with_simulated_outage
from farehouse.jobs.recovery import recover_out_of_period_trips
from farehouse.jobs.retention import DaysArchived, archive_trips
from farehouse.period import PerRowMonth
from farehouse.queries.inputs import InputTables
from farehouse.schema import COLD_TRIPS, FACT, ARCHIVED_DAILY_TOTALS, STAR_SCHEMA_TABLES
from farehouse.sources.trips import FILE_ROW
from tests.comparing import assert_same_frames, rows, values
from tests.samples import trip, write_tables

MARCH_FILE_PICKUPS = [
    "03-01 08:00",
    "03-02 08:00",
    "03-31 23:55",
    "03-31 23:55",
    "01-05 08:00",
    "06-01 08:00",
]


@pytest.fixture
def inputs(spark, tmp_path):
    archive = [
        trip(pickup) | {"file_month": date(2024, 3, 1)} for pickup in MARCH_FILE_PICKUPS
    ]
    return InputTables(
        spark,
        write_tables(
            tmp_path / "in", trip_archive=archive, raw_trips=[trip("01-05 08:00")]
        ),
    )


def test_recovery_is_idempotent_even_after_archival(inputs, store):
    def run_recovery():
        return values(
            recover_out_of_period_trips(
                store, inputs.all_months(), inputs.zones(), FILE_ROW
            ),
            "outcome",
        )

    inputs.built_from(
        inputs.all_months(), PerRowMonth(), *STAR_SCHEMA_TABLES, into=store
    )
    assert run_recovery() == [
        "already_loaded",
        "out_of_range",
        "recovered",
        "recovered",
    ]
    assert rows(store.read(FACT, [20240331]), "trip_id", "dropoff_date_id") == [
        (4, 20240401),
        (5, 20240401),
    ]
    archive_trips(store, date(2025, 1, 1))
    assert (
        run_recovery() == ["already_loaded"] * 3 + ["out_of_range"]
        and store.read(FACT).isEmpty()
    )


def test_incremental_archival_moves_rows_intact_and_preserves_report(inputs, warehouse):
    before = inputs.built_from(
        inputs.all_months(), PerRowMonth(), *STAR_SCHEMA_TABLES, into=warehouse
    ).current()
    report = rows(warehouse.read_report())
    with pytest.raises(SimulatedOutage):
        archive_trips(
            with_simulated_outage(warehouse, ARCHIVED_DAILY_TOTALS), date(2024, 3, 1)
        )
    assert warehouse.current().tables == before.tables

    for cutoff_day, archived_count in ((1, 1), (1, 1), (2, 2)):
        archive_trips(warehouse, date(2024, 3, cutoff_day))
        assert (rows(warehouse.read_report()), warehouse.read(COLD_TRIPS).count()) == (
            report,
            archived_count,
        )
    assert_same_frames(
        warehouse.read(FACT).union(warehouse.read(COLD_TRIPS)), before.read(FACT)
    )
    assert warehouse.current().folders(FACT) == before.folders(FACT, [20240302])
    assert not any(
        COLD_TRIPS.name in file for file in warehouse.read_report().inputFiles()
    )
    with pytest.raises(DaysArchived):
        backfill_months(
            warehouse, inputs.path("trip_archive"), inputs.path("zone_lookup")
        )
