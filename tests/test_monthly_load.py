"""End-to-end tests for the monthly load, with hand-computed expected results."""

from contextlib import suppress
from datetime import date
from itertools import count

import pytest

from farehouse.jobs import star
from farehouse.jobs.monthly_load import LoadFailed, MonthlyLoad
from farehouse.jobs.staging import load_staging, stage_first_records
from farehouse.jobs.validation import ValidationFailed, validate_warehouse
from farehouse.queries.warehouse import warehouse_constraints
from farehouse.schema import (
    AUDIT,
    DIM_DATE,
    DIM_VENDOR,
    FACT,
    STAGING,
    STAR_SCHEMA_TABLES,
)
from farehouse.sources.paths import StoragePath
from tests.comparing import rows, values
from tests.samples import (
    INVALID_ROWS,
    FEBRUARY,
    JANUARY,
    VALID_ROWS,
    delivered,
    make_feed_record,
    trip,
    write_table,
    zone,
)

ZONES = [
    zone(1, "Alder"),
    zone(2, "Birch"),
    zone(2, "Alder", None),
    zone(5, "N/A", "Far Shore", ""),
    zone(8, "Unused"),
]


def monthly_load(folder, trips, name="raw_trips"):
    trip_path = write_table(folder, "raw_trips", trips, name)
    return MonthlyLoad(trip_path, write_table(folder, "zone_lookup", ZONES), JANUARY)


def test_validation_reports_first_failed_check(store):
    with pytest.raises(ValidationFailed, match="Check 1 failed: staging_rows is 0"):
        validate_warehouse(store, JANUARY)


def test_validation_failure_does_not_roll_back_completed_tasks(store, tmp_path):
    with pytest.raises(LoadFailed, match="fact_rows is 0") as exc_info:
        monthly_load(tmp_path, INVALID_ROWS).run(store)
    assert [outcome.status for outcome in exc_info.value.outcomes] == [
        "done",
        "done",
        "failed",
    ]
    assert [
        store.read(table).count() for table in (STAGING, DIM_VENDOR, DIM_DATE, FACT)
    ] == [12, 2, 0, 0]


def test_resume_reruns_tasks_whose_tables_changed(warehouse, tmp_path):
    def resume_load():
        return [outcome[1:] for outcome in load.run(warehouse, resume=True)]

    load = monthly_load(tmp_path, VALID_ROWS)
    load.run(warehouse)
    assert resume_load() == [("skipped", 5), ("skipped", 5), ("skipped", 3)]
    load_staging(warehouse, write_table(tmp_path, "raw_trips", [trip()], "another"))
    assert resume_load() == [("done", 5), ("done", 5), ("done", 3)]
    warehouse.recreate()
    assert resume_load() == [("done", 5), ("done", 5), ("done", 3)]


def test_publish_failure_at_any_step_leaves_catalog_tables_and_report_unchanged(
    spark, warehouse, tmp_path, monkeypatch
):
    load = monthly_load(tmp_path, VALID_ROWS)
    february_path = write_table(tmp_path, "raw_trips", [trip("02-02 08:00")], "later")
    MonthlyLoad(february_path, load.zone_path, FEBRUARY).run(warehouse)
    february_snapshot = warehouse.current()
    load.run(warehouse)
    table_names = [
        *map(warehouse.name_of, (AUDIT, *STAR_SCHEMA_TABLES)),
        warehouse.report_view,
    ]
    january_rows = [rows(spark.table(name)) for name in table_names]

    def inject_failure(failure_step, step_counter, func):
        def wrapper(*args):
            if next(step_counter) == failure_step:
                raise OSError("A failure made up for this test")
            return func(*args)

        return wrapper

    for failure_step in count():
        with monkeypatch.context() as patch, suppress(OSError):
            step_counter = count()
            patch.setattr(
                spark, "sql", inject_failure(failure_step, step_counter, spark.sql)
            )
            patch.setattr(
                StoragePath,
                "create_text",
                inject_failure(failure_step, step_counter, StoragePath.create_text),
            )
            with warehouse.publishing() as txn:
                txn.tables.update(february_snapshot.tables)
            break
        assert [rows(spark.table(name)) for name in table_names] == january_rows
    assert failure_step > len(table_names) and values(
        warehouse.read_report(), "report_date"
    ) == [date(2024, 2, 2)]


def test_warehouse_load_scans_staging_at_most_three_times(spark, store, typical):
    load_staging(store, f"{typical}/raw_trips.parquet")
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_execution_ids():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(50)
        return [executions.apply(n).executionId() for n in range(executions.size())]

    previous_ids = get_execution_ids()
    star.load_warehouse(store, f"{typical}/zone_lookup.parquet", JANUARY)
    nodes_per_plan = (
        status_store.planGraph(execution_id).allNodes()
        for execution_id in get_execution_ids()
        if execution_id > max(previous_ids)
    )
    node_descriptions = [
        nodes.apply(n).desc() for nodes in nodes_per_plan for n in range(nodes.size())
    ]
    assert (
        2
        <= sum(
            text.startswith("FileScan") and "tpep_pickup" in text
            for text in node_descriptions
        )
        <= 3
    )


def test_warehouse_load_after_row_limited_staging_uses_exactly_the_staged_rows(
    spark, store, tmp_path
):
    load_staging(store, write_table(tmp_path, "raw_trips", VALID_ROWS))
    feed = [
        make_feed_record(day, f"01-{day} 09:00", trip(f"01-{day} 08:00"))
        for day in (23, 21, 22)
    ]
    stage_first_records(store, delivered(spark, "trip_feed", feed), max_rows=2)
    star.load_warehouse(store, str(tmp_path / "no_lookup"), JANUARY)
    assert values(store.read(FACT), "pickup_date_id") == [20240121, 20240122]
