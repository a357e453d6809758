"""Test streaming jobs with restarts, replayed micro-batches and out-of-order records."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from farehouse.jobs.drills import with_simulated_outage
from farehouse.operators import joins
from farehouse.operators.constraints import enforce_constraints
from farehouse.operators.frames import create_local_df
from farehouse.queries import streams
from farehouse.queries.inputs import InputTables
from farehouse.schema import DIM_LOCATION, FACT, STAR_SCHEMA_TABLES
from farehouse.sources.store import TableStore
from farehouse.streaming import ingest, live_reports, reversals
from farehouse.streaming.feed import read_feed, replay, run_streams
from tests.comparing import assert_same_rows, rows, run_sql, values
from tests.samples import FEBRUARY, JANUARY, at, make_feed_record, trip, write_table

PARTITION_COLUMNS = ("stretch", "period", "date_id")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes records to one landing file, then runs a job on all available input."""
    landing_dir = tmp_path / "landing"

    def write_and_run(job, *records):
        if records:
            write_table(
                landing_dir,
                "trip_feed",
                records,
                name=f"from_{records[0]['record_id']}",
            )
        run_streams(spark, job(read_feed(spark, str(landing_dir))))

    return write_and_run


def test_results_are_independent_of_record_order(spark, store, awkward):
    inputs = InputTables(spark, awkward)

    def build_streams(feed_df):
        return [
            *ingest.deduplicate_trips(feed_df, store, JANUARY),
            *ingest.upsert_latest_trips(feed_df, store),
            *live_reports.report_daily(feed_df, store, JANUARY),
            *live_reports.follow_boroughs(feed_df, store, inputs.zones(), JANUARY),
            *live_reports.stream_zone_sessions(feed_df, store, JANUARY),
            *reversals.match_reversals(feed_df, store),
        ]

    replay(
        inputs.table("trip_feed").randomSplit([1.0, 1.0, 1.0], seed=3), build_streams
    )
    cases = [
        (store.read(ingest.DISTINCT_TRIPS), streams.DISTINCT_TRIPS_SQL),
        (store.read(ingest.LATEST_TRIPS), streams.LATEST_TRIPS_SQL),
        (store.read(live_reports.LIVE_REPORT), streams.FEED_DAILY_REPORT_SQL),
        (store.read(live_reports.BOROUGH_WINDOWS), streams.BOROUGH_WINDOWS_SQL),
        (store.read(live_reports.ZONE_SESSIONS), streams.ZONE_SESSIONS_SQL),
        (
            reversals.read_reversal_matches(store.current()),
            streams.REVERSAL_MATCHES_SQL,
        ),
    ]
    for result_df, reference_sql in cases:
        assert_same_rows(
            result_df.drop(*PARTITION_COLUMNS).toArrow(),
            run_sql(awkward, reference_sql),
        )


def test_batch_replay_after_crash_is_idempotent(store, tmp_path, deliver):
    def job(feed_df):
        return [
            *ingest.stream_to_staging(feed_df, store),
            *ingest.deduplicate_trips(feed_df, store, JANUARY),
        ]

    deliver(job, make_feed_record(1, "01-01 09:00", trip("01-01 08:00")))
    deliver(job, make_feed_record(2, "01-02 09:00", trip("01-02 08:00")))

    # Resume from a copy that simulates a crash after the batch was published but before Spark wrote its commit log.
    def ignore_last_commit(folder, names):
        return ["1", ".1.crc"] if Path(folder).name == "commits" else []

    store = TableStore(
        store.spark,
        str(
            shutil.copytree(
                tmp_path / "store", tmp_path / "crashed", ignore=ignore_last_commit
            )
        ),
    )
    deliver(
        job,
        make_feed_record(3, "01-03 09:00", trip("01-02 08:00")),
        make_feed_record(4, "01-03 09:00", trip("01-03 08:00")),
    )
    deliver(job)
    assert values(store.read(ingest.FEED_STAGING), "record_id") == [1, 2, 3, 4]
    pickups = values(store.read(ingest.DISTINCT_TRIPS), "pickup_datetime")
    assert pickups == [at("01-01 08:00"), at("01-02 08:00"), at("01-03 08:00")]


def test_star_schema_stays_consistent_after_successful_and_failed_batches(
    spark, store, deliver
):
    def make_job(target_store):
        return lambda feed_df: ingest.stream_to_star_schema(
            feed_df, target_store, DIM_LOCATION.empty(spark), JANUARY
        )

    deliver(make_job(store), make_feed_record(1, "01-05 09:00", trip("01-05 08:00")))
    first_snapshot = store.current()
    with pytest.raises(StreamingQueryException, match="Rehearsed outage"):
        deliver(
            make_job(with_simulated_outage(store, FACT)),
            make_feed_record(2, "01-06 09:00", trip("01-02 08:00", vendorid=2)),
        )
    assert store.current().tables == first_snapshot.tables

    deliver(make_job(store))
    assert rows(store.read(FACT), "trip_id", "vendor_id") == [(1, 1), (2, 2)]
    for snapshot in (first_snapshot, store.current()):
        enforce_constraints(snapshot.read_all(STAR_SCHEMA_TABLES))


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_late_trip_merges_two_sessions(store, deliver, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)

    def job(feed_df):
        return live_reports.stream_zone_sessions(feed_df, store, JANUARY)

    deliver(
        job,
        make_feed_record(1, "01-02 00:10", trip("01-01 23:55")),
        make_feed_record(2, "01-02 00:30", trip("01-02 00:15")),
    )
    assert values(store.read(live_reports.ZONE_SESSIONS), "trips_count") == [1, 1]
    deliver(job, make_feed_record(3, "01-30 00:00", trip("01-02 00:05")))
    assert rows(store.read(live_reports.ZONE_SESSIONS)) == [
        (1, at("01-01 23:55"), at("01-02 00:15"), 3, 46.5, 20240101)
    ]


def test_records_over_six_hours_late_go_to_side_output(spark, store, deliver):
    zones_df = create_local_df(spark, [(1, "Alder", "Quay", "Ring")], DIM_LOCATION.ddl)

    def job(feed_df):
        return live_reports.follow_boroughs(feed_df, store, zones_df, JANUARY)

    deliver(
        job,
        make_feed_record(1, "01-01 06:00", trip()),
        make_feed_record(2, "01-01 06:00:00.000001", trip()),
    )
    assert values(store.read(live_reports.LATE_RECORDS), "record_id") == [2]
    assert (
        rows(store.read(live_reports.BOROUGH_WINDOWS), "pickup_borough", "trips_count")
        == [("Alder", 1)] * 4
    )


def test_second_month_reprocesses_same_files_and_preserves_first_month_rows(
    spark, store, deliver
):
    zones_df = DIM_LOCATION.empty(spark)

    def make_job(period):
        return lambda feed_df: [
            *ingest.stream_to_star_schema(feed_df, store, zones_df, period),
            *ingest.deduplicate_trips(feed_df, store, period),
            *live_reports.audit_deliveries(feed_df, store, period),
            *live_reports.report_daily(feed_df, store, period),
            *live_reports.follow_boroughs(feed_df, store, zones_df, period),
            *live_reports.stream_zone_sessions(feed_df, store, period),
        ]

    pickups = ["01-31 23:40", "02-01 00:05"]
    deliver(
        make_job(JANUARY),
        *(
            make_feed_record(n, "02-01 01:00", trip(pickup))
            for n, pickup in enumerate(pickups)
        ),
    )
    deliver(make_job(FEBRUARY))
    expected_pickups = list(map(at, pickups))
    assert values(store.read(FACT), "pickup_datetime") == expected_pickups
    assert (
        values(store.read(ingest.DISTINCT_TRIPS), "pickup_datetime") == expected_pickups
    )
    assert (
        values(store.read(live_reports.ZONE_SESSIONS), "first_pickup")
        == expected_pickups
    )
    assert values(store.read(live_reports.LIVE_REPORT), "report_date") == [
        pickup.date() for pickup in expected_pickups
    ]
    assert values(store.read(live_reports.DELIVERY_AUDIT), "failed_period") == [1, 1]
    windows = rows(
        store.read(live_reports.BOROUGH_WINDOWS), "window_start", "trips_count"
    )
    assert [trip_count for _, trip_count in windows] == [1, 1, 2, 2, 1, 1]


def test_star_schema_stream_reprocesses_feed_after_warehouse_is_recreated(
    spark, warehouse, deliver
):
    def job(feed_df):
        return ingest.stream_to_star_schema(
            feed_df, warehouse, DIM_LOCATION.empty(spark), JANUARY
        )

    deliver(job, make_feed_record(1, "01-05 09:00", trip("01-05 08:00")))
    warehouse.recreate()
    deliver(job)
    assert values(warehouse.read_report(), "trips_count") == [1]


def test_single_record_rewrites_only_affected_files(store, deliver, monkeypatch):
    monkeypatch.setattr(ingest, "FOLDER_ROWS", 3)

    def job(feed_df):
        return [
            *ingest.upsert_latest_trips(feed_df, store),
            *live_reports.stream_zone_sessions(feed_df, store, JANUARY),
        ]

    pickups = [f"01-0{day} {hour:02}:00" for day in (1, 5) for hour in range(1, 24, 2)]
    deliver(
        job,
        *(
            make_feed_record(n, "01-06 00:00", trip(pickup))
            for n, pickup in enumerate(pickups)
        ),
    )
    files_before = {
        table: set(store.read(table).inputFiles())
        for table in (ingest.LATEST_TRIPS, live_reports.ZONE_SESSIONS)
    }
    deliver(job, make_feed_record(99, "01-07 00:00", trip(pickups[3], tip_amount=9.0)))
    rewrite_counts = [
        (len(files - set(store.read(table).inputFiles())), len(files))
        for table, files in files_before.items()
    ]
    assert rewrite_counts == [(1, 8), (1, 2)]
    assert rows(
        store.read(ingest.LATEST_TRIPS).groupBy("versions", "tip_amount").count()
    ) == [(1, 2, 23), (2, 9, 1)]
