"""Tests that incremental warehouse jobs are idempotent and preserve unaffected data."""

from datetime import date
from decimal import Decimal

import pytest

from farehouse.jobs import incremental
from farehouse.jobs.backfill import (
    MONTHLY_AUDIT,
    backfill_months,
    get_monthly_load_status,
)
from farehouse.jobs.compaction import compact
from farehouse.jobs.drills import SimulatedOutage, with_simulated_outage
from farehouse.jobs.star import (
    append_fact_rows,
    find_incoming_orphans,
    check_no_orphans,
    build_release_report,
)
from farehouse.operators import joins
from farehouse.operators.constraints import ConstraintViolation, enforce_constraints
from farehouse.period import Period
from farehouse.queries.incremental import append_new_trips, upsert_trip_corrections
from farehouse.queries.inputs import InputTables
from farehouse.queries.star import fact_trips
from farehouse.schema import (
    DIM_DATE,
    DIM_LOCATION,
    FACT,
    STAR_SCHEMA_TABLES,
    TRIP_LINEAGE,
)
from farehouse.session import override_conf
from farehouse.sources.store import Transaction
from tests import samples
from tests.comparing import assert_same_frames, rows, count_shuffled_rows, values
from tests.samples import (
    FEBRUARY,
    JANUARY,
    at,
    make_feed_record,
    trip,
    write_table,
    write_tables,
    zone,
)

EXISTING_TRIPS = [
    trip("01-01 08:00"),
    trip("01-01 08:00"),
    trip("01-02 08:00"),
    trip("01-03 08:00"),
]


@pytest.fixture
def inputs(spark, tmp_path):
    revision = zone(1, "Birch") | {"revision_id": 1, "effective_at": at("01-09 00:00")}
    tables = {
        "raw_trips": EXISTING_TRIPS,
        "zone_lookup": [zone(1, "Alder"), zone(7, "Cedar")],
        "zone_revisions": [revision],
    }
    return InputTables(spark, write_tables(tmp_path / "in", **tables))


@pytest.fixture
def star(inputs, store):
    return inputs.stored(*STAR_SCHEMA_TABLES, into=store)


def test_append_preserves_existing_rows_and_is_idempotent(spark, inputs, star):
    feed_df = samples.make_staged_feed(
        spark,
        [
            make_feed_record(1, "01-01 09:00", trip("01-01 08:00", tip_amount=9.0)),
            make_feed_record(3, "01-02 10:00", trip("01-02 09:00", tip_amount=3.0)),
            make_feed_record(2, "01-02 11:00", trip("01-02 09:00", tip_amount=4.0)),
            make_feed_record(
                4, "01-20 10:00", trip("01-20 09:00", vendorid=8, dolocationid=7)
            ),
        ],
    )
    with pytest.raises(ConstraintViolation, match="1 rows with an unknown vendor_id"):
        check_no_orphans(find_incoming_orphans(star.current(), feed_df))
    original_files = set(star.read(FACT).inputFiles())
    for _ in range(2):
        incremental.append_new_trips(star, feed_df, inputs.zones(), JANUARY)

    assert original_files < set(star.read(FACT).inputFiles())
    assert rows(star.read(FACT), "trip_id", "tip_amount") == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 4),
        (6, 2),
    ]
    assert rows(star.read(TRIP_LINEAGE), "trip_id", "record_id", "change") == [
        (5, 2, "inserted"),
        (6, 4, "inserted"),
    ]
    assert (7, "Cedar") in rows(star.read(DIM_LOCATION), "location_id", "borough")
    check_no_orphans(find_incoming_orphans(star.current(), feed_df))

    uncompacted_df = star.read(FACT)
    assert compact(star, FACT) == star.current().folders(FACT, [20240102])
    assert_same_frames(star.read(FACT), uncompacted_df)
    assert len(star.current().folders(FACT)) == 4


def test_appended_trip_ids_continue_existing_sequence_without_gaps(spark, data):
    data_dir = str(data / "sf0.1")
    existing_ids = values(fact_trips(spark, data_dir), "trip_id")
    appended_ids = values(append_new_trips(spark, data_dir), "trip_id")
    assert appended_ids and existing_ids + appended_ids == list(
        range(1, len(existing_ids) + len(appended_ids) + 1)
    )


def test_merge_applies_updates_inserts_and_deletes_atomically(spark, inputs, star):
    feed_df = samples.make_staged_feed(
        spark,
        [
            make_feed_record(2, "01-01 09:00", trip("01-01 08:00", total_amount=16.0)),
            make_feed_record(1, "01-01 10:00", trip("01-01 08:00", total_amount=17.0)),
            make_feed_record(3, "01-02 09:00", trip("01-02 08:00", total_amount=-15.5)),
            make_feed_record(
                4, "01-09 09:00", trip("01-09 08:00", total_amount=18.0, vendorid=8)
            ),
        ],
    )
    before = star.current()
    with pytest.raises(SimulatedOutage):
        incremental.merge_corrections(
            with_simulated_outage(star, TRIP_LINEAGE), feed_df, inputs.zones(), JANUARY
        )
    assert star.current().tables == before.tables

    for _ in range(2):
        incremental.merge_corrections(star, feed_df, inputs.zones(), JANUARY)
        totals = rows(star.read(FACT), "pickup_date_id", "total_amount")
        assert totals == [(20240101, 17), (20240103, Decimal("15.5")), (20240109, 18)]
    assert star.current().folders(FACT, [20240103]) == before.folders(FACT, [20240103])
    enforce_constraints(star.current().read_all(STAR_SCHEMA_TABLES))


def test_merge_above_broadcast_threshold_does_not_shuffle_unchanged_rows(
    spark, tmp_path, monkeypatch
):
    existing_trips = [
        trip(pulocationid=pickup_id, dolocationid=dropoff_id)
        for pickup_id in range(40)
        for dropoff_id in range(50)
    ]
    feed = [
        make_feed_record(record_id, "01-09 09:00", row | {"total_amount": 99.0})
        for record_id, row in enumerate(existing_trips[::20])
    ]
    data_dir = write_tables(tmp_path / "in", raw_trips=existing_trips, trip_feed=feed)
    shuffled_row_counts = []
    original_replace = Transaction.replace

    def replace_spy(txn, table, contents, partitions=None):
        if table is FACT:
            shuffled_row_counts.append(count_shuffled_rows(contents))
        original_replace(txn, table, contents, partitions)

    monkeypatch.setattr(Transaction, "replace", replace_spy)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2_000)
    with override_conf(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        merged_df = upsert_trip_corrections(spark, data_dir)
        assert shuffled_row_counts == [0]
        assert count_shuffled_rows(merged_df) <= 2 * len(feed)
    change_counts = rows(merged_df.groupBy("change", "total_amount").count())
    assert change_counts == [("kept", Decimal("15.5"), 1_900), ("updated", 99, 100)]


def test_merge_removes_superseded_trips_when_ids_cannot_be_broadcast(
    spark, inputs, star, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    same_partition_df = samples.make_staged_feed(
        spark, [make_feed_record(1, "01-01 10:00", trip("01-01 09:00"))]
    )
    incremental.append_new_trips(star, same_partition_df, inputs.zones(), JANUARY)
    correction_df = samples.make_staged_feed(
        spark,
        [make_feed_record(2, "01-01 11:00", trip("01-01 08:00", total_amount=17.0))],
    )
    incremental.merge_corrections(star, correction_df, inputs.zones(), JANUARY)
    assert values(star.read(FACT), "trip_id") == [3, 4, 5, 6]
    assert rows(star.read(TRIP_LINEAGE), "trip_id", "change") == [
        (5, "inserted"),
        (6, "updated"),
    ]


def test_reload_overwrites_only_requested_partitions_including_empty_days(
    inputs, star, tmp_path
):
    reload_period = Period(date(2024, 1, 1), date(2024, 1, 3))
    path = write_table(
        tmp_path,
        "raw_trips",
        [trip("01-02 23:55", total_amount=30.0), trip("01-03 10:00")],
    )
    before = star.current()
    with pytest.raises(SimulatedOutage):
        incremental.reload_days(
            with_simulated_outage(star, FACT),
            path,
            inputs.zones(),
            JANUARY,
            reload_period,
        )
    assert star.current().tables == before.tables

    for _ in range(2):
        incremental.reload_days(star, path, inputs.zones(), JANUARY, reload_period)
    report = rows(build_release_report(star.current()), "report_date", "total_revenue")
    assert report == [(date(2024, 1, 2), 30), (date(2024, 1, 3), Decimal("15.5"))]
    assert star.current().folders(FACT, [20240103]) == before.folders(FACT, [20240103])
    enforce_constraints(star.current().read_all(STAR_SCHEMA_TABLES))


def test_zone_revisions_are_idempotent(inputs, store):
    inputs.stored(DIM_LOCATION, into=store)
    for expected_change in ("updated", "unchanged"):
        revised_df = incremental.apply_zone_revisions(
            store, inputs.zone_revisions(), JANUARY.end
        )
        assert rows(revised_df, "location_id", "change") == [
            (1, expected_change),
            (2, "unchanged"),
        ]
        assert values(store.read(DIM_LOCATION), "borough") == ["Birch", "Unknown"]


def test_report_loads_are_applied_exactly_once_in_any_order(spark, store):
    first_df = samples.make_staged_feed(
        spark,
        [
            make_feed_record(1, "01-01 09:00", trip()),
            make_feed_record(2, "01-01 09:00", trip()),
        ],
    )
    second_df = samples.make_staged_feed(
        spark, [make_feed_record(3, "01-02 09:00", trip(total_amount=5.0))]
    )
    for batch_df in (second_df, first_df, second_df):
        incremental.apply_report_loads(store, batch_df, JANUARY)
    log = rows(
        store.read(incremental.REPORT_LOG),
        "load_date",
        "added_trips",
        "trips_count",
        "is_restatement",
    )
    assert log == [(date(2024, 1, 1), 2, 2, False), (date(2024, 1, 2), 1, 3, True)]
    assert rows(store.read(incremental.CURRENT_REPORT)) == [
        (date(2024, 1, 1), 3, 36, 12.0)
    ]


def test_backfill_rerun_overwrites_only_the_requested_month(store, tmp_path):
    def make_archive_trip(month, pickup):
        return trip(pickup) | {"file_month": date(2024, month, 1)}

    archive = [
        make_archive_trip(3, "03-10 02:25"),
        make_archive_trip(3, "04-01 10:00"),
        make_archive_trip(4, "04-02 10:00"),
        make_archive_trip(5, "03-11 10:00"),
    ]
    zone_path = write_table(tmp_path, "zone_lookup", [])
    backfill_months(store, write_table(tmp_path, "trip_archive", archive), zone_path)
    march_folders = store.current().folders(FACT, [20240310])

    corrected_archive = [
        make_archive_trip(4, "04-20 10:00"),
        make_archive_trip(4, "04-21 10:00"),
        make_archive_trip(3, "03-30 10:00"),
    ]
    backfill_months(
        store,
        write_table(tmp_path, "trip_archive", corrected_archive, "again"),
        zone_path,
        [date(2024, 4, 1)],
    )
    assert rows(get_monthly_load_status(store.current())) == [
        (date(2024, 3, 1), 2, 1, 1, Decimal("15.5"), True),
        (date(2024, 4, 1), 2, 2, 2, 31, True),
        (date(2024, 5, 1), 1, 0, 0, None, False),
    ]
    assert store.current().folders(FACT, [20240310]) == march_folders
    assert values(store.read(DIM_DATE), "date_id") == [20240310, 20240420, 20240421]
    assert store.read(MONTHLY_AUDIT).count() == 3 * 7
    enforce_constraints(store.current().read_all(STAR_SCHEMA_TABLES))


def test_merge_and_reload_do_not_modify_other_months(spark, inputs, star):
    feed = [
        make_feed_record(1, "02-01 09:00", EXISTING_TRIPS[2]),
        make_feed_record(2, "02-01 09:00", trip("02-01 08:00")),
    ]
    incremental.merge_corrections(
        star, samples.make_staged_feed(spark, feed), inputs.zones(), FEBRUARY
    )
    with pytest.raises(incremental.DaysOutsidePeriod):
        incremental.reload_days(
            star, inputs.path("raw_trips"), inputs.zones(), FEBRUARY, JANUARY
        )
    assert values(star.read(FACT), "pickup_date_id") == [
        20240101,
        20240101,
        20240102,
        20240103,
        20240201,
    ]


def test_merge_ignores_stale_and_replayed_batches(spark, inputs, star):
    def make_batch(received_at, *totals):
        corrections = (
            trip(f"01-0{day} 08:00", total_amount=total)
            for day, total in enumerate(totals, start=1)
        )
        return samples.make_staged_feed(
            spark,
            [
                make_feed_record(record_id, received_at, row)
                for record_id, row in enumerate(corrections)
            ],
        )

    newer_df = make_batch("01-09 00:00", 30.0, -15.5)
    older_df = make_batch("01-08 00:00", 20.0, 20.0)
    incremental.merge_corrections(star, newer_df, inputs.zones(), JANUARY)
    after_merge = star.current()
    assert rows(after_merge.read(FACT), "trip_id", "total_amount") == [
        (4, Decimal("15.5")),
        (5, 30),
    ]
    for batch_df in (older_df, newer_df):
        incremental.merge_corrections(star, batch_df, inputs.zones(), JANUARY)
        assert all(
            star.current().folders(table) == after_merge.folders(table)
            for table in (FACT, TRIP_LINEAGE)
        )


def test_writes_abort_on_foreign_key_or_primary_key_violation(
    spark, inputs, star, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "extend_dimensions", lambda *_: None)
    orphan_trip = trip("01-02 09:00", vendorid=8)
    zones_df = inputs.zones()
    version_before = star.current().number
    feed_df = samples.make_staged_feed(
        spark, [make_feed_record(1, "01-02 10:00", orphan_trip)]
    )
    for write in (incremental.append_new_trips, incremental.merge_corrections):
        with pytest.raises(
            ConstraintViolation, match="foreign_key of fact_trips.vendor_id"
        ):
            write(star, feed_df, zones_df, JANUARY)
    with pytest.raises(
        ConstraintViolation, match="foreign_key of fact_trips.vendor_id"
    ):
        incremental.reload_days(
            star,
            write_table(tmp_path, "raw_trips", [orphan_trip]),
            zones_df,
            JANUARY,
            JANUARY,
        )
    with pytest.raises(
        ConstraintViolation, match="4 rows break primary_key"
    ), star.publishing() as txn:
        append_fact_rows(txn, txn.read(FACT))
    assert star.current().number == version_before


def test_string_exceeding_max_length_is_logged_and_not_truncated(spark, star, caplog):
    zones_df = spark.createDataFrame([(7, "b" * 101, "Quay", "Ring")], DIM_LOCATION.ddl)
    feed_df = samples.make_staged_feed(
        spark, [make_feed_record(1, "01-02 10:00", trip("01-02 09:00", dolocationid=7))]
    )
    incremental.append_new_trips(star, feed_df, zones_df, JANUARY)
    assert "1 rows break max_length of dim_location.borough" in caplog.text
    assert "b" * 101 in values(star.read(DIM_LOCATION), "borough")
