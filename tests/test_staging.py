"""Test source file ingestion. The corrupt values are synthetic test data."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from farehouse.jobs.staging import (
    QUARANTINE,
    DeliveryRejected,
    StagingPolicy,
    load_staging,
    load_staging_database,
    build_pickup_predicates,
)
from farehouse.schema import STAGING
from farehouse.session import override_conf
from farehouse.sources.database import Database, open_database
from farehouse.sources.zones import read_zone_csv, read_zone_lookup
from tests.comparing import assert_same_frames, assert_same_rows, rows, values
from tests.samples import (
    CSV_LINES,
    INVALID_ROWS,
    JANUARY,
    PICKUP,
    VALID_ROWS,
    trip,
    write_table,
    write_tables,
)

TEXT_ROWS = [
    {
        "vendorid": "1.0",
        PICKUP: "bad",
        "fare_amount": "14",
        "source_file": "stale.parquet",
    },
    {"vendorid": "1.5"},
    {"vendorid": "x", "fare_amount": "12,50"},
]


def test_column_names_match_case_insensitively_and_missing_columns_are_null(
    store, tmp_path
):
    path = tmp_path / "late delivery+1.parquet"
    pq.write_table(
        pa.table(
            {
                "Airport_fee": [1.75],
                "VendorID": [2.0],
                "meter": ["m"],
                "source_file": ["old"],
            }
        ),
        path,
    )
    assert load_staging(store, str(path)) == (1, 0, 1)
    staged_df = store.read(STAGING)
    assert staged_df.dtypes == list(STAGING.columns.items())
    assert rows(staged_df, "vendor_id", "airport_fee", "extra", "source_file") == [
        (2, Decimal("1.75"), None, path.name)
    ]


def test_rejects_ambiguous_column_names(store, tmp_path):
    pq.write_table(
        pa.table({"VendorID": [1], "vendor_id": [2]}), tmp_path / "trips.parquet"
    )
    with pytest.raises(ValueError, match="several columns for vendor_id"):
        load_staging(store, str(tmp_path / "trips.parquet"))


def test_reload_overwrites_rows_with_single_new_load_timestamp(store, tmp_path):
    path = write_table(tmp_path, "raw_trips", VALID_ROWS + INVALID_ROWS)
    load_staging(store, path)
    first_load_df = store.read(STAGING)
    assert load_staging(store, path) == (17, 0, 17)
    assert_same_frames(
        store.read(STAGING).drop("load_datetime"), first_load_df.drop("load_datetime")
    )
    (before,), (after,) = (
        set(values(df, "load_datetime")) for df in (first_load_df, store.read(STAGING))
    )
    assert before < after


def test_missing_or_rejected_files_leave_staging_unchanged(store, tmp_path):
    load_staging(store, write_table(tmp_path, "raw_trips", VALID_ROWS))
    with pytest.raises(FileNotFoundError, match="No trip delivery"):
        load_staging(store, str(tmp_path / "absent.parquet"))
    with pytest.raises(DeliveryRejected, match="2 of 3"):
        load_staging(store, write_table(tmp_path, "raw_trips_text", TEXT_ROWS))
    assert (store.current().number, store.read(STAGING).count()) == (1, 5)


def test_flag_length_is_validated_only_when_enabled(store, tmp_path):
    path = write_table(
        tmp_path,
        "raw_trips",
        [trip(store_and_fwd_flag="ÿ" * 10), trip(store_and_fwd_flag="Y" * 11)],
    )
    assert load_staging(store, path).staged_rows == 2
    with pytest.raises(DeliveryRejected, match="1 of 2"):
        load_staging(store, path, StagingPolicy(check_flag=True))


def test_quarantine_stores_rejected_rows_unmodified(store, tmp_path):
    path = write_table(tmp_path, "raw_trips_text", TEXT_ROWS)
    assert load_staging(store, path, StagingPolicy(quarantine=True)) == (3, 2, 1)
    assert rows(store.read(STAGING), "vendor_id", PICKUP, "source_file") == [
        (1, None, "raw_trips_text.parquet")
    ]
    quarantined_df = store.read(store.current().written_tables()[QUARANTINE.name])
    assert_same_rows(quarantined_df.toArrow(), pq.read_table(path).slice(1))


def test_max_rows_loads_first_rows_in_file_order_including_invalid_rows(
    store, tmp_path
):
    write_table(
        tmp_path / "in", "raw_trips", [trip(vendorid=n) for n in (3, 2, 1)], name="b"
    )
    write_table(
        tmp_path / "in", "raw_trips", [trip(vendorid=9), trip(vendorid=None)], name="a"
    )
    assert load_staging(store, str(tmp_path / "in"), StagingPolicy(max_rows=3)) == (
        5,
        0,
        3,
    )
    assert values(store.read(STAGING), "vendor_id") == [None, 3, 9]


def test_jdbc_table_matches_staging_and_failed_load_rolls_back(spark, store, tmp_path):
    path = write_table(
        tmp_path,
        "raw_trips",
        [*INVALID_ROWS, trip("03-10 02:30:00.000001", store_and_fwd_flag="")],
    )
    load_staging(store, path)
    with open_database(spark) as database:
        load_staging_database(spark, path, database)
        with database.transaction(spark) as statement:
            statement.execute(
                'ALTER TABLE stg_trips ADD CONSTRAINT known_vendor CHECK ("vendor_id" < 99)'
            )
        load_staging_database(spark, path, database)
        with pytest.raises(Py4JJavaError, match="KNOWN_VENDOR"):
            load_staging_database(
                spark,
                write_table(tmp_path, "raw_trips", [trip(vendorid=99)], "bad"),
                database,
            )
        jdbc_df = database.read(
            spark, STAGING.name, build_pickup_predicates(JANUARY, 4)
        )
        assert_same_frames(
            jdbc_df.drop("load_datetime"), store.read(STAGING).drop("load_datetime")
        )


def test_database_url_and_properties_are_read_from_spark_conf(spark):
    with pytest.raises(ValueError, match="spark.farehouse.jdbc.url"):
        Database.from_settings(spark)
    # The URL and password are dummy test values.
    conf = {
        "spark.farehouse.jdbc.url": "jdbc:none:trips",
        "spark.farehouse.jdbc.password": "made-up",
    }
    conf["spark.farehouse.jdbc.maxConnections"] = "32"
    with override_conf(spark, conf), open_database(spark) as database:
        assert database == Database(
            "jdbc:none:trips", {"password": "made-up"}, max_connections=32
        )
        assert "made-up" not in repr(database)


def test_zone_csv_preserves_strings_and_separates_malformed_lines(spark, tmp_path):
    path = tmp_path / "zone list.csv"
    path.write_text("\r\n".join([*CSV_LINES, CSV_LINES[0]]), encoding="utf-8-sig")
    zones_df, malformed_df = read_zone_csv(spark, str(path))
    assert rows(zones_df) == [
        (1, "Alder", 'The "Long" Steps', "Ring, Outer"),
        (2, " N/A", "Back\\slash", None),
        (2, " N/A", "Back\\slash", None),
        (3, '"', "ends in \\", None),
    ]
    assert values(malformed_df, "line_text") == sorted([*CSV_LINES[6:], CSV_LINES[0]])
    assert rows(read_zone_lookup(spark, str(path))) == rows(zones_df)


def test_zone_csv_missing_required_column_returns_no_zones(spark, tmp_path):
    (tmp_path / "zones.csv").write_text("LocationID,Borough,Zone\n1,Alder,Quay\n")
    zones_df, malformed_df = read_zone_csv(spark, str(tmp_path / "zones.csv"))
    assert (rows(zones_df), rows(malformed_df)) == ([], [("1,Alder,Quay",)])


def test_zone_lookup_tolerates_missing_file_but_raises_on_corrupt_file(
    spark, tmp_path, caplog
):
    assert rows(read_zone_lookup(spark, str(tmp_path / "zones.csv"))) == []
    assert "No zone lookup" in caplog.text
    (tmp_path / "zones.parquet").write_text("not Parquet at all")
    with pytest.raises(Py4JJavaError, match="footer"):
        read_zone_lookup(spark, str(tmp_path / "zones.parquet"))
