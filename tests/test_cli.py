"""End-to-end tests of the CLI commands, invoked as a scheduler would run them."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from farehouse.cli import REPORTS, main
from farehouse.sources.paths import generate_unique_name
from tests.samples import (
    CSV_LINES,
    INVALID_ROWS,
    VALID_ROWS,
    make_feed_record,
    trip,
    write_table,
)


@pytest.fixture
def farehouse(spark, tmp_path):
    warehouse_args = ["--warehouse", os.path.relpath(tmp_path / "warehouse")]
    return lambda *args: main([*args, *warehouse_args], spark)


@pytest.fixture
def sql(farehouse, tmp_path):
    def run_query(statement):
        output_path = str(tmp_path / generate_unique_name())
        assert farehouse("sql", statement, "--output", output_path) == 0
        return [tuple(row.values()) for row in pq.read_table(output_path).to_pylist()]

    return run_query


@pytest.fixture
def january(tmp_path):
    (tmp_path / "zones.csv").write_text("\n".join(CSV_LINES))
    return ["--zones", str(tmp_path / "zones.csv"), "--month", "2024-01"]


def test_stage_build_and_validate_run_as_separate_commands(
    farehouse, sql, january, tmp_path, caplog
):
    assert farehouse("sql", "SELECT * FROM mart.daily_report") == 1
    assert farehouse("setup") == 0
    assert farehouse("validate", "--month", "2024-01") == 1
    assert "staging_rows is 0" in caplog.text

    assert (
        farehouse(
            "stage",
            "--trips",
            write_table(tmp_path, "raw_trips", VALID_ROWS + INVALID_ROWS),
        )
        == 0
    )
    assert farehouse("build", *january, "--rule", "long_trip=trip_distance >= 8") == 0
    assert farehouse("validate", "--month", "2024-01") == 0
    assert farehouse("validate", "--month", "2024-02") == 1
    assert sql(
        "SELECT check_name, failed_rows FROM dwh.data_quality_results WHERE check_id = 8"
    ) == [("long_trip", 1)]
    assert sql("SELECT borough FROM dwh.dim_location WHERE location_id = 1") == [
        ("Alder",)
    ]
    for report in REPORTS:
        assert farehouse("report", report, "--output", str(tmp_path / report)) == 0
    assert pq.read_table(tmp_path / "duplicates")["copies"].to_pylist() == [3]


def test_sql_reads_rows_from_monthly_load_append_and_stream(
    farehouse, sql, january, tmp_path
):
    trips_path = write_table(tmp_path, "raw_trips", VALID_ROWS + INVALID_ROWS)
    assert (
        farehouse("monthly-load", "--trips", trips_path, "--max-rows", "4", *january)
        == 0
    )

    late_feed_path = write_table(
        tmp_path, "trip_feed", [make_feed_record(1, "01-09 00:00", trip("01-01 12:00"))]
    )
    assert farehouse("append", "--feed", late_feed_path, *january) == 0
    write_table(
        tmp_path / "landing",
        "trip_feed",
        [make_feed_record(2, "01-09 01:00", trip("01-09 00:30"))],
    )
    assert (
        farehouse(
            "stream",
            "warehouse",
            "quality",
            "--feed",
            str(tmp_path / "landing"),
            *january
        )
        == 0
    )
    assert sql("SELECT count(*), max(trip_id) FROM dwh.fact_trips") == [(6, 6)]
    assert sql("SELECT sum(trips_count) FROM mart.daily_report") == [(6,)]
    assert sql("SELECT check_status FROM dwh.delivery_quality_results") == [("PASS",)]

    assert (
        farehouse("compact")
        == farehouse("export", "--to", str(tmp_path / "export"))
        == 0
    )
    assert pq.read_table(tmp_path / "export").num_rows == 6


def test_backfill_recover_offer_and_retire(farehouse, sql, january, tmp_path):
    def run_command(*args):
        output_path = str(tmp_path / generate_unique_name())
        assert farehouse(*args, "--output", output_path) == 0
        return pq.read_table(output_path).to_pydict()

    archive_rows = [
        trip(start) | {"file_month": date(2024, 1, 1)}
        for start in ("01-01 08:00", "01-31 23:55")
    ]
    zone_args, month_args = january[:2], january[2:]
    assert run_command(
        "backfill",
        "--trips",
        write_table(tmp_path, "trip_archive", archive_rows),
        *zone_args
    )["fact_rows"] == [1]
    assert run_command("recover", *zone_args)["outcome"] == ["recovered"]

    feed_args = [
        "--feed",
        write_table(
            tmp_path,
            "trip_feed",
            [make_feed_record(1, "01-09 09:00", trip("01-09 08:00"))],
        ),
    ]
    assert run_command("offer", *feed_args, *month_args)["outcome"] == ["refused"]
    assert farehouse("extend-dimensions", *feed_args, *january) == 0
    assert run_command("offer", *feed_args, *month_args)["outcome"] == ["committed"]

    assert farehouse("retire", "--before", "2024-01-05") == 0
    assert sql(
        "SELECT count(*), (SELECT count(*) FROM dwh.fact_trips) AS n FROM mart.daily_report"
    ) == [(3, 2)]
    assert set(run_command("constraints")["violating_rows"]) == {0}


def test_query_command_prints_predefined_query_results(spark, awkward, capsys):
    assert main(["query", "dim_vendor", awkward], spark) == 0
    assert "Unknown vendor -3" in capsys.readouterr().out
    assert main(["query", "dim_vendor", awkward, "--preview-rows", "2"], spark) == 0
    assert "only showing top 2 rows" in capsys.readouterr().out
