"""Synthetic source data for tests, including deliberately corrupted values."""

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from farehouse.period import Period
from farehouse.plans.rules import filter_valid_trips
from farehouse.plans.staging import conform_trips, stage_feed

JANUARY = Period.month(2024, 1)
FEBRUARY = Period.month(2024, 2)
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

DEFAULT_TRIP = {
    "vendorid": 1,
    PICKUP: datetime(2024, 1, 1),
    DROPOFF: datetime(2024, 1, 1, 0, 10),
    "passenger_count": 1.0,
    "trip_distance": 2.5,
    "ratecodeid": 1.0,
    "store_and_fwd_flag": "N",
    "pulocationid": 1,
    "dolocationid": 2,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 2.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 15.5,
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
}

_TRIP_FIELDS = {
    field.name: field.type for field in pa.Table.from_pylist([DEFAULT_TRIP]).schema
}
_ZONE_TEXT_FIELDS = dict.fromkeys(("borough", "zone", "service_zone"), pa.string())
_ID, _TIME = pa.int64(), pa.timestamp("us")
TABLE_SCHEMAS = {
    "raw_trips": _TRIP_FIELDS,
    "raw_trips_text": {
        name: pa.string()
        for name in (*_TRIP_FIELDS, "source_file")
        if name != "congestion_surcharge"
    },
    "trip_archive": {
        "file_month": pa.date32(),
        **{name: _TRIP_FIELDS[name] for name in _TRIP_FIELDS if name != "airport_fee"},
    },
    "trip_feed": {
        "record_id": _ID,
        "received_at": _TIME,
        "source_file": pa.string(),
        **_TRIP_FIELDS,
    },
    "zone_lookup": {"locationid": _ID, **_ZONE_TEXT_FIELDS},
    "zone_csv_lines": {"line_no": _ID, "line_text": pa.string()},
    "zone_revisions": {
        "revision_id": _ID,
        "locationid": _ID,
        "effective_at": _TIME,
        **_ZONE_TEXT_FIELDS,
    },
    "quality_rules": {
        "rule_id": _ID,
        "check_name": pa.string(),
        "column_name": pa.string(),
        "min_value": pa.float64(),
        "max_value": pa.float64(),
        "null_fails": pa.bool_(),
    },
}


def at(text: str | None) -> datetime | None:
    """Parse 'MM-DD HH:MM' as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}") if text else None


def trip(
    start: str | None = "01-01 00:00", end: str | None = "", **overrides: object
) -> dict:
    """Build a trip record with optional field overrides. Defaults to a valid ten-minute trip."""
    dropoff = at(start) + timedelta(minutes=10) if end == "" else at(end)
    return {**DEFAULT_TRIP, PICKUP: at(start), DROPOFF: dropoff, **overrides}


def make_feed_record(record_id: int, received_at: str, row: dict) -> dict:
    return {
        "record_id": record_id,
        "received_at": at(received_at),
        "source_file": f"feed_{received_at[:5]}",
        **row,
    }


def zone(
    location_id: int,
    borough: str | None,
    name: str | None = "Quay",
    service_zone: str | None = "Ring",
) -> dict:
    return {
        "locationid": location_id,
        "borough": borough,
        "zone": name,
        "service_zone": service_zone,
    }


def as_arrow(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(TABLE_SCHEMAS[table]))


def write_table(
    folder: Path, table: str, rows: Iterable[dict], name: str | None = None
) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{name or table}.parquet"
    pq.write_table(as_arrow(table, rows), path)
    return str(path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all eight source tables as Parquet. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_table(folder, table, tables.get(table, []))
    return str(folder)


def delivered(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    arrow_table = as_arrow(table, rows)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def trips(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return filter_valid_trips(
        conform_trips(delivered(spark, "raw_trips", rows)), JANUARY
    )


def make_staged_feed(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return stage_feed(delivered(spark, "trip_feed", rows))


# Five valid trips, then twelve invalid rows with fourteen rule violations in total.
VALID_ROWS = [
    trip(),
    trip(),
    trip(tip_amount=3.0),
    trip("01-07 09:00", "01-07 09:00:20", vendorid=2, trip_distance=0.1, payment_type=0)
    | {"pulocationid": 4, "dolocationid": 9, "fare_amount": None, "total_amount": 0.0},
    trip("01-12 23:50", "01-13 00:20", vendorid=6, trip_distance=8.0, payment_type=2)
    | {"dolocationid": 5, "total_amount": 40.0},
]
INVALID_ROWS = [
    trip(end="01-01 00:00"),
    trip(None, "01-01 00:10"),
    trip(None, "02-02 00:00"),
    trip("01-31 23:50"),
    trip() | {PICKUP: datetime(2023, 12, 31, 23, 55)},
    trip(trip_distance=0.0, vendorid=7, payment_type=5, pulocationid=3),
    trip(trip_distance=nan),
    trip(total_amount=-0.01),
    trip(total_amount=None, passenger_count=None),
    trip(passenger_count=0.0),
    trip(vendorid=None),
    trip(dolocationid=None),
]

_MICROSECOND = timedelta(microseconds=1)
_ZONE_IDS = (1, 1, 1, 2, 13, 124, 0, -7, 2**40)
_EDGE_CASE_DOUBLES = (
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    -1.0,
    1e-05,
    5e-05,
    -5e-05,
    4.99996e-05,
    2.55555,
    1e14,
    123456789012.5,
)
_EDGE_CASE_TEXTS = (
    None,
    "",
    "N/A",
    " N/A",
    "null",
    "Unknown",
    "alder",
    "Alder",
    "Alder ",
    "Ålder",
    "\U0001d518" * 101,
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables from low-cardinality values to produce many ties, duplicates, nulls and boundary values."""
    choice = random.Random(seed).choice

    def generate_trip(month: date = JANUARY.start) -> dict:
        day = datetime(month.year, month.month, 1) + timedelta(
            days=choice((0, 0, 7, 13, 14, 15, 26, 30, 31))
        )
        pickup = day + timedelta(
            seconds=choice(
                (0, 0, 15, 30, 45.000001, 600, 1200.000001, 9000.12, 85800, -0.5)
            )
        )
        dropoff = pickup + timedelta(
            seconds=choice((600, 600, 600, 15, 0.3, 0.299999, 0, -60, 2 * 86400))
        )
        row = trip() | {
            PICKUP: pickup,
            DROPOFF: dropoff,
            "pulocationid": choice(_ZONE_IDS),
        }
        row |= {
            "dolocationid": choice(_ZONE_IDS),
            "vendorid": choice((1, 1, 1, 2, -3)),
            "payment_type": choice((1, 1, 2, 0)),
        }
        row |= {
            "total_amount": choice((15.5, 15.5, 15.5, 15.5, -15.5, 15.51, 20.0)),
            "tip_amount": choice((2.0, 1.0)),
        }
        row["store_and_fwd_flag"] = choice(
            ("N", "N", "", None, " y", "held and forwarded")
        )
        corrupt_column = choice([*row, *[None] * 30])
        if corrupt_column:
            row[corrupt_column] = (
                choice(_EDGE_CASE_DOUBLES)
                if isinstance(row[corrupt_column], float)
                else None
            )
        return row

    def generate_received_at(row: dict) -> datetime:
        late_threshold = timedelta(hours=6)
        week = timedelta(hours=168)
        delay = choice(
            (
                timedelta(),
                -_MICROSECOND,
                late_threshold,
                late_threshold + _MICROSECOND,
                week,
                week + _MICROSECOND,
            )
        )
        return (row[PICKUP] or at("01-20 00:00")) + delay

    def generate_text_row(row: dict) -> dict:
        text_row = {
            name: None if value is None else str(value) for name, value in row.items()
        }
        edge_cases = {
            choice(("vendorid", "pulocationid")): (
                "002",
                " 2.0 ",
                "1.5",
                "15e-1",
                "1.5e1",
                "x",
                "",
                "+7",
                "1" * 20,
            ),
            PICKUP: (
                "2024-01-05T10:00:00.5 ",
                "2024-02-30 10:00:00",
                "2024-01-05",
                "2024-01-05 24:00:00",
                "bad",
            ),
            "fare_amount": (
                "14",
                " 1e-05",
                "NaN",
                " ",
                "12,50",
                "$8.00",
                "1e30",
                "-2.00005",
                ".5",
                "1\n",
            ),
        }
        column = choice(list(edge_cases))
        return text_row | {
            column: choice(edge_cases[column]),
            "source_file": "stale.parquet",
        }

    def generate_zone() -> dict:
        return zone(
            choice((*_ZONE_IDS[:-2], 77)),
            choice(_EDGE_CASE_TEXTS),
            choice(_EDGE_CASE_TEXTS),
            choice(_EDGE_CASE_TEXTS),
        )

    file_rows = [generate_trip() for _ in range(1500)]
    feed_rows = [choice((choice(file_rows), generate_trip())) for _ in range(1200)]
    months = [date(2023, month, 1) for month in (1, 2, 3, 11, 12)]
    bounds = (None, None, nan, 0.0, 1e-05, 2.5, 15.5, -1.0, 1e20)
    columns = (
        "total_amount",
        "trip_distance",
        "ratecodeid",
        "ratecode_id",
        "Extra",
        "extra ",
        "vendorid",
    )
    effective_times = [
        at(text)
        for text in (
            "01-01 00:00",
            "01-08 00:00:15",
            "01-08 00:10",
            "01-15 00:00",
            "02-01 00:00",
        )
    ]
    return {
        "raw_trips": file_rows,
        "raw_trips_text": [generate_text_row(row) for row in file_rows[:300]],
        "trip_archive": [
            generate_trip(choice([month] * 5 + months[:1]))
            | {"file_month": month.replace(day=choice((1, 9)))}
            for month in months
            for _ in range(80)
        ],
        "trip_feed": [
            row
            | {
                "record_id": index * 7919 % 1201 - 50,
                "received_at": generate_received_at(row),
                "source_file": choice("aA "),
            }
            for index, row in enumerate(feed_rows)
        ],
        "zone_lookup": [generate_zone() for _ in range(9)],
        "zone_csv_lines": [
            {"line_no": 3 * n - 5, "line_text": line}
            for n, line in enumerate(CSV_LINES)
        ][::-1],
        "zone_revisions": [
            generate_zone()
            | {"revision_id": n, "effective_at": choice(effective_times)}
            for n in range(14)
        ],
        "quality_rules": [
            dict(
                zip(
                    TABLE_SCHEMAS["quality_rules"],
                    (
                        n,
                        "check",
                        choice(columns),
                        choice(bounds),
                        choice(bounds),
                        n % 2 == 0,
                    ),
                )
            )
            for n in range(60)
        ],
    }


CSV_LINES = [
    '"Zone",note,"LocationID",service_zone,Borough',
    '"The ""Long"" Steps",,1,"Ring, Outer",Alder',
    "Back\\slash,,+2,N/A, N/A",
    '"ends in \\",,"3","",""""',
    "",
    "Back\\slash,,+2,N/A, N/A",
    "too,few,4",
    "too,many,5,a,b,c",
    '"unclosed,,6,Ring,Alder',
    '"stray"quote,,7,Ring,Alder',
    "Quay,,8.0,Ring,Alder",
    "Quay,, 9,Ring,Alder",
    "Quay,,,Ring,Alder",
    "Quay,,9223372036854775808,Ring,Alder",
]
