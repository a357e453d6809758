"""Tests for column expressions. The malformed input strings are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from farehouse.functions import clock, labels
from farehouse.functions.arithmetic import floor_div, z_order
from farehouse.functions.coercion import coerce_id, coerce_measure, coerce_timestamp
from farehouse.functions.fingerprint import canonical_row_text, row_hash
from farehouse.operators.frames import create_local_df
from farehouse.period import Period
from tests import samples
from tests.comparing import rows, values
from tests.samples import at, trip

FATAL = "fatal"


def evaluate(spark, expression, sql_type, inputs):
    df = create_local_df(spark, [(value,) for value in inputs], f"x {sql_type}")
    return [row[0] for row in df.select(expression).collect()]


def evaluate_coercion(spark, coerce, sql_type, inputs):
    df = create_local_df(spark, [(value,) for value in inputs], f"x {sql_type}")
    value, fatal = coerce(F.col("x"), df.schema["x"].dataType)
    results = df.select(value, F.lit(fatal)).collect()
    return {
        raw_value: FATAL if is_fatal else result
        for raw_value, (result, is_fatal) in zip(inputs, results)
    }


def test_coerce_id_from_string(spark):
    expected = {
        **dict.fromkeys(["1", "001", " 1.0 ", "+1", "10e-1", "0.1E+1"], 1),
        **dict.fromkeys(["0", "-0.0", "0e400", "0e-99999999999"], 0),
        **dict.fromkeys(
            [
                "x",
                "",
                "12b",
                "1.",
                ".5",
                "1\n",
                "١",
                "1e30",
                "9223372036854775808",
                None,
            ]
        ),
        **dict.fromkeys(
            ["1.5", "1e-05", "1e-999999999", "1." + "0" * 60 + "1", "9" * 50 + ".5"],
            FATAL,
        ),
        "-9223372036854775808": -(2**63),
        "9007199254740993.0": 2**53 + 1,
    }
    assert evaluate_coercion(spark, coerce_id, "string", expected) == expected


def test_coerce_id_from_double(spark):
    expected = {
        2.0: 2,
        -3.0: -3,
        1.5: FATAL,
        nan: None,
        inf: None,
        1e30: None,
        None: None,
    }
    assert evaluate_coercion(spark, coerce_id, "double", expected) == expected


def test_coerce_measure_from_string(spark):
    expected = {
        **dict.fromkeys(["14", " 14.00004", "1.4e1 "], Decimal(14)),
        **dict.fromkeys(["1e-05", "1e-999999999", "0e400"], Decimal(0)),
        **dict.fromkeys(["", "  ", "NaN", " NaN ", None]),
        **dict.fromkeys(
            ["1e14", "99999999999999.99995", "1e999999999", "1e" + "9" * 30]
        ),
        **dict.fromkeys(
            ["12,50", "$8.00", "nan", "Infinity", ".5", "5.", "1d", "\t1"], FATAL
        ),
        "-2.00005": Decimal("-2.0001"),
        "0.0000499999999999999999999999999999999999999999": Decimal(0),
    }
    assert evaluate_coercion(spark, coerce_measure, "string", expected) == expected


def test_coerce_measure_from_double_rounds_decimal_repr_half_up(spark):
    rng = random.Random(1)
    doubles = [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(13), rng.randrange(9))
        for _ in range(20_000)
    ]
    doubles += [5e-05, -5e-05, 4.99996e-05, 1.00005, 999999999.99995, 1e9]
    expected = {
        value: Decimal(repr(value)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for value in doubles
    }
    expected |= dict.fromkeys([nan, inf, -inf, 1e14, 1e300, None])
    assert evaluate_coercion(spark, coerce_measure, "double", expected) == expected


def test_coerce_timestamp_from_string(spark):
    expected = {
        "2024-03-10 02:30:00": at("03-10 02:30"),
        " 2024-01-05T10:00:00.25 ": at("01-05 10:00:00.250"),
        **dict.fromkeys(
            [
                "2024-02-30 10:00:00",
                "0000-01-01 00:00:00",
                "2024-01-05",
                "2024-01-05 24:00:00",
                "bad",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-01-05 10:00:00Z",
                "2024-01-05 10:00:00.1234567",
                "2024-1-5 10:00:00",
                "",
                None,
            ]
        ),
    }
    assert evaluate_coercion(spark, coerce_timestamp, "string", expected) == expected


def test_coerce_timestamp_reads_instants_and_epoch_nanos_as_utc(spark):
    instant = datetime(2024, 11, 3, 6, 30, 0, 7, tzinfo=timezone.utc)
    nanos = int(instant.timestamp()) * 10**9 + 7_999
    assert evaluate_coercion(spark, coerce_timestamp, "timestamp", [instant]) == {
        instant: instant.replace(tzinfo=None)
    }
    assert evaluate_coercion(spark, coerce_timestamp, "bigint", [nanos]) == {
        nanos: instant.replace(tzinfo=None)
    }


def test_duration_uses_wall_clock_time_and_rounds_half_up(spark):
    start = at("03-10 01:00")
    ends = [
        start + timedelta(seconds=seconds)
        for seconds in (0.299999, 0.3, 20, 5400, 7200)
    ]
    minutes = evaluate(
        spark,
        clock.duration_minutes(clock.timestamp_ntz_literal(start), "x"),
        "timestamp_ntz",
        ends,
    )
    assert minutes == [Decimal(text) for text in ("0.00", "0.01", "0.33", "90", "120")]


def test_hour_start_ignores_session_timezone_dst_gap(spark):
    assert evaluate(
        spark, clock.hour_start("x"), "timestamp_ntz", [at("03-10 02:59")]
    ) == [at("03-10 02:00")]


def test_calendar_fields(spark):
    fields = F.struct(
        clock.date_key("x"),
        clock.day_of_week("x"),
        clock.day_name("x"),
        clock.is_weekend("x"),
    )
    days = [date(2024, 1, 7), date(2024, 1, 31), date(2023, 12, 30)]
    assert evaluate(spark, fields, "date", days) == [
        (20240107, 0, "Sunday   ", True),
        (20240131, 3, "Wednesday", False),
        (20231230, 6, "Saturday ", True),
    ]
    assert (
        evaluate(spark, clock.date_from_key(clock.date_key("x")), "date", days) == days
    )


def test_floor_div_rounds_toward_negative_infinity(spark):
    numbers = [-2001, -2000, -1, 0, 999, 2**62 + 1]
    assert evaluate(spark, floor_div(F.col("x"), 1000), "bigint", numbers) == [
        number // 1000 for number in numbers
    ]


def test_z_order_interleaves_bits(spark):
    df = create_local_df(spark, [(0b101, 0b011)], "a bigint, b bigint")
    assert df.select(z_order("a", "b")).first()[0] == 0b100111


def test_vendor_and_payment_type_labels(spark):
    vendors = evaluate(spark, labels.vendor_name(F.col("x")), "bigint", [2, -6])
    payments = evaluate(
        spark, labels.payment_type_name(F.col("x")), "bigint", [0, 5, 6]
    )
    assert (vendors, payments) == (
        ["VeriFone Inc.", "Unknown vendor -6"],
        ["Other", "Unknown", "Voided trip"],
    )


def test_fingerprint_excludes_tip_and_skips_null_fare(spark):
    hashed_df = (
        samples.trips(spark, samples.VALID_ROWS)
        .select(canonical_row_text(), row_hash())
        .distinct()
    )
    assert rows(hashed_df) == [
        (
            "1|2024-01-01 00:00:00|2024-01-01 00:10:00|1.0|2.5|1|2|1|10.0|15.5",
            "556e404168a1a7d02bc0f0e0995a9c09",
        ),
        (
            "2|2024-01-07 09:00:00|2024-01-07 09:00:20|1.0|0.1|4|9|0|0.0",
            "96a73c512e6ecefc6c3f895894899304",
        ),
        (
            "6|2024-01-12 23:50:00|2024-01-13 00:20:00|1.0|8.0|1|5|2|10.0|40.0",
            "b02899cea7bc44dd63bb03c43e46b662",
        ),
    ]


def test_canonical_row_text_formats_fractional_seconds_and_small_measures(spark):
    edge_case_df = samples.trips(
        spark, [trip("01-01 00:00:00.120", trip_distance=0.0001, fare_amount=-100.0)]
    )
    assert values(edge_case_df.select(canonical_row_text().alias("text")), "text") == [
        "1|2024-01-01 00:00:00.12|2024-01-01 00:10:00.12|1.0|0.0001|1|2|1|-100.0|15.5"
    ]


def test_period_bounds_and_validation():
    assert Period.month(2023, 12) == Period(date(2023, 12, 1), date(2024, 1, 1))
    assert Period.month(2024, 2).date_keys()[-1] == 20240229
    with pytest.raises(ValueError, match="start before"):
        Period(date(2024, 1, 1), date(2024, 1, 1))
