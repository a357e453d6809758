"""Coerce raw values of any source type to the staging types.

Ids and timestamps are parsed leniently: malformed values become null. Two cases are *fatal*, because nulling or
rounding the value would silently change a trip: a fractional id and a non-numeric measure.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    NumericType,
    StringType,
    TimestampType,
)

from farehouse.functions.arithmetic import MEASURE_TYPE, floor_div
from farehouse.functions.clock import from_epoch_micros

# Raw strings may have leading or trailing spaces. The numeric pattern captures the full number, the integer digits,
# the fractional digits and the exponent.
_NUMERIC_PATTERN = r"\A *([+-]?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?) *\z"
_MISSING_MEASURE_PATTERN = r"\A *(?:NaN *)?\z"
_TIMESTAMP_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})? *\z"


class CoercionResult(NamedTuple):
    """A coerced value and a `fatal` condition that marks it unusable (None if the source type rules that out)."""

    value: Column
    fatal: Column | None = None


def coerce_id(raw: Column, source: DataType) -> CoercionResult:
    """Coerce to a 64-bit id. Accepts integers in any notation ('1.0', '001', '1e2'); malformed values become null."""
    if isinstance(source, StringType):
        return CoercionResult(
            _parse_decimal(raw, "decimal(20,0)").try_cast("bigint"), _has_fraction(raw)
        )
    if isinstance(source, FractionalType):
        truncated = raw.try_cast("bigint")
        return CoercionResult(F.when(truncated == raw, truncated), truncated != raw)
    return CoercionResult(raw.cast("bigint"))


def coerce_timestamp(raw: Column, source: DataType) -> CoercionResult:
    """Coerce to TIMESTAMP_NTZ. Time-zone-aware timestamps are read in UTC, and numbers as epoch nanoseconds."""
    if isinstance(source, StringType):
        return CoercionResult(
            F.when(raw.rlike(_TIMESTAMP_PATTERN), raw.try_cast("timestamp_ntz"))
        )
    if isinstance(source, TimestampType):
        return CoercionResult(from_epoch_micros(F.unix_micros(raw)))
    if isinstance(source, NumericType):
        return CoercionResult(
            from_epoch_micros(floor_div(raw.try_cast("bigint"), 1_000))
        )
    return CoercionResult(raw.cast("timestamp_ntz"))


def coerce_measure(raw: Column, source: DataType) -> CoercionResult:
    """Coerce to a decimal, rounded half-up to four places. NaN, infinite and out-of-range values become null."""
    if isinstance(source, StringType):
        return CoercionResult(
            _parse_decimal(raw, MEASURE_TYPE),
            ~raw.rlike(f"{_NUMERIC_PATTERN}|{_MISSING_MEASURE_PATTERN}"),
        )
    if isinstance(source, DoubleType):
        return CoercionResult(_measure_from_double(raw))
    return CoercionResult(raw.try_cast(MEASURE_TYPE))


def coerce_text(raw: Column, source: DataType) -> CoercionResult:
    """Coerce to a string, leaving string input unchanged."""
    return CoercionResult(raw if isinstance(source, StringType) else raw.cast("string"))


def _measure_from_double(raw: Column) -> Column:
    """Convert a double to a decimal, with the same result as a direct cast in less than half the time.

    Spark casts a double to a decimal via a string. An interval stores six decimal places as an integer and is cast
    with integer arithmetic, so doubles that are exact to six decimal places take that fast path.
    """
    has_six_decimals = (F.abs(raw) < 1e9) & (F.rint(raw * 1e6) / 1e6 == raw)
    return F.when(
        has_six_decimals, (F.expr("INTERVAL 1 SECOND") * raw).cast(MEASURE_TYPE)
    ).otherwise(raw.try_cast(MEASURE_TYPE))


def _parse_decimal(text: Column, decimal_type: str) -> Column:
    """A numeral's exact value; null for other text. Rescaling '1e-999999999' would never end, so it is spared that."""
    is_near_zero = F.abs(text.try_cast("double")) < 1e-30
    return F.when(
        text.rlike(_NUMERIC_PATTERN), F.when(is_near_zero, "0").otherwise(text)
    ).try_cast(decimal_type)


def _has_fraction(text: Column) -> Column:
    """Check whether the string is a number with a non-zero fractional part after applying its exponent.

    The check runs on the string because its precision may exceed that of any numeric type.
    """
    int_digits, frac_digits, exponent = (
        F.regexp_extract(text, _NUMERIC_PATTERN, group) for group in (2, 3, 4)
    )
    last_non_zero_pos = F.length(
        F.regexp_replace(F.concat(int_digits, frac_digits), "0+$", "")
    )
    decimal_point_pos = F.length(int_digits) + F.zeroifnull(exponent.try_cast("double"))
    may_have_fraction = text.rlike(r"\.0*[1-9]|[eE]")
    return may_have_fraction & (
        last_non_zero_pos > F.greatest(decimal_point_pos, F.lit(0))
    )
