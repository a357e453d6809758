"""Date and time expressions over TIMESTAMP_NTZ columns.

`date_trunc`, `date_format` and `timestampdiff` convert through the session time zone and shift times around
daylight-saving transitions, so these expressions are built from dates and intervals instead.
"""

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions import ColumnOrName, as_column
from farehouse.functions.arithmetic import MINUTES_TYPE, floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# English weekday names in day-of-week order, and the width they are padded to.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
DAY_NAME_WIDTH = 9


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for use as a load timestamp."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `F.lit` would interpret a datetime in the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def _epoch() -> Column:
    return timestamp_ntz_literal(date(1970, 1, 1))


def _microsecond() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


def from_epoch_micros(micros: Column) -> Column:
    return _epoch() + _microsecond() * micros


def calendar_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def date_key(timestamp: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer."""
    day = calendar_date(timestamp)
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def date_from_key(key: ColumnOrName) -> Column:
    key = as_column(key)
    return F.make_date(floor_div(key, 10_000), floor_div(key, 100) % 100, key % 100)


def day_of_week(timestamp: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(calendar_date(timestamp)) - 1


def day_name(timestamp: ColumnOrName) -> Column:
    """Return the English weekday name, right-padded with spaces to nine characters."""
    return F.get(
        F.lit([name.ljust(DAY_NAME_WIDTH) for name in DAY_NAMES]),
        day_of_week(timestamp),
    )


def is_weekend(timestamp: ColumnOrName) -> Column:
    return day_of_week(timestamp).isin(0, 6)


def at_hour(day: ColumnOrName, hour: ColumnOrName) -> Column:
    return calendar_date(day).cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def hour_start(timestamp: ColumnOrName) -> Column:
    return at_hour(timestamp, F.hour(timestamp))


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock microseconds from `start` to `end`."""
    return F.call_function("div", as_column(end) - as_column(start), _microsecond())


def elapsed_whole_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, rounded down. Negative if `end` is before `start`."""
    return floor_div(elapsed_micros(start, end), MICROS_PER_SECOND)


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the minutes from `start` to a later `end`, rounded half-up to two decimals using integer arithmetic."""
    micros_per_unit = MICROS_PER_MINUTE // 100
    hundredths = F.call_function(
        "div", elapsed_micros(start, end) + micros_per_unit // 2, F.lit(micros_per_unit)
    )
    return (hundredths.cast("decimal(14,0)") * F.lit(Decimal("0.01"))).cast(
        MINUTES_TYPE
    )


def time_slot(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's time bucket, counting buckets of `bucket_seconds` from the epoch."""
    return floor_div(
        elapsed_micros(_epoch(), timestamp), bucket_seconds * MICROS_PER_SECOND
    )
