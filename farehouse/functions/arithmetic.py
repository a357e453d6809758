"""Exact arithmetic on measures and counts."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions import ColumnOrName, as_column

MEASURE_TYPE = "decimal(18,4)"
MEASURE_SUM_TYPE = "decimal(28,4)"
MINUTES_TYPE = "decimal(17,2)"


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(column_names: Iterable[str]) -> Column:
    return all_of(F.col(name).isNotNull() for name in column_names)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def exact_sum(col: ColumnOrName) -> Column:
    """Return a group's decimal sum, or null if it has no values. Re-aggregating preserves the type."""
    return F.sum(col).cast(MEASURE_SUM_TYPE)


def sum_or_zero(col: ColumnOrName) -> Column:
    """Return a group's decimal sum, or 0 if it has no values."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MEASURE_SUM_TYPE)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def exact_mean(col: ColumnOrName) -> Column:
    """Compute a group's mean from its exact sum. Spark's decimal `avg` keeps only four extra decimal places."""
    return safe_divide(F.sum(col), F.count(col))


def z_order(first_col: str, second_col: str, num_bits: int = 10) -> Column:
    """Interleave the low bits of two id columns into a Z-order sort key that preserves locality in both."""
    terms = (
        f"shiftleft(`{name}` & {1 << bit}, {bit + offset})"
        for bit in range(num_bits)
        for offset, name in enumerate((second_col, first_col))
    )
    return F.expr(" | ".join(terms))
