"""The six data quality rules. Quality reports count their failures, and the fact table loads rows that pass all."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.arithmetic import all_of, all_not_null
from farehouse.functions.clock import duration_minutes
from farehouse.period import Timeframe
from farehouse.schema import STAGED_DROPOFF, STAGED_PICKUP

REQUIRED_IDS = (
    "vendor_id",
    "payment_type_id",
    "pickup_location_id",
    "dropoff_location_id",
)


class Rule(NamedTuple):
    """A named validation rule for staged rows. A row fails if `passes` is false or null."""

    name: str
    passes: Column
    comment: str

    @classmethod
    def failing_where(cls, name: str, condition: str, comment: str = "") -> "Rule":
        """Create a rule from a SQL condition that is true for failing rows."""
        return cls(name, ~F.expr(condition).eqNullSafe(True), comment)

    @property
    def fails(self) -> Column:
        return ~self.passes.eqNullSafe(True)


def build_trip_rules(period: Timeframe) -> list[Rule]:
    """Return the standard rules in the order they appear in the quality report."""
    pickup = F.col(STAGED_PICKUP)
    dropoff = F.col(STAGED_DROPOFF)
    in_period_or_null = all_of(
        ts.isNull() | period.contains(ts) for ts in (pickup, dropoff)
    )
    return [
        Rule(
            "time_order",
            pickup < dropoff,
            "Both times are present and the pickup comes first",
        ),
        Rule(
            "period",
            in_period_or_null,
            "Neither time lies outside the period being loaded",
        ),
        Rule("distance", F.col("trip_distance") > 0, "The distance is positive"),
        Rule(
            "total_amount",
            F.col("total_amount") >= 0,
            "The total is present and not negative",
        ),
        Rule(
            "passengers",
            F.col("passenger_count") > 0,
            "The passenger count is positive",
        ),
        Rule(
            "required_ids",
            all_not_null(REQUIRED_IDS),
            "Vendor, payment type and both locations are present",
        ),
    ]


def passes_all(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true if all rules pass, otherwise false or null. Supports predicate pushdown."""
    return all_of(rule.passes for rule in rules)


def fails_any(rules: Sequence[Rule]) -> Column:
    return ~passes_all(rules).eqNullSafe(True)


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules that a row fails, or an empty string if it passes all."""
    return F.concat_ws(",", *(F.when(rule.fails, rule.name) for rule in rules))


def is_valid(period: Timeframe) -> Column:
    """Return whether a row passes all standard rules. Never null."""
    return ~fails_any(build_trip_rules(period))


def with_fact_names(staged: DataFrame) -> DataFrame:
    """Rename the pickup and dropoff timestamp columns to match the fact table."""
    return staged.withColumnsRenamed(
        {STAGED_PICKUP: "pickup_datetime", STAGED_DROPOFF: "dropoff_datetime"}
    )


def filter_valid_trips(staged: DataFrame, period: Timeframe) -> DataFrame:
    """Return staged rows that pass all rules, with fact column names and trip duration. Duplicates are kept."""
    trips = with_fact_names(staged.where(passes_all(build_trip_rules(period))))
    return trips.withColumn(
        "trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime")
    )


def rejected_trips(staged: DataFrame, period: Timeframe) -> DataFrame:
    """Return staged rows that fail at least one rule, with a `failed_rules` column."""
    rules = build_trip_rules(period)
    return staged.where(fails_any(rules)).withColumn(
        "failed_rules", failed_rule_names(rules)
    )
