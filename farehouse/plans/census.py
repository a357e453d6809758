"""Staging statistics, computed in a single scan, that cover everything a full load needs apart from the trips."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import calendar_date, date_key
from farehouse.functions.fingerprint import ROUTE_COLUMNS
from farehouse.operators.frames import materialize
from farehouse.period import Timeframe
from farehouse.plans import dimensions
from farehouse.plans.quality import build_quality_report
from farehouse.plans.rules import Rule, passes_all, build_trip_rules
from farehouse.schema import (
    AUDIT,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PAYMENT_TYPE,
    DIM_VENDOR,
    STAGED_DROPOFF,
    STAGED_PICKUP,
)
from farehouse.sources.tables import Table


class StagingCounts:
    """Staged rows aggregated over three grouping sets.

    The first counts rows by vendor, payment type, rule results and, for valid rows, dates. The other two group by
    pickup location and by dropoff location.
    """

    def __init__(
        self, staged: DataFrame, period: Timeframe, extra_rules: Sequence[Rule] = ()
    ):
        standard_rules = build_trip_rules(period)
        rules = [*standard_rules, *extra_rules]
        is_valid = passes_all(standard_rules)
        attributes = staged.select(
            *ROUTE_COLUMNS,
            "vendor_id",
            "payment_type_id",
            F.when(is_valid, calendar_date(STAGED_PICKUP)).alias("pickup_datetime"),
            F.when(is_valid, calendar_date(STAGED_DROPOFF)).alias("dropoff_datetime"),
            *(rule.fails.alias(f"fails_{index}") for index, rule in enumerate(rules)),
        )
        non_route_cols = attributes.columns[len(ROUTE_COLUMNS) :]
        grouped = attributes.groupingSets(
            [non_route_cols, *([route_col] for route_col in ROUTE_COLUMNS)],
            *attributes.columns,
        )
        self._counts = materialize(
            grouped.agg(
                F.when(F.grouping("vendor_id") == 0, F.count("*")).alias("rows")
            )
        )
        self._rules = [
            rule._replace(passes=~F.col(f"fails_{index}"))
            for index, rule in enumerate(rules)
        ]
        self._valid = self._counts.where(F.col("pickup_datetime").isNotNull())

    def tables(self, zones: DataFrame, check_time: datetime) -> dict[Table, DataFrame]:
        """Build the audit table and the four dimension tables."""
        return {
            AUDIT: build_quality_report(
                self._counts.where("rows IS NOT NULL"),
                self._rules,
                check_time,
                weight="rows",
            ),
            DIM_DATE: dimensions.dim_date(self._valid),
            DIM_VENDOR: dimensions.dim_vendor(self._counts),
            DIM_PAYMENT_TYPE: dimensions.dim_payment_type(self._counts),
            DIM_LOCATION: dimensions.dim_location(self._counts, zones),
        }

    def day_sizes(self) -> DataFrame:
        """Return the number of valid trips per pickup date."""
        return self._valid.groupBy(
            date_key("pickup_datetime").alias("pickup_date_id")
        ).agg(F.sum("rows"))
