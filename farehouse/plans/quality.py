"""Data quality reports on staged rows. Each scans them once, regardless of the number of rules or columns."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.arithmetic import MEASURE_TYPE, exact_sum, safe_divide
from farehouse.functions.clock import calendar_date, timestamp_ntz_literal
from farehouse.operators.frames import (
    distinct_values,
    explode_records,
    materialize,
    union_all,
)
from farehouse.operators.running import running_total
from farehouse.plans.rules import Rule, failed_rule_names, fails_any
from farehouse.schema import SOURCE_COLUMN_NAMES, MEASURES, STAGED_PICKUP

# Measures keyed by their source column names, which are the names that pipeline operators use.
SOURCE_TO_STAGING_MEASURES = {
    SOURCE_COLUMN_NAMES.get(name, name): name for name in MEASURES
}

_VALUE_BUCKET_WIDTH = 100.0


def check_status(failed_rows: Column) -> Column:
    """Return PASS if the failure count is 0, otherwise FAIL. A null count from empty input fails."""
    return F.when(failed_rows == 0, "PASS").otherwise("FAIL")


def build_quality_report(
    staged: DataFrame,
    rules: Sequence[Rule],
    check_time: datetime,
    group_by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Build a report with a row count followed by one row per rule, overall or for each `group_by` group.

    `weight` names a column holding the number of staged rows that each input row represents.
    """
    row_weight = F.col(weight) if weight else F.lit(1)

    def build_entry(
        check_id: int,
        name: str,
        status: Column | str,
        failed_rows: Column,
        comment: str,
    ) -> dict:
        return {
            "check_id": F.lit(check_id).cast("bigint"),
            "check_name": name,
            "check_status": status,
            "checked_rows": F.zeroifnull(F.sum(row_weight)),
            "failed_rows": failed_rows,
            "check_datetime": timestamp_ntz_literal(check_time),
            "comment": comment,
        }

    entries = [
        build_entry(
            1, "row_count", "INFO", F.lit(0).cast("bigint"), "Rows in the staging table"
        )
    ]
    for check_id, rule in enumerate(rules, start=2):
        failed_rows = F.sum(F.when(rule.fails, row_weight).otherwise(0))
        entries.append(
            build_entry(
                check_id,
                rule.name,
                check_status(failed_rows),
                failed_rows,
                rule.comment,
            )
        )
    return staged.groupBy(*group_by).agg(explode_records(entries))


def failure_count_aggs(rules: Sequence[Rule]) -> list[Column]:
    """Return aggregate expressions for `checked_rows` and each rule's `failed_<rule>` count."""
    return [
        F.count("*").alias("checked_rows"),
        *(F.count_if(r.fails).alias(f"failed_{r.name}") for r in rules),
    ]


def summarize_quality_by_file(staged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return failure counts and a check status per `source_file`. Supports streaming DataFrames."""
    failures = sum(F.col(f"failed_{rule.name}") for rule in rules)
    return (
        staged.groupBy("source_file")
        .agg(*failure_count_aggs(rules))
        .withColumn("check_status", check_status(failures))
    )


def summarize_quality_by_day_and_vendor(
    staged: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return failure counts and the share of rejected rows per pickup date and vendor."""
    return (
        staged.groupBy(calendar_date(STAGED_PICKUP).alias("pickup_date"), "vendor_id")
        .agg(
            *failure_count_aggs(rules),
            F.count_if(fails_any(rules)).alias("rejected_rows"),
        )
        .withColumn("rejected_share", safe_divide("rejected_rows", "checked_rows"))
    )


def compute_rule_overlap(staged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute the row count, row share and total amount for each distinct combination of failed rules."""
    by_outcome = staged.groupBy(
        *(rule.fails.alias(f"fails_{rule.name}") for rule in rules)
    )
    totals = materialize(
        by_outcome.agg(
            F.count("*").alias("row_count"),
            exact_sum("total_amount").alias("total_sum"),
        )
    )
    rule_names = failed_rule_names(
        [rule._replace(passes=~F.col(f"fails_{rule.name}")) for rule in rules]
    )
    return totals.select(
        F.when(rule_names == "", "none").otherwise(rule_names).alias("failed_rules"),
        "row_count",
        safe_divide("row_count", totals.agg(F.sum("row_count")).scalar()).alias(
            "row_share"
        ),
        "total_sum",
    )


def build_measure_histogram(
    staged: DataFrame, source_columns: Iterable[str] = SOURCE_TO_STAGING_MEASURES
) -> DataFrame:
    """Count the `occurrences` of each `value`, including null, for each measure's source `column_name`."""
    measures = staged.select(
        *(
            F.col(SOURCE_TO_STAGING_MEASURES[name]).alias(name)
            for name in source_columns
        )
    )
    unpivoted = measures.unpivot([], None, "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("occurrences")
    )


def profile_measures(staged: DataFrame) -> DataFrame:
    """Return each measure's null, zero, negative and distinct counts, plus its min, max and mean."""
    value = F.col("value")
    occurrences = F.col("occurrences")

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, occurrences)))

    all_measures = staged.sparkSession.tvf.explode(
        F.lit(list(SOURCE_TO_STAGING_MEASURES))
    ).toDF("column_name")
    return (
        union_all([build_measure_histogram(staged), all_measures])
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(value == 0).alias("zero_rows"),
            count_rows_where(value < 0).alias("negative_rows"),
            F.count(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            safe_divide(
                F.sum(value * occurrences), count_rows_where(value.isNotNull())
            ).alias("mean_value"),
        )
    )


def build_range_check_report(staged: DataFrame, checks: DataFrame) -> DataFrame:
    """Validate staged rows against the range checks defined in the `checks` DataFrame.

    A check has `rule_id`, `check_name`, `column_name`, the inclusive `min_value` and `max_value`, and
    `null_fails`. A check on an unknown measure gets the status ERROR. Each check is sorted into its measure's
    histogram as three marker rows: after the nulls, before its minimum and after its maximum. The cumulative counts
    at those markers give its failure count, so adding checks does not increase the work per trip.
    """
    value, side = F.col("value"), F.col("side")
    lower_bound = F.col("min_value").try_cast(MEASURE_TYPE)
    upper_bound = F.col("max_value").try_cast(MEASURE_TYPE)
    marker_specs = (
        {"mark": "nulls", "value": F.lit(None).cast(MEASURE_TYPE), "side": 1},
        {
            "mark": "below",
            "value": lower_bound,
            "side": F.when(lower_bound.isNull(), 1).otherwise(-1),
        },
        {
            "mark": F.when(upper_bound.isNotNull(), "through"),
            "value": upper_bound,
            "side": 1,
        },
    )
    # A check on an unknown measure still reports the row count, which any measure's histogram provides.
    is_measure = F.col("column_name").isin(*SOURCE_TO_STAGING_MEASURES)
    measure = (
        F.when(is_measure, F.col("column_name"))
        .otherwise("total_amount")
        .alias("column_name")
    )
    markers = checks.select(
        "rule_id",
        "check_name",
        "null_fails",
        is_measure.alias("usable"),
        measure,
        explode_records(marker_specs),
    )
    measure_names = sorted(distinct_values(checks, measure)) or ["total_amount"]
    combined = union_all(
        [build_measure_histogram(staged, measure_names), markers]
    ).fillna({"side": 0, "occurrences": 0})
    cumulative = running_total(
        combined,
        ["column_name"],
        ["value", "side"],
        F.floor(value / _VALUE_BUCKET_WIDTH),
        "occurrences",
    )

    def count_at(marker: str) -> Column:
        return F.max(F.when(F.col("mark") == marker, F.col("running_total")))

    checked_rows = F.max("group_total")
    in_range_rows = F.greatest(
        F.coalesce(count_at("through"), checked_rows) - count_at("below"), F.lit(0)
    )
    allowed_null_rows = F.when(F.col("null_fails"), 0).otherwise(count_at("nulls"))
    failed_rows = F.when(
        F.col("usable"), checked_rows - in_range_rows - allowed_null_rows
    )
    return (
        cumulative.where(side != 0)
        .groupBy("rule_id", "check_name", "null_fails", "usable")
        .agg(
            F.when(F.col("usable"), check_status(failed_rows))
            .otherwise("ERROR")
            .alias("check_status"),
            checked_rows.alias("checked_rows"),
            failed_rows.alias("failed_rows"),
        )
        .drop("null_fails", "usable")
    )
