"""Post-load validation checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.arithmetic import all_of, exact_sum
from farehouse.operators.frames import explode_records, combine_aggregates, union_all
from farehouse.period import Period


def _validation_conditions() -> dict[str, Column]:
    """Return the pass condition for each metric, in check order."""
    not_empty = {
        name: F.col(name) > 0
        for name in ("staging_rows", "fact_rows", "mart_rows", "quality_rows")
    }
    return {**not_empty, "dates_out_of_range": F.col("dates_out_of_range") == 0}


def reconcile_daily_report(
    report: DataFrame, daily_sums: DataFrame, period: Period
) -> DataFrame:
    """Return one row with the report's row count, revenue, out-of-period date count, `differing_days` and `passed`.

    A day differs if it appears in only one of `report` and `daily_sums`, or if its trip count or revenue mismatches.
    """
    signed_rows = union_all(
        df.select(
            "report_date", "trips_count", "total_revenue", F.lit(sign).alias("sign")
        )
        for df, sign in ((report, 1), (daily_sums, -1))
    )
    is_report_row = F.col("sign") == 1
    sign = F.col("sign")
    totals_match = all_of(
        F.sum(sign * F.col(name)).eqNullSafe(0)
        for name in ("trips_count", "total_revenue")
    )
    daily_comparison = signed_rows.groupBy("report_date").agg(
        F.count_if(is_report_row).alias("rows"),
        F.sum(F.when(is_report_row, F.col("total_revenue"))).alias("revenue"),
        (
            totals_match & (F.count_if(is_report_row) == 1) & F.bool_or(~is_report_row)
        ).alias("agrees"),
    )
    is_out_of_period = ~period.contains(F.col("report_date").cast("timestamp_ntz"))
    totals = daily_comparison.agg(
        F.zeroifnull(F.sum("rows")).alias("mart_rows"),
        F.zeroifnull(F.sum(F.when(is_out_of_period, F.col("rows")))).alias(
            "dates_out_of_range"
        ),
        exact_sum("revenue").alias("view_revenue"),
        F.count_if(~F.col("agrees")).alias("differing_days"),
    )
    return totals.withColumn(
        "passed",
        F.expr("mart_rows > 0 AND dates_out_of_range = 0 AND differing_days = 0"),
    )


def compute_validation_metrics(
    staged: DataFrame, fact: DataFrame, audit: DataFrame, reconciliation: DataFrame
) -> DataFrame:
    """Return one row with the five validation counts, the report's revenue and `differing_days`, and `passed`."""
    metrics = combine_aggregates(
        staged.agg(F.count("*").alias("staging_rows")),
        fact.agg(F.count("*").alias("fact_rows")),
        audit.agg(F.count("*").alias("quality_rows")),
        reconciliation.withColumnRenamed("view_revenue", "total_revenue"),
    )
    passed = all_of([*_validation_conditions().values(), F.col("passed")]).alias(
        "passed"
    )
    return metrics.select(
        *_validation_conditions(), "total_revenue", "differing_days", passed
    )


def build_validation_checks(metrics: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot the five checks into rows of `check_no`, `check_name`, `observed` and `passed`, plus `extra_columns`."""
    checks = (
        {
            "check_no": check_no,
            "check_name": name,
            "observed": F.col(name),
            "passed": condition,
        }
        for check_no, (name, condition) in enumerate(
            _validation_conditions().items(), start=1
        )
    )
    return metrics.select(explode_records(checks), *extra_columns)
