"""Queries for end-to-end warehouse loading, validation and recovery."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.arithmetic import exact_sum
from farehouse.functions.clock import utc_now
from farehouse.jobs import backfill, star, validation
from farehouse.jobs.drills import (
    SimulatedOutage,
    override_report_view,
    with_simulated_outage,
)
from farehouse.jobs.monthly_load import LoadFailed, MonthlyLoad, TaskOutcome
from farehouse.jobs.staging import load_staging
from farehouse.jobs.warehouse import Warehouse
from farehouse.operators.constraints import build_constraint_report
from farehouse.operators.frames import (
    create_local_df,
    materialize,
    combine_aggregates,
    union_all,
)
from farehouse.period import Period
from farehouse.plans.fact import compute_key_ranges
from farehouse.plans.revenue import compute_daily_totals
from farehouse.plans.staging import stage_trips
from farehouse.plans.validation import build_validation_checks
from farehouse.queries import shared_sql as sql
from farehouse.queries.inputs import (
    MID_MONTH,
    PERIOD,
    InputTables,
    create_scratch_store,
    scratch_warehouse,
)
from farehouse.schema import (
    AUDIT,
    DIM_LOCATION,
    DIM_VENDOR,
    FACT,
    STAGING,
    STAR_SCHEMA_TABLES,
)
from farehouse.sources.store import TableStore
from farehouse.sources.trips import read_trip_files

PREVIOUS_MONTH = date(2023, 12, 1)


def _load_month(store: TableStore, inputs: InputTables) -> None:
    load_staging(store, inputs.path("raw_trips"))
    star.load_warehouse(store, inputs.path("zone_lookup"), PERIOD)


def _run_load_tasks(
    store: TableStore, inputs: InputTables, **options: object
) -> list[TaskOutcome]:
    """Run the monthly load and return its task outcomes.

    Validation failures and simulated outages are reported as outcomes; any other failure is re-raised.
    """
    try:
        return MonthlyLoad(
            inputs.path("raw_trips"), inputs.path("zone_lookup"), PERIOD
        ).run(store, **options)
    except LoadFailed as error:
        if not isinstance(
            error.__cause__, (validation.ValidationFailed, SimulatedOutage)
        ):
            raise
        return error.outcomes


def run_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, load and validate the month. Return one row with stored row counts, revenue and the validation result."""
    metrics = []
    with scratch_warehouse(spark) as warehouse:
        _run_load_tasks(warehouse, InputTables(spark, data_dir), monitor=metrics.append)
    return metrics[0].drop("differing_days")


LOAD_METRICS_SQL = f"""
WITH {sql.FILE_CTES}
SELECT
    count(*) AS staging_rows,
    count(*) FILTER (valid) AS fact_rows,
    count(DISTINCT pickup_date) FILTER (valid) AS mart_rows,
    7::BIGINT AS quality_rows,
    0::BIGINT AS dates_out_of_range,
    (sum(total_amount) FILTER (valid))::DECIMAL(28, 4) AS total_revenue,
    fact_rows > 0 AS passed
FROM rows_of_file
"""


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the audit, dimension and fact tables from staging. Return each table's row count and key range."""
    store = create_scratch_store(spark)
    _load_month(store, InputTables(spark, data_dir))
    return compute_key_ranges(store.current().read_all([AUDIT, *STAR_SCHEMA_TABLES]))


WAREHOUSE_KEY_RANGES_SQL = f"""
WITH {sql.FILE_CTES}
{sql.STAR_KEY_RANGES.format(rows="rows_of_file")}
UNION ALL
SELECT 'data_quality_results', 7, 1, 7
"""


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the month and run the five validation checks against both the full month and its first half."""
    with scratch_warehouse(spark) as warehouse:
        _load_month(warehouse, InputTables(spark, data_dir))

        def run_checks(period: Period) -> DataFrame:
            metrics_df = validation.compute_warehouse_metrics(warehouse, period)
            return build_validation_checks(metrics_df).select(
                F.lit(period.end).alias("period_end"), "*"
            )

        return materialize(
            union_all(map(run_checks, (PERIOD, Period(PERIOD.start, MID_MONTH))))
        )


VALIDATION_CHECKS_SQL = f"""
WITH {sql.FILE_CTES}
SELECT *, if(check_no = 5, observed = 0, observed > 0) AS passed
FROM (
    SELECT
        period_end,
        unnest([1, 2, 3, 4, 5]) AS check_no,
        unnest(['staging_rows', 'fact_rows', 'mart_rows', 'quality_rows', 'dates_out_of_range']) AS check_name,
        unnest([
            (SELECT count(*) FROM rows_of_file),
            (SELECT count(*) FROM trips),
            (SELECT count(DISTINCT pickup_date) FROM trips),
            7,
            (SELECT count(DISTINCT pickup_date) FROM trips WHERE pickup_date >= period_end)
        ]) AS observed
    FROM (VALUES (DATE '2024-02-01'), (DATE '2024-01-16')) AS ends(period_end)
)
"""


def check_published_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the report view in three states: as published, stale (the previous month's data) and empty."""
    inputs = InputTables(spark, data_dir)
    stale_df = compute_daily_totals(
        inputs.archive_trips().where(F.col("load_month") == PREVIOUS_MONTH)
    )
    with scratch_warehouse(spark) as warehouse:
        _load_month(warehouse, inputs)

        def check_report(state: str) -> DataFrame:
            result_df = validation.check_published_report(warehouse, PERIOD)
            return materialize(result_df.select(F.lit(state).alias("state"), "*"))

        results = [check_report("current")]
        for state, override_df in (("stale", stale_df), ("empty", stale_df.limit(0))):
            with override_report_view(warehouse, override_df):
                results.append(check_report(state))
    return union_all(results)


REPORT_VERDICTS_SQL = f"""
WITH {sql.FILE_CTES}, {sql.ARCHIVE_CTES}
SELECT
    'current' AS state, count(DISTINCT pickup_date) AS mart_rows, 0::BIGINT AS dates_out_of_range,
    sum(total_amount)::DECIMAL(28, 4) AS view_revenue, 0::BIGINT AS differing_days, mart_rows > 0 AS passed
FROM trips
UNION ALL
SELECT
    'stale', count(DISTINCT pickup_date), count(DISTINCT pickup_date), sum(total_amount)::DECIMAL(28, 4),
    count(DISTINCT pickup_date) + (SELECT count(DISTINCT pickup_date) FROM trips), false
FROM archive_trips WHERE load_month = DATE '{PREVIOUS_MONTH}'
UNION ALL
SELECT 'empty', 0, 0, NULL, count(DISTINCT pickup_date), false FROM trips
"""


def warehouse_constraints(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Report violations of each key, not-null and length constraint on the star schema and audit tables.

    If `store` is given, it is checked as is. Otherwise the month is first loaded into a scratch store.
    """
    if store is None:
        _load_month(store := create_scratch_store(spark), InputTables(spark, data_dir))
    return build_constraint_report(
        store.current().read_all([AUDIT, *STAR_SCHEMA_TABLES])
    )


def recreate_warehouse_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the three layers and stage the monthly file, then repeat. Return the resulting catalog relations."""
    raw_df = read_trip_files(spark, InputTables(spark, data_dir).path("raw_trips"))
    with scratch_warehouse(spark) as warehouse:
        for _ in range(2):
            warehouse.recreate()
            with warehouse.publishing() as txn:
                txn.append(STAGING, stage_trips(raw_df, utc_now()))
        return materialize(warehouse.relations())


RECREATED_RELATIONS_SQL = """
FROM (
    VALUES
        ('staging', 'stg_trips', false, 21, (SELECT count(*) FROM raw_trips)),
        ('dwh', 'dim_date', false, 9, 0),
        ('dwh', 'dim_vendor', false, 2, 0),
        ('dwh', 'dim_payment_type', false, 2, 0),
        ('dwh', 'dim_location', false, 4, 0),
        ('dwh', 'fact_trips', false, 18, 0),
        ('dwh', 'data_quality_results', false, 7, 0),
        ('mart', 'daily_report', true, 6, 0)
) AS relations(layer, relation_name, is_view, column_count, row_count)
"""


def warehouse_refresh_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three refreshes, simulating an outage while the second writes the fact table.

    Return the metrics visible to readers after each refresh.
    """
    inputs = InputTables(spark, data_dir)

    def run_refresh(run_no: int, warehouse: Warehouse) -> DataFrame:
        previous_version = warehouse.current().number
        with suppress(SimulatedOutage):
            star.load_warehouse(warehouse, inputs.path("zone_lookup"), PERIOD)
        dfs = {
            table: spark.table(warehouse.name_of(table))
            for table in (AUDIT, DIM_VENDOR, DIM_LOCATION, FACT)
        }
        metrics_df = combine_aggregates(
            dfs[AUDIT].agg(F.max("checked_rows").alias("checked_rows")),
            dfs[DIM_VENDOR].agg(F.count("*").alias("vendor_rows")),
            dfs[DIM_LOCATION].agg(F.count("*").alias("location_rows")),
            dfs[FACT].agg(
                F.count("*").alias("fact_rows"),
                exact_sum("total_amount").alias("total_revenue"),
            ),
        )
        published = F.lit(warehouse.current().number > previous_version).alias(
            "published"
        )
        return materialize(
            metrics_df.select(F.lit(run_no).alias("run_no"), published, "*")
        )

    with scratch_warehouse(spark) as warehouse:
        load_staging(warehouse, inputs.path("raw_trips"))
        first_df = run_refresh(1, warehouse)
        load_staging(warehouse, inputs.path("trip_feed"))
        return union_all(
            [
                first_df,
                run_refresh(2, with_simulated_outage(warehouse, FACT)),
                run_refresh(3, warehouse),
            ]
        )


_VISIBLE_METRICS_SQL = """
    count(*) AS checked_rows,
    count(DISTINCT vendor_id) AS vendor_rows,
    coalesce(list_unique(flatten(list([pickup_location_id, dropoff_location_id]))), 0)::BIGINT AS location_rows,
    count(*) FILTER (valid) AS fact_rows,
    (sum(total_amount) FILTER (valid))::DECIMAL(28, 4) AS total_revenue"""

VISIBLE_AFTER_REFRESHES_SQL = f"""
WITH {sql.FILE_CTES}, {sql.FEED_CTES}
SELECT 1 AS run_no, true AS published, {_VISIBLE_METRICS_SQL} FROM rows_of_file
UNION ALL SELECT 2, false, {_VISIBLE_METRICS_SQL} FROM rows_of_file
UNION ALL SELECT 3, true, {_VISIBLE_METRICS_SQL} FROM rows_of_feed
"""


def resume_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an outage in the monthly load's second task, then resume. Return each task's status per attempt."""
    inputs = InputTables(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        failed_run = _run_load_tasks(with_simulated_outage(warehouse, FACT), inputs)
        resumed_run = _run_load_tasks(
            Warehouse(spark, warehouse.root, warehouse.prefix), inputs, resume=True
        )
    rows = [
        (attempt, *outcome)
        for attempt, outcomes in ((1, failed_run), (2, resumed_run))
        for outcome in outcomes
    ]
    return create_local_df(
        spark, rows, "attempt int, task_name string, status string, output_rows bigint"
    )


RESUMED_TASKS_SQL = f"""
WITH {sql.FILE_CTES}
SELECT
    unnest([1, 1, 1, 2, 2, 2]) AS attempt,
    unnest(repeat(['load_staging', 'load_dwh', 'validate_results'], 2)) AS task_name,
    unnest(['done', 'failed', 'not_run', 'skipped', 'done', if(facts > 0, 'done', 'failed')]) AS status,
    unnest([staged, NULL, NULL, staged, facts, nullif(dates, 0)]) AS output_rows
FROM (
    SELECT count(*) AS staged, count(*) FILTER (valid) AS facts, count(DISTINCT pickup_date) FILTER (valid) AS dates
    FROM rows_of_file
)
"""


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all archived months into one warehouse. Return row counts, revenue and validation result per month."""
    inputs = InputTables(spark, data_dir)
    store = create_scratch_store(spark)
    backfill.backfill_months(
        store, inputs.path("trip_archive"), inputs.path("zone_lookup")
    )
    return backfill.get_monthly_load_status(store.current())


MONTHLY_VERDICTS_SQL = f"""
WITH {sql.ARCHIVE_CTES}
SELECT
    load_month,
    count(*) AS staging_rows,
    count(*) FILTER (valid) AS fact_rows,
    count(DISTINCT pickup_date) FILTER (valid) AS mart_rows,
    (sum(total_amount) FILTER (valid))::DECIMAL(28, 4) AS total_revenue,
    fact_rows > 0 AS passed
FROM rows_of_archive
GROUP BY load_month
"""
