"""Read-only validation of a completed load."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row

from farehouse.jobs.star import read_daily_sums, build_release_report
from farehouse.jobs.warehouse import Warehouse
from farehouse.period import Period
from farehouse.plans.validation import (
    reconcile_daily_report,
    build_validation_checks,
    compute_validation_metrics,
)
from farehouse.schema import AUDIT, FACT, STAGING
from farehouse.sources.store import TableStore

log = logging.getLogger(__name__)

# Callback that receives the result of `compute_warehouse_metrics` before the checks run, whether or not they pass.
Monitor = Callable[[DataFrame], object]


class ValidationFailed(ValueError):
    """Raised when a published warehouse fails validation."""


def read_published_report(store: TableStore) -> DataFrame:
    """Read the daily report as users see it: from the catalog view for a `Warehouse`, otherwise from the files."""
    return (
        store.read_report()
        if isinstance(store, Warehouse)
        else build_release_report(store.current())
    )


def check_published_report(store: TableStore, period: Period) -> DataFrame:
    """Reconcile the published report against the stored trips and the period, and return one summary row."""
    return reconcile_daily_report(
        read_published_report(store), read_daily_sums(store.current()), period
    )


def compute_warehouse_metrics(store: TableStore, period: Period) -> DataFrame:
    """Compute the validation metrics from the stored tables and the published report."""
    staged, fact, audit = store.current().read_all([STAGING, FACT, AUDIT]).values()
    return compute_validation_metrics(
        staged, fact, audit, check_published_report(store, period)
    )


def validate_warehouse(
    store: TableStore, period: Period, monitor: Monitor | None = None
) -> list[Row]:
    """Return the five check results. Raise `ValidationFailed` on the first failed check, or if the report is stale."""
    metrics = store.spark.createDataFrame(
        compute_warehouse_metrics(store, period).toArrow()
    )
    if monitor:
        monitor(metrics)
    checks = sorted(build_validation_checks(metrics, "differing_days").collect())
    log.info(
        "Validation of %s: %s",
        store.root,
        {check.check_name: check.observed for check in checks},
    )
    for check in checks:
        if not check.passed:
            raise ValidationFailed(
                f"Check {check.check_no} failed: {check.check_name} is {check.observed}"
            )
    if differing_days := checks[0].differing_days:
        raise ValidationFailed(
            f"The published report differs from the stored trips on {differing_days} days"
        )
    return checks
