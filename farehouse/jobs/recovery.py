"""Recover otherwise valid trips that monthly loads reject for spanning a month boundary or being in the wrong file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import calendar_date, date_key, utc_now
from farehouse.functions.fingerprint import row_hash
from farehouse.jobs.star import append_fact, extend_dimensions
from farehouse.operators.frames import distinct_values, materialize, union_all
from farehouse.operators.joins import lookup_join
from farehouse.period import UnboundedPeriod, PerRowMonth
from farehouse.plans.rules import is_valid, with_fact_names
from farehouse.schema import COLD_TRIPS, FACT, STAGED_PICKUP
from farehouse.sources.store import TableStore

_HASH_COLUMN = "source_row_hash"


def recover_out_of_period_trips(
    store: TableStore, staged: DataFrame, zones: DataFrame, spread: str
) -> DataFrame:
    """Append staged rows that fail only the `load_month` period check, and return each with its `outcome`.

    A row is `out_of_range` if no file was delivered for its pickup month, `already_loaded` if its fingerprint is in
    the fact table or cold storage, and `recovered` otherwise. Only recovered rows are appended, so the job is
    idempotent. `spread` names a column that distinguishes duplicate rows.
    """
    in_delivered_month = F.trunc(calendar_date(STAGED_PICKUP), "month").isin(
        distinct_values(staged, "load_month")
    )
    out_of_period = materialize(
        staged.where(is_valid(UnboundedPeriod()) & ~is_valid(PerRowMonth())).withColumn(
            "in_range", in_delivered_month
        )
    )
    candidates = with_fact_names(out_of_period).withColumn(_HASH_COLUMN, row_hash())
    outcome = (
        F.when(~F.col("in_range"), "out_of_range")
        .when(F.col("held"), "already_loaded")
        .otherwise("recovered")
    )
    with store.publishing() as txn:
        date_keys = distinct_values(
            candidates.where("in_range"), date_key("pickup_datetime")
        )
        existing_hashes = union_all(
            txn.read(table, date_keys).select(_HASH_COLUMN)
            for table in (FACT, COLD_TRIPS)
        )
        matched_hashes = materialize(
            lookup_join(
                existing_hashes,
                candidates.select(_HASH_COLUMN),
                [_HASH_COLUMN],
                "left_semi",
            ).distinct()
        )
        classified = lookup_join(
            candidates, matched_hashes.withColumn("held", F.lit(True)), [_HASH_COLUMN]
        ).withColumn("outcome", outcome)
        extend_dimensions(
            txn, out_of_period.where("in_range"), zones, UnboundedPeriod()
        )
        append_fact(
            txn, classified.where(F.col("outcome") == "recovered"), utc_now(), spread
        )
    return classified.drop(_HASH_COLUMN, "in_range", "held")
