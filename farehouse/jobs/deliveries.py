"""Commit or reject each feed delivery atomically, without extending the dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.arithmetic import all_not_null
from farehouse.jobs.incremental import append_records
from farehouse.operators.frames import materialize
from farehouse.operators.joins import SkewAwareLookup, lookup_join
from farehouse.period import Period
from farehouse.plans.fact import with_date_keys
from farehouse.plans.rules import is_valid, filter_valid_trips, with_fact_names
from farehouse.schema import DIMENSIONS, FACT, TRIP_LINEAGE
from farehouse.sources.store import Snapshot, TableStore


def load_deliveries(
    store: TableStore, records_df: DataFrame, period: Period
) -> DataFrame:
    """Append all valid records of each `source_file` unless any of them references a missing dimension key.

    Returns each delivery's `offered_rows`, `orphan_rows` and `outcome` ("committed" or "refused"). Deliveries are
    validated in one scan and committed in one transaction, with the same constraint checks as any fact table write.
    """
    with store.publishing() as txn:
        keyed_df = with_date_keys(
            with_fact_names(records_df.withColumn("offered", is_valid(period)))
        )
        lookups = {
            table: SkewAwareLookup.measured(txn.read(table).select(*table.key))
            for table in DIMENSIONS
        }
        for fk, table in FACT.foreign_keys.items():
            keyed_df = (
                lookups[table]
                .select(**dict.fromkeys([fk, f"known_{fk}"], *table.key))
                .join(keyed_df, [fk])
            )
        is_orphan = F.col("offered") & ~all_not_null(
            f"known_{fk}" for fk in FACT.foreign_keys
        )
        outcomes_df = materialize(
            keyed_df.groupBy("source_file").agg(
                F.count_if("offered").alias("offered_rows"),
                F.count_if(is_orphan).alias("orphan_rows"),
                F.when(F.bool_or(is_orphan), "refused")
                .otherwise("committed")
                .alias("outcome"),
            )
        )
        append_records(
            txn,
            filter_valid_trips(
                filter_records_by_outcome(records_df, outcomes_df, "committed"), period
            ),
        )
    return outcomes_df


def filter_records_by_outcome(
    records_df: DataFrame, outcomes_df: DataFrame, outcome: str
) -> DataFrame:
    """Return the records from deliveries with the given outcome."""
    matching_files_df = outcomes_df.where(F.col("outcome") == outcome).select(
        "source_file"
    )
    return lookup_join(records_df, matching_files_df, ["source_file"], "left_semi")


def stored_rows(snapshot: Snapshot, records_df: DataFrame) -> DataFrame:
    """Count fact table rows as `stored_rows` for each `source_file` in `records_df`, omitting files with none."""
    lineage_df = snapshot.read(TRIP_LINEAGE).join(
        snapshot.read(FACT), "trip_id", "left_semi"
    )
    stored_df = lineage_df.join(
        records_df.select("record_id", "source_file"), "record_id"
    )
    return stored_df.groupBy("source_file").agg(F.count("*").alias("stored_rows"))
