"""Match reversals in the feed to the charges they cancel.

A stream-stream outer join would require a watermark, which drops out-of-order records and never emits the last
unmatched reversals. Instead, charges and reversals are stored in tables partitioned by week of receipt, and each
batch is joined against only the weeks that can contain a match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farehouse.functions.arithmetic import MEASURE_TYPE
from farehouse.functions.clock import (
    MICROS_PER_SECOND,
    elapsed_micros,
    elapsed_whole_seconds,
    time_slot,
)
from farehouse.functions.fingerprint import TRIP_KEY_COLUMNS
from farehouse.operators.frames import union_all
from farehouse.operators.joins import lookup_join
from farehouse.plans.rules import with_fact_names
from farehouse.schema import INGESTION_COLUMNS, get_fact_columns
from farehouse.sources.store import (
    Transaction,
    Snapshot,
    TableStore,
    parse_partition_value,
)
from farehouse.sources.tables import Table
from farehouse.streaming.sinks import publish_batches

# Maximum delay between receiving a charge and receiving its reversal.
WEEK_SECONDS = 168 * 3_600

_ENTRY_COLUMNS = {
    **INGESTION_COLUMNS,
    **get_fact_columns(*TRIP_KEY_COLUMNS),
    "amount": MEASURE_TYPE,
    "week": "bigint",
}
CHARGES = Table("dwh", "charges", _ENTRY_COLUMNS, partition_by="week")
REVERSALS = Table("dwh", "reversals", _ENTRY_COLUMNS, partition_by="week")
REVERSAL_PAIRS = Table(
    "dwh",
    "reversal_pairs",
    {
        "reversal_record_id": "bigint",
        "charge_record_id": "bigint",
        "reversed_amount": MEASURE_TYPE,
        "wait_seconds": "bigint",
    },
)


def match_reversals(records: DataFrame, store: TableStore) -> list[DataStreamWriter]:
    """Write each matching reversal-charge pair once both records have arrived, in either order."""
    entries = with_fact_names(records).withColumns(
        {
            "amount": F.abs("total_amount"),
            "week": time_slot("received_at", WEEK_SECONDS),
        }
    )
    return [
        publish_batches(
            entries.select(*_ENTRY_COLUMNS, "total_amount"),
            store,
            REVERSAL_PAIRS.name,
            _match_batch,
        )
    ]


def read_reversal_matches(snapshot: Snapshot) -> DataFrame:
    """Return all matched pairs, plus a row with a null charge for each unmatched reversal."""
    pairs = snapshot.read(REVERSAL_PAIRS)
    reversals = snapshot.read(REVERSALS).selectExpr(
        "record_id AS reversal_record_id", "amount AS reversed_amount"
    )
    matched_ids = pairs.select("reversal_record_id").distinct()
    return union_all(
        [pairs, reversals.join(matched_ids, "reversal_record_id", "left_anti")]
    )


def _match_batch(draft: Transaction, batch: DataFrame) -> None:
    # To avoid duplicate pairs, join new charges to existing reversals only, then new reversals to all charges.
    charge_folders = draft.append(CHARGES, batch.where(F.col("total_amount") > 0))
    _append_matched_pairs(
        draft,
        charge_folders,
        draft.folders(
            REVERSALS, _get_partition_weeks(charge_folders, and_shifted_by=1)
        ),
    )
    reversal_folders = draft.append(REVERSALS, batch.where(F.col("total_amount") < 0))
    _append_matched_pairs(
        draft,
        draft.folders(
            CHARGES, _get_partition_weeks(reversal_folders, and_shifted_by=-1)
        ),
        reversal_folders,
    )


def _get_partition_weeks(folders: list[str], and_shifted_by: int) -> set[int]:
    return {
        int(parse_partition_value(folder)) + offset
        for folder in folders
        for offset in (0, and_shifted_by)
    }


def _append_matched_pairs(
    draft: Transaction, charge_folders: list[str], reversal_folders: list[str]
) -> None:
    if not charge_folders or not reversal_folders:
        return
    charges = draft.read_folders(CHARGES, charge_folders)
    reversals = (
        draft.read_folders(REVERSALS, reversal_folders)
        .withColumnsRenamed(
            {"record_id": "reversal_record_id", "received_at": "reversed_at"}
        )
        .withColumn("week", F.explode(F.array(F.col("week") - 1, F.col("week"))))
    )
    within_window = elapsed_micros("received_at", "reversed_at").between(
        0, WEEK_SECONDS * MICROS_PER_SECOND
    )
    pairs = lookup_join(
        charges,
        reversals,
        [*TRIP_KEY_COLUMNS, "amount", "week"],
        "inner",
        [within_window],
    )
    wait_seconds = elapsed_whole_seconds("received_at", "reversed_at")
    draft.append(
        REVERSAL_PAIRS,
        pairs.select("reversal_record_id", "record_id", "amount", wait_seconds).toDF(
            *REVERSAL_PAIRS.columns
        ),
    )
