"""Read the live feed as a file stream and replay stored feeds."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farehouse.functions.arithmetic import MEASURE_TYPE
from farehouse.functions.clock import timestamp_ntz_literal
from farehouse.plans.staging import stage_feed
from farehouse.schema import SOURCE_COLUMN_NAMES, INGESTION_COLUMNS, TRIP_COLUMNS
from farehouse.session import (
    CODEGEN_CONF,
    ROCKSDB_STATE_STORE_CONF,
    is_local,
    override_conf,
    override_conf_if_unset,
)
from farehouse.sources.paths import create_scratch_folder
from farehouse.sources.tables import Table

# Feed file schema: trips with their source column names and measures as doubles.
FEED = Table(
    "landing",
    "trip_feed",
    {
        **INGESTION_COLUMNS,
        "source_file": "string",
        **{
            SOURCE_COLUMN_NAMES.get(name, name): (
                "double" if sql_type == MEASURE_TYPE else sql_type
            )
            for name, sql_type in TRIP_COLUMNS.items()
        },
    },
)

# Takes the stream of staged records and returns its sinks, not yet started.
StreamJob = Callable[[DataFrame], Sequence[DataStreamWriter]]


def read_feed(
    spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in `landing_path` as a stream of staged records."""
    reader = spark.readStream.schema(FEED.ddl)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return stage_feed(reader.parquet(landing_path))


def run_streams(
    spark: SparkSession,
    sinks: Sequence[DataStreamWriter],
    trigger_interval: str | None = None,
) -> None:
    """Process all available data and stop or, if `trigger_interval` is set, run until a query fails.

    In both modes, the next run resumes from the checkpoint.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with ExitStack() as cleanup:
        active_queries = []
        with override_conf_if_unset(
            spark, CODEGEN_CONF | ROCKSDB_STATE_STORE_CONF
        ), override_conf(spark, _get_state_partition_conf(spark)):
            for sink in sinks:
                active_queries.append(sink.trigger(**trigger).start())
                cleanup.callback(active_queries[-1].stop)
        # Poll the queries round-robin to detect a failure in any of them.
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def _get_state_partition_conf(spark: SparkSession) -> dict[str, str]:
    """Cap shuffle partitions at the core count in local mode, since each one writes state files in every batch."""
    conf_key = "spark.sql.shuffle.partitions"
    num_cores = spark.sparkContext.defaultParallelism
    return (
        {conf_key: str(num_cores)}
        if is_local(spark) and int(spark.conf.get(conf_key)) > num_cores
        else {}
    )


def split_by_received_time(feed: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split records by `received_at`: before the first cutoff, between consecutive cutoffs, and from the last onward."""
    at_or_after = [
        F.col("received_at") >= timestamp_ntz_literal(cutoff)
        for cutoff in sorted(cutoffs)
    ]
    return [
        feed.where(since & ~until)
        for since, until in zip(
            [F.lit(True), *at_or_after], [*at_or_after, F.lit(False)]
        )
    ]


def replay(batches: Sequence[DataFrame], job: StreamJob) -> None:
    """Write stored batches to a landing directory one at a time, running the job to completion after each."""
    spark = batches[0].sparkSession
    landing_path = str(create_scratch_folder(spark))
    sinks = job(read_feed(spark, landing_path))
    for batch in batches:
        FEED.project(batch).write.parquet(landing_path, mode="append")
        run_streams(spark, sinks)
