"""Helpers for materializing intermediate DataFrames, sizing tasks and joining on skewed keys."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.joins import lookup_join
from farehouse.session import override_conf, override_conf_if_unset
from farehouse.sources.paths import StoragePath, create_scratch_folder

MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 256
MAX_SALTS = 1000

# A materialized result is never recomputed from its shuffle files, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Tasks process a few megabytes of text at a time, so larger Arrow batches, which are held twice, only waste memory.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "15m"}

Materializer = Callable[[DataFrame], DataFrame]


def stored(rows: DataFrame, folder: StoragePath | None = None) -> DataFrame:
    """Materialize a DataFrame as a Parquet table on shared storage, so that it survives executor loss.

    If `folder` is omitted, the table is kept under `spark.checkpoint.dir` until the application ends.
    """
    spark = rows.sparkSession
    path = str((folder or create_scratch_folder(spark)).new_folder("table-"))
    with override_conf(spark, _SHUFFLE_CLEANUP_CONF), override_conf_if_unset(
        spark, _SMALL_ARROW_BATCH_CONF
    ):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialization_scope(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `stored` whose tables are deleted when the context exits."""
    folder = create_scratch_folder(spark)
    try:
        yield lambda rows: stored(rows, folder)
    finally:
        folder.remove()


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the `text` column in bytes, plus one byte per text."""
    return texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0


def task_count(spark: SparkSession, work: float, per_task: float) -> int:
    """Return a task count that gives each task at most `per_task` work, using smaller tasks to occupy idle cores."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(16 * work / per_task)
    )
    return max(2, parallelism, math.ceil(work / per_task))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: str | Column,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Inner join `rows` to `table`, salting hot keys with a hash of `salt_by` to spread them across tasks.

    Only the `MAX_HOT_KEYS` most frequent keys are salted, which bounds the broadcast size; no other key can account for
    more than 0.1% of the rows. Keys are counted in `rows`, or in `keys`, an optional cheaper source of the same keys.
    """
    key_counts = (
        (rows if keys is None else keys)
        .groupBy(key)
        .count()
        .where(F.col("count") > ROWS_PER_SALT)
    )
    hot_salt_count = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    hot_keys = F.broadcast(
        key_counts.orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, hot_salt_count.alias("_salts"))
    )
    salt_count = F.coalesce("_salts", F.lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), salt_count)
    )
    replicated = table.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"])
        .drop("_salt")
    )


def join_by_id(documents: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join documents to the materialized `lookup_df` on `doc_id`, nesting their columns in the struct `document`."""
    return lookup_join(
        documents.select("doc_id", F.struct("*").alias("document")),
        lookup_df,
        ["doc_id"],
        how,
    )


def filter_ids(documents: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Keep the documents whose `doc_id` is in the materialized `ids`, or exclude them if `keep` is False."""
    return join_by_id(
        documents, ids.select("doc_id"), "left_semi" if keep else "left_anti"
    ).select("document.*")
