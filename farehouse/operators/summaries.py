"""Helpers for bounded-size sketches that are built per partition and then merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.frames import materialize

MERGE_PARTITIONS = 128

# A frequent-items sketch with this many counters has an error below 0.025% of the total row count.
SKETCH_COUNTERS = 20_000


def merger() -> Column:
    """Return a grouping key for a partial merge of sketches, so no single task receives all of a group's sketches."""
    return (F.spark_partition_id() % MERGE_PARTITIONS).alias("merger")


def find_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return each `value` whose row count `estimate` is at least `min_share` of all rows.

    The result has at most about 1 / min_share rows.
    """
    counters = F.expr(
        f"approx_top_k(value, {SKETCH_COUNTERS}, {SKETCH_COUNTERS})"
    ).alias("counters")
    values = df.select(value.alias("value"), merger())
    sketches = materialize(
        values.groupBy("merger").agg(F.count("*").alias("rows"), counters)
    )
    estimates = (
        sketches.select(F.inline("counters"))
        .groupBy("item")
        .sum("count")
        .toDF("value", "estimate")
    )
    return estimates.where(
        F.col("estimate") >= sketches.agg(F.sum("rows")).scalar() * min_share
    )
