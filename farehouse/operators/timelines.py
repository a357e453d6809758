"""Sessionization, gap detection and interval overlaps for timestamped events.

Each operator first buckets events into time slots. The data a task holds for one key is then bounded by the slot
length or by the number of slots in the period, regardless of how many rows the key has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import (
    MICROS_PER_SECOND,
    calendar_date,
    elapsed_micros,
    time_slot,
)
from farehouse.operators.running import running_total

SLOT_SECONDS = 60


def build_partial_sessions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events by key and `gap_seconds` time slot, which never spans two sessions. Supports streaming."""
    return events.groupBy(*keys, time_slot(time_col, gap_seconds).alias("slot")).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        *(F.sum(value).alias(name) for name, value in measures.items()),
    )


def merge_sessions(
    partial_sessions: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    measures: Sequence[str],
) -> DataFrame:
    """Merge possibly overlapping partial sessions into sessions with no gap longer than `gap_seconds`."""
    key_window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    gap_micros = elapsed_micros(
        F.max("last_at").over(key_window.rowsBetween(Window.unboundedPreceding, -1)),
        "first_at",
    )
    return (
        partial_sessions.withColumn(
            "_breaks", gap_micros > gap_seconds * MICROS_PER_SECOND
        )
        .withColumn("_spell", F.count_if("_breaks").over(key_window))
        .groupBy(*keys, "_spell")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .drop("_spell")
    )


def find_gaps(events: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return each pair of consecutive distinct timestamps per key as `gap_start` and `gap_end`."""
    timestamps = (
        events.select(*keys, time_col)
        .distinct()
        .withColumn("_slot", time_slot(time_col, SLOT_SECONDS))
    )
    slot_window = Window.partitionBy(*keys, "_slot").orderBy(time_col)
    with_neighbors = timestamps.withColumns(
        {
            "_before": F.lag(time_col).over(slot_window),
            "_after": F.lead(time_col).over(slot_window),
        }
    )
    within_slot_gaps = with_neighbors.select(*keys, "_before", time_col)

    slot_boundaries = with_neighbors.where(
        F.col("_before").isNull() | F.col("_after").isNull()
    )
    key_window = Window.partitionBy(*keys).orderBy(time_col)
    cross_slot_gaps = slot_boundaries.select(
        *keys,
        F.when(F.col("_before").isNull(), F.lag(time_col).over(key_window)),
        time_col,
    )
    return (
        within_slot_gaps.union(cross_slot_gaps)
        .toDF(*keys, "gap_start", "gap_end")
        .where(F.col("gap_start").isNotNull())
    )


def compute_daily_peak_concurrency(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Compute the `peak` number of concurrent intervals per `day`, and the time `peak_at` when it is first reached.

    Intervals are half-open, [start, end), and must end after they start. An interval is split at each midnight it
    crosses, so every day can be computed independently.
    """
    midnight = F.col("day").cast("timestamp_ntz")
    daily_intervals = intervals.select(
        start_col,
        end_col,
        F.explode(F.sequence(calendar_date(start_col), calendar_date(end_col))).alias(
            "day"
        ),
    )
    start_event = F.struct(
        F.greatest(F.col(start_col), midnight).alias("at"), F.lit(1).alias("step")
    )
    end_event = F.struct(F.col(end_col).alias("at"), F.lit(-1).alias("step"))
    deltas = (
        daily_intervals.where(midnight < F.col(end_col))
        .select("day", F.inline(F.array(start_event, end_event)))
        .where(calendar_date("at") == F.col("day"))
        .groupBy("day", "at")
        .agg(F.sum("step").alias("step"))
    )
    concurrency = running_total(
        deltas, ["day"], ["at"], time_slot("at", SLOT_SECONDS), "step"
    )
    peaks = concurrency.groupBy("day").agg(
        F.min(F.struct((-F.col("running_total")).alias("depth"), "at")).alias("best")
    )
    return peaks.select(
        "day", (-F.col("best.depth")).alias("peak"), F.col("best.at").alias("peak_at")
    )
