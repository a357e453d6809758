"""Running totals and exact percentiles over groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.operators.frames import union_all


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value_col: str,
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `value_col` within each group, and `group_total`.

    A plain window would sort a whole group in one task. Instead, `bucket`, which must be non-decreasing in `order`,
    splits the group into buckets that are summed separately. Each bucket starts with an offset row holding the
    total of the preceding buckets. Null keys are grouped like any other value.
    """
    bucketed = df.withColumn("_band", bucket)
    group_window = Window.partitionBy(*keys).orderBy("_band")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_rows = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *keys,
            "_band",
            F.lit(True).alias("_opening"),
            F.sum("_sum").over(preceding_window).alias(value_col),
            F.sum("_sum").over(unbounded_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(F.col("_opening").asc_nulls_last(), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        "running_total": F.sum(value_col).over(running_window),
        "group_total": F.first("group_total").over(running_window),
    }
    return (
        union_all([bucketed, offset_rows])
        .withColumns(totals)
        .where("_opening IS NULL")
        .drop("_band", "_opening")
    )


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `count` of each non-null value per group."""
    return df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()


def compute_histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    band_width: float,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's `row_count` and one nearest-rank percentile column per entry in `percents`.

    A percentile is the value at rank ceil(n * percent / 100), with no interpolation. Values are ranked in buckets of
    `band_width`, so a window partition holds at most one bucket of a group's distinct values. `extra_aggs` are
    additional aggregates over the histogram rows.
    """
    ranked = running_total(
        histogram,
        keys,
        [value_col],
        F.floor(F.col(value_col) / float(band_width)),
        "count",
    )

    def percentile_agg(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("running_total") * 100 >= F.col("group_total") * percent,
                F.col(value_col),
            )
        )

    return ranked.groupBy(*keys).agg(
        F.sum("count").alias("row_count"),
        *extra_aggs,
        *(percentile_agg(percent).alias(name) for name, percent in percents.items()),
    )


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    band_width: float,
) -> DataFrame:
    """Build a histogram from unaggregated rows and apply `compute_histogram_percentiles`."""
    return compute_histogram_percentiles(
        build_histogram(df, keys, value_col), keys, value_col, percents, band_width
    )
