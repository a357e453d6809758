"""Cluster trips by distance, duration and price."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from farehouse.models.additive import SAFETY_STEPS, NotConverged
from farehouse.operators.frames import collect_bounded, create_local_df, materialize
from farehouse.sources.tables import Table

# Each feature is the log1p of its source column.
FEATURE_COLUMNS = {
    "log_distance": "trip_distance",
    "log_minutes": "trip_duration_minutes",
    "log_total": "total_amount",
}

SEGMENT_CENTRES = Table(
    "mart",
    "segment_centres",
    {"segment": "int", **dict.fromkeys(FEATURE_COLUMNS, "double")},
)

GRID_CELL_WIDTH = 0.1
MAX_SEGMENTS = 100

# Stop when an iteration reduces the sum of squared errors (SSE) by less than this fraction.
MIN_IMPROVEMENT = 0.001

# Points closer than this cannot be distinguished by their distance to a centre.
_EPSILON = 1e-9

Point = Sequence[float]


def fit_segments(trips: DataFrame, k: int = 5) -> DataFrame:
    """Fit k-means and return up to `k` segment centres, numbered by their trips' mean log distance.

    K-means runs first on points aggregated into grid cells, where iterations are cheap. The resulting centres are
    then refined on the individual points until convergence.
    """
    points = trips.select(
        *(F.log1p(source).alias(name) for name, source in FEATURE_COLUMNS.items())
    )
    points = materialize(
        points.groupBy(*FEATURE_COLUMNS).agg(F.count("*").alias("weight"))
    )

    segment_rows = []
    if centres := _fit_kmeans(
        _aggregate_grid_cells(points), k, [[0.0] * len(FEATURE_COLUMNS)]
    ):
        centres = _fit_kmeans(points, k, centres)
        sorted_clusters = sorted(
            _compute_cluster_stats(points, centres),
            key=lambda row: (row.mean[0], row.place),
        )
        segment_rows = [
            (segment_id, *centres[row.place])
            for segment_id, row in enumerate(sorted_clusters, start=1)
        ]
    return create_local_df(trips.sparkSession, segment_rows, SEGMENT_CENTRES.ddl)


def assign_segments(trips: DataFrame, centres_df: DataFrame) -> DataFrame:
    """Assign each trip to the `segment` with the nearest centre."""
    centres = [
        row[1:]
        for row in sorted(
            collect_bounded(SEGMENT_CENTRES.project(centres_df), MAX_SEGMENTS)
        )
    ]
    segment = _nearest_centre_index(centres) + 1 if centres else F.lit(None)
    features_df = trips.withColumns(
        {name: F.log1p(source) for name, source in FEATURE_COLUMNS.items()}
    )
    return features_df.select(*trips.columns, segment.cast("int").alias("segment"))


def _aggregate_grid_cells(points: DataFrame) -> DataFrame:
    cell_keys = (F.floor(F.col(name) / GRID_CELL_WIDTH) for name in FEATURE_COLUMNS)
    means = (
        F.expr(f"sum(weight * {name}) / sum(weight) AS {name}")
        for name in FEATURE_COLUMNS
    )
    return materialize(
        points.groupBy(*cell_keys)
        .agg(*means, F.sum("weight").alias("weight"))
        .select("weight", *FEATURE_COLUMNS)
    )


def _fit_kmeans(points: DataFrame, k: int, centres: list[Point]) -> list[Point]:
    """Run Lloyd's algorithm from `centres`, bisecting the cluster with the highest SSE until there are `k` clusters.

    MLlib's k-means ignores weights during initialization, so it would waste centres on low-weight outliers.
    """
    previous_sse = math.inf
    for _ in range(k + SAFETY_STEPS):
        clusters = _compute_cluster_stats(points, centres)
        centres = [cluster.mean for cluster in clusters]
        sse = sum(sum(cluster.scatter) for cluster in clusters)
        divisible = [cluster for cluster in clusters if max(cluster.extent) > _EPSILON]
        if len(centres) < k and divisible:
            cluster_to_split = max(divisible, key=lambda cluster: sum(cluster.scatter))
            centres.remove(cluster_to_split.mean)
            centres += _bisect_cluster(cluster_to_split)
        elif not divisible or sse >= previous_sse - MIN_IMPROVEMENT * abs(sse):
            return centres
        previous_sse = sse
    raise NotConverged(f"The segments have not settled after {SAFETY_STEPS} steps")


def _compute_cluster_stats(points: DataFrame, centres: Sequence[Point]) -> list[Row]:
    """Group points by nearest centre and compute the per-feature `mean`, SSE (`scatter`) and range (`extent`)."""
    mean_exprs = (f"sum(weight * {name}) / sum(weight)" for name in FEATURE_COLUMNS)
    sse_exprs = (
        f"sum(weight * {name} * {name}) - pow(sum(weight * {name}), 2) / sum(weight)"
        for name in FEATURE_COLUMNS
    )
    clusters = points.groupBy(_nearest_centre_index(centres).alias("place")).agg(
        F.array(*map(F.expr, mean_exprs)).alias("mean"),
        F.array(*map(F.expr, sse_exprs)).alias("scatter"),
        F.array(*(F.max(name) - F.min(name) for name in FEATURE_COLUMNS)).alias(
            "extent"
        ),
    )
    return sorted(clusters.collect())


def _bisect_cluster(cluster: Row) -> list[Point]:
    """Return two centres that split a cluster at its mean along the axis with the highest variance."""
    varying_axes = [
        axis for axis, extent in enumerate(cluster.extent) if extent > _EPSILON
    ]
    split_axis = max(varying_axes, key=cluster.scatter.__getitem__)
    return [
        [x + delta * (axis == split_axis) for axis, x in enumerate(cluster.mean)]
        for delta in (-1e-7, 1e-7)
    ]


def _squared_distances(centres: Sequence[Point]) -> Column:
    exprs = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(FEATURE_COLUMNS, centre)
        )
        for centre in centres
    )
    return F.expr(f"array({', '.join(exprs)})")


def _nearest_centre_index(centres: Sequence[Point]) -> Column:
    distances = _squared_distances(centres)
    return F.array_position(distances, F.array_min(distances)) - 1
