"""Graph analytics on trips, with zones as nodes and routes as edges."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.arithmetic import MINUTES_TYPE
from farehouse.functions.fingerprint import ROUTE_COLUMNS
from farehouse.operators.frames import materialize
from farehouse.operators.graphs import (
    get_nodes,
    compute_shortest_paths,
    compute_pagerank,
    find_connected_components,
)
from farehouse.operators.joins import lookup_join
from farehouse.plans.demand import compute_route_duration_percentiles


def build_route_edges(trips: DataFrame) -> DataFrame:
    """Build one edge per route, weighted by trip count. Materialized so that iterations do not rescan the trips."""
    return materialize(
        trips.groupBy(*ROUTE_COLUMNS).count().toDF("source", "target", "weight")
    )


def compute_zone_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each zone's departures, arrivals and PageRank score, weighted by trip count."""
    return compute_pagerank(build_route_edges(trips)).toDF(
        "location_id", "departures", "arrivals", "score"
    )


def compute_zone_travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute shortest paths between all connected zones, using each route's median duration as its edge cost."""
    routes = compute_route_duration_percentiles(trips, (50,)).toDF(
        "source", "target", "trips_count", "direct_minutes"
    )
    edges = materialize(routes.where(F.col("trips_count") >= min_trips))
    paths = compute_shortest_paths(
        edges.withColumn("cost", (F.col("direct_minutes") * 100).cast("bigint"))
    )
    return paths.join(edges, ["source", "target"], "left").select(
        F.col("source").alias("from_location_id"),
        F.col("target").alias("to_location_id"),
        (F.col("cost") * Decimal("0.01")).cast(MINUTES_TYPE).alias("best_minutes"),
        F.col("hops").alias("legs"),
        "direct_minutes",
    )


def find_zone_catchments(trips: DataFrame) -> DataFrame:
    """Link each zone to its top destination, excluding self-loops. Each connected component is a catchment."""
    edges = build_route_edges(trips)
    top_target = F.min_by("target", F.struct(-F.col("weight"), "target"))
    by_source = edges.where(F.col("source") != F.col("target")).groupBy(
        F.col("source").alias("node")
    )
    zones = materialize(
        get_nodes(edges).join(
            by_source.agg(top_target.alias("main_destination_id")), "node", "left"
        )
    )
    components = find_connected_components(
        zones.withColumn("successor", F.coalesce("main_destination_id", "node"))
    )
    catchments = components.groupBy("component").agg(
        F.min("node").alias("catchment_id"), F.count("*").alias("catchment_size")
    )
    members = lookup_join(components, catchments, ["component"]).drop("component")
    return zones.join(members, "node").withColumnRenamed("node", "location_id")
