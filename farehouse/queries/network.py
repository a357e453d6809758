"""Queries on the graph of zones and routes."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans import network
from farehouse.queries import shared_sql as sql
from farehouse.queries.inputs import InputTables


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank on the passenger flow graph."""
    return network.compute_zone_pagerank(InputTables(spark, data_dir).trips())


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between zones over observed routes, including pairs with no direct trips."""
    return network.compute_zone_travel_times(InputTables(spark, data_dir).trips())


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each zone to its most frequent destination and return the connected components as catchment areas."""
    return network.find_zone_catchments(InputTables(spark, data_dir).trips())


CATCHMENTS_SQL = f"""
WITH RECURSIVE {sql.FILE_CTES},
links AS (
    SELECT pickup_location_id AS location_id, dropoff_location_id AS main_destination_id
    FROM trips
    WHERE pickup_location_id <> dropoff_location_id
    GROUP BY {sql.ROUTE}
    QUALIFY row_number() OVER (PARTITION BY pickup_location_id ORDER BY count(*) DESC, dropoff_location_id) = 1
),
neighbours(near, far) AS (FROM links UNION SELECT main_destination_id, location_id FROM links),
connected(location_id, reached) AS (
    SELECT DISTINCT unnest([{sql.ROUTE}]), unnest([{sql.ROUTE}]) FROM trips
    UNION
    SELECT location_id, far FROM connected JOIN neighbours ON near = reached
)
SELECT location_id, main_destination_id, min(reached) AS catchment_id, count(*) AS catchment_size
FROM connected LEFT JOIN links USING (location_id)
GROUP BY ALL
"""
