"""Graph algorithms implemented as iterative joins. An edge is a row with integer `source` and `target` nodes.

Each algorithm checkpoints its state periodically, so losing an executor only recomputes the last few iterations.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.arithmetic import floor_div, safe_divide
from farehouse.operators.frames import (
    get_distinct_keys,
    explode_records,
    create_local_df,
    materialize,
    union_all,
)
from farehouse.operators.joins import SkewAwareLookup, lookup_join

ITERATIONS_PER_CHECKPOINT = 4
ACCELERATION_HISTORY_SIZE = 20
PATHS_PER_TASK = 100_000

_TELEPORT_STATE = "hub"

# Path length is encoded as cost * radix + hops, so a single integer orders paths by cost and then by hops.
_HOP_RADIX = 2**20


def get_nodes(edges: DataFrame) -> DataFrame:
    return get_distinct_keys(edges, ["source", "target"], "node")


def compute_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each `node` with its weighted PageRank `score` and its total `outflow` and `inflow` of edge `weight`.

    With probability `damping`, the random walk follows an edge chosen in proportion to its weight. Otherwise, and
    always from a dangling node, it teleports to a random node. Iteration stops when the L1 change in the scores is
    below `tolerance`.
    """
    weight = F.col("weight")
    endpoints = explode_records(
        [
            {"node": F.col("source"), "outflow": weight, "inflow": 0},
            {"node": F.col("target"), "outflow": 0, "inflow": weight},
        ]
    )
    flow_aggs = (F.sum(name).alias(name) for name in ("outflow", "inflow"))
    nodes = materialize(edges.select(endpoints).groupBy("node").agg(*flow_aggs))
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", F.lit(0.0))

    transitions = materialize(_build_transitions(edges, nodes, node_count, damping))
    states = nodes.withColumn("state", F.col("node").cast("string"))
    distribution = _iterate_until_converged(
        transitions,
        states.select("state", F.lit(1 / node_count).alias("share")),
        tolerance,
    )
    total_node_share = (
        distribution.where(F.col("state") != _TELEPORT_STATE)
        .agg(F.sum("share"))
        .first()[0]
    )
    return states.join(distribution, "state").select(
        *nodes.columns, (F.col("share") / total_node_share).alias("score")
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the random walk's transitions, with their probabilities in `chance`.

    Teleports go through one extra state instead of linking every pair of nodes. That state does not affect the
    nodes' relative scores, and it reduces each iteration to a single join and aggregation with no global sum.
    """
    node = F.col("node").cast("string")
    teleport_state = F.lit(_TELEPORT_STATE)
    edge_transitions = lookup_join(
        edges, nodes.selectExpr("node AS source", "outflow"), ["source"]
    )
    edge_transitions = edge_transitions.select(
        F.col("source").cast("string"),
        F.col("target").cast("string"),
        (damping * F.col("weight") / F.col("outflow")).alias("chance"),
    )
    to_teleport = {
        "source": node,
        "target": teleport_state,
        "chance": F.when(F.col("outflow") > 0, 1 - damping).otherwise(1.0),
    }
    from_teleport = {
        "source": teleport_state,
        "target": node,
        "chance": damping / node_count,
    }
    self_loop = create_local_df(
        edges.sparkSession,
        [(_TELEPORT_STATE, _TELEPORT_STATE, 1 - damping)],
        "source string, target string, chance double",
    )
    return union_all(
        [
            edge_transitions,
            nodes.select(explode_records([to_teleport, from_teleport])),
            self_loop,
        ]
    )


def _iterate_until_converged(
    transitions: DataFrame, distribution: DataFrame, tolerance: float
) -> DataFrame:
    """Run power iteration until each state's `share` converges.

    Small groups of nodes that mostly link to each other converge slowly. Each round of iterations therefore starts
    from the combination of the last two results that minimizes the residual (Anderson acceleration, 1965), which
    roughly halves the iteration count. Acceleration stops after a fixed number of rounds, because plain power
    iteration is guaranteed to converge.
    """
    share, residual = F.col("share"), F.col("change")
    residual_delta = residual - F.col("old_change")
    previous = distribution.selectExpr(
        "state", "double(NULL) AS old_share", "double(NULL) AS old_change"
    )
    for round_index in count():
        updated = distribution
        for _ in range(ITERATIONS_PER_CHECKPOINT):
            contributions = transitions.join(
                updated.hint("shuffle_hash"), F.col("source") == F.col("state")
            )
            updated = contributions.groupBy(F.col("target").alias("state")).agg(
                F.expr("sum(share * chance) AS share")
            )
        parts = [
            updated.withColumn("change", share),
            distribution.select("state", (-share).alias("change")),
            previous,
        ]
        sum_aggs = (
            F.sum(name).alias(name)
            for name in ("share", "change", "old_share", "old_change")
        )
        current = materialize(union_all(parts).groupBy("state").agg(*sum_aggs))

        residual_norm, mixing_weight = current.agg(
            F.sum(F.abs(residual)),
            safe_divide(F.sum(residual * residual_delta), F.sum(residual_delta**2)),
        ).first()
        if residual_norm < tolerance:
            return current.select("state", "share")
        if mixing_weight is not None and round_index < ACCELERATION_HISTORY_SIZE:
            distribution = current.select(
                "state",
                (share + mixing_weight * (F.col("old_share") - share)).alias("share"),
            )
        else:
            distribution = current.select("state", "share")
        previous = current.select(
            "state", share.alias("old_share"), residual.alias("old_change")
        )


def compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `cost` for each pair of distinct connected nodes, and the fewest `hops` at that cost.

    Edges must have a non-negative integer `cost`, with at most one edge per pair. Each iteration extends by one edge
    only the paths improved in the previous iteration. If the edges can be broadcast, a source's paths stay in one
    partition.
    """
    non_loop_edges = edges.where(F.col("source") != F.col("target"))
    paths = non_loop_edges.select(
        "source", "target", (F.col("cost") * _HOP_RADIX + 1).alias("length")
    )
    zero_length_paths = get_nodes(non_loop_edges).select("node", "node", F.lit(0))
    edge_lookup = SkewAwareLookup.measured(
        materialize(paths.union(zero_length_paths).toDF("via", "next", "step"))
    )
    path_hops = F.col("length") % _HOP_RADIX

    frontier_hops = 1
    while not paths.where(path_hops == frontier_hops).isEmpty():
        paths = paths.repartition(_estimate_partition_count(paths), "source")
        for _ in range(ITERATIONS_PER_CHECKPOINT):
            extended = edge_lookup.join(
                paths.withColumn(
                    "via", F.when(path_hops == frontier_hops, F.col("target"))
                ),
                ["via"],
            )
            paths = (
                extended.groupBy("source", F.coalesce("next", "target").alias("target"))
                .agg(F.min(F.col("length") + F.zeroifnull("step")).alias("length"))
                .where(F.col("source") != F.col("target"))
            )
            frontier_hops += 1
        paths = materialize(paths)
    cost = floor_div(F.col("length"), _HOP_RADIX)
    return paths.select(
        "source", "target", cost.alias("cost"), path_hops.cast("int").alias("hops")
    )


def _estimate_partition_count(df: DataFrame) -> int:
    """Choose an explicit partition count for data about to fan out, since Spark would only use its current size."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // PATHS_PER_TASK
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` with its connected `component`, using pointer jumping.

    Every node has exactly one `successor`, possibly itself, so all paths in a component end in the same cycle. Each
    iteration doubles the distance a node's pointer covers and tracks the smallest node visited. After log2(n)
    iterations every node points into its cycle, and the cycle's smallest node becomes the label.
    """
    pointers = materialize(
        links.select(
            "node", F.col("successor").alias("ahead"), F.col("node").alias("lowest")
        )
    )
    lookup = SkewAwareLookup.measured(pointers)
    for _ in range(pointers.count().bit_length()):
        joined = lookup.select(ahead="node", beyond="ahead", onward="lowest").join(
            pointers, ["ahead"]
        )
        pointers = materialize(
            joined.selectExpr(
                "node", "beyond AS ahead", "least(lowest, onward) AS lowest"
            )
        )
        lookup = SkewAwareLookup(pointers, lookup.small)
    return (
        lookup.select(ahead="node", component="lowest")
        .join(pointers, ["ahead"])
        .select("node", "component")
    )
