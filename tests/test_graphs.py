"""Tests comparing graph algorithms and zone network queries with dense-matrix reference implementations."""

from decimal import Decimal

import numpy as np
import pytest

from farehouse.operators import joins
from farehouse.operators.frames import create_local_df
from farehouse.operators.graphs import (
    compute_shortest_paths,
    compute_pagerank,
    find_connected_components,
)
from farehouse.queries import demand, network
from farehouse.queries import shared_sql as sql
from tests.comparing import rows, run_sql, sorted_rows


def to_adjacency_matrix(edges, fill_value):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: index for index, node in enumerate(nodes)}
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for source, target, value in edges:
        matrix[node_index[source], node_index[target]] = value
    return nodes, matrix


def reference_pagerank(edges):
    nodes, weights = to_adjacency_matrix(edges, 0.0)
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


def floyd_warshall(edges):
    """Return all-pairs shortest paths as (source, target, cost, hops). Requires fewer than 1,000 nodes."""
    nodes, distances = to_adjacency_matrix(
        [(source, target, cost * 1_000 + 1) for source, target, cost in edges], np.inf
    )
    for via in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    reachable = np.argwhere(np.isfinite(distances))
    return [
        (nodes[a], nodes[b], *divmod(int(distances[a, b]), 1_000))
        for a, b in reachable
        if a != b
    ]


def test_pagerank_handles_dangling_nodes_self_loops_and_closed_cycles(spark):
    edges = [
        (1, 2, 5),
        (1, -3, 1),
        (2, 2, 9),
        (2, 1, 1),
        (4, 5, 1),
        (5, 4, 1),
        (6, 4, 2),
        (2**40, 2**40, 1),
    ]
    scores_df = compute_pagerank(
        create_local_df(spark, edges, "source bigint, target bigint, weight bigint")
    )
    assert dict(rows(scores_df, "node", "score")) == pytest.approx(
        reference_pagerank(edges), rel=1e-7
    )


def test_zone_pagerank_matches_reference(spark, typical):
    edges = sorted_rows(
        run_sql(
            typical,
            f"WITH {sql.FILE_CTES} SELECT {sql.ROUTE}, count(*) FROM trips GROUP BY ALL",
        )
    )
    nodes, weights = to_adjacency_matrix(edges, 0)
    ranked_zones = rows(network.zone_flow_rank(spark, typical))
    assert [row[:3] for row in ranked_zones] == list(
        zip(nodes, weights.sum(axis=1), weights.sum(axis=0))
    )
    assert {row[0]: row[3] for row in ranked_zones} == pytest.approx(
        reference_pagerank(edges), rel=1e-7
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_shortest_paths_follow_long_chains_and_break_ties_by_hops(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    edges = [(n, n + 1, 1) for n in range(7)] + [
        (0, 2, 2),
        (0, 7, 99),
        (7, 6, 0),
        (3, 3, 1),
        (20, 21, 4),
    ]
    paths_df = compute_shortest_paths(
        create_local_df(spark, edges, "source bigint, target bigint, cost bigint")
    )
    assert rows(paths_df) == floyd_warshall(edges)


def test_zone_travel_times_match_floyd_warshall(spark, typical):
    routes = sorted_rows(run_sql(typical, demand.DURATION_PERCENTILES_SQL))
    direct_minutes = {
        (source, target): median
        for source, target, trip_count, median, *_ in routes
        if trip_count >= 3
    }
    paths = floyd_warshall(
        [(*route, int(minutes * 100)) for route, minutes in direct_minutes.items()]
    )
    expected = [
        (a, b, Decimal(cost) / 100, hops, direct_minutes.get((a, b)))
        for a, b, cost, hops in paths
    ]
    assert rows(network.zone_travel_times(spark, typical)) == expected


def test_connected_components_handle_long_chain_long_cycle_and_isolated_node(spark):
    chain = [(n, n + 1) for n in range(40)] + [(40, 39)]
    cycle = [(100 + n, 100 + (n + 1) % 21) for n in range(21)]
    components_df = find_connected_components(
        create_local_df(
            spark, [*chain, *cycle, (-5, -5)], "node bigint, successor bigint"
        )
    )
    assert rows(components_df) == [
        (-5, -5),
        *((n, 39) for n, _ in chain),
        *((n, 100) for n, _ in cycle),
    ]
