"""Distributed connected components for graphs too large for a single task.

Two steps alternate, as in Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): a node's parents are
merged, then its children are attached to its root. Each task processes all of its nodes at once. As in Park et al.,
"Partition Aware Connected Component Computation" (2016), only one node per partition points to a given root in another
partition, so even a component that spans most of the graph is never collected in a single task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.frames import Materializer, stored, task_count, materialization_scope
from farehouse.llm.words import extend_hashes

EDGES_PER_TASK = 500_000

_POINTER_SCHEMA = (
    "node long, parent long, home int, parent_home int, root long, settled boolean"
)


def connected_components(
    edges_df: DataFrame,
    materialize: Materializer = stored,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. The roots themselves are omitted.

    `edges_df` is a materialized DataFrame of two integer columns. Edges are undirected and may be duplicated.
    """
    spark = edges_df.sparkSession
    endpoints = [F.col(name).cast("long") for name in edges_df.columns]
    edges = edges_df.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    ).where("node > parent")
    tasks = task_count(spark, edges.count(), links_per_task)

    def contract_edges(partitioned: DataFrame, sees_all: bool = False) -> DataFrame:
        return partitioned.select("node", "parent").mapInArrow(
            partial(_contract_local_edges, tasks, sees_all), _POINTER_SCHEMA
        )

    pointers = contract_edges(edges.repartitionById(tasks, F.hash("node", "parent")))
    with materialization_scope(spark) as checkpoint:
        while True:
            merged = contract_edges(pointers.repartitionById(tasks, "home"))
            replicated = merged.withColumn(
                "task", F.explode(F.array_distinct(F.array("home", "parent_home")))
            )
            pointers = checkpoint(
                contract_edges(replicated.repartitionById(tasks, "task"), sees_all=True)
            )
            if pointers.where(~F.col("settled")).isEmpty():
                return materialize(
                    pointers.where(F.col("root").isNotNull()).select("node", "root")
                )


def _contract_local_edges(
    tasks: int, sees_all: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with parent pointers towards the roots of its local subgraph.

    `sees_all` means the partition has every edge of the nodes it owns, so it can report their `root`. Those roots are
    final once every partition is `settled`: all its cross-partition edges end at a root, so the partitions agree.
    """
    edges = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    nodes, (children, parents) = np.unique(np.hstack(edges), return_inverse=True)
    roots = _find_local_roots(len(nodes), children, parents)
    partition_ids = (
        extend_hashes(np.uint64(0), nodes.view(np.uint64)) % np.uint64(tasks)
    ).astype(np.int32)
    is_local = partition_ids == TaskContext.get().partitionId()
    boundary_parents = parents[partition_ids[children] != partition_ids[parents]]

    should_emit = roots != np.arange(len(nodes))
    if sees_all:
        # An edge to a parent in another partition is retained by that partition.
        should_emit &= is_local | np.isin(np.arange(len(nodes)), children)
    sources = np.flatnonzero(should_emit)
    _, first_indices, groups = np.unique(
        roots[sources] * tasks + partition_ids[sources],
        return_index=True,
        return_inverse=True,
    )
    leaders = sources[first_indices][groups]
    targets = np.where(
        (leaders == sources)
        | (partition_ids[roots[sources]] == partition_ids[sources]),
        roots[sources],
        leaders,
    )
    yield pa.record_batch(
        {
            "node": nodes[sources],
            "parent": nodes[targets],
            "home": partition_ids[sources],
            "parent_home": partition_ids[targets],
            "root": pa.array(nodes[roots[sources]], mask=~is_local[sources]),
            "settled": np.full(
                len(sources), np.array_equal(roots[boundary_parents], boundary_parents)
            ),
        }
    )


def _find_local_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, using union-find with pointer jumping."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
