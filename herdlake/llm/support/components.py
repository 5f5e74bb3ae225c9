"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.llm.support.execution import (
    Batches,
    Columns,
    map_batches,
    checkpoint_to_storage,
)
from herdlake.llm.support.salting import salted_join, salt_column, salt_bitmask

# Contract the graph until at most this many edges (about 16 MB) remain, then finish in one task.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``doc_id`` in the edges (``a``, ``b``) with the minimum id in its component."""
    labels = _contract_graph(edges.select("a", "b"), links_per_task, depth=0)
    return checkpoint_to_storage(labels.toDF("doc_id", "component_id"))


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the minimum id in each node's component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    return nodes, nodes[parents]


def _contract_graph(edges: DataFrame, links_per_task: int, depth: int) -> DataFrame:
    """Contract each node into its lowest-hash neighbour, recurse, and propagate the labels back."""
    edges = checkpoint_to_storage(edges.filter("a != b"))
    if edges.count() <= links_per_task:
        return map_batches(edges.coalesce(1), _solve_in_memory, "node long, label long")

    adjacency = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, other)")
    min_hash_node = F.min_by("other", F.xxhash64(F.lit(depth), "other"))
    representatives = checkpoint_to_storage(
        adjacency.groupBy("node").agg(min_hash_node.alias("host"))
    )
    for join_col, other_col in (("a", "b"), ("b", "a")):
        edges = edges.join(representatives.toDF(join_col, "host"), join_col).select(
            F.col("host").alias(join_col), other_col
        )
    contracted_edges = edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
    contracted_labels = _contract_graph(
        contracted_edges, links_per_task, depth + 1
    ).toDF("host", "label")

    root = F.coalesce("label", "host").alias("root")
    members = checkpoint_to_storage(
        representatives.join(contracted_labels, "host", "left").select(
            "node", root, salt_column("node")
        )
    )
    min_ids = members.groupBy("root").agg(F.min("node").alias("label"), salt_bitmask())
    return salted_join(members, min_ids, ["root"]).select("node", "label")


def _solve_in_memory(batches: Batches) -> Iterator[Columns]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield local_connected_components(edges["a"].to_numpy(), edges["b"].to_numpy())
