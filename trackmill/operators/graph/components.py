"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.operators.graph.edges import (
    EDGES_PER_BLOCK,
    iter_edge_blocks,
    resolve_labels,
    assign_group_representatives,
    index_nodes,
    with_endpoint_values,
)
from trackmill.workspace import keeps_only_result, materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's ``first_node`` and ``n_nodes``.

    Edges are undirected. Use a self-loop to include an isolated node.
    """
    return assign_group_representatives(component_labels(edges))


@keeps_only_result
def component_labels(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the ``(src, dst)`` edges with a ``label``, the representative node of its component.

    Each iteration assigns random priorities and merges every node into the lowest-priority node reachable within one
    edge block. The graph shrinks by a constant factor each time, so even a long chain needs only a logarithmic number
    of iterations. The final iteration runs once all edges fit in a single block.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    edges, levels = edges.select("src", "dst"), []
    while True:
        edges, metrics = materialize_with_metrics(edges.distinct(), n_edges="count(*)")
        is_last = metrics["n_edges"] <= EDGES_PER_BLOCK
        priority_exprs = [
            f"xxhash64({len(levels)}, {endpoint}) AS {endpoint}_lot"
            for endpoint in ("src", "dst")
        ]
        labels = (
            (edges.coalesce(1) if is_last else edges)
            .selectExpr("*", *priority_exprs)
            .mapInArrow(
                _label_local_components,
                f"node {node_type}, label {node_type}, lot bigint",
            )
        )
        if is_last:
            return resolve_labels([*levels, labels.drop("lot")])
        levels.append(
            materialize(
                labels.groupBy("node").agg(F.min_by("label", "lot").alias("label"))
            )
        )
        edges = (
            with_endpoint_values(edges, levels[-1], "label")
            .filter("src_label != dst_label")
            .selectExpr(
                "least(src_label, dst_label) AS src",
                "greatest(src_label, dst_label) AS dst",
            )
        )


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_edge_blocks(batches):
        nodes, src, dst = index_nodes(block)
        priorities = np.empty(len(nodes), np.int64)
        priorities[src], priorities[dst] = (
            block["src_lot"].to_numpy(),
            block["dst_lot"].to_numpy(),
        )
        by_priority = priorities.argsort()
        rank = by_priority.argsort()
        roots = by_priority[
            _min_component_labels(rank[src], rank[dst], len(nodes))[rank]
        ]
        yield pa.record_batch(
            {"node": nodes, "label": nodes.take(roots), "lot": priorities[roots]}
        )


def _min_component_labels(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root
