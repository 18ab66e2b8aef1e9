"""Unweighted shortest-path distances from source nodes."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.operators.graph.components import connected_components
from trackmill.operators.graph.edges import (
    iter_edge_blocks,
    index_nodes,
    with_endpoint_values,
)
from trackmill.operators.joins import join_skewed
from trackmill.workspace import keeps_only_result, materialize, materialize_with_metrics

_UNREACHED = 1 << 62
_PASSES_BEFORE_PRUNING = 10


@keeps_only_result
def distances_from(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources`` along directed edges, with its ``distance`` in hops.

    In each iteration, every task relaxes its local edges to convergence and the minimum distance per node is kept.
    Edges into settled nodes are dropped, and unreachable components are pruned if the search runs long. A graph's long
    tail therefore ends up in few tasks and needs few iterations. The search stops when no edge can be relaxed.
    """
    distances = materialize(sources.selectExpr("node", "0L AS distance"))
    max_settled_distance = 0
    for iteration in count(1):
        active_edges = with_endpoint_values(
            edges.select("src", "dst"), distances, "distance"
        ).filter(f"dst_distance IS NULL OR dst_distance > {max_settled_distance}")
        edges, metrics = materialize_with_metrics(
            active_edges.hint("rebalance"),
            shortest=f"min(if(src_distance + 1 < coalesce(dst_distance, {_UNREACHED}), src_distance + 1, NULL))",
        )
        if metrics["shortest"] is None:
            break
        updates = edges.mapInArrow(
            _compute_local_distances, "node string, distance bigint"
        )
        distances = materialize(
            distances.union(updates)
            .groupBy("node")
            .agg(F.min("distance").alias("distance"))
        )
        max_settled_distance = metrics["shortest"] + 1
        if iteration == _PASSES_BEFORE_PRUNING:
            edges = _filter_reached_components(edges)
    return distances


def _filter_reached_components(edges: DataFrame) -> DataFrame:
    """Keep only the edges in components that the search has reached."""
    components = materialize(
        connected_components(edges).selectExpr("node AS src", "first_node AS component")
    )
    labelled_edges = join_skewed(edges, components, ["src"])
    reached_components = (
        labelled_edges.filter("src_distance IS NOT NULL").select("component").distinct()
    )
    return join_skewed(labelled_edges, reached_components, ["component"])


def _compute_local_distances(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_edge_blocks(batches):
        nodes, src, dst = index_nodes(block)
        initial_distances = np.full(len(nodes), _UNREACHED)
        initial_distances[src] = block["src_distance"].fill_null(_UNREACHED).to_numpy()
        initial_distances[dst] = block["dst_distance"].fill_null(_UNREACHED).to_numpy()
        distances = _relax_edges(initial_distances.copy(), src, dst)
        improved = np.flatnonzero(distances < initial_distances)
        yield pa.record_batch(
            {"node": nodes.take(improved), "distance": distances[improved]}
        )


def _relax_edges(distances: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Relax edges until the distances converge, visiting only the outgoing edges of updated nodes."""
    by_source = src.argsort()
    src, dst = src[by_source], dst[by_source]
    offsets = np.searchsorted(src, np.arange(len(distances) + 1))
    frontier = np.flatnonzero(distances < _UNREACHED)
    while frontier.size:
        degree = offsets[frontier + 1] - offsets[frontier]
        out_edges = np.repeat(
            offsets[frontier + 1] - degree.cumsum(), degree
        ) + np.arange(degree.sum())
        relaxable = out_edges[distances[src[out_edges]] + 1 < distances[dst[out_edges]]]
        np.minimum.at(distances, dst[relaxable], distances[src[relaxable]] + 1)
        frontier = np.unique(dst[relaxable])
    return distances
