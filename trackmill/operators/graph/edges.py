"""Shared helpers for the graph algorithms."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.operators.joins import join_skewed

EDGES_PER_BLOCK = 1_000_000


def iter_edge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition's edges in blocks of bounded size."""
    block, n_edges = [], 0
    for batch in batches:
        block.append(batch)
        n_edges += batch.num_rows
        if n_edges >= EDGES_PER_BLOCK:
            yield pa.Table.from_batches(block)
            block, n_edges = [], 0
    if n_edges:
        yield pa.Table.from_batches(block)


def index_nodes(block: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode a block's endpoints, returning the distinct nodes and the ``src`` and ``dst`` indices."""
    endpoints = pa.concat_arrays(
        block["src"].chunks + block["dst"].chunks
    ).dictionary_encode()
    src, dst = np.split(endpoints.indices.to_numpy(), 2)
    return endpoints.dictionary, src, dst


def with_endpoint_values(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Add ``src_<column>`` and ``dst_<column>`` by joining each endpoint on ``node``. Unmatched endpoints get null."""
    for endpoint in ("src", "dst"):
        edges = join_skewed(
            edges,
            nodes.selectExpr(f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"),
            [endpoint],
            "left",
        )
    return edges


def resolve_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Compose ``(node, label)`` mappings, where each level remaps some of the previous level's labels."""
    labels = levels[-1]
    for level in reversed(levels[:-1]):
        label_mapping = labels.selectExpr("node AS label", "label AS later_label")
        labels = join_skewed(level, label_mapping, ["label"], "left").selectExpr(
            "node", "coalesce(later_label, label) AS label"
        )
    return labels


def assign_group_representatives(labels: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node (``first_node``) and node count (``n_nodes``) of its label group."""
    groups = labels.groupBy("label").agg(
        F.min("node").alias("first_node"), F.count("*").alias("n_nodes")
    )
    return join_skewed(labels, groups, ["label"]).select(
        "node", "first_node", "n_nodes"
    )
