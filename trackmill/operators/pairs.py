"""Pairwise operations on array columns: Cartesian products and set overlap."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.operators.ordered import get_shuffle_partitions
from trackmill.workspace import materialize

TILE_SIDE = 256


def explode_pairs(df: DataFrame, left: str, right: str) -> DataFrame:
    """Explode two array columns into their Cartesian product, with one row per pair of elements.

    Small arrays are exploded without a shuffle. Large ones are first split into tiles and repartitioned, so that no
    input row makes a single task emit more than one tile at a time.
    """
    is_small = f"bigint(size({left})) * size({right}) <= {TILE_SIDE**2}"
    tiles = df.filter(f"NOT ({is_small})")
    for column in (left, right):
        chunks = f"transform(sequence(1, size({column}), {TILE_SIDE}), start -> slice({column}, start, {TILE_SIDE}))"
        tiles = tiles.withColumn(column, F.expr(f"explode({chunks})"))
    combined = df.filter(is_small).unionByName(
        tiles.repartition(get_shuffle_partitions(df), *df.columns)
    )
    return combined.withColumn(left, F.explode(left)).withColumn(
        right, F.explode(right)
    )


def compare_sets(items: DataFrame, name: str) -> DataFrame:
    """Compute the pairwise overlap of a few named sets, given one row per item with its sorted set names in ``sets``.

    Returns ``<name>_a`` < ``<name>_b``, ``n_shared``, ``n_only_a``, ``n_only_b`` and ``jaccard`` for every pair,
    including disjoint sets. Items are counted per distinct membership and intersections are computed with one matrix
    product per batch, which avoids generating pairs for each item.
    """
    intersections = materialize(
        items.groupBy("sets")
        .count()
        .mapInArrow(_count_intersections, "a string, b string, n bigint")
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"))
    )
    sizes = intersections.filter("a = b").selectExpr(
        "sort_array(collect_list(struct(a AS name, n))) AS sizes"
    )
    set_pairs = sizes.selectExpr("sizes", "posexplode(sizes) AS (i, first)").selectExpr(
        "first", "explode(slice(sizes, i + 2, size(sizes))) AS second"
    )
    return (
        set_pairs.selectExpr(
            "first.name AS a",
            "second.name AS b",
            "first.n AS size_a",
            "second.n AS size_b",
        )
        .join(intersections, ["a", "b"], "left")
        .fillna({"n": 0})
        .selectExpr(
            f"a AS {name}_a",
            f"b AS {name}_b",
            "n AS n_shared",
            "size_a - n AS n_only_a",
            "size_b - n AS n_only_b",
            "n / (size_a + size_b - n) AS jaccard",
        )
    )


def _count_intersections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = batch["sets"].flatten().dictionary_encode()
        names = encoded.dictionary
        membership = np.zeros((batch.num_rows, len(names)))
        membership[
            batch["sets"].value_parent_indices().to_numpy(), encoded.indices.to_numpy()
        ] = 1
        intersections = (
            (membership.T * batch["count"].to_numpy()) @ membership
        ).astype(np.int64)
        a, b = intersections.nonzero()
        yield pa.record_batch(
            {"a": names.take(a), "b": names.take(b), "n": intersections[a, b]}
        )
