"""Exact Jaccard similarity join on word shingles, using size-banded tiles and bitmap signatures.

Identical texts collapse to one node. Each text is assigned to a *cell*, a block keyed by neighbourhood and size band,
wherever it could have a match, and cells are split into *tiles* of bounded size. Within a tile, popcounts of hashed
bitmaps give an upper bound on each overlap (Sandes, Teodoro and Melo, 2020), and sorted arrays are intersected only if
that bound meets the threshold. Candidates are never sampled or capped; shingles are compared by their 64-bit hashes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmill.llm.arrays import Ragged
from trackmill.llm.shingles import Similarity, build_shingle_profiles
from trackmill.llm.texts import sanitized_text
from trackmill.operators.graph.components import component_labels
from trackmill.operators.joins import join_skewed
from trackmill.workspace import keeps_only_result, materialize, materialize_with_metrics

TILE_SIDE = 512
TILE_SIDE_SHINGLES = 1 << 20

_BITS_PER_SHINGLE = 4
_CELL_KEYS = ["neighbourhood", "band"]
_EDGE_SCHEMA = "src binary, dst binary, n_common bigint, n_union bigint"


class _JoinInputs(NamedTuple):
    members: DataFrame
    sets: DataFrame
    seats: DataFrame
    has_split_cells: bool


def text_id() -> Column:
    """Return a content hash shared by identical texts: the first 128 bits of the SHA-256 of ``text``."""
    return F.unhex(F.substring(F.sha2(sanitized_text(), 256), 1, 32))


def similar_texts(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return all similar pairs of distinct texts: ``src`` < ``dst``, with shingle counts ``n_common`` and ``n_union``.

    ``src`` and ``dst`` are :func:`text_id` values, which can be used to join back to the documents.
    """
    inputs = _prepare_join_inputs(docs, similarity)
    assignments = inputs.seats.withColumns(
        {"label": F.col("text_id"), "probes": F.lit(True), "n_probes": F.col("n_seats")}
    )
    return _compute_edges(
        _build_cross_tiles(assignments), inputs.sets, similarity, spanning=False
    ).distinct()


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``text_id``, ``n_shingles`` and ``component_id``, the minimum non-null id in the component.
    Pairs that are already connected are not compared, so the cost of a large group is roughly linear in its size.
    Null and empty texts have no shingles and match nothing. Duplicate rows and ids each produce an output row, and
    edges depend only on the text.
    """
    members, shingle_sets, assignments, has_split_cells = _prepare_join_inputs(
        docs, similarity
    )
    labels = component_labels(
        _compute_edges(
            _build_ring_tiles(assignments), shingle_sets, similarity, spanning=True
        )
    )
    if has_split_cells:
        cross_edges = _compute_edges(
            _build_cross_tiles(_find_unresolved_cells(assignments, labels)),
            shingle_sets,
            similarity,
            spanning=True,
        )
        labels = component_labels(
            cross_edges.select("src", "dst").union(labels.select("node", "label"))
        )

    texts = _with_labels(shingle_sets.select("text_id", "n_shingles"), labels)
    labelled = materialize(
        join_skewed(members.select("doc_id", "text_id"), texts, ["text_id"])
    )
    min_ids = (
        labelled.filter("n_shingles > 0")
        .groupBy("label")
        .agg(F.min("doc_id").alias("first_id"))
    )
    return join_skewed(labelled, min_ids, ["label"], "left").selectExpr(
        "doc_id", "text_id", "n_shingles", "coalesce(first_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate documents, keeping one row with the minimum id per group (see :func:`near_duplicate_groups`).

    If several distinct texts in a group share that id, or the group has only null ids, one row is kept for each.
    """
    representatives = near_duplicate_groups(docs, similarity).filter(
        "doc_id <=> component_id"
    )
    keyed = docs.select(
        F.struct("doc_id", text_id().alias("text_id")).alias("key"),
        F.struct("*").alias("row"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    deduped = keyed.withColumn("repeat_no", row_number).filter("repeat_no = 1")
    return deduped.join(
        representatives.select(F.struct("doc_id", "text_id").alias("key")),
        "key",
        "semi",
    ).select("row.*")


def _prepare_join_inputs(docs: DataFrame, similarity: Similarity) -> _JoinInputs:
    texts = docs.select(
        "doc_id", text_id().alias("text_id"), sanitized_text().alias("text")
    )
    members, corpus_metrics = materialize_with_metrics(
        texts.select("doc_id", "text_id", F.octet_length("text").alias("n_bytes")),
        n_bytes="sum(n_bytes)",
    )
    shingle_sets = materialize(
        build_shingle_profiles(
            texts.drop("doc_id"), corpus_metrics["n_bytes"] or 0, similarity
        )
    )
    assignments, cell_metrics = materialize_with_metrics(
        _assign_cells(shingle_sets, similarity), n_split="count_if(n_seats > side)"
    )
    return _JoinInputs(members, shingle_sets, assignments, cell_metrics["n_split"] > 0)


def _assign_cells(shingle_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign texts to cells so that every similar pair shares one; add cell size ``n_seats`` and tile size ``side``.

    A shingle that occurs in the prefixes of several texts uses their minimum id hash as its neighbourhood key. Near
    duplicates get the same key for most shingles, so they are compared in a few cells instead of once per shingle. Band
    ``b`` holds sets of at least 2^b shingles that are small enough to match a set of fewer than 2^(b+1).
    """
    postings = shingle_sets.select(
        "text_id",
        "n_shingles",
        F.expr("octet_length(shared) div 8 AS n_shared"),
        F.explode("prefix").alias("shingle"),
    )
    neighbourhoods = (
        postings.groupBy("shingle")
        .agg(
            F.min(F.xxhash64("text_id")).alias("neighbourhood"),
            F.count("*").alias("n_texts"),
        )
        .filter("n_texts > 1")
    )
    min_match_size = F.expr(f"(n_shingles * {similarity.min_percent} + 99) div 100")
    assignments = materialize(
        join_skewed(postings, neighbourhoods, ["shingle"])
        .select("neighbourhood", "text_id", "n_shingles", "n_shared")
        .distinct()
        .withColumn(
            "band",
            F.explode(
                F.sequence(_size_band(min_match_size), _size_band(F.col("n_shingles")))
            ),
        )
    )
    cells = assignments.groupBy(*_CELL_KEYS).agg(
        F.count("*").alias("n_seats"), F.min("n_shingles").alias("smallest")
    )
    tile_side = F.expr(
        f"greatest(1, least({TILE_SIDE}, shiftright({TILE_SIDE_SHINGLES}L, band + 1)))"
    )
    return (
        join_skewed(
            assignments,
            cells.filter(
                (F.col("n_seats") > 1)
                & (_size_band(F.col("smallest")) == F.col("band"))
            ),
            _CELL_KEYS,
        )
        .filter(
            similarity.suffices(
                F.col("n_shared"), F.col("n_shingles"), F.col("smallest")
            )
        )
        .select(*_CELL_KEYS, "text_id", "n_seats", tile_side.alias("side"))
    )


def _size_band(n_shingles: Column) -> Column:
    return F.length(F.bin(n_shingles)) - 1


def _assign_slices(count: str) -> tuple[Column, Column]:
    """Hash-partition a cell's ``count`` texts into slices of about ``side``; return the slice count and slice index."""
    n_slices = F.expr(f"({count} + side - 1) div side")
    return n_slices, F.pmod(F.xxhash64(*_CELL_KEYS, "text_id"), n_slices)


def _build_ring_tiles(assignments: DataFrame) -> DataFrame:
    """Build tiles pairing each slice of a cell with itself and the next in a ring. A small cell is a single tile."""
    n_slices, slice_no = _assign_slices("n_seats")
    tiles = F.explode(F.array_distinct(F.array(slice_no, (slice_no + 1) % n_slices)))
    probe_cols = {
        "label": F.col("text_id"),
        "probes": F.lit(True),
        "is_probed": F.lit(True),
    }
    return assignments.withColumn("tile", tiles).withColumns(probe_cols)


def _find_unresolved_cells(assignments: DataFrame, labels: DataFrame) -> DataFrame:
    """Find split cells that still contain several components, and mark texts outside the largest one as probes."""
    labelled = materialize(_with_labels(assignments.filter("n_seats > side"), labels))
    cells = (
        labelled.groupBy(*_CELL_KEYS, "label")
        .count()
        .groupBy(*_CELL_KEYS)
        .agg(
            F.expr("max(struct(count, label)).label AS largest"),
            F.expr("sum(count) - max(count) AS n_probes"),
        )
    )
    return join_skewed(labelled, cells.filter("n_probes > 0"), _CELL_KEYS).withColumn(
        "probes", F.expr("label != largest")
    )


def _build_cross_tiles(assignments: DataFrame) -> DataFrame:
    """Build tiles pairing each slice of a cell's probes with each slice of all its texts."""
    (n_rows, row), (n_columns, column) = _assign_slices("n_probes"), _assign_slices(
        "n_seats"
    )

    def make_tile_entry(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            (row * n_columns + column).alias("tile"), F.lit(is_probe).alias("probes")
        )

    row_tiles = F.transform(
        F.sequence(F.lit(0), n_columns - 1), lambda j: make_tile_entry(row, j, True)
    )
    column_tiles = F.transform(
        F.sequence(F.lit(0), n_rows - 1), lambda i: make_tile_entry(i, column, False)
    )
    tile_entries = F.when(F.col("probes"), F.concat(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    return assignments.select(
        *_CELL_KEYS, "text_id", "label", F.inline(tile_entries)
    ).withColumn("is_probed", ~F.col("probes"))


def _with_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    joined = join_skewed(
        texts, labels.withColumnRenamed("node", "text_id"), ["text_id"], "left"
    )
    return joined.withColumn("label", F.coalesce("label", "text_id"))


def _compute_edges(
    tile_entries: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    spanning: bool,
) -> DataFrame:
    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, similarity, spanning)

    shared_shingles = shingle_sets.filter("octet_length(shared) > 0").select(
        "text_id", "n_shingles", "shared"
    )
    tiles = join_skewed(
        tile_entries.select(
            *_CELL_KEYS, "tile", "text_id", "label", "probes", "is_probed"
        ),
        shared_shingles,
        ["text_id"],
    )
    return tiles.groupBy(*_CELL_KEYS, "tile").applyInArrow(compare, _EDGE_SCHEMA)


def bitmap_signatures(sets: Ragged) -> np.ndarray:
    """Build one bitmap of 64-bit words per set, setting a bit for each hash. The width scales with the largest set."""
    n_bits = 64 * (_BITS_PER_SHINGLE * int(sets.lengths.max()) // 64 + 1)
    bits = np.zeros((sets.n_sequences, n_bits), bool)
    bits[sets.owners(), sets.values % np.uint64(n_bits)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def overlap_bounds(
    signatures: np.ndarray, sizes: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the intersection size of the probe set with each candidate set.

    Every differing signature bit implies at least one element in the symmetric difference.
    """
    n_differing = np.bitwise_count(signatures[candidates] ^ signatures[probe]).sum(
        axis=1, dtype=np.int64
    )
    return np.minimum(
        (sizes[probe] + sizes[candidates] - n_differing) // 2,
        np.minimum(sizes[probe], sizes[candidates]),
    )


def _compare_tile(tile: pa.Table, similarity: Similarity, spanning: bool) -> pa.Table:
    """Return edges from probes to similar candidates with another label. If ``spanning``, edges merge their labels."""
    sizes = tile["n_shingles"].to_numpy()
    shared = Ragged.from_binary(tile["shared"], np.uint64)
    signatures = bitmap_signatures(shared)
    n_shared = shared.lengths
    labels = (
        tile["label"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    text_ids = tile["text_id"].to_pylist()
    is_candidate = np.array(tile["is_probed"])
    edges = []

    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        is_candidate[probe] = False
        candidates = np.flatnonzero(is_candidate & (labels != labels[probe]))
        bounds = overlap_bounds(signatures, n_shared, probe, candidates)
        for candidate in candidates[
            similarity.suffices(bounds, sizes[probe], sizes[candidates])
        ]:
            if labels[candidate] == labels[probe]:
                continue
            n_common = _count_common(shared.sequence(probe), shared.sequence(candidate))
            if similarity.suffices(n_common, sizes[probe], sizes[candidate]):
                endpoints = sorted([text_ids[probe], text_ids[candidate]])
                edges.append(
                    (*endpoints, n_common, sizes[probe] + sizes[candidate] - n_common)
                )
                if spanning:
                    labels[labels == labels[candidate]] = labels[probe]
    fields = {
        "src": pa.binary(),
        "dst": pa.binary(),
        "n_common": pa.int64(),
        "n_union": pa.int64(),
    }
    return pa.Table.from_struct_array(pa.array(edges, pa.struct(fields)))


def _count_common(first: np.ndarray, second: np.ndarray) -> int:
    return np.count_nonzero(
        first.take(first.searchsorted(second), mode="clip") == second
    )
