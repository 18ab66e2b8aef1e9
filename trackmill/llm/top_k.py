"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm (Cao and Wang, 2004).

The dimensions are split into slices. Each slice yields a list of partial scores, and a candidate's full score is the
sum of its entries across the lists.

1. Compute full scores for the top entries of each list. The k-th highest is the cutoff, a lower bound on the true
   k-th highest score.
2. Prune by the cutoff. A candidate that reaches it must score at least ``cutoff / n_lists`` in some list, so only
   those entries are reported. Candidates whose upper bound is below the cutoff are dropped.
3. Compute exact scores for the remaining candidates and rank them.

Queries and candidates are split into blocks, and each pair of blocks forms a tile, so neither side has to fit on one
machine. Partial scores stay local to the tile's task: only cutoffs and the top rows per query and tile are shuffled.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.llm.arrays import Ragged, positions_in_sequences
from trackmill.operators.ranking import top_k
from trackmill.workspace import keeps_only_result, materialize_with_metrics

QUERIES_PER_BLOCK = 4096
CANDIDATES_PER_BLOCK = 16384

_QUERY_BATCH_SIZE = 64
_PAIR_BATCH_SIZE = 4096
# Squared norms below this limit guarantee that all scores and bounds fit in int64.
_MAX_SQUARED_NORM = 2**60
_NO_CUTOFF = -_MAX_SQUARED_NORM
_SCORE_RANGE = (-(2**63), 2**63 - 1)


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    def fit_the_lists(self) -> np.ndarray:
        return np.square(self.matrix, dtype=np.float64).sum(axis=1) < _MAX_SQUARED_NORM

    def only(self, mask: np.ndarray) -> "_Vectors":
        return _Vectors(self.ids[mask], self.matrix[mask])


# Maps a query batch's partial score lists and its rows in the tile to the flat indices of the pairs to rerank.
_CandidateSelector = Callable[[Iterator[np.ndarray], pa.Table], np.ndarray]


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``. Null and non-finite components become null."""
    scaled = F.transform(embedding, lambda x: scale * x.cast("double"))
    return F.transform(scaled, lambda x: F.when(F.abs(x) < float("inf"), F.floor(x)))


@keeps_only_result
def exact_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, *, n_lists: int = 2
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Self-matches are excluded, and ties go to the smaller id.
    Shorter vectors are zero-padded, and ids are deduplicated by keeping the greatest vector. Rows with a null id,
    vector or component are ignored. Scores are clamped to the int64 range.
    """
    if k < 1 or n_lists < 1:
        raise ValueError("k and the number of lists must be positive")
    queries, n_query_blocks = _assign_blocks(queries, "query_block", QUERIES_PER_BLOCK)
    candidates, n_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", CANDIDATES_PER_BLOCK
    )

    def search_all_tiles(
        query_df: DataFrame, selector: _CandidateSelector
    ) -> DataFrame:
        def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
            return _search_tile(query_rows, candidate_rows, selector, k, n_lists)

        tile_keys = ["query_block", "candidate_block"]
        query_groups = query_df.withColumn(
            "candidate_block", _explode_block_ids(n_candidate_blocks)
        ).groupBy(*tile_keys)
        candidate_groups = candidates.withColumn(
            "query_block", _explode_block_ids(n_query_blocks)
        ).groupBy(*tile_keys)
        matches = query_groups.cogroup(candidate_groups).applyInArrow(
            search, "query_id bigint, vec_id bigint, score bigint"
        )
        return top_k(matches, ["query_id"], "score", "vec_id", k)

    initial_top_k = search_all_tiles(
        queries, lambda lists, _: _select_top_entries(lists, k)
    )
    cutoff_sql = f"greatest(least(score, {_MAX_SQUARED_NORM}), {_NO_CUTOFF})"
    cutoffs = initial_top_k.filter(f"rank_no = {k}").selectExpr(
        "query_id AS vec_id", f"{cutoff_sql} AS cutoff"
    )
    with_cutoffs = queries.join(cutoffs, "vec_id", "left").fillna(
        {"cutoff": _NO_CUTOFF}
    )
    ranked = search_all_tiles(
        with_cutoffs,
        lambda lists, batch: _select_by_cutoff(
            lists, batch["cutoff"].to_numpy(), n_lists
        ),
    )
    return ranked.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_size: int
) -> tuple[DataFrame, int]:
    valid = vectors.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    typed = valid.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    deduplicated, metrics = materialize_with_metrics(
        typed.groupBy("vec_id").agg(F.max("vector").alias("vector")), n_rows="count(*)"
    )
    n_blocks = metrics["n_rows"] // block_size + 1
    return (
        deduplicated.withColumn(block_col, F.pmod(F.hash("vec_id"), n_blocks)),
        n_blocks,
    )


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _select_top_entries(score_lists: Iterator[np.ndarray], k: int) -> np.ndarray:
    """Select the top ``k + 1`` entries of each list. The extra entry allows for a self-match."""
    indices = []
    for scores in score_lists:
        n_queries, n_candidates = scores.shape
        n_skipped = max(n_candidates - k - 1, 0)
        indices.append(
            scores.argpartition(n_skipped)[:, n_skipped:]
            + n_candidates * np.arange(n_queries)[:, None]
        )
    return np.unique(indices)


def _select_by_cutoff(
    score_lists: Iterator[np.ndarray], cutoffs: np.ndarray, n_lists: int
) -> np.ndarray:
    """Select the candidates whose upper bound reaches the cutoff.

    Partial scores below the per-list threshold are bounded by ``threshold - 1``.
    """
    thresholds = -(-cutoffs // n_lists)
    indices, margins = [], []
    for scores in score_lists:
        hits = np.flatnonzero(scores >= thresholds[:, None].astype(scores.dtype))
        indices.append(hits)
        margins.append(
            scores.take(hits).astype(np.int64)
            - (thresholds - 1)[hits // scores.shape[1]]
        )
    unique_indices, inverse = np.unique(np.concatenate(indices), return_inverse=True)
    query_idx = unique_indices // scores.shape[1]
    upper_bounds = n_lists * (thresholds - 1)[query_idx]
    np.add.at(upper_bounds, inverse, np.concatenate(margins))
    return unique_indices[upper_bounds >= cutoffs[query_idx]]


def _search_tile(
    query_rows: pa.Table,
    candidate_rows: pa.Table,
    selector: _CandidateSelector,
    k: int,
    n_lists: int,
) -> pa.Table:
    """Return each query's top matches among the pairs chosen by ``selector`` and those that could overflow int64."""
    results = [np.empty((3, 0), np.int64)]
    if query_rows.num_rows and candidate_rows.num_rows:
        queries, candidates = _build_padded_matrices(query_rows, candidate_rows)
        query_fits = queries.fit_the_lists()
        candidate_fits = candidates.fit_the_lists()
        int64_safe = queries.only(query_fits), candidates.only(candidate_fits)
        if query_fits.any() and candidate_fits.any():
            results += _search_lists(
                *int64_safe, query_rows.filter(query_fits), selector, k, n_lists
            )
        results += _search_arbitrary_precision(queries.only(~query_fits), candidates, k)
        results += _search_arbitrary_precision(
            queries.only(query_fits), candidates.only(~candidate_fits), k
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _search_lists(
    queries: _Vectors,
    candidates: _Vectors,
    query_rows: pa.Table,
    selector: _CandidateSelector,
    k: int,
    n_lists: int,
) -> Iterator[np.ndarray]:
    dtype = _fastest_exact_dtype(queries.matrix, candidates.matrix)
    slices = [
        np.array_split(vectors.matrix.astype(dtype), n_lists, axis=1)
        for vectors in (queries, candidates)
    ]
    for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        indices = selector(
            (left[batch] @ right.T for left, right in zip(*slices)), query_rows[batch]
        )
        query_idx, candidate_idx = np.divmod(indices, len(candidates.ids))
        yield _rerank_exact(queries, candidates, start + query_idx, candidate_idx, k)


def _search_arbitrary_precision(
    queries: _Vectors, candidates: _Vectors, k: int
) -> Iterator[np.ndarray]:
    """Rank all pairs as :func:`_rerank_exact` does, using arbitrary-precision integers to avoid overflow."""
    if not len(queries.ids) or not len(candidates.ids):
        return
    matrix = candidates.matrix.astype(object)
    for query_id, vector in zip(*queries):
        scores = (matrix @ vector.astype(object)).clip(*_SCORE_RANGE).astype(np.int64)
        ranked = np.lexsort((candidates.ids, ~scores))
        top_idx = ranked[candidates.ids[ranked] != query_id][:k]
        yield np.stack(
            [np.full(len(top_idx), query_id), candidates.ids[top_idx], scores[top_idx]]
        )


def _rerank_exact(
    queries: _Vectors,
    candidates: _Vectors,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    k: int,
) -> np.ndarray:
    """Score the given pairs exactly and return query id, candidate id and score for each query's top ``k``."""
    not_self_match = queries.ids[query_idx] != candidates.ids[candidate_idx]
    query_idx = query_idx[not_self_match]
    candidate_idx = candidate_idx[not_self_match]
    scores = np.empty(len(query_idx), np.int64)
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        scores[batch] = np.einsum(
            "ij,ij->i",
            queries.matrix[query_idx[batch]],
            candidates.matrix[candidate_idx[batch]],
        )
    top_idx = np.lexsort((candidates.ids[candidate_idx], -scores, query_idx))[
        positions_in_sequences(np.bincount(query_idx)) < k
    ]
    return np.stack(
        [
            queries.ids[query_idx[top_idx]],
            candidates.ids[candidate_idx[top_idx]],
            scores[top_idx],
        ]
    )


def _build_padded_matrices(*tables: pa.Table) -> Iterator[_Vectors]:
    vectors = [Ragged.from_lists(table["vector"]) for table in tables]
    n_dims = max(ragged.lengths.max() for ragged in vectors)
    for table, ragged in zip(tables, vectors):
        matrix = np.zeros((table.num_rows, n_dims), np.int64)
        matrix[np.arange(n_dims) < ragged.lengths[:, None]] = ragged.values
        yield _Vectors(table["vec_id"].to_numpy(), matrix)


def _fastest_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that computes the inner products exactly.

    Floats multiply much faster than integers and are exact as long as every sum fits in the mantissa.
    """
    score_bound = np.prod(
        [
            max(np.linalg.norm(matrix, axis=1).max(), 1)
            for matrix in (queries, candidates)
        ]
    )
    return (
        np.float32
        if score_bound < 2**23
        else np.float64 if score_bound < 2**52 else np.int64
    )
