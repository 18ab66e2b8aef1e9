"""Test threshold-based top-k search against reference SQL and brute-force pairwise scoring."""

import random

import pytest

from tests.llm.corpus import run_sql
from tests.support import assert_same_rows, frame
from trackmill.llm import top_k
from trackmill.llm.queries import nearest_vectors
from trackmill.llm.top_k import exact_top_k
from trackmill.registry import get_reference_sql

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_score(left, right):
    return max(-(2**63), min(sum(x * y for x, y in zip(left, right)), 2**63 - 1))


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        ranked = sorted(
            (-reference_score(query, candidate), i)
            for i, candidate in candidates
            if i != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -negated_score,
            }


@pytest.mark.parametrize("name", ["corpus", "sample", "empty_corpus"])
def test_nearest_vectors_match_reference_sql(request, name):
    dataset = request.getfixturevalue(name)
    assert_same_rows(
        dataset.run(nearest_vectors),
        run_sql(dataset.folder, get_reference_sql(nearest_vectors)),
    )


@pytest.mark.parametrize(("greatest", "n_lists"), [(2, 3), (10**5, 2), (3 * 10**8, 9)])
def test_tiled_top_k_matches_brute_force_across_magnitudes(
    spark, monkeypatch, greatest, n_lists
):
    monkeypatch.setattr(top_k, "QUERIES_PER_BLOCK", 100)
    monkeypatch.setattr(top_k, "CANDIDATES_PER_BLOCK", 120)
    rng = random.Random(greatest)
    rows = [
        (
            i,
            [
                rng.randint(-greatest, greatest)
                for _ in range(rng.choice([0, 3, 7, 7, 7]))
            ],
        )
        for i in range(400)
    ]
    top_k_df = exact_top_k(
        frame(spark, rows[:150], VECTOR_SCHEMA),
        frame(spark, rows, VECTOR_SCHEMA),
        5,
        n_lists=n_lists,
    )
    assert_same_rows(top_k_df, reference_top_k(rows[:150], rows, 5))


def test_top_k_includes_vectors_with_large_norms(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATES_PER_BLOCK", 40)
    rng = random.Random(0)
    magnitudes = [9] * 90 + [2**33] * 6 + [2**62] * 4
    rows = [
        (i, [rng.randint(-magnitude, magnitude) for _ in range(4)])
        for i, magnitude in enumerate(magnitudes)
    ]
    vectors_df = frame(spark, rows, VECTOR_SCHEMA)
    assert_same_rows(
        exact_top_k(vectors_df, vectors_df, 6), reference_top_k(rows, rows, 6)
    )


def test_large_k_returns_all_candidates_and_excludes_invalid_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [-3, -4]), (3, [0, 0]), (6, [2**62, 0])]
    rows = [*valid_rows, valid_rows[1], (None, [1, 1]), (4, None), (5, [1, None])]
    vectors_df = frame(spark, rows, VECTOR_SCHEMA).selectExpr("*", "0 AS cutoff")
    assert_same_rows(
        exact_top_k(vectors_df, vectors_df, 20),
        reference_top_k(valid_rows, valid_rows, 20),
    )
