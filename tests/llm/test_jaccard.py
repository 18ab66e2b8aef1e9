"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    TEXT_SCHEMA,
    lowercase_ascii,
    generate_prose,
    replace_words,
    extract_words,
)
from tests.support import assert_same_rows, frame, collect_rows
from trackmill.llm import jaccard, shingles
from trackmill.llm.arrays import Ragged, lengths_to_offsets
from trackmill.llm.jaccard import (
    bitmap_signatures,
    drop_near_duplicates,
    near_duplicate_groups,
    overlap_bounds,
)
from trackmill.llm.queries import jaccard_components
from trackmill.llm.shingles import Similarity


def build_shingle_set(text, n_words=5):
    words = extract_words(lowercase_ascii(text))
    return (
        {tuple(words[i : i + n_words]) for i in range(max(len(words) - n_words + 1, 1))}
        if words
        else set()
    )


def reference_edges(shingle_sets, min_percent=75):
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if not left.isdisjoint(right) and 100 * len(left & right) >= min_percent * len(
            left | right
        ):
            yield i, j


def reference_components(docs):
    shingle_sets = [build_shingle_set(text) for _, text in docs]
    component_ids = [doc_id for doc_id, _ in docs]
    for i, j in reference_edges(shingle_sets):
        min_id, max_id = sorted((component_ids[i], component_ids[j]))
        component_ids = [
            min_id if label == max_id else label for label in component_ids
        ]
    for (doc_id, _), shingle_set, component_id in zip(
        docs, shingle_sets, component_ids
    ):
        yield {
            "doc_id": doc_id,
            "n_shingles": len(shingle_set),
            "component_id": component_id,
        }


def build_near_duplicate_docs():
    """Build edited, truncated copies near the threshold and a size band boundary, plus texts sharing a passage."""
    rng, texts = random.Random(0), []
    for seed, n_words in enumerate([20, 70, 135]):
        for copy_index in range(40):
            edits = rng.choices(["x", "y", f"z{copy_index}"], k=rng.randint(0, 4))
            edited = replace_words(
                generate_prose(seed, n_words), edits, copy_index // 2
            )
            texts.append(" ".join(edited.split()[rng.randint(0, n_words // 5) :]))
    texts += [
        generate_prose(7, 60) + " " + generate_prose(100 + i, i) for i in range(30)
    ]
    chain_words = generate_prose(9, 200).split()
    return list(
        enumerate(texts + [" ".join(chain_words[i : i + 44]) for i in range(0, 150, 5)])
    )


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SIDE", 4)
    monkeypatch.setattr(shingles, "BLOCK_TEXT_BYTES", 4000)


@pytest.mark.parametrize("name", ["corpus", "sample", "empty_corpus"])
def test_components_match_brute_force(request, name):
    dataset = request.getfixturevalue(name)
    docs = [(doc["doc_id"], doc["text"]) for doc in dataset["documents"]]
    assert_same_rows(dataset.run(jaccard_components), reference_components(docs))


def test_tiling_preserves_connected_components(spark, small_parts):
    groups_df = near_duplicate_groups(
        frame(spark, build_near_duplicate_docs(), TEXT_SCHEMA)
    )
    assert_same_rows(
        groups_df.drop("text_id"), reference_components(build_near_duplicate_docs())
    )


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(2, 40)])
def test_similar_texts_returns_each_distinct_pair_once(spark, small_parts, similarity):
    docs_df = frame(spark, build_near_duplicate_docs(), TEXT_SCHEMA)
    ids, texts = zip(
        *sorted(docs_df.select(jaccard.text_id(), "text").distinct().collect())
    )
    sets = [build_shingle_set(text, similarity.n_words) for text in texts]
    expected = [
        {
            "src": ids[i],
            "dst": ids[j],
            "n_common": len(sets[i] & sets[j]),
            "n_union": len(sets[i] | sets[j]),
        }
        for i, j in reference_edges(sets, similarity.min_percent)
    ]
    assert_same_rows(jaccard.similar_texts(docs_df, similarity), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    three_shingles, four_shingles, five_shingles = (
        "a b c d e f g h i"[:n] for n in (13, 15, 17)
    )
    expected = [
        (1, three_shingles),
        (4, five_shingles.replace("a", "x")),
        (5, ""),
        (6, ""),
        (7, None),
        (None, "alone"),
    ]
    duplicates = [
        (1, three_shingles),
        (2, four_shingles),
        (None, three_shingles.upper()),
    ]
    docs_df = frame(
        spark,
        [(*row, "mine") for row in duplicates + expected],
        TEXT_SCHEMA + ", text_id string",
    )
    assert_same_rows(
        drop_near_duplicates(docs_df),
        [{"doc_id": i, "text": text, "text_id": "mine"} for i, text in expected],
    )


def test_large_near_duplicate_group_forms_one_component(spark):
    base_text = generate_prose(1, 100)
    docs_df = frame(
        spark,
        [(i, replace_words(base_text, [f"w{i}"], i)) for i in range(5000)],
        TEXT_SCHEMA,
    )
    groups = collect_rows(near_duplicate_groups(docs_df))
    assert len(groups) == 5000 and {row["component_id"] for row in groups} == {0}


@given(st.lists(st.sets(st.integers(0, 400), min_size=1), min_size=2, max_size=6))
def test_bitmap_bounds_never_underestimate_overlap(sets):
    packed = Ragged(
        np.array([x for values in sets for x in sorted(values)], np.uint64),
        lengths_to_offsets(list(map(len, sets))),
    )
    bounds = overlap_bounds(
        bitmap_signatures(packed), packed.lengths, 0, np.arange(len(sets))
    )
    assert all(bound >= len(sets[0] & other) for bound, other in zip(bounds, sets))
