"""Test source mix targets against exact fractions, and training order against the weight schedule integrals."""

from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpus import extract_words
from tests.support import assert_same_rows, frame, collect_rows, session_settings
from trackmill.llm.mixing import mix_sources, plan_mix
from trackmill.llm.queries import curriculum_mix

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.mark.parametrize("name", ["corpus", "sample"])
def test_sampled_size_is_close_to_target_for_each_source(request, name):
    dataset = request.getfixturevalue(name)
    docs = {doc["doc_id"]: doc for doc in dataset["documents"]}
    mixed = dataset.run(curriculum_mix)
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in mixed:
        doc = docs.pop(row["doc_id"])
        assert (row["size"], row["source"]) == (
            len(extract_words(doc["text"])),
            doc["source"],
        )
        assert row["taken"] in [n * row["size"] for n in range(4)]
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    assert not docs
    targets = reference_targets(sizes)
    for row in mixed:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )
    assert (
        sorted(
            abs(sampled_sizes[source] / target - 1)
            for source, target in targets.items()
        )[len(targets) // 2]
        < 0.01
    )


def test_mix_is_independent_of_shuffle_partition_count(corpus):
    expected = corpus.run(curriculum_mix)
    with session_settings(corpus.spark, {"spark.sql.shuffle.partitions": "7"}):
        assert_same_rows(corpus.run(curriculum_mix), expected)


def test_cumulative_source_counts_match_schedule_integrals(spark):
    docs_df = frame(
        spark,
        [(i, "one two", "ab"[i % 2], "old") for i in range(400)],
        DOCUMENT_SCHEMA + ", position string",
    )
    schedules_df = frame(
        spark, [("a", [2.0, 1.0, 0.0]), ("b", [0.0, 2.0])], SCHEDULE_SCHEMA
    )
    mixed = collect_rows(mix_sources(docs_df, schedules_df, position_column="position"))
    assert sorted(row["doc_id"] for row in mixed) == list(range(400))
    assert [row["position"] for row in mixed] == sorted(
        row["position"] for row in mixed
    )
    for progress in (0.1, 0.3, 0.5, 0.8):
        counts = Counter(row["source"] for row in mixed if row["position"] <= progress)
        assert (counts["a"], counts["b"]) == pytest.approx(
            (200 * (2 * progress - progress**2), 200 * progress**2), abs=0.51
        )


def test_mix_handles_edge_case_rows_and_schedules(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c d e f", "late"),
        (2, None, "late"),
    ]
    rows += [(3, "g " * 50, "unlisted"), (4, "h", "unweighted")]
    docs_df = frame(
        spark, [(*row, 0) for row in rows], DOCUMENT_SCHEMA + ", row_key int"
    )
    weights = {None: [1.0], "late": [0.0, None, 4.0], "unweighted": [], "absent": [9.0]}
    schedules_df = frame(spark, list(weights.items()), SCHEDULE_SCHEMA)
    mixed = collect_rows(mix_sources(docs_df, schedules_df, position_column="at"))
    assert Counter(row["doc_id"] for row in mixed) == {1: 6, None: 3}
    assert all(row["at"] > 0.5 for row in mixed if row["source"] == "late") and {
        row["row_key"] for row in mixed
    } == {0}
    assert all(
        row["positions"] == []
        for row in collect_rows(plan_mix(docs_df, schedules_df, budget_share=0))
    )


def test_empty_corpus_yields_empty_mix(empty_corpus):
    assert empty_corpus.run(curriculum_mix) == []
