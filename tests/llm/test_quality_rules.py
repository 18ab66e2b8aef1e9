"""Test quality rule counts against reference SQL, and rule verdicts on synthetic texts."""

import base64
import random
from importlib import resources

import pytest

from corpus_pipeline import apply_quality_rules
from tests.llm.corpus import TEXT_SCHEMA, generate_prose, run_sql
from tests.support import assert_same_rows, frame, pick, get_query_plan
from trackmill.llm.quality_rules import fit_rules, verdict
from trackmill.llm.queries import quality_verdicts


@pytest.mark.parametrize("name", ["corpus", "sample"])
def test_counts_match_reference_sql(request, name):
    dataset = request.getfixturevalue(name)
    expected = run_sql(
        dataset.folder,
        (resources.files("trackmill.llm") / "base_quality_counts.sql").read_text(),
    )
    verdicts = dataset.run(quality_verdicts)
    assert_same_rows([pick(row, *expected[0]) for row in verdicts], expected)
    assert not any(row["kept"] and row["base_failed"] for row in verdicts)


def test_bands_keep_high_quality_sample_documents(sample):
    high_quality_ids = {row["doc_id"] for row in sample["labels"] if row["quality"]}
    assert all(
        row["kept"] or row["base_failed"]
        for row in sample.run(quality_verdicts)
        if row["doc_id"] in high_quality_ids
    )


def test_bands_reject_most_low_quality_sample_documents_that_pass_base_rule(sample):
    low_quality_ids = {row["doc_id"] for row in sample["labels"] if row["quality"] == 0}
    kept_flags = [
        row["kept"]
        for row in sample.run(quality_verdicts)
        if row["doc_id"] in low_quality_ids and not row["base_failed"]
    ]
    assert sum(kept_flags) < len(kept_flags) / 2


def test_rejects_padded_texts_and_keeps_clean_texts_including_length_outliers(spark):
    clean = [generate_prose(seed, 400 + 2 * seed) for seed in range(200)] + [
        generate_prose(-1, 12),
        generate_prose(-1000, 100_000),
    ]
    # Synthetic low-quality text: symbols appended to each word.
    padded = [
        generate_prose(n_words, n_words).replace(" ", "&&& ")
        for n_words in (400, 450, 500, 20_000)
    ]
    docs_df = frame(spark, list(enumerate(clean + padded)), TEXT_SCHEMA)
    assert sorted(
        row.doc_id for row in apply_quality_rules(spark, docs_df, "").collect()
    ) == list(range(len(clean)))


def test_fitted_thresholds_are_independent_of_duplicates_and_partitioning(spark):
    texts = [generate_prose(seed, 500) for seed in range(60)]
    duplicated_df = frame(
        spark, list(enumerate(texts + 300 * texts[:1])), TEXT_SCHEMA
    ).repartition(7)
    assert fit_rules(duplicated_df) == fit_rules(
        frame(spark, list(enumerate(texts)), TEXT_SCHEMA)
    )


def test_each_rule_reports_expected_reject_reason(spark):
    # Synthetic low-quality text: a numbered template with no repeated word 5-grams, and base64-encoded random bytes.
    templated_text = " ".join(f"row {i} is empty" for i in range(1500))
    noise = base64.encodebytes(random.Random(0).randbytes(20_000)).decode()
    cases = [(generate_prose(n, n), None) for n in (12, 100, 1000, 100_000)] + [
        (None, "too_short"),
        (generate_prose(1, 50) + " " + generate_prose(1, 50), "repeated_words"),
        (templated_text, "repetitive"),
        (noise, "incompressible"),
        (templated_text + noise, "odd_chunks"),
    ]
    docs_df = frame(
        spark, [(i, text) for i, (text, _) in enumerate(cases)], TEXT_SCHEMA
    )
    reasons = docs_df.select("doc_id", verdict()["reject_reason"]).collect()
    assert [reason for _, reason in sorted(reasons)] == [reason for _, reason in cases]


def test_detects_contiguous_and_scattered_blobs_in_long_clean_text(spark):
    # Synthetic low-quality text: base64-encoded random bytes.
    clean = generate_prose(5, 8000)
    blob = base64.b64encode(random.Random(0).randbytes(9 * 1536)).decode()
    scattered = "".join(
        clean[2 * i : 2 * i + 4096] + blob[i : i + 2048]
        for i in range(0, len(blob), 2048)
    )
    cases = [
        (clean[:16_384] + blob + clean[16_384:32_768], 9, "odd_chunks"),
        (clean[:40_960] + blob[:6144], 3, "odd_chunks"),
        (blob[:2048] + clean, 1, None),
        (scattered, 1, "odd_chunks"),
        (clean, 0, None),
    ]
    docs_df = frame(
        spark, [(i, text) for i, (text, *_) in enumerate(cases)], TEXT_SCHEMA
    ).coalesce(1)
    verdicts = sorted(docs_df.select("doc_id", verdict()).collect())
    assert [result.reject_reason for _, result in verdicts] == [
        reason for *_, reason in cases
    ]
    assert [result.longest_odd_run for _, result in verdicts] == [
        run_length for _, run_length, _ in cases
    ]


def test_quality_verdicts_run_in_single_pass_without_shuffle(spark, empty_corpus):
    verdicts_df = quality_verdicts(spark, str(empty_corpus.folder))
    assert (
        "Exchange" not in get_query_plan(verdicts_df)
        and get_query_plan(verdicts_df).count(") ArrowEvalPython") == 1
    )
    assert verdicts_df.collect() == []
