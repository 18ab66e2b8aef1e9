"""Test the quality and toxicity classifiers for held-out accuracy and against reference implementations."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import TEXT_SCHEMA, generate_prose, replace_words, write_corpus
from tests.support import Tables, assert_same_rows, frame
from trackmill.llm import quality_classifier
from trackmill.llm.arrays import Ragged
from trackmill.llm.labelled import Examples, sample_examples
from trackmill.llm.quality_classifier import (
    ByteNetwork,
    split_into_chunks,
    train_network,
)
from trackmill.llm.queries import quality_scores, toxicity_model, toxicity_scores
from trackmill.llm.toxicity import NGRAM_SIZES, hash_subwords, toxicity

CLASSIFIERS = [
    (quality_scores, "quality", 0, 5, 0.3),
    (toxicity_scores, "toxic", 1, 3, 0.7),
]


def chunk_texts(*texts):
    return split_into_chunks(Ragged.from_binary(pa.array(texts)))


@pytest.mark.parametrize(
    ("query", "label", "fold", "n_folds", "threshold"), CLASSIFIERS
)
def test_predicts_held_out_labels_without_leakage(
    corpus, tmp_path, query, label, fold, n_folds, threshold
):
    predictions = {row["doc_id"]: row for row in corpus.run(query)}
    assert sorted(predictions) == sorted(doc["doc_id"] for doc in corpus["documents"])
    for doc_id, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % n_folds == fold)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    held_out = [
        row
        for row in corpus["labels"]
        if row[label] is not None and predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]]["predicted"] == row[label] for row in held_out]
        )
        >= 0.97
    )

    flipped_labels = [
        row | {label: 1 - row[label]} if row in held_out else row
        for row in corpus["labels"]
    ]
    modified_docs = [
        doc | {"source": "other", "lang": "other"}
        for doc in reversed(corpus["documents"])
    ]
    modified_corpus = Tables(
        corpus.spark,
        write_corpus(tmp_path, {"documents": modified_docs, "labels": flipped_labels}),
    )
    assert_same_rows(modified_corpus.run(query), predictions.values())


@pytest.mark.parametrize(
    ("query", "label"), [classifier[:2] for classifier in CLASSIFIERS]
)
def test_held_out_accuracy_on_sample_data(sample, query, label):
    predicted = {
        row["doc_id"]: row["predicted"] for row in sample.run(query) if row["held_out"]
    }
    is_correct = [
        predicted[row["doc_id"]] == row[label]
        for row in sample["labels"]
        if row["doc_id"] in predicted
    ]
    assert np.mean(is_correct) > 0.9


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_scores_default_to_half_without_labels(spark, empty_corpus, tmp_path, query):
    assert empty_corpus.run(query) == []
    docs = [{"doc_id": None, "text": "a"}, {"doc_id": 1}, {"doc_id": 1}]
    assert [
        row["score"]
        for row in Tables(spark, write_corpus(tmp_path, {"documents": docs})).run(query)
    ] == [0.5] * 3


def test_sampling_respects_limits_without_truncating_text(spark):
    docs = frame(
        spark,
        [(i, "x" * (1000 if i == 3 else 10)) for i in range(40)]
        + [(1, "y" * 10), (None, "z")],
        TEXT_SCHEMA,
    )
    labels = frame(
        spark,
        [(i, int(i < 4)) for i in range(60)] + [(0, None), (None, 1)],
        "doc_id bigint, label int",
    )
    assert np.bincount(sample_examples(docs, labels, 5, 10_000).labels).tolist() == [
        5,
        4,
    ]
    assert [
        len(text) for text in sample_examples(docs, labels, 5, 65).texts.to_pylist()
    ] == [10] * 6


@pytest.mark.parametrize("length", [0, 3, 96, 97, 180, 181, 1000])
def test_chunks_cover_every_sliding_window(length):
    text = generate_prose(1, 400)[:length]
    width = quality_classifier.FILTER_WIDTH
    chunks = [
        chunk.tobytes() for chunk in chunk_texts("before", text, "after").sequence(1)
    ]
    assert all(chunk.rstrip(b"\xff") in text.encode() for chunk in chunks)
    assert all(
        any(text[i : i + width].encode() in chunk for chunk in chunks)
        for i in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(
            0.2 * rng.standard_normal(w.shape)
            for w in ByteNetwork.untrained(rng).weights
        )
    )
    chunks = chunk_texts(generate_prose(1, 60), "", "ab " * 100)
    labels = np.array([1, 0, 0])

    def compute_loss(directions, step):
        perturbed = ByteNetwork(
            *(
                weights + step * direction
                for weights, direction in zip(network.weights, directions)
            )
        )
        return -np.log(np.abs(1 - labels - perturbed.probabilities(chunks))).mean()

    for layer, gradient in enumerate(network.gradients(chunks, labels)):
        directions = [
            rng.standard_normal(w.shape) * (i == layer)
            for i, w in enumerate(network.weights)
        ]
        finite_difference = (
            compute_loss(directions, 1e-7) - compute_loss(directions, -1e-7)
        ) / 2e-7
        assert (gradient * directions[layer]).sum() == pytest.approx(
            finite_difference, rel=1e-4
        )


def test_low_quality_suffix_lowers_long_text_score():
    texts = [
        generate_prose(i, 30) + (" | x" * 40 if i % 2 else "") for i in range(40)
    ] + [generate_prose(40, 50_000)]
    network = train_network(
        Examples(pa.array(texts), 1 - np.arange(41) % 2), n_steps=60, chunks_per_step=2
    )
    clean_score, noisy_score = network.probabilities(
        chunk_texts(generate_prose(0, 20_000), generate_prose(0, 20_000) + " | x" * 40)
    )
    assert noisy_score < clean_score - 0.01


def test_hash_bucket_overlap_matches_character_ngram_overlap():
    words = ["straße", "strasse", "a", "日本語", "日本"]
    buckets = hash_subwords(pa.array(words))
    ngrams = [
        {f" {word} "[i : i + n] for n in NGRAM_SIZES for i in range(len(word) + 3 - n)}
        for word in words
    ]
    for i, j in np.ndindex(len(words), len(words)):
        assert len(set(buckets.sequence(i)) & set(buckets.sequence(j))) == len(
            ngrams[i] & ngrams[j]
        )


def test_detects_unseen_misspellings_of_toxic_words(corpus):
    clean = generate_prose(999, 60)
    misspelled = replace_words(clean, ["Blokhead!", "nincompooop", "dunderpat3"], 0)
    docs = frame(corpus.spark, [(1, clean), (2, misspelled)], TEXT_SCHEMA)
    scores = dict(
        docs.select(
            "doc_id", toxicity(toxicity_model(corpus.spark, str(corpus.folder)))
        ).collect()
    )
    assert scores[1] < 0.3 and scores[2] > 0.7
