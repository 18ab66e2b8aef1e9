"""A fastText-style bag-of-subwords toxicity classifier (Joulin, Grave, Bojanowski and Mikolov, 2017).

The embeddings of each word's hashed character n-grams are averaged over the text and fed to a linear softmax layer.
The embeddings and the output layer are trained jointly. The model generalizes to unseen misspellings because they
share most of their n-grams with the intended word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from trackmill.llm.arrays import (
    Ragged,
    extend_hashes,
    lengths_to_offsets,
    positions_in_sequences,
)
from trackmill.llm.labelled import Adam, Examples, sample_examples
from trackmill.llm.texts import map_text_slices, iter_text_slices, split_words

NGRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 20
N_DIMENSIONS = 8

_WORD_BYTES_PER_BATCH = 1 << 18
# A predictive n-gram makes up only about 0.1% of a text, so its embedding must grow large to affect the mean.
_EMBEDDING_LEARNING_RATE = 10.0
_OUTPUT_LEARNING_RATE = 0.02
_BIAS_LEARNING_RATE = 0.05
_STANDARD_ERRORS = 2.5
_MIN_LOG_RATIO = 0.3


@dataclass(frozen=True)
class SubwordModel:
    """Model parameters: one embedding per n-gram hash bucket, plus the softmax weights and bias for labels 0 and 1."""

    embeddings: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray


def hash_subwords(words: pa.Array) -> Ragged:
    """Return the hash buckets of each word's character n-grams. Words are padded with spaces to mark boundaries."""
    buckets = [np.empty(0, np.int32)]
    counts = [np.empty(0, np.int64)]
    for batch in iter_text_slices([words.cast(pa.string())], _WORD_BYTES_PER_BATCH):
        padded = pc.binary_join_element_wise("", batch, "", " ")
        lengths = pc.utf8_length(padded).to_numpy()
        joined = Ragged.from_binary(padded).values.tobytes().decode() + " " * max(
            NGRAM_SIZES
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        n_remaining = np.repeat(lengths, lengths) - positions_in_sequences(lengths)

        hashes = np.zeros(len(n_remaining), np.uint64)
        buckets_by_size = []
        for size in range(1, max(NGRAM_SIZES) + 1):
            hashes = extend_hashes(hashes, code_points[size - 1 :][: len(hashes)])
            if size in NGRAM_SIZES:
                buckets_by_size.append(
                    (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
                )
        buckets.append(
            np.stack(buckets_by_size, axis=1)[n_remaining[:, None] >= NGRAM_SIZES]
        )
        counts.append(sum(np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES))
    return Ragged(np.concatenate(buckets), lengths_to_offsets(np.concatenate(counts)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def train_subword_model(
    examples: Examples, n_steps: int, seed: int = 0
) -> SubwordModel:
    """Train the embeddings and the output layer jointly, minimizing cross-entropy with full-batch Adam.

    Each embedding's learning rate scales with the evidence that its n-grams indicate toxic text. With a uniform rate,
    the model could memorize the labels from the many n-grams that occur in only one text.
    """
    embeddings = np.zeros((1 << BUCKET_BITS, N_DIMENSIONS), np.float32)
    weights = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((N_DIMENSIONS, 2))
    ).Q
    bias = np.zeros(2)
    if not len(examples.labels):
        return SubwordModel(embeddings, weights, bias)

    vocabulary, words = split_words(pc.utf8_lower(examples.texts))
    # Arrow's memory pool would otherwise retain several times the sample size, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    subwords = hash_subwords(vocabulary)
    evidence = _label_evidence(words, subwords, examples.labels)
    trainable_buckets = np.flatnonzero(evidence)
    text_idx, buckets, frequencies = _build_ngram_features(
        words, subwords, evidence > 0
    )
    vector_idx = np.searchsorted(trainable_buckets, buckets)

    vectors = np.zeros((len(trainable_buckets), N_DIMENSIONS))
    targets = np.eye(2)[examples.labels]
    sample_weights = 1 / np.bincount(examples.labels)[examples.labels, None]
    vector_rates = (
        _EMBEDDING_LEARNING_RATE * evidence[trainable_buckets, None] / evidence.max()
    )
    optimizer = Adam(
        [vectors, weights, bias],
        [vector_rates, _OUTPUT_LEARNING_RATE, _BIAS_LEARNING_RATE],
        n_steps,
    )
    for _ in range(n_steps):
        logits = (
            _sparse_matmul(
                text_idx, vector_idx, frequencies, vectors @ weights, len(targets)
            )
            + bias
        )
        d_logits = sample_weights * (_softmax(logits) - targets)
        d_bucket_logits = _sparse_matmul(
            vector_idx, text_idx, frequencies, d_logits, len(vectors)
        )
        optimizer.step(
            [
                d_bucket_logits @ weights.T,
                vectors.T @ d_bucket_logits,
                d_logits.sum(axis=0),
            ]
        )
    embeddings[trainable_buckets] = vectors
    return SubwordModel(embeddings, weights, bias)


def _label_evidence(words: Ragged, subwords: Ragged, labels: np.ndarray) -> np.ndarray:
    """Return how far each bucket's toxic-to-clean log frequency ratio exceeds the significance threshold."""
    doc_counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for text_idx, label in enumerate(labels):
        doc_counts[label][subwords.take(words.sequence(text_idx)).values] += 1
    label_totals = doc_counts.sum(axis=1, keepdims=True) + 1
    smoothed = doc_counts * (label_totals.sum() / label_totals) + 1
    std_error = np.sqrt((1 / (doc_counts + 1)).sum(axis=0))
    return np.maximum(
        np.log(smoothed[1] / smoothed[0])
        - _STANDARD_ERRORS * std_error
        - _MIN_LOG_RATIO,
        0,
    )


def _build_ngram_features(
    words: Ragged, subwords: Ragged, bucket_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (text index, bucket, frequency) features for the buckets selected by ``bucket_mask``.

    Frequencies are relative to all of the text's n-grams, including those that are not selected.
    """
    selected = subwords.filtered(bucket_mask[subwords.values])
    bags = [
        np.unique(selected.take(words.sequence(i)).values, return_counts=True)
        for i in range(words.n_sequences)
    ]
    text_idx = np.repeat(np.arange(len(bags)), [len(buckets) for buckets, _ in bags])
    buckets, counts = map(np.concatenate, zip(*bags))
    return (
        text_idx,
        buckets,
        counts / words.sums(subwords.lengths[words.values])[text_idx],
    )


def _sparse_matmul(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    return np.stack(
        [np.bincount(row_idx, values * vector[col_idx], n_rows) for vector in dense.T],
        axis=1,
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_per_label: int = 2_500,
    max_bytes: int = 24 << 20,
    n_steps: int = 200,
) -> SubwordModel:
    """Train on the documents that ``labels`` (``doc_id``, ``label``) marks as toxic (1) or clean (0).

    ``max_per_label`` and ``max_bytes`` limit the sample size; see :func:`sample_examples`. Both classes get equal
    weight regardless of class imbalance. With no labelled documents, the model scores everything 0.5.
    """
    return train_subword_model(
        sample_examples(docs, labels, max_per_label, max_bytes), n_steps
    )


def toxicity(model: SubwordModel) -> Column:
    """Return the probability that ``text`` as a whole is toxic.

    Rows are scored independently, without a shuffle. Null texts and texts with no words are scored by the bias alone.
    """
    # The output layer is linear, so its logits can be precomputed per bucket and averaged afterwards.
    bucket_logits = model.embeddings @ model.output_weights.astype(np.float32)
    bias = model.output_bias

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_predict_probabilities(texts, bucket_logits, bias))

    return map_text_slices(lambda slices: map(score_batch, slices), "double")


def _predict_probabilities(
    texts: pa.Array, bucket_logits: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    vocabulary, words = split_words(pc.utf8_lower(texts))
    subwords = hash_subwords(vocabulary)
    word_logits = subwords.sums(bucket_logits.take(subwords.values, axis=0))
    n_subwords = np.maximum(words.sums(subwords.lengths[words.values]), 1)
    return _softmax(
        words.sums(word_logits.take(words.values, axis=0)) / n_subwords[:, None] + bias
    )[:, 1]
