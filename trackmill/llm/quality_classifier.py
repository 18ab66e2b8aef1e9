"""Score text quality with a byte-level convolutional network over the full text.

Each text is split into overlapping chunks. Each chunk passes through a convolution, max pooling and a hidden layer.
The hidden activations are then mean- and max-pooled across chunks to predict the document's probability.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from trackmill.llm.arrays import Ragged, lengths_to_offsets, positions_in_sequences
from trackmill.llm.labelled import Adam, Examples, sample_examples
from trackmill.llm.texts import map_text_slices

CHUNK_BYTES = 96
CHUNK_STRIDE = 84
FILTER_WIDTH = 4
N_FILTERS = 32
N_HIDDEN = 24

_N_WINDOWS = CHUNK_BYTES - FILTER_WIDTH + 1
# UTF-8 never uses this byte.
_PADDING_BYTE = 0xFF
# Sized so that a batch's feature maps fit in the CPU cache.
_CHUNKS_PER_BATCH = 32
_BATCH_PER_LABEL = 8
_FILTER_LEARNING_RATE = 0.05
_LAYER_LEARNING_RATE = 0.01


class _Activations(NamedTuple):
    pooled: np.ndarray
    hidden: np.ndarray
    summary: np.ndarray
    probability: np.ndarray


@dataclass(frozen=True)
class ByteNetwork:
    """Network parameters. ``filters[offset, byte]`` holds each filter's weight for that byte at that window offset."""

    filters: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network with random weights and a zeroed output layer, so that every text scores 0.5."""
        return cls(
            0.1 * rng.standard_normal((FILTER_WIDTH, 256, N_FILTERS), np.float32),
            N_FILTERS**-0.5 * rng.standard_normal((N_FILTERS, N_HIDDEN), np.float32),
            np.zeros(N_HIDDEN, np.float32),
            np.zeros(2 * N_HIDDEN, np.float32),
            np.zeros(1, np.float32),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.filters,
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]

    def probabilities(self, chunks: Ragged) -> np.ndarray:
        """Return the probability of label 1 for each chunked text."""
        return self._forward(chunks).probability

    def gradients(self, chunks: Ragged, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each array in :attr:`weights`."""
        argmax = np.zeros((len(chunks.values), N_FILTERS), np.intp)
        pooled, hidden, summary, probability = self._forward(chunks, argmax)
        text_idx = chunks.owners()

        d_logit = (probability - labels) / len(labels)
        d_mean, d_max = np.split(np.outer(d_logit, self.output_weights), 2, axis=1)
        is_max = hidden == summary[text_idx, N_HIDDEN:]
        d_hidden = (d_mean / chunks.lengths[:, None])[text_idx] + is_max * (
            d_max / chunks.sums(is_max)
        )[text_idx]
        d_hidden *= 1 - hidden**2
        d_pooled = d_hidden @ self.hidden_weights.T

        d_filters = np.empty_like(self.filters)
        for offset in range(FILTER_WIDTH):
            argmax_bytes = np.take_along_axis(
                chunks.values, argmax + offset, axis=1
            ).astype(np.intp)
            flat_idx = (argmax_bytes * N_FILTERS + np.arange(N_FILTERS)).ravel()
            d_filters[offset] = np.bincount(
                flat_idx, d_pooled.ravel(), 256 * N_FILTERS
            ).reshape(256, N_FILTERS)
        return [
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(0),
            summary.T @ d_logit,
            d_logit.sum(keepdims=True),
        ]

    def _forward(
        self, chunks: Ragged, argmax: np.ndarray | None = None
    ) -> _Activations:
        pooled = self._convolve_and_pool(chunks.values, argmax)
        hidden = np.tanh(pooled @ self.hidden_weights + self.hidden_bias)
        mean = chunks.sums(hidden) / chunks.lengths[:, None]
        maximum = np.maximum.reduceat(hidden, chunks.offsets[:-1])
        summary = np.hstack([mean, maximum])
        logit = summary @ self.output_weights + self.output_bias
        return _Activations(pooled, hidden, summary, np.exp(-np.logaddexp(0, -logit)))

    def _convolve_and_pool(
        self, chunks: np.ndarray, argmax: np.ndarray | None
    ) -> np.ndarray:
        """Convolve and max-pool each chunk. If given, ``argmax`` is filled with the window index of each maximum."""
        pooled = np.empty((len(chunks), N_FILTERS))
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            bytes_by_position = chunks[batch].T.astype(np.intp, order="C")
            feature_maps = self.filters[0].take(bytes_by_position[:_N_WINDOWS], axis=0)
            for offset in range(1, FILTER_WIDTH):
                feature_maps += self.filters[offset].take(
                    bytes_by_position[offset : offset + _N_WINDOWS], axis=0
                )
            pooled[batch] = maxima = feature_maps.max(axis=0)
            if argmax is not None:
                window_idx, flat_idx = np.divmod(
                    np.flatnonzero(feature_maps == maxima), maxima.size
                )
                argmax[batch].put(flat_idx, window_idx)
        return pooled


def split_into_chunks(texts: Ragged) -> Ragged:
    """Split each text into overlapping chunks, one row of bytes per chunk.

    The last chunk is aligned to the end of the text, so only texts shorter than one chunk are padded.
    """
    last_starts = np.maximum(texts.lengths - CHUNK_BYTES, 0)
    counts = -(-last_starts // CHUNK_STRIDE) + 1
    starts = np.minimum(
        positions_in_sequences(counts) * CHUNK_STRIDE, np.repeat(last_starts, counts)
    )
    windows = sliding_window_view(np.pad(texts.values, (0, CHUNK_BYTES)), CHUNK_BYTES)
    chunks = windows[starts + np.repeat(texts.offsets[:-1], counts)]
    chunks[np.arange(CHUNK_BYTES) >= np.repeat(texts.lengths, counts)[:, None]] = (
        _PADDING_BYTE
    )
    return Ragged(chunks, lengths_to_offsets(counts))


def train_network(
    examples: Examples, n_steps: int, chunks_per_step: int, seed: int = 0
) -> ByteNetwork:
    """Train all layers by backpropagation on mini-batches, sampling up to ``chunks_per_step`` chunks per text."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    chunks = split_into_chunks(Ragged.from_binary(examples.texts))
    optimizer = Adam(
        network.weights, [_FILTER_LEARNING_RATE] + 4 * [_LAYER_LEARNING_RATE], n_steps
    )
    for batch in examples.balanced_batches(n_steps, _BATCH_PER_LABEL, rng):
        sampled = [
            (
                text_chunks
                if len(text_chunks) <= chunks_per_step
                else rng.choice(text_chunks, chunks_per_step, replace=False)
            )
            for text_chunks in map(chunks.sequence, batch)
        ]
        batch_chunks = Ragged(
            np.concatenate(sampled),
            lengths_to_offsets([len(text_chunks) for text_chunks in sampled]),
        )
        optimizer.step(network.gradients(batch_chunks, examples.labels[batch]))
    return network


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_per_label: int = 2_000,
    max_bytes: int = 24 << 20,
    n_steps: int = 400,
    chunks_per_step: int = 512,
) -> ByteNetwork:
    """Train on the documents that ``labels`` (``doc_id``, ``label``) marks as high (1) or low (0) quality.

    ``max_per_label`` and ``max_bytes`` limit the sample size; see :func:`sample_examples`. For a text with more than
    ``chunks_per_step`` chunks, each training step resamples that many; scoring always uses every chunk. Both classes
    have equal weight regardless of class imbalance. With no labelled documents, the model scores every text 0.5.
    """
    return train_network(
        sample_examples(docs, labels, max_per_label, max_bytes),
        n_steps,
        chunks_per_step,
    )


def quality(model: ByteNetwork) -> Column:
    """Return the probability that the full ``text`` is high quality.

    Rows are scored independently, without a shuffle. A null or empty text is scored as one chunk of padding.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(split_into_chunks(Ragged.from_binary(texts)))
        )

    return map_text_slices(lambda slices: map(score, slices), "double")
