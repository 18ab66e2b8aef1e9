"""A hidden Markov model of symbol sequences, trained by Baum-Welch over a DataFrame (Rabiner, 1989).

Sequences are binary values of packed unsigned 32-bit symbols. Each task vectorizes every time step across sequences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.llm.arrays import (
    Ragged,
    iter_bounded_batches,
    lengths_to_offsets,
    positions_in_sequences,
)

SYMBOL_TYPE = np.dtype("<u4")

_SYMBOLS_PER_BATCH = 1 << 19
# Total pseudocount for smoothing each state's emissions, distributed by overall symbol frequency.
_PRIOR_SYMBOLS = 2_000.0
_INITIAL_SELF_TRANSITION_PROBABILITY = 0.98
_INITIAL_EMISSION_SPREAD = 0.5


class _TimeMajorBatch(NamedTuple):
    """Sequences in time-major order, longest first: ``symbols[bounds[t]:bounds[t + 1]]`` holds time step ``t``."""

    rows: np.ndarray
    symbols: np.ndarray
    bounds: list[int]


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities: ``initial[state]``, ``transitions[state, next_state]`` and ``emissions[symbol, state]``."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, sequences: Ragged) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        result = np.zeros(sequences.n_sequences)
        for batch in _iter_time_major_batches(sequences):
            _, scales = self._forward(batch)
            result[batch.rows] = np.bincount(
                positions_in_sequences(np.diff(batch.bounds)),
                np.log10(scales),
                len(batch.rows),
            )
        return result

    def expected_counts(self, sequences: Ragged) -> np.ndarray:
        """Run forward-backward and stack the expected counts: initial states (one row), transitions, then emissions."""
        initial_counts, transition_counts, emission_counts = (
            np.zeros(param.shape)
            for param in (self.initial, self.transitions, self.emissions)
        )
        transitions_t = np.ascontiguousarray(self.transitions.T)
        for batch in _iter_time_major_batches(sequences):
            state_probs, scales = self._forward(batch)
            weighted_beta = self.emissions.take(batch.symbols, axis=0)
            weighted_beta /= scales[:, None]
            next_weighted_beta = weighted_beta[:0]
            for stop, start in pairwise(reversed(batch.bounds)):
                active = slice(start, start + len(next_weighted_beta))
                transition_counts += state_probs[active].T.dot(next_weighted_beta)
                beta = next_weighted_beta.dot(transitions_t)
                state_probs[active] *= beta
                weighted_beta[active] *= beta
                next_weighted_beta = weighted_beta[start:stop]
            initial_counts += state_probs[: len(next_weighted_beta)].sum(axis=0)
            for state, posterior in enumerate(state_probs.T):
                emission_counts[:, state] += np.bincount(
                    batch.symbols, posterior, len(emission_counts)
                )
        return np.vstack(
            [initial_counts, transition_counts * self.transitions, emission_counts]
        )

    def _forward(self, batch: _TimeMajorBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward probabilities at each position, normalized to sum to 1, and their scaling factors."""
        alpha = self.emissions.take(batch.symbols, axis=0)
        scales = np.empty((len(alpha), 1), alpha.dtype)
        ones = np.ones((len(self.initial), 1), alpha.dtype)
        predicted = self.initial[None]
        for start, stop in pairwise(batch.bounds):
            current = alpha[start:stop]
            current *= predicted[: stop - start]
            current /= current.dot(ones, out=scales[start:stop])
            predicted = current.dot(self.transitions)
        return alpha, scales[:, 0]


def train_hmm(
    sequences: DataFrame,
    frequencies: np.ndarray,
    n_states: int,
    n_iterations: int,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Fit an HMM to the ``symbols`` column.

    States start with a high self-transition probability and emissions that randomly perturb the symbol ``frequencies``.
    Every iteration scans all sequences. Tasks emit their expected counts, which Spark sums by matrix row.
    """
    prior = frequencies[:, None] / frequencies.sum()
    perturbed_prior = prior * np.random.default_rng(seed).lognormal(
        0, _INITIAL_EMISSION_SPREAD, (len(prior), n_states)
    )
    self_prob = _INITIAL_SELF_TRANSITION_PROBABILITY
    model = _model_from_counts(
        np.ones(n_states),
        self_prob * np.eye(n_states) + (1 - self_prob) / n_states,
        perturbed_prior,
    )
    for _ in range(n_iterations):
        (initial_counts,), transition_counts, emission_counts = np.split(
            _sum_expected_counts(sequences, model), [1, 1 + n_states]
        )
        model = _model_from_counts(
            initial_counts + 1,
            transition_counts + 1,
            emission_counts + _PRIOR_SYMBOLS * prior,
        )
    return model


def log10_likelihood(symbols: Column | str, model: HiddenMarkovModel) -> Column:
    """Return a column with the exact log10 likelihood of each sequence."""

    def score(sequences: pa.Array) -> pa.Array:
        return pa.array(
            model.log10_likelihoods(Ragged.from_binary(sequences, SYMBOL_TYPE))
        )

    return F.arrow_udf(score, "double")(symbols)


def _model_from_counts(
    initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> HiddenMarkovModel:
    return HiddenMarkovModel(
        initial / initial.sum(),
        transitions / transitions.sum(1, keepdims=True),
        emissions / emissions.sum(0),
    )


def _sum_expected_counts(sequences: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    state_cols = [f"state_{state}" for state in range(len(model.initial))]
    shape = (1 + len(state_cols) + len(model.emissions), len(state_cols))
    # Scaled recursions stay near 1, so single precision is enough for the counts.
    float32_model = HiddenMarkovModel(
        *(param.astype(np.float32) for param in vars(model).values())
    )

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            counts += float32_model.expected_counts(
                Ragged.from_binary(batch["symbols"], SYMBOL_TYPE)
            )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["row_no", *state_cols]
        )

    schema = ", ".join(
        ["row_no bigint", *(f"{col_name} double" for col_name in state_cols)]
    )
    summed = (
        sequences.select("symbols")
        .mapInArrow(accumulate_counts, schema)
        .groupBy("row_no")
        .sum(*state_cols)
        .toArrow()
    )
    row_numbers, *columns = (column.to_numpy() for column in summed.columns)
    totals = np.zeros(shape)
    totals[row_numbers] = np.stack(columns, axis=1)
    return totals


def _iter_time_major_batches(sequences: Ragged) -> Iterator[_TimeMajorBatch]:
    lengths = sequences.lengths
    longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    for batch_slice in iter_bounded_batches(
        lengths_to_offsets(lengths[longest_first]), _SYMBOLS_PER_BATCH
    ):
        rows = longest_first[batch_slice]
        bounds = lengths_to_offsets(
            len(rows) - np.bincount(lengths[rows]).cumsum()[:-1]
        )
        symbols = np.empty(bounds[-1], np.intp)
        for offset, row in enumerate(rows):
            symbols[bounds[: lengths[row]] + offset] = sequences.sequence(row)
        yield _TimeMajorBatch(rows, symbols, bounds.tolist())
