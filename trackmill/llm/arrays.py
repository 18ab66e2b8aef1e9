"""Ragged arrays: variable-length sequences stored as a flat values array plus boundary offsets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert sequence lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_sequences(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each value within its sequence, given the sequence lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def iter_bounded_batches(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive sequences with at most ``max_values`` values; a longer sequence is batched alone."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence's 64-bit hash with its next value."""
    mixed = (hashes ^ values) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


class Ragged(NamedTuple):
    """Ragged array where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets span 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> "Ragged":
        """View the bytes of a string or binary column as ``dtype`` values. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), lengths_to_offsets([]))
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """View a numeric list column as a ragged array, treating null lists as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_sequences, buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    @property
    def n_sequences(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(self.n_sequences), self.lengths)

    def sequence(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select sequences by index; indices may repeat."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        offsets = lengths_to_offsets(lengths)
        return Ragged(
            self.values[
                np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            ],
            offsets,
        )

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate each group of consecutive sequences delimited by ``group_offsets``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def filtered(self, mask: np.ndarray) -> "Ragged":
        """Filter the values within each sequence by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` (one per value) within each sequence; empty sequences sum to 0."""
        is_nonempty = self.lengths > 0
        sums = np.zeros(
            (self.n_sequences, *terms.shape[1:]), np.result_type(terms.dtype, np.int64)
        )
        sums[is_nonempty] = np.add.reduceat(
            terms, self.offsets[:-1][is_nonempty], dtype=sums.dtype
        )
        return sums
