"""Compute the word shingle set of each distinct text and find the shingles it shares with other texts.

Texts are hash-partitioned into blocks of bounded size. Each block counts its shingles locally, shuffles the counts
(packed by hash range) for aggregation, and receives totals only for shingles that occur more than once. A shingle is
therefore shuffled once per block, however many texts contain it, and unique shingles (the common case) are never sent
back.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.llm.arrays import Ragged, extend_hashes, lengths_to_offsets
from trackmill.llm.texts import split_words

BLOCK_TEXT_BYTES = 4 << 20
BLOCKS_PER_RANGE = 4

_COUNTS_SCHEMA = "block bigint, hash_range bigint, remainders binary, counts binary"
_SETS_SCHEMA = "text_id binary, n_shingles bigint, shared binary, prefix array<bigint>"


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``n_words``-word shingle sets is at least ``min_percent``."""

    n_words: int = 5
    min_percent: int = 75

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie between 1 and 100 percent"
            )

    def suffices(self, overlap, size, other_size):
        """Check whether sets with these sizes and overlap meet the threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def compute_shingle_sets(texts: pa.Array, n_words: int) -> Ragged:
    """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``n_words`` words yields a single shingle; a text with no words yields none.
    """
    vocab, words = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab)
    )

    # Zero-pad each text so that a short text still yields one full shingle.
    padded = np.insert(
        word_hashes[words.values], np.repeat(words.offsets[1:], n_words), 0
    )
    window_hashes = np.zeros(max(len(padded) - n_words + 1, 0), np.uint64)
    for position in range(n_words):
        window_hashes = extend_hashes(
            window_hashes, padded[position:][: len(window_hashes)]
        )

    offsets = lengths_to_offsets(words.lengths + n_words)
    is_first = np.zeros(len(window_hashes), bool)
    for start, length in zip(offsets.tolist(), words.lengths.tolist()):
        if length:
            shingles = window_hashes[start : start + max(length - n_words + 1, 1)]
            shingles.sort()
            is_first[start] = True
            is_first[start + 1 : start + len(shingles)] = shingles[1:] != shingles[:-1]
    return Ragged(window_hashes, offsets).filtered(is_first)


def build_shingle_profiles(
    texts: DataFrame, n_bytes: int, config: Similarity
) -> DataFrame:
    """Return one row per distinct ``text_id`` with its ``n_shingles``. ``n_bytes`` is the total size of ``text``.

    Texts with enough shared shingles to be match candidates also get ``shared``, the sorted hashes of those shingles,
    and ``prefix``, the rarest of them. Prefixes are long enough to overlap for any two matching texts (prefix
    filtering; Chaudhuri, Ganti and Kaushik, 2006).
    """
    n_blocks = n_bytes // BLOCK_TEXT_BYTES + 1
    # Counts are keyed by hash range plus 32 more bits. Collisions only inflate frequencies, so no match is lost.
    dropped_bits = np.uint64(32 - (n_blocks // BLOCKS_PER_RANGE).bit_length())

    def count_shingles(key: tuple, block: pa.Table) -> pa.Table:
        _, shingles = _shingle_block(block, config)
        hash_keys, counts = np.unique(
            shingles.values >> dropped_bits, return_counts=True
        )
        ranges = (hash_keys >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(ranges, prepend=-1))
        remainders = Ragged(
            hash_keys.astype(np.uint32), np.append(starts, len(hash_keys))
        )
        return _build_counts_table(
            np.full(len(starts), key[0].as_py()), ranges[starts], remainders, counts
        )

    def build_profiles(block: pa.Table, totals: pa.Table) -> pa.Table:
        text_ids, shingles = _shingle_block(block, config)
        remainders, counts = (
            Ragged.from_binary(totals[name], np.uint32)
            for name in ("remainders", "counts")
        )
        ranges = np.repeat(
            totals["hash_range"].to_numpy().astype(np.uint64), remainders.lengths
        )
        indices = pd.Index(ranges << np.uint64(32) | remainders.values).get_indexer(
            shingles.values >> dropped_bits
        )
        return _build_prefix_table(
            text_ids, shingles, np.append(counts.values, 1)[indices], config
        )

    blocks = texts.mapInArrow(
        _deduplicate_and_compress, "text_id binary, compressed binary"
    ).withColumn("block", F.pmod(F.xxhash64("text_id"), n_blocks))
    counts = blocks.groupBy("block").applyInArrow(count_shingles, _COUNTS_SCHEMA)
    totals = counts.groupBy("hash_range").applyInArrow(
        _sum_shared_shingle_counts, _COUNTS_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(build_profiles, _SETS_SCHEMA)
    )


def _deduplicate_and_compress(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate and compress the texts in each batch. Zstandard shrinks prose far more than the shuffle codec."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts, first_indices = Ragged.from_binary(
            batch["text"]
        ), _first_occurrence_indices(batch["text_id"])
        compressed = pa.array(
            (compress(texts.sequence(row_idx)) for row_idx in first_indices),
            pa.binary(),
        )
        yield pa.record_batch(
            {"text_id": batch["text_id"].take(first_indices), "compressed": compressed}
        )


def _first_occurrence_indices(text_ids: pa.Array) -> np.ndarray:
    return np.unique(
        text_ids.dictionary_encode().indices.to_numpy(), return_index=True
    )[1]


def _shingle_block(
    block: pa.Table, config: Similarity
) -> tuple[pa.ChunkedArray, Ragged]:
    block = block.take(_first_occurrence_indices(block["text_id"].combine_chunks()))
    texts = pa.array(
        map(zstandard.ZstdDecompressor().decompress, block["compressed"].to_pylist()),
        pa.binary(),
    )
    return block["text_id"], compute_shingle_sets(
        texts.view(pa.string()), config.n_words
    )


def _build_counts_table(
    block_ids: object, ranges: object, remainders: Ragged, counts: np.ndarray
) -> pa.Table:
    ragged_counts = Ragged(counts.astype(np.uint32), remainders.offsets)
    columns = [block_ids, ranges, remainders.to_binary(), ragged_counts.to_binary()]
    return pa.table(columns, ["block", "hash_range", "remainders", "counts"])


def _sum_shared_shingle_counts(sent: pa.Table) -> pa.Table:
    """Sum per-block counts for one hash range and return each block's shared shingles with their global totals."""
    remainders, counts = (
        Ragged.from_binary(sent[name], np.uint32) for name in ("remainders", "counts")
    )
    ordered = np.sort(remainders.values)
    shared_keys = pd.unique(
        np.append(
            ordered[1:][ordered[1:] == ordered[:-1]],
            remainders.values[counts.values > 1],
        )
    )
    indices = pd.Index(shared_keys).get_indexer(remainders.values)
    is_shared = indices >= 0
    totals = np.bincount(indices[is_shared], counts.values[is_shared]).clip(
        max=np.iinfo(np.uint32).max
    )
    shared_remainders = remainders.filtered(is_shared)
    return _build_counts_table(
        sent["block"], sent["hash_range"], shared_remainders, totals[indices[is_shared]]
    )


def _build_prefix_table(
    text_ids: pa.ChunkedArray,
    shingles: Ragged,
    doc_freqs: np.ndarray,
    config: Similarity,
) -> pa.Table:
    min_overlaps = -(-shingles.lengths * config.min_percent // 100)
    overlap_slack = shingles.sums(doc_freqs > 1) - min_overlaps
    keep_mask = (doc_freqs > 1) & np.repeat(overlap_slack >= 0, shingles.lengths)
    shared = shingles.filtered(keep_mask)
    frequencies = Ragged(doc_freqs[keep_mask], shared.offsets)
    in_prefix = np.zeros(len(shared.values), bool)
    for text_idx in np.flatnonzero(shared.lengths):
        rarest_indices = frequencies.sequence(text_idx).argsort(kind="stable")[
            : overlap_slack[text_idx] + 1
        ]
        in_prefix[shared.offsets[text_idx] + rarest_indices] = True
    prefixes = Ragged(shared.values.view(np.int64), shared.offsets).filtered(in_prefix)
    columns = [text_ids, shingles.lengths, shared.to_binary(), prefixes.to_lists()]
    return pa.table(columns, ["text_id", "n_shingles", "shared", "prefix"])
