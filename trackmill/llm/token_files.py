"""Store a tokenized corpus as binary shard files with random access to any range of token ids.

Documents are stored in ascending ``doc_id`` order. Each shard is a single little-endian file::

    blocks      concatenated token ids of all its documents, see :mod:`trackmill.llm.packed_blocks`
    index       start offset of each block (8 bytes each), then the end offset of the last block (8)
    documents   per document: doc_id (8 bytes), doc_id null flag (1), token count (8)
    footer      token count (8 bytes), document count (8), format name (8)

A Parquet ``manifest`` table next to the shards lists ``shard_no``, ``file_name``, ``n_docs`` and ``n_tokens``. Each
task attempt writes to a unique file name, and only completed files are recorded in the manifest.
"""

import itertools
import os
import posixpath
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackmill.llm.arrays import Ragged, iter_bounded_batches, lengths_to_offsets
from trackmill.llm.packed_blocks import BLOCK_VALUES, pack_blocks, unpack_blocks
from trackmill.llm.pieces import SLICE_BYTES, PieceEncoder
from trackmill.llm.texts import sanitized_text
from trackmill.operators.ordered import Ordering, with_preceding_aggregates
from trackmill.storage import Storage, resolve_arrow_file_system

FORMAT_NAME = b"TOKPFOR1"

_FOOTER_FORMAT = "<QQ8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
_MANIFEST_SCHEMA = "shard_no int, file_name string, n_docs bigint, n_tokens bigint"
_MIN_SHARD_BYTES = 1 << 18
_PIECES_PER_CALL = 128
_TOKENS_PER_BATCH = 1 << 19


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    shard_bytes: int = 256 << 20,
    splits_words: bool = True,
) -> None:
    """Encode each ``text`` in full using a ``tokenizers`` JSON file, append ``eos_id``, and write the shards.

    Each shard covers up to roughly ``shard_bytes`` of text. ``splits_words`` must be false if tokens can span the piece
    boundaries of :mod:`trackmill.llm.pieces`. Null or empty text encodes to just ``eos_id``. Null document ids sort
    last, and rows with duplicate ids are all written, in a deterministic order based on their text. Empty input
    produces no shards. The write fails if the folder already contains a manifest.
    """
    spark = docs.sparkSession
    storage = Storage(spark, folder)
    folder, tokenizer_json = storage.qualified(folder), Path(tokenizer_path).read_text(
        encoding="utf-8"
    )
    storage.make_folder(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        encode = _build_encoder(tokenizer_json, splits_words)
        shard_no = TaskContext.get().partitionId()
        file_name = f"shard-{shard_no:06d}-{uuid.uuid4().hex}.tokens"
        file_system, path = resolve_arrow_file_system(posixpath.join(folder, file_name))
        with file_system.open_output_stream(path) as file:
            n_docs, n_tokens = write_shard(
                file, _encode_batches(itertools.chain([first], batches), encode, eos_id)
            )
        entry = {"file_name": [file_name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
        yield pa.record_batch({"shard_no": pa.array([shard_no], pa.int32()), **entry})

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    n_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n_cores = spark.sparkContext.defaultParallelism
    n_shards = max(
        n_bytes // shard_bytes + 1, min(n_bytes // _MIN_SHARD_BYTES, n_cores)
    )
    sort_keys = [F.col("doc_id").asc_nulls_last(), "text_hash"]
    partitioned = texts.withColumn("text_hash", F.xxhash64("text")).repartitionByRange(
        n_shards, *sort_keys
    )
    manifest = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    with _limit_arrow_batch_bytes(spark, SLICE_BYTES):
        manifest.write.parquet(posixpath.join(folder, "manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is a binary column of little-endian uint32 values, the layout that a trainer memory-maps.
    """
    folder = Storage(spark, folder).qualified(folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            file_system, path = resolve_arrow_file_system(
                posixpath.join(folder, entry["file_name"])
            )
            with file_system.open_input_file(path) as file:
                yield from ShardReader(file).documents(entry["start"])

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        posixpath.join(folder, "manifest")
    )
    shards = with_preceding_aggregates(
        manifest, Ordering.by_position([], "shard_no"), sums={"start": "n_tokens"}
    )
    partitioned = shards.repartitionById(max(manifest.count(), 1), "shard_no")
    return partitioned.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )


def write_shard(
    file: pa.NativeFile, batches: Iterable[tuple[pa.Array, Ragged]]
) -> tuple[int, int]:
    """Stream batches of document ids and their tokens into a shard, and return the document and token counts."""
    doc_tables = [np.empty(0, _DOCUMENT_DTYPE)]
    block_sizes = []
    buffer = np.empty(0, np.uint32)

    def write_blocks(values: np.ndarray) -> None:
        for packed in map(
            pack_blocks,
            np.split(values, range(_TOKENS_PER_BATCH, len(values), _TOKENS_PER_BATCH)),
        ):
            file.write(packed.values)
            block_sizes.append(packed.lengths)

    for doc_ids, tokens in batches:
        fields = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            tokens.lengths,
        ]
        doc_tables.append(np.rec.fromarrays(fields, _DOCUMENT_DTYPE))
        buffer = np.concatenate([buffer, tokens.values.astype(np.uint32)])
        full_blocks, buffer = np.split(
            buffer, [len(buffer) // BLOCK_VALUES * BLOCK_VALUES]
        )
        write_blocks(full_blocks)
    write_blocks(buffer)

    doc_table = np.concatenate(doc_tables)
    n_tokens = int(doc_table["n_tokens"].sum())
    file.write(lengths_to_offsets(np.concatenate(block_sizes)).astype("<u8").tobytes())
    file.write(doc_table.tobytes())
    file.write(struct.pack(_FOOTER_FORMAT, n_tokens, len(doc_table), FORMAT_NAME))
    return len(doc_table), n_tokens


class ShardReader:
    """Random-access reader for an open shard file."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER_BYTES
        footer = (
            file.read_at(_FOOTER_BYTES, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(FORMAT_NAME):
            raise ValueError("not a complete token shard")
        self.n_tokens, self.n_docs, _ = struct.unpack(_FOOTER_FORMAT, footer)
        self._file, self._table_at = (
            file,
            footer_offset - self.n_docs * _DOCUMENT_DTYPE.itemsize,
        )
        self._index_at = self._table_at - 8 * (-(-self.n_tokens // BLOCK_VALUES) + 1)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"the shard has no ids from {start} to {stop}")
        start_block = start // BLOCK_VALUES
        stop_block = -(-stop // BLOCK_VALUES)
        offsets = self._read(
            self._index_at + 8 * start_block,
            stop_block - start_block + 1,
            np.dtype("<i8"),
        )
        packed = self._read(offsets[0], offsets[-1] - offsets[0], np.dtype(np.uint8))
        return unpack_blocks(Ragged(packed, offsets - offsets[0]))[
            start % BLOCK_VALUES :
        ][: stop - start]

    def documents(self, shard_start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of :func:`read_token_files` rows. ``shard_start`` is the shard's token offset in the corpus."""
        doc_table = self._read(self._table_at, self.n_docs, _DOCUMENT_DTYPE)
        offsets = lengths_to_offsets(doc_table["n_tokens"])
        for rows in iter_bounded_batches(offsets, _TOKENS_PER_BATCH):
            bounds = offsets[rows.start : rows.stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_table["doc_id"][rows].copy(),
                        mask=doc_table["is_null"][rows].copy(),
                    ),
                    "start": shard_start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": Ragged(
                        self.tokens(bounds[0], bounds[-1]).astype("<u4"),
                        bounds - bounds[0],
                    ).to_binary(),
                }
            )

    def _read(self, offset: int, count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(self._file.read_at(count * dtype.itemsize, offset), dtype)


@contextmanager
def _limit_arrow_batch_bytes(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily cap the Arrow batch size to limit memory use.

    Each batch has several off-heap copies, and the preceding sort has already filled the heap.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, n_bytes)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _build_encoder(
    tokenizer_json: str, splits_words: bool
) -> Callable[[pa.Array], Ragged]:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        PieceEncoder(partial(_encode_joined, tokenizer)).encode
        if splits_words
        else partial(_encode_each, tokenizer)
    )


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> Ragged:
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts.to_pylist()
    ]
    return Ragged.from_lists(pa.array(ids, pa.list_(pa.int32())))


def _encode_joined(tokenizer: Tokenizer, pieces: pa.Array) -> Ragged:
    """Encode many pieces per call to amortize overhead, joining them with a special token that none contains."""
    for separator_id, token in tokenizer.get_added_tokens_decoder().items():
        is_exact = not (
            token.lstrip or token.rstrip or token.single_word or token.normalized
        )
        if is_exact and not pc.any(pc.match_substring(pieces, token.content)).as_py():
            terminated = Ragged.from_binary(
                pc.binary_join_element_wise(pieces, "", token.content)
            )
            texts = terminated.joined(
                np.append(np.arange(0, len(pieces), _PIECES_PER_CALL), len(pieces))
            )
            ids = _encode_each(tokenizer, texts.to_binary().view(pa.string())).values
            return Ragged(
                ids, np.append(0, np.flatnonzero(ids == separator_id) + 1)
            ).filtered(ids != separator_id)
    return _encode_each(tokenizer, pieces)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encode: Callable[[pa.Array], Ragged], eos_id: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    for batch in batches:
        tokens = encode(batch["text"])
        ids_with_eos = np.insert(tokens.values, tokens.offsets[1:], eos_id)
        yield batch["doc_id"], Ragged(
            ids_with_eos, lengths_to_offsets(tokens.lengths + 1)
        )
