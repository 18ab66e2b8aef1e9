"""Test that packed blocks and shard files round-trip the exact token IDs from the tokenizers library."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import generate_prose, tokenizer_file
from tests.support import assert_same_rows, frame, collect_rows
from trackmill.llm.arrays import Ragged, lengths_to_offsets
from trackmill.llm.packed_blocks import BLOCK_VALUES, pack_blocks, unpack_blocks
from trackmill.llm.queries import token_file_digests
from trackmill.llm.token_files import (
    ShardReader,
    read_token_files,
    write_shard,
    write_token_files,
)

VOCABULARY_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY_FILE))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.floats(0, 0.3),
    st.integers(0, 2**32 - 1),
)
def test_blocks_round_trip(
    n_values, typical_bits, outlier_bits, outlier_fraction, base
):
    rng = np.random.default_rng(base)
    bit_widths = np.where(
        rng.random(n_values) < outlier_fraction, outlier_bits, typical_bits
    )
    values = (base + rng.integers(1 << bit_widths)).astype(np.uint32)
    assert unpack_blocks(pack_blocks(values))[:n_values].tolist() == values.tolist()


def test_outliers_do_not_increase_block_bit_width():
    values = 1000 + np.arange(BLOCK_VALUES) % 8
    values[[5, 77]] = 60_000
    header_bytes = 7
    bit_plane_bytes = 3 * BLOCK_VALUES // 8
    patch_bytes = 2 * (1 + 2)
    assert pack_blocks(values).lengths.tolist() == [
        header_bytes + bit_plane_bytes + patch_bytes
    ]


def test_shard_reader_supports_range_reads_and_rejects_truncated_files():
    values = np.random.default_rng(0).integers(50_000, size=1024)
    sink = pa.BufferOutputStream()
    batches = [
        (pa.array([7]), Ragged(chunk, lengths_to_offsets([len(chunk)])))
        for chunk in np.split(values, [3, 600])
    ]
    assert write_shard(sink, batches) == (3, 1024)
    content = sink.getvalue()
    for start, stop in [
        (0, 0),
        (0, 1024),
        (255, 257),
        (256, 512),
        (700, 701),
        (1024, 1024),
    ]:
        assert (
            ShardReader(pa.BufferReader(content)).tokens(start, stop).tolist()
            == values[start:stop].tolist()
        )
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", ["corpus", "sample", "empty_corpus"])
def test_digests_match_reference_tokenizer(request, ids_of, name):
    dataset = request.getfixturevalue(name)
    expected = []
    start = 0
    for doc in sorted(dataset["documents"], key=lambda doc: doc["doc_id"]):
        ids = ids_of(doc["text"])
        expected.append(
            {
                "doc_id": doc["doc_id"],
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(ids),
            }
        )
        start += len(ids)
    assert_same_rows(dataset.run(token_file_digests), expected)


@pytest.mark.parametrize("splits_words", [True, False])
def test_edge_case_rows_are_ordered_across_shards_and_orphan_files_are_ignored(
    spark, tmp_path, ids_of, splits_words
):
    sorted_rows = [
        (-5, None),
        *((i, generate_prose(i, 50)) for i in range(30)),
        (30, "twice"),
        (30, "twice"),
        (None, "last"),
    ]
    docs_df = frame(
        spark,
        [(*row, "x") for row in reversed(sorted_rows)],
        "doc_id int, text string, text_hash string",
    )
    write_args = (docs_df, str(tmp_path), tokenizer_file(VOCABULARY_FILE), 1)
    write_token_files(*write_args, shard_bytes=2500, splits_words=splits_words)
    assert len(list(tmp_path.glob("*.tokens"))) >= 3
    (tmp_path / "shard-000000-lost.tokens").write_bytes(
        b"made-up remains of a failed attempt"
    )

    stored = collect_rows(read_token_files(spark, str(tmp_path)).orderBy("start"))
    expected = [(doc_id, ids_of(text).tobytes()) for doc_id, text in sorted_rows]
    assert [(row["doc_id"], row["token_ids"]) for row in stored] == expected
    assert [row["start"] for row in stored] == lengths_to_offsets(
        [row["n_tokens"] for row in stored]
    )[:-1].tolist()
    with pytest.raises(AnalysisException, match="exists"):
        write_token_files(*write_args)
