"""Test the BPE automaton against a reference implementation and the full encoder against the tokenizers library."""

import hashlib
import itertools
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, tokenizer_file
from tests.support import assert_same_rows, frame, collect_rows
from trackmill.llm import pieces
from trackmill.llm.arrays import Ragged
from trackmill.llm.bpe import ByteTokenizer, decode_tokens, encode_texts
from trackmill.llm.bpe_automaton import NONE, START, compile_merges
from trackmill.llm.pieces import PieceEncoder
from trackmill.llm.queries import bpe_round_trip, byte_tokenizer

MERGE_CHOICES_STRATEGY = st.lists(
    st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14
)
FRAGMENTS = [
    *"ab Z.,'s1\n\t é 　\u0085語\x1c",
    "  ",
    "'ll",
    "<|endoftext|>",
    "the",
    "....",
]


@pytest.fixture(scope="module")
def compiled():
    return byte_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def build_small_vocabulary(merge_choices):
    vocab = [bytes([byte]) for byte in range(256)]
    mergeable_ids = list(b"ab")
    merges = []
    for left_index, right_index in merge_choices:
        left = mergeable_ids[left_index % len(mergeable_ids)]
        right = mergeable_ids[right_index % len(mergeable_ids)]
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            mergeable_ids.append(len(vocab))
            vocab.append(vocab[left] + vocab[right])
    return vocab, mergeable_ids, merges


def reference_merge(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@settings(max_examples=300, deadline=None)
@given(
    MERGE_CHOICES_STRATEGY,
    st.lists(st.text("ab", max_size=24), min_size=1, max_size=20),
)
def test_automaton_encoding_matches_reference(merge_choices, words):
    vocab, _, merges = build_small_vocabulary(merge_choices)
    encoded = compile_merges(vocab, merges).encode(Ragged.from_binary(pa.array(words)))
    assert encoded.to_lists().to_pylist() == [
        reference_merge(word.encode(), merges) for word in words
    ]


@settings(max_examples=40, deadline=None)
@given(MERGE_CHOICES_STRATEGY)
def test_automaton_accepts_only_canonical_tokenizations(merge_choices):
    vocab, mergeable_ids, merges = build_small_vocabulary(merge_choices)
    canonical_ids = [
        token
        for token in mergeable_ids
        if reference_merge(vocab[token], merges) == [token]
    ]
    paths = np.array(list(itertools.product(canonical_ids, repeat=3)))
    transitions = compile_merges(vocab, merges).transitions
    states = np.full(len(paths), START)
    accepted = True
    for tokens in paths.T:
        states = transitions.step(np.maximum(states, START), tokens)
        accepted &= states != NONE
    words = [b"".join(vocab[token] for token in path) for path in paths]
    assert accepted.tolist() == [
        reference_merge(word, merges) == path
        for word, path in zip(words, paths.tolist())
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_token_ids_match_library_for_arbitrary_text(compiled, library, texts):
    tokens = PieceEncoder(compiled.encode).encode(pa.array(texts))
    assert tokens.to_lists().to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert compiled.decode(tokens).to_pylist() == texts


def test_library_pre_tokenizer_recognizes_all_unicode_letters(library):
    letters = "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    assert len(library.pre_tokenizer.pre_tokenize_str(letters)) == 1


@pytest.mark.parametrize("max_known_bytes", [0, 1 << 20])
def test_piece_cache_does_not_change_token_ids(
    compiled, library, monkeypatch, max_known_bytes
):
    monkeypatch.setattr(pieces, "MAX_KNOWN_BYTES", max_known_bytes)
    encoder = PieceEncoder(compiled.encode)
    for text in [
        generate_prose(1, 300),
        "",
        generate_prose(2, 300),
        generate_prose(1, 300),
        *EDGE_CASE_TEXTS[1:],
    ]:
        assert (
            encoder.encode(pa.array([text])).values.tolist()
            == library.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", ["corpus", "sample", "empty_corpus"])
def test_digests_match_library(request, library, name):
    tables = request.getfixturevalue(name)
    expected = []
    for doc in tables["documents"]:
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        hash_inputs = {"ids_sha256": ",".join(map(str, ids)), "decoded_sha256": decoded}
        digests = {
            column: hashlib.sha256(text.encode()).hexdigest()
            for column, text in hash_inputs.items()
        }
        expected.append({"doc_id": doc["doc_id"], "n_tokens": len(ids), **digests})
    assert_same_rows(tables.run(bpe_round_trip), expected)


def test_encode_overwrites_conflicting_columns_and_preserves_others(spark, compiled):
    docs = frame(
        spark, 2 * [("a", "old", 7)], "text string, token_ids string, `odd.name` int"
    )
    assert collect_rows(encode_texts(docs, compiled)) == 2 * [
        {"text": "a", "token_ids": [64], "odd.name": 7, "n_tokens": 1}
    ]


def test_decode_handles_truncated_utf8_and_unknown_ids(spark, compiled, library):
    truncated_ids = library.encode("語").ids[:1]
    ids_df = frame(
        spark,
        [(None,), ([64, None, -1, 99_999, 50_256],), (truncated_ids,)],
        "ids array<int>",
    )
    decoded = [
        text for (text,) in ids_df.select(decode_tokens("ids", compiled)).collect()
    ]
    assert decoded == ["", "a<|endoftext|>", library.decode(truncated_ids)]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
