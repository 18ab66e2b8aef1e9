"""Tokenize and detokenize text with a byte-level BPE vocabulary compiled into an automaton."""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from trackmill.llm.arrays import Ragged, lengths_to_offsets
from trackmill.llm.bpe_automaton import Automaton, compile_merges
from trackmill.llm.pieces import SLICE_BYTES, PieceEncoder
from trackmill.llm.texts import map_text_slices, struct_array, with_struct_fields


@dataclass(frozen=True)
class ByteTokenizer:
    """Byte-level BPE tokenizer backed by a compiled automaton. Special tokens are matched verbatim in the input."""

    automaton: Automaton
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> "ByteTokenizer":
        """Compile a plain byte-level BPE from a ``tokenizers`` JSON file. Executors do not need access to the file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_tokenizer(config)
        vocab = config["model"]["vocab"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = [b""] * (max(*vocab.values(), *special_ids.values()) + 1)
        char_to_byte = _bytes_by_character()
        for token, token_id in vocab.items():
            token_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
        for content, token_id in special_ids.items():
            token_bytes[token_id] = content.encode()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(compile_merges(token_bytes, merges), special_ids)

    def encode(self, texts: pa.Array) -> Ragged:
        """Pre-tokenize the texts into special tokens and words, then encode the words with the automaton."""
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.special_ids, reverse=True))) or '(?!)'})"
        )
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        text_bytes = Ragged.from_binary(texts)
        word_lengths = []
        offsets = [0]
        special_ids_by_index = {}
        for text, length in zip(
            texts.to_numpy(zero_copy_only=False), text_bytes.lengths.tolist()
        ):
            if text.removeprefix(" ").isalpha():
                word_lengths.append(length)
            else:
                for segment in special_pattern.split(text):
                    if segment in self.special_ids:
                        special_ids_by_index[len(word_lengths)] = self.special_ids[
                            segment
                        ]
                        word_lengths.append(len(segment.encode()))
                    else:
                        word_lengths += [len(word) for word, _ in pre_tokenize(segment)]
            offsets.append(len(word_lengths))

        tokens = self.automaton.encode(
            Ragged(text_bytes.values, lengths_to_offsets(word_lengths))
        )
        keep_mask = np.ones(len(tokens.values), bool)
        for word_index, token_id in special_ids_by_index.items():
            tokens.values[tokens.offsets[word_index]] = token_id
            keep_mask[
                tokens.offsets[word_index] + 1 : tokens.offsets[word_index + 1]
            ] = False
        return tokens.filtered(keep_mask).joined(np.array(offsets))

    def decode(self, tokens: Ragged) -> pa.Array:
        """Decode each token sequence to a string, replacing invalid UTF-8 with U+FFFD."""
        contents = self.automaton.decode(tokens).to_binary().to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in contents], pa.string()
        )


def encode_texts(
    docs: DataFrame, tokenizer: ByteTokenizer, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` into ``token_ids`` and ``n_tokens``, replacing any existing columns with those names.

    The IDs match those of the ``tokenizers`` library with ``add_special_tokens=False``. ``with_decoded`` also adds
    ``decoded``, the round-tripped text, in the same pass. Rows are encoded independently, without a shuffle; null or
    empty text yields no tokens.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in map(PieceEncoder(tokenizer.encode).encode, batches):
            decoded = {"decoded": tokenizer.decode(tokens)} if with_decoded else {}
            yield struct_array(
                token_ids=tokens.to_lists(), n_tokens=tokens.lengths, **decoded
            )

    schema = "token_ids array<int>, n_tokens bigint" + (
        ", decoded string" if with_decoded else ""
    )
    return with_struct_fields(docs, map_text_slices(encode, schema, SLICE_BYTES))


def decode_tokens(token_ids: Column | str, tokenizer: ByteTokenizer) -> Column:
    """Decode an array of token IDs to text. Null and unknown IDs are skipped; a null array yields an empty string."""

    def decode(batch: pa.Array) -> pa.Array:
        return tokenizer.decode(Ragged.from_lists(batch))

    return F.arrow_udf(decode, "string")(F.array_compact(token_ids))


def _bytes_by_character() -> dict[int, int]:
    """Map code points from U+0100 up to the bytes they represent in vocabulary files: non-printable Latin-1 and space."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return dict(enumerate(remapped_bytes, 0x100))


def _validate_byte_level_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(map(model.get, unsupported_options))
    ):
        raise ValueError(
            "only a byte-level BPE without normalizer, prefixes or suffixes can be compiled"
        )
    for token in config["added_tokens"]:
        has_supported_format = re.fullmatch(r"[^\w\s.,][^\s.,]+", token["content"])
        if (
            not has_supported_format
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
        ):
            raise ValueError(
                f"the special token {token['content']!r} cannot be told apart from the words around it"
            )
