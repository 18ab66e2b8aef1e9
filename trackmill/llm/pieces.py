"""Cache token ids so that each distinct piece of text is tokenized once per task.

A piece is a word with its leading whitespace. Texts are split only where word-splitting tokenizers would split anyway:
before a space or line feed not preceded by whitespace, and between an ASCII letter and a period or comma.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from trackmill.llm.arrays import Ragged
from trackmill.llm.texts import iter_text_slices

SLICE_BYTES = 4 << 20
MAX_KNOWN_BYTES = 32 << 20

_UNCACHED_BYTES_PER_BATCH = 1 << 17
_BLANK, _LINE_FEED, _COMMA, _FULL_STOP = b" \n,."
_WHITE_SPACE = [
    character.encode() for character in map(chr, range(0x3001)) if character.isspace()
]


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning a flat array of pieces and each text's offset into it."""
    data, offsets = Ragged.from_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)

    space_idx = np.flatnonzero((data == _BLANK) | (data == _LINE_FEED))
    is_boundary[space_idx] = ~_build_white_space_suffix_table()[
        data.take(space_idx - 2, mode="clip"), data[space_idx - 1]
    ]
    punctuation_idx = np.flatnonzero((data == _COMMA) | (data == _FULL_STOP))
    prev_lower = data[punctuation_idx - 1] | 0x20
    is_boundary[punctuation_idx] = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))

    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(data, boundaries).to_binary().view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _build_white_space_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for *leading, last in _WHITE_SPACE:
        table[leading[-1] if leading else slice(None), last] = True
    return table


class PieceEncoder:
    """Encodes texts from the cached 32-bit token ids of their pieces, calling ``encode_pieces`` only on cache misses.

    The cache is cleared when it exceeds :data:`MAX_KNOWN_BYTES`, which does not affect the results.
    """

    def __init__(self, encode_pieces: Callable[[pa.Array], Ragged]):
        self._encode_pieces = encode_pieces
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if self._pieces.nbytes + self._ids.nbytes > MAX_KNOWN_BYTES:
            self._forget()
        pieces, offsets = split_into_pieces(texts)
        n_cached = len(self._pieces)
        # Dictionary indices are assigned in order of first appearance, so cached pieces keep their indices.
        dict_encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        self._pieces = dict_encoded.dictionary
        new_ids = map(
            self._encode_pieces,
            iter_text_slices([self._pieces[n_cached:]], _UNCACHED_BYTES_PER_BATCH),
        )
        self._ids = pa.concat_arrays([self._ids, *(ids.to_binary() for ids in new_ids)])
        pa.default_memory_pool().release_unused()
        return Ragged.from_binary(
            self._ids.take(dict_encoded.indices[n_cached:]), np.int32
        ).joined(offsets)

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())
