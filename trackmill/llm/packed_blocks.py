"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski, Heman, Nes and Boncz, 2006).

A block stores 256 values as differences from their minimum. These are bit-packed at a width that fits 90% of them;
the rest are exceptions, whose high bits are stored separately. All fields are little-endian::

    minimum      4 bytes
    width        1 byte, the bit width
    n_patches    1 byte, the number of exceptions
    patch_bytes  1 byte, the size of an exception's high bits
    planes       width x 32 bytes: bit 0 of every difference, then bit 1, and so on
    patches      n_patches x (1 + patch_bytes) bytes: the position in the block, then the high bits
"""

import numpy as np

from trackmill.llm.arrays import Ragged, lengths_to_offsets, positions_in_sequences

BLOCK_VALUES = 256
BIT_WIDTH_PERCENTILE = 90

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("n_patches", "u1"), ("patch_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_VALUES // 8
_MAX_PATCHES = BLOCK_VALUES * (100 - BIT_WIDTH_PERCENTILE) // 100
# Block layout with every field at its maximum size. Only the bytes selected by :func:`_stored_byte_mask` are stored.
_PATCH_DTYPE = np.dtype([("place", "u1"), ("higher_bits", "<u4")])
_FULL_BLOCK_DTYPE = np.dtype(
    [
        ("header", _HEADER_DTYPE),
        ("planes", "u1", (32, _PLANE_BYTES)),
        ("patches", _PATCH_DTYPE, _MAX_PATCHES),
    ]
)


def pack_blocks(values: np.ndarray) -> Ragged:
    """Encode ``values`` and return the bytes of each block. The last block is padded by repeating the last value."""
    frames = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_VALUES), "edge"
    ).reshape(-1, BLOCK_VALUES)
    blocks = np.zeros(len(frames), _FULL_BLOCK_DTYPE)
    header = blocks["header"]
    header["minimum"] = frames.min(axis=1)
    frames -= header["minimum"][:, None]

    percentile_idx = BLOCK_VALUES - _MAX_PATCHES - 1
    header["width"] = _bit_length(
        np.partition(frames, percentile_idx)[:, percentile_idx]
    )
    for bit in range(header["width"].max(initial=0)):
        if bit % 8 == 0:
            octets = (frames >> bit).astype(np.uint8)
        blocks["planes"][:, bit] = np.packbits(
            octets & (1 << bit % 8), bitorder="little"
        ).reshape(-1, _PLANE_BYTES)

    high_bits = frames >> header["width"][:, None]
    header["patch_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8
    block_idx, value_idx = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_VALUES)
    header["n_patches"] = n_patches = np.bincount(block_idx, minlength=len(blocks))
    patch_idx = positions_in_sequences(n_patches)
    blocks["patches"]["place"][block_idx, patch_idx] = value_idx
    blocks["patches"]["higher_bits"][block_idx, patch_idx] = high_bits[
        block_idx, value_idx
    ]

    n_planes = header["width"].astype(int)
    patch_size = 1 + header["patch_bytes"]
    sizes = _HEADER_DTYPE.itemsize + n_planes * _PLANE_BYTES + n_patches * patch_size
    return Ragged(
        blocks.view(np.uint8)[_stored_byte_mask(header)], lengths_to_offsets(sizes)
    )


def unpack_blocks(packed: Ragged) -> np.ndarray:
    """Decode consecutive blocks into a flat array of values, including the last block's padding."""
    header = (
        packed.values[packed.offsets[:-1, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    blocks = np.zeros(len(header), _FULL_BLOCK_DTYPE)
    blocks.view(np.uint8)[_stored_byte_mask(header)] = packed.values

    values = np.zeros(len(blocks) * BLOCK_VALUES, np.uint32)
    n_planes = int(header["width"].max(initial=0))
    for first_bit in range(0, n_planes, 8):
        octets = np.zeros(len(values), np.uint8)
        for bit in range(first_bit, min(first_bit + 8, n_planes)):
            octets |= np.unpackbits(blocks["planes"][:, bit], bitorder="little") * (
                1 << bit % 8
            )
        values |= octets.astype(np.uint32) << first_bit

    frames = values.reshape(-1, BLOCK_VALUES)
    block_idx = np.repeat(np.arange(len(blocks)), header["n_patches"])
    patch_idx = positions_in_sequences(header["n_patches"])
    value_idx, high_bits = (
        blocks["patches"][field][block_idx, patch_idx] for field in _PATCH_DTYPE.names
    )
    frames[block_idx, value_idx] |= high_bits << header["width"][block_idx]
    frames += header["minimum"][:, None]
    return values


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _stored_byte_mask(header: np.ndarray) -> np.ndarray:
    plane_mask = (
        np.repeat(np.arange(32, dtype=np.uint8), _PLANE_BYTES)
        < header["width"][:, None]
    )
    patch_idx, byte_idx = np.divmod(
        np.arange(_MAX_PATCHES * _PATCH_DTYPE.itemsize, dtype=np.uint8),
        _PATCH_DTYPE.itemsize,
    )
    patch_mask = (patch_idx < header["n_patches"][:, None]) & (
        byte_idx <= header["patch_bytes"][:, None]
    )
    return np.hstack(
        [np.ones((len(header), _HEADER_DTYPE.itemsize), bool), plane_mask, patch_mask]
    ).ravel()
