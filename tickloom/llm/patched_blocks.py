"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 256 values as deltas from the block minimum. The layout is little-endian::

    base u32 | width u8 | exceptions u8 | high_bytes u8 | 256 x width bits | positions u8[] | high parts

The bit width is chosen to fit a percentile of the deltas. A delta that needs more bits is an exception: its
low bits are packed with the others, and its position and high bits follow in two lists. An index of block
offsets lets a reader decode only the blocks it needs.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm import arrays

BLOCK_SIZE = 256
PERCENTILE = 90
BLOCK_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
# Limits the size of the intermediate arrays, which use one byte per bit.
BLOCKS_PER_BATCH = 256


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and an index of each block's start offset, followed by the final end offset."""
    if not 0 < percentile <= 100:
        raise ValueError(
            f"the percentile must be above 0 and at most 100, got {percentile}"
        )
    percentile_rank = math.ceil(percentile * BLOCK_SIZE / 100) - 1
    batch_size = BLOCKS_PER_BATCH * BLOCK_SIZE
    batches = [
        _encode_blocks(_split_into_blocks(values[i : i + batch_size]), percentile_rank)
        for i in range(0, len(values), batch_size)
    ]
    data, sizes = zip((np.zeros(0, np.uint8), np.zeros(0, np.int64)), *batches)
    return np.concatenate(data), arrays.lengths_to_offsets(np.concatenate(sizes))


def decode(data: np.ndarray, index: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Decode the values in ``[start, stop)``, reading only the blocks that cover that range."""
    first_block = start // BLOCK_SIZE
    starts = index[first_block : -(-stop // BLOCK_SIZE)].astype(np.int64)
    values = np.empty((len(starts), BLOCK_SIZE), "<u4")
    for i in range(0, len(starts), BLOCKS_PER_BATCH):
        values[i : i + BLOCKS_PER_BATCH] = _decode_blocks(
            data, starts[i : i + BLOCKS_PER_BATCH]
        )
    return values.ravel()[
        start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
    ]


def _split_into_blocks(values: np.ndarray) -> np.ndarray:
    """Reshape to one row per block. The last block is padded with its minimum, so padding is never an exception."""
    last_block = values[(len(values) - 1) // BLOCK_SIZE * BLOCK_SIZE :]
    return (
        np.concatenate(
            [values, np.full(BLOCK_SIZE - len(last_block), last_block.min())]
        )
        .astype("<u4")
        .reshape(-1, BLOCK_SIZE)
    )


def _encode_blocks(
    blocks: np.ndarray, percentile_rank: int
) -> tuple[np.ndarray, np.ndarray]:
    base = blocks.min(axis=1)
    deltas = blocks - base[:, None]
    width = _bit_lengths(
        np.partition(deltas, percentile_rank, axis=1)[:, percentile_rank]
    )
    high_bytes = -(-(_bit_lengths(deltas.max(axis=1)) - width) // 8)
    block_idx, positions = np.divmod(
        np.flatnonzero(deltas > ((1 << width) - 1).astype("<u4")[:, None]), BLOCK_SIZE
    )
    n_exceptions = np.bincount(block_idx, minlength=len(blocks))

    sizes = (
        BLOCK_HEADER_DTYPE.itemsize
        + width * BLOCK_SIZE // 8
        + n_exceptions * (1 + high_bytes)
    )
    starts = arrays.lengths_to_offsets(sizes)[:-1]
    data = np.empty(sizes.sum(), np.uint8)
    headers = np.rec.fromarrays(
        [base, width, n_exceptions, high_bytes], dtype=BLOCK_HEADER_DTYPE
    )
    _sliding_windows(data, BLOCK_HEADER_DTYPE.itemsize)[starts] = np.frombuffer(
        headers.tobytes(), np.uint8
    ).reshape(-1, BLOCK_HEADER_DTYPE.itemsize)
    for bits in np.unique(width[width > 0]):
        width_mask = width == bits
        _sliding_windows(data, bits * BLOCK_SIZE // 8)[
            starts[width_mask] + BLOCK_HEADER_DTYPE.itemsize
        ] = _pack_bits(deltas[width_mask], bits)
    position_offsets, high_offsets, byte_mask = _locate_exceptions(
        starts, width, n_exceptions, high_bytes
    )
    data[position_offsets] = positions
    data[high_offsets] = (
        (deltas[block_idx, positions] >> width[block_idx])
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)[byte_mask]
    )
    return data, sizes


def _decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    headers = np.frombuffer(
        _sliding_windows(data, BLOCK_HEADER_DTYPE.itemsize)[starts].tobytes(),
        BLOCK_HEADER_DTYPE,
    )
    width, n_exceptions, high_bytes = (
        headers[name].astype(np.int64) for name in BLOCK_HEADER_DTYPE.names[1:]
    )
    deltas = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for bits in np.unique(width[width > 0]):
        width_mask = width == bits
        deltas[width_mask] = _unpack_bits(
            _sliding_windows(data, bits * BLOCK_SIZE // 8)[
                starts[width_mask] + BLOCK_HEADER_DTYPE.itemsize
            ],
            bits,
        )
    position_offsets, high_offsets, byte_mask = _locate_exceptions(
        starts, width, n_exceptions, high_bytes
    )
    block_idx = np.repeat(np.arange(len(starts)), n_exceptions)
    high_parts = np.zeros(byte_mask.shape, np.uint8)
    high_parts[byte_mask] = data[high_offsets]
    deltas[block_idx, data[position_offsets]] |= high_parts.view(
        "<u4"
    ).ravel() << width[block_idx].astype("<u4")
    return deltas + headers["base"][:, None]


def _locate_exceptions(
    starts: np.ndarray,
    width: np.ndarray,
    n_exceptions: np.ndarray,
    high_bytes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offsets of exception positions and high parts, and a mask of each high part's stored bytes."""
    list_starts = starts + BLOCK_HEADER_DTYPE.itemsize + width * BLOCK_SIZE // 8
    byte_mask = np.arange(4) < np.repeat(high_bytes, n_exceptions)[:, None]
    return (
        arrays.concat_ranges(list_starts, n_exceptions),
        arrays.concat_ranges(list_starts + n_exceptions, n_exceptions * high_bytes),
        byte_mask,
    )


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(blocks.view(np.uint8), bitorder="little").reshape(-1, 32)
    return np.packbits(bits[:, :width].ravel(), bitorder="little").reshape(
        len(blocks), -1
    )


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros((len(packed) * BLOCK_SIZE, 32), np.uint8)
    bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
    return np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)


def _sliding_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row ``n`` is the ``length`` bytes starting at offset ``n``."""
    return sliding_window_view(data, length, writeable=data.flags.writeable)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
