"""Elias-Fano encoding: store n sorted integers up to u in about n * (2 + log2(u / n)) bits.

The low bits of each value are packed contiguously. The value at index ``i`` also sets bit
``i + high`` in a second bit vector, where ``high`` is its remaining high bits. These can then be
recovered from the position of the ``i``-th set bit.
"""

from __future__ import annotations

import struct

import numpy as np

# Header fields: value count, low bits per value, and number of blocks in the high-bit vector.
_HEADER = struct.Struct("<III")
_BLOCK_BYTES = 64


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned integers."""
    values, count = values.astype(np.uint64), len(values)
    num_low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
    low = (values[:, None] >> np.arange(num_low_bits, dtype=np.uint64)) & 1
    bit_positions = (values >> num_low_bits).astype(np.int64) + np.arange(count)
    num_blocks = int(bit_positions[-1]) // (8 * _BLOCK_BYTES) + 1 if count else 0
    high = np.zeros(num_blocks * 8 * _BLOCK_BYTES, bool)
    high[bit_positions] = True
    block_ranks = np.searchsorted(
        bit_positions, np.arange(num_blocks) * 8 * _BLOCK_BYTES
    ).astype("<u4")
    bits = (np.packbits(part.astype(bool), bitorder="little") for part in (high, low))
    return b"".join([_HEADER.pack(count, num_low_bits, num_blocks), block_ranks, *bits])


class EliasFano:
    """Random-access reader for an Elias-Fano sequence that decodes only the requested values."""

    def __init__(self, encoded: bytes):
        self._count, self._low_bits, num_blocks = _HEADER.unpack_from(encoded)
        self._set_before = np.frombuffer(encoded, "<u4", num_blocks, _HEADER.size)
        bits = np.frombuffer(encoded, np.uint8)[_HEADER.size + 4 * num_blocks :]
        self._high = bits[: num_blocks * _BLOCK_BYTES].reshape(num_blocks, _BLOCK_BYTES)
        self._low = bits[num_blocks * _BLOCK_BYTES :]

    def __len__(self) -> int:
        return self._count

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based indices."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self._count)).any():
            raise IndexError(f"there are {self._count} numbers")
        shifts = np.arange(self._low_bits)
        bit_positions = indices[:, None] * self._low_bits + shifts
        low = (
            ((self._low[bit_positions >> 3] >> (bit_positions & 7)) & 1) << shifts
        ).sum(axis=1)
        high = self._set_bit(indices) - indices
        return high.astype(np.uint64) << self._low_bits | low.astype(np.uint64)

    def _set_bit(self, ranks: np.ndarray) -> np.ndarray:
        """Locate the set bits with the given ranks, searching by block, then byte, then bit."""
        block_idx = np.searchsorted(self._set_before, ranks, side="right") - 1
        ranks = (ranks - self._set_before[block_idx])[:, None]
        popcounts = np.bitwise_count(self._high[block_idx])
        precedes_target = popcounts.cumsum(axis=1, dtype=np.int16) <= ranks
        byte_idx = precedes_target.sum(axis=1)
        ranks -= (popcounts * precedes_target).sum(
            axis=1, keepdims=True, dtype=np.int64
        )
        bits = np.unpackbits(
            self._high[block_idx, byte_idx, None], axis=1, bitorder="little"
        )
        return (block_idx * _BLOCK_BYTES + byte_idx) * 8 + (
            bits.cumsum(axis=1) <= ranks
        ).sum(axis=1)
