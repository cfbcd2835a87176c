"""Arrow text columns as byte blocks of bounded size, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000


def byte_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after last, UTF-8 bytes, offsets) for runs of rows.

    A run holds at most `block_bytes` bytes, or a single longer text. A null text is an empty one.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that similar inputs get unrelated outputs."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class PrefixHash:
    """Polynomial hashes (modulo 2**64) of any slices of a byte block, from one running sum."""

    BASE = 0x9E3779B97F4A7C15 | 1
    INVERSE = pow(BASE, -1, 1 << 64)
    VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    _powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}

    @classmethod
    def powers(cls, base: int, n: int) -> np.ndarray:
        """The first n powers of `base`; the longest table so far is kept for the next block."""
        if len(cls._powers[base]) < n:
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            cls._powers[base] = np.cumprod(steps, dtype=np.uint64)
        return cls._powers[base][:n]

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.VALUES[data] * self.powers(self.BASE, len(data)), dtype=np.uint64, out=self.sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each data[start:end]; equal bytes give equal hashes wherever they stand."""
        inverse = self.powers(self.INVERSE, len(self.sums))
        return (self.sums[ends] - self.sums[starts]) * inverse[starts]
