"""Sets of word shingles as 64-bit hashes, computed for whole texts in vectorised blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fleetlens.llm.textblocks import PrefixHash, byte_blocks, mix64

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_STEP = np.uint64(0xD1342543DE82EF95)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, in row order.

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer than `words` words gives its
    whole word sequence as one shingle; a text without words, or null, gives an empty set.
    """
    for _, _, data, offsets in byte_blocks(texts):
        data = _LOWER[data]
        space = _SPACE[data]
        begins = ~space
        begins[1:] &= space[:-1]
        heads = offsets[:-1][offsets[:-1] < len(data)]
        begins[heads] = ~space[heads]
        starts = np.flatnonzero(begins)
        ends = ~space
        ends[:-1] &= space[1:]
        tails = offsets[1:][offsets[1:] > 0] - 1
        ends[tails] = ~space[tails]
        stops = np.flatnonzero(ends) + 1
        hashes = mix64(PrefixHash(data).slices(starts, stops) + (stops - starts).astype(np.uint64))
        rolled = hashes[:max(0, len(hashes) - words + 1)].copy()
        for k in range(1, words):
            rolled = rolled * _STEP + hashes[k:k + len(rolled)]
        rolled = mix64(rolled)
        at = np.searchsorted(starts, offsets)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= words:
                yield np.unique(rolled[a:b - words + 1])
            elif b > a:
                short = np.uint64(b - a)
                for h in hashes[a:b]:
                    short = mix64(np.array([short]) * _STEP + h)[0]
                yield np.array([short], np.uint64)
            else:
                yield np.zeros(0, np.uint64)
