"""Content-defined anchors: a short string in every long window, chosen by the window's content alone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fleetlens.llm.textblocks import PrefixHash, byte_blocks, mix64

ANCHOR_BYTES = 24
_PLACE_BITS = np.uint64(28)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each `width` neighbouring values, from running minima in both directions over pieces of that width."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    pieces = padded.reshape(-1, width)
    onward = np.minimum.accumulate(pieces, axis=1).ravel()
    backward = np.minimum.accumulate(pieces[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], onward[width - 1:width - 1 + count])


def window_anchors(texts: pa.Array, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors of all `window`-byte windows of each text, block by block.

    Yields arrays (row, first, last, split, before, after, context): an anchor of text `row` serves the windows that
    start at `first` to `last`. `context` identifies all bytes of these windows with the anchor's place among them.
    Windows that start up to `split` hold the anchor with half a window before it, which `before` identifies; later
    ones hold it with half a window behind it, which `after` identifies. Equal windows have equal anchors at equal
    places, so they also agree in that half.
    """
    half = (window - ANCHOR_BYTES) // 2
    for row, _, data, offsets in byte_blocks(texts):
        if len(data) < window:
            continue
        hashes = PrefixHash(data)
        starts = np.arange(len(data) - ANCHOR_BYTES + 1)
        grams = mix64(hashes.slices(starts, starts + ANCHOR_BYTES))
        ranked = grams >> _PLACE_BITS << _PLACE_BITS | starts.astype(np.uint64)
        places = (sliding_least(ranked, window - ANCHOR_BYTES + 1) & np.uint64((1 << 28) - 1)).astype(np.int64)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(places)]
        whole = np.arange(len(places)) + window <= offsets[1:][owner]
        turn = np.ones(len(places), bool)
        turn[1:] = (places[1:] != places[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(turn & whole)
        if not len(first):
            continue
        ends = np.flatnonzero(np.append(turn[1:], True) | ~np.append(whole[1:], False))
        last = ends[np.searchsorted(ends, first)]
        place, texts_at = places[first], owner[first]
        context = mix64(hashes.slices(first, last + window) + (place - first).astype(np.uint64)) + (last - first).astype(np.uint64)
        before = hashes.slices(np.maximum(place - half, 0), place + ANCHOR_BYTES)
        after = hashes.slices(place, np.minimum(place + ANCHOR_BYTES + half, len(data))) + np.uint64(1)
        begin = offsets[texts_at]
        yield (row + texts_at, first - begin, last - begin, place - half - begin, mix64(before), mix64(after),
               mix64(context))
