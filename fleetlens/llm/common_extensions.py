"""How far two places of a sequence agree from there on, in constant time per question."""

from __future__ import annotations

import numpy as np

#: Places whose remainder by PERIOD is in COVER are samples. Every difference of two remainders is a difference of two
#: members, so any two places reach samples together within PERIOD - 1 steps.
PERIOD = 7
COVER = (0, 1, 3)
_STEPS = np.array([[next(s for s in range(PERIOD) if (a + s) % PERIOD in COVER and (b + s) % PERIOD in COVER)
                    for b in range(PERIOD)] for a in range(PERIOD)])


class CommonExtensions:
    """Longest common extensions within `items`, whose last item must occur nowhere else.

    Only suffixes that start at samples are sorted: each is a row of names for PERIOD items, ordered by doubling. The
    extensions of neighbours in that order go into a sparse table, whose range minimum answers for any two samples.
    This takes about 150 bytes an item.
    """

    def __init__(self, items: np.ndarray):
        self.items = np.concatenate([items, np.full(2 * PERIOD, -1, items.dtype)])
        self.size = len(items)
        samples = np.concatenate([np.arange(r, len(items), PERIOD) for r in COVER])
        self.place = np.zeros(len(items), np.int64)
        self.place[samples] = np.arange(len(samples))
        words = [self.items[samples + k] for k in reversed(range(PERIOD))]  # The first item decides first.
        levels = [self._ranks(np.lexsort(words), words)]
        step = 1
        while levels[-1].max(initial=0) + 1 < len(samples):
            after = np.zeros(len(samples), np.int64)
            after[:-step] = levels[-1][step:] + 1
            pair = levels[-1] * (len(samples) + 1) + after
            levels.append(self._ranks(np.argsort(pair, kind="stable"), [pair]))
            step *= 2
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        self.table = [self._neighbours(samples, order, levels)]
        while 2 * (width := 1 << (len(self.table) - 1)) <= len(self.table[0]):
            last = self.table[-1]
            self.table.append(np.minimum(last[:-width], last[width:]))

    @staticmethod
    def _ranks(order: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
        """Dense ranks of rows by `keys`, given their order."""
        new = np.zeros(len(order), np.int64)
        for key in keys:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(new)
        return ranks

    def _neighbours(self, samples: np.ndarray, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common items of each sorted sample with the next: whole names by halving steps, then single items."""
        a, b = order[:-1].copy(), order[1:].copy()
        names = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 2, -1, -1):
            equal = levels[level][a] == levels[level][b]
            for moved in (a, b, names):
                moved[equal] += 1 << level
        first, second = samples[order[:-1]] + PERIOD * names, samples[order[1:]] + PERIOD * names
        return (PERIOD * names + self._direct(first, second, np.full(len(a), PERIOD))).astype(np.int32)

    def _direct(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Items in which a and b agree, compared one by one up to `most` (PERIOD at the most)."""
        same, going = np.zeros(len(a), np.int64), np.ones(len(a), bool)
        for k in range(PERIOD):
            going &= (k < most) & (self.items[a + k] == self.items[b + k])
            same += going
        return same

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of items in which the suffixes at a and at b (places that differ) agree."""
        steps = _STEPS[a % PERIOD, b % PERIOD]
        found = self._direct(a, b, steps)
        on = np.flatnonzero(found == steps)
        x, y = self.rank[self.place[a[on] + steps[on]]], self.rank[self.place[b[on] + steps[on]]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            own = level == k
            row = self.table[k]
            found[on[own]] += np.minimum(row[low[own]], row[high[own] - (1 << k)])
        return found
