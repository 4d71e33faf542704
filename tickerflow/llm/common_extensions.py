"""How long two places of a sequence read the same, answered from a sample of sorted suffixes.

Of every seven places three are sampled. Whatever two places are asked for, some step of less
than seven leads both to sampled ones (a difference cover), so after comparing that few values
the answer is the smallest common prefix between two neighbours in the sorted sample. Suffixes
are sorted by blocks of seven values, doubling the number of blocks until all differ.
"""

from __future__ import annotations

import numpy as np

from tickerflow.llm.texts import SpanHashes

STEP = 7
COVER = np.array([0, 1, 3])
_PLACE = np.full(STEP, -1)
_PLACE[COVER] = np.arange(len(COVER))
_MEET = np.array([[next(d for d in range(STEP) if _PLACE[(a + d) % STEP] >= 0 and _PLACE[(b + d) % STEP] >= 0)
                   for b in range(STEP)] for a in range(STEP)])


def _shifted(ranks: np.ndarray, by: int) -> np.ndarray:
    """The rank ``by`` samples further on; past the end there is -1."""
    return np.append(ranks[by:], np.full(min(by, len(ranks)), -1, ranks.dtype))


class CommonExtensions:
    """Common extensions of places in ``codes`` (64-bit values, equal where the sequence is)."""

    def __init__(self, codes: np.ndarray) -> None:
        self.size = len(codes)
        blocks = -(-self.size // STEP) + 1
        # Behind the end stand values that equal no others, so that nothing reads on there.
        filler = np.random.default_rng(1).integers(0, 1 << 63, (blocks + 2) * STEP - self.size).astype(np.uint64)
        self.codes = np.append(codes, filler)
        sampled = (np.arange(blocks)[:, None] * STEP + COVER).ravel()
        levels = [self._dense(SpanHashes(self.codes).of(sampled, sampled + STEP))]
        while levels[-1].max() + 1 < len(sampled) and len(COVER) << (len(levels) - 1) < len(sampled):
            ranks = levels[-1]
            levels.append(self._dense(ranks * (len(sampled) + 1) + _shifted(ranks, len(COVER) << (len(levels) - 1)) + 1))
        self.rank = np.empty(len(sampled), np.int64)
        order = np.argsort(levels[-1], kind="stable")
        self.rank[order] = np.arange(len(sampled))
        self.lowest = [self._neighbours(levels, order)]
        while 2 << (len(self.lowest) - 1) < len(sampled):
            half = 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(self.lowest[-1][:-half], self.lowest[-1][half:]))

    @staticmethod
    def _dense(values: np.ndarray) -> np.ndarray:
        return np.unique(values, return_inverse=True)[1].astype(np.int64)

    @staticmethod
    def _neighbours(levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
        """How many blocks each sorted suffix has in common with the next."""
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int32)
        for k in reversed(range(len(levels))):
            inside = np.maximum(a, b) < len(order)
            same = inside & (levels[k][np.where(inside, a, 0)] == levels[k][np.where(inside, b, 0)])
            common += same.astype(np.int32) << k
            a, b = a + same * (len(COVER) << k), b + same * (len(COVER) << k)
        return common

    def _read_on(self, a: np.ndarray, b: np.ndarray, done: np.ndarray, most: np.ndarray | int) -> np.ndarray:
        """Compare value by value from ``done`` on, at most ``most`` values, where both still agree."""
        going = np.ones(len(a), bool)
        done = done.copy()
        for k in range(STEP):
            going &= (k < most) & (self.codes[np.minimum(a + done, len(self.codes) - 1)] == self.codes[np.minimum(b + done, len(self.codes) - 1)])
            if not going.any():
                break
            done += going
        return done

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal values that follow from places ``a`` and ``b``, which must differ."""
        steps = _MEET[a % STEP, b % STEP]
        done = self._read_on(a, b, np.zeros(len(a), np.int64), steps)
        met = np.flatnonzero(done == steps)
        ranks = [self.rank[p // STEP * len(COVER) + _PLACE[p % STEP]] for p in (a[met] + steps[met], b[met] + steps[met])]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.empty(len(met), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            blocks[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << int(k))])
        done[met] = self._read_on(a[met], b[met], done[met] + blocks * STEP, STEP)
        return done
