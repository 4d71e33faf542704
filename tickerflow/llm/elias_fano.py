"""Elias-Fano coding of monotone sequences, read in place from a buffer or a mapped file.

Each value is split: its low bits are packed side by side, its high part is written in
unary, one set bit per value. That takes about ``2 + log2(largest / count)`` bits a value.
A count of set bits before every 512-bit block lets ``select`` find any value, and any run
of equal high parts, without decoding the rest. All reads take whole arrays of questions.
"""

from __future__ import annotations

import numpy as np

BLOCK_WORDS = 8
_U = np.uint64


def encode(values: np.ndarray) -> bytes:
    """Code a non-decreasing sequence of unsigned 64-bit values."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    largest = int(values[-1]) if n else 0
    low = max(0, min(56, (largest // n).bit_length() - 1)) if n else 0
    packed = b"".join(
        np.packbits(np.unpackbits(values[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :low],
                    bitorder="little").tobytes()
        for i in range(0, n, 65536)) if low else b""
    packed += bytes(8 + -len(packed) % 8)
    words = (n + (largest >> low) + 1) // 64 + 1
    words += -words % BLOCK_WORDS
    bits = np.zeros(words * 64, bool)
    bits[(values >> _U(low)).astype(np.int64) + np.arange(n)] = True
    unary = np.packbits(bits, bitorder="little").view(np.uint64)
    ones = np.bitwise_count(unary).reshape(-1, BLOCK_WORDS).sum(axis=1, dtype=np.uint64)
    before = np.concatenate(([0], np.cumsum(ones))).astype(np.uint64)
    head = np.array([n, low, len(packed), words], np.uint64)
    return head.tobytes() + packed + unary.tobytes() + before.tobytes()


class EliasFano:
    """A coded sequence at the start of ``buffer``; ``size`` is the number of bytes it takes there."""

    def __init__(self, buffer: np.ndarray) -> None:
        self.count, self.low, packed, words = (int(x) for x in buffer[:32].view(np.uint64))
        self.packed = buffer[32:32 + packed]
        at = 32 + packed
        self.unary = buffer[at:at + 8 * words].view(np.uint64)
        at += 8 * words
        blocks = words // BLOCK_WORDS + 1
        self.ones_before = buffer[at:at + 8 * blocks].view(np.uint64)
        self.zeros_before = np.arange(blocks, dtype=np.uint64) * _U(64 * BLOCK_WORDS) - self.ones_before
        self.size = at + 8 * blocks

    def _select(self, k: np.ndarray, ones: bool) -> np.ndarray:
        """Place of the ``k``-th (from 0) set or clear bit of the unary part."""
        before = self.ones_before if ones else self.zeros_before
        block = np.searchsorted(before, k, side="right") - 1
        left = k - before[block]
        word = block * BLOCK_WORDS
        bits = self.unary[word] if ones else ~self.unary[word]
        for _ in range(BLOCK_WORDS - 1):
            here = np.bitwise_count(bits).astype(np.uint64)
            on = np.flatnonzero(left >= here)
            if not len(on):
                break
            left[on] -= here[on]
            word[on] += 1
            bits[on] = self.unary[word[on]] if ones else ~self.unary[word[on]]
        place = np.zeros(len(k), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count(bits & _U((1 << width) - 1)).astype(np.uint64)
            on = left >= here
            left -= here * on
            step = on * _U(width)
            place += step
            bits >>= step
        return word.astype(np.uint64) * _U(64) + place

    def _low_bits(self, i: np.ndarray) -> np.ndarray:
        if not self.low:
            return np.zeros(len(i), np.uint64)
        bit = i * _U(self.low)
        at = (bit >> _U(3)).astype(np.int64)
        value = np.zeros(len(i), np.uint64)
        for k in range((self.low + 14) // 8):
            value |= self.packed[at + k].astype(np.uint64) << _U(8 * k) if k < 8 else _U(0)
        return (value >> (bit & _U(7))) & _U((1 << self.low) - 1)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at the places ``i``."""
        i = np.asarray(i, np.uint64)
        return ((self._select(i, True) - i) << _U(self.low)) | self._low_bits(i)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Place of the first element that is not below each value (``count`` if there is none)."""
        values = np.asarray(values, np.uint64)
        found = np.full(len(values), self.count, np.int64)
        high = values >> _U(self.low)
        inside = np.flatnonzero(high < self.zeros_before[-1])
        if not self.count or not len(inside):
            return found
        high, rest = high[inside], values[inside] & _U((1 << self.low) - 1)
        # Elements with this high part stand between two clear bits of the unary part.
        end = (self._select(high, False) - high).astype(np.int64)
        start = np.zeros(len(high), np.int64)
        later = np.flatnonzero(high > 0)
        start[later] = (self._select(high[later] - _U(1), False) - (high[later] - _U(1))).astype(np.int64)
        todo = np.flatnonzero(start < end)
        while len(todo):
            middle = (start[todo] + end[todo]) >> 1
            below = self._low_bits(middle.astype(np.uint64)) < rest[todo]
            start[todo[below]] = middle[below] + 1
            end[todo[~below]] = middle[~below]
            todo = todo[start[todo] < end[todo]]
        found[inside] = start
        return found
