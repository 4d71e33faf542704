"""Results per distinct word, computed once and looked up for whole batches of texts."""

from __future__ import annotations

import numpy as np

from tickerflow.llm.texts import SpanHashes


class WordCache:
    """Keeps one row of numbers for every distinct span of bytes met so far.

    Words are told apart by 64-bit hashes. When ``limit`` words are known and more arrive,
    the cache starts anew, which costs time but changes no result. Subclasses say in
    ``learn`` what the rows of a sorted list of words are.
    """

    def __init__(self, width: int, kind: type, limit: int) -> None:
        self.width, self.kind, self.limit = width, kind, limit
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.table = np.zeros((0, self.width), self.kind)

    def learn(self, words: list[str]) -> np.ndarray:
        raise NotImplementedError

    def _unknown(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        return np.flatnonzero(~known)

    def rows(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The row of each span of ``data``."""
        distinct, first, inverse = np.unique(SpanHashes(data).of(starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        new = self._unknown(distinct, at)
        if len(new):
            if len(self.hashes) and len(self.hashes) + len(new) > self.limit:
                self.forget()
                at, new = np.zeros(len(distinct), np.int64), np.arange(len(distinct))
            whole = data.tobytes()
            words = [whole[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            order = sorted(range(len(words)), key=words.__getitem__)
            rows = np.empty((len(words), self.width), self.kind)
            rows[order] = self.learn([words[i] for i in order])
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.table = np.insert(self.table, at[new], rows, axis=0)
            at = np.searchsorted(self.hashes, distinct)
        return self.table[at[inverse]]


class CachedEncoder(WordCache):
    """Token ids of texts from the ids of their words.

    Subclasses cut texts where no token can span the cut (``cut``) and encode sorted distinct
    words (``encode_words``).
    """

    def __init__(self, limit: int = 1_000_000) -> None:
        super().__init__(2, np.int64, limit)

    def forget(self) -> None:
        super().forget()
        self.ids = np.zeros(0, np.int32)

    def cut(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All texts as one array, start and end of each word in it, and the end of each text."""
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def learn(self, words: list[str]) -> np.ndarray:
        ids = self.encode_words(words)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate((self.ids, np.fromiter((i for x in ids for i in x), np.int32, int(lengths.sum()))))
        return np.stack((begins, lengths), axis=1)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has."""
        data, starts, ends, text_ends = self.cut(texts)
        begins, lengths = self.rows(data, starts, ends).T
        upto = np.concatenate(([0], np.cumsum(lengths)))
        counts = np.diff(upto[np.searchsorted(starts, np.concatenate(([0], text_ends)))])
        return gather(self.ids, begins, lengths), counts


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The spans of ``values`` that begin at ``starts``, end to end."""
    upto = np.cumsum(lengths)
    total = int(upto[-1]) if len(upto) else 0
    return values[np.arange(total) + np.repeat(starts - upto + lengths, lengths)]
