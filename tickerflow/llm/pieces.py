"""Piece vocabularies and segmentations of sorted words that share work on common prefixes.

Sorted distinct words, taken in order, are a depth-first walk over their trie: what two
neighbours have in common is on the stack already, so only the rest of each word is worked
out.

The vocabulary was built by merging, and its scores are merge ranks, not probabilities: the
highest sum of them is not what the vocabulary's own encoder returns. A piece may therefore
follow another only if merging their joined text ends in exactly these two. This leaves one
way to reach each prefix, and the ids are those of the vocabulary's encoder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.texts import as_bytes, in_slices, kept_between_tasks, release_caches
from tickerflow.llm.word_cache import CachedEncoder, gather

MARK = "▁"  # stands for a space in piece names
_CONTROL_SPACE = "\t\n\v\f\r"


class Vocabulary:
    """The pieces of a SentencePiece model file with their ids and scores."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        self.bytes = [b""] * self.size
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = piece.replace(MARK, " ")
                if " " in piece.lstrip(" "):
                    raise ValueError(f"{path} has the piece {piece!r}, which goes on after a space")
                self.bytes[i] = piece.encode()
                self.ids[piece], self.scores[piece] = i, model.get_score(i)
        self.longest = max(map(len, self.ids))

    def in_words(self) -> set[str]:
        """The pieces of single words: at most one space, in front, and no tabs or line breaks."""
        return {p for p in self.ids if " " not in p[1:] and not any(c in p for c in _CONTROL_SPACE)}

    def merge(self, text: str) -> list[str]:
        """Join neighbours, best score first and leftmost among equals, until none form a piece."""
        parts = list(text)
        while True:
            joined = [(-self.scores[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.scores]
            if not joined:
                return parts
            _, i = min(joined)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]


@kept_between_tasks
@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def shared_prefix(a: str, b: str) -> int:
    """Length of the common start of two strings."""
    if b.startswith(a):
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PieceEncoder(CachedEncoder):
    """The vocabulary's own segmentation of texts into pieces.

    A text that is not empty is read with a space in front. Characters without a piece are
    spelled in bytes, and so is the character that stands for spaces in piece names, so
    decoding gives the text back exactly.
    """

    def __init__(self, path: str, limit: int = 1_000_000) -> None:
        super().__init__(limit)
        self.vocabulary = vocabulary(path)
        self.follows = lru_cache(maxsize=200_000)(self._follows)
        pieces = self.vocabulary.bytes
        self.piece_lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = as_bytes(b"".join(pieces))
        self.alone = np.zeros(256, bool)  # control characters that are part of no longer piece
        self.alone[[ord(c) for c in _CONTROL_SPACE if not any(c in p for p in self.vocabulary.ids)]] = True

    def _follows(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can come after ``before`` (at the start: an empty string)."""
        return self.vocabulary.merge(before + piece) == [p for p in (before, piece) if p]

    def cut(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        data = as_bytes(b" " + b" ".join(texts))
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        space, alone = data == 0x20, self.alone[data]
        begins = space.copy()  # a run of spaces belongs to the word after it
        begins[1:] &= ~space[:-1]
        begins[1:] |= alone[1:] | alone[:-1]
        begins[text_ends[:-1]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        empty = np.isin(starts, [end - 1 for end, text in zip(text_ends.tolist(), texts) if not text])
        return data, starts[~empty], ends[~empty], text_ends

    def encode_words(self, words: list[str]) -> list[list[int]]:
        ids, longest, follows = self.vocabulary.ids, self.vocabulary.longest, self.follows
        # By depth in the trie: the last piece of the one way to get there.
        last = [""]
        before, found = "", []
        for word in words:
            depth = shared_prefix(before, word)
            del last[depth + 1:]
            for end in range(depth + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    piece = word[start:end]
                    if (piece in ids or start == end - 1) and follows(last[start], piece):
                        last.append(piece)
                        break
            before, at, parts = word, len(word), []
            while at:
                parts.append(last[at])
                at -= len(last[at])
            found.append([i for part in reversed(parts) for i in self._ids_of(part)])
        return found

    def _ids_of(self, piece: str) -> list[int]:
        known = self.vocabulary.ids.get(piece)
        return [self.vocabulary.byte_ids[b] for b in piece.encode()] if known is None else [known]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The texts whose ids stand end to end in ``ids``."""
        lengths = self.piece_lengths[ids]
        data = gather(self.piece_bytes, self.piece_starts[ids], lengths).tobytes()
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
        return [data[a + 1:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


@kept_between_tasks
@cache
def piece_encoder(path: str) -> PieceEncoder:
    """This process's encoder for a model file."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Piece ids of every text.

    Returns one row per input row: ``id_column``, ``ids``, ``n_tokens`` and ``round_trip``,
    whether decoding the ids gave the text back. A null text is encoded as an empty one,
    which has no ids. Repeated rows and ids stay as they are, and other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_caches(but=piece_encoder)
        known = piece_encoder(model)
        for batch in batches:
            done = 0
            for texts in in_slices(batch.column("text")):
                ids, counts = known.encode(texts)
                same = [a == b for a, b in zip(texts, known.decode(ids, counts))]
                ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(done, len(texts)), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                     pa.array(counts), pa.array(same)], ["id", "ids", "n_tokens", "round_trip"])
                done += len(texts)

    return source.mapInArrow(run, f"id {id_type}, ids array<int>, n_tokens long, round_trip boolean").withColumnRenamed("id", id_column)
