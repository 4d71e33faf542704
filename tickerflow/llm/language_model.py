"""A word trigram model in compact files that scoring tasks map into memory.

The model is a trie of three levels, cut into shards by hash. The first level holds all words
of the training texts with their counts, the second all successors of each word, the third
all successors of each pair of words. The levels, and the pointers from contexts to their
successors, are monotone sequences in Elias-Fano code; smoothed probabilities are 16-bit
logarithms. A successor is searched for in the run of its context only.

Probabilities are interpolated: a successor's discounted share of its context's count, plus
what the context has left times the probability after the shorter context. Without context
it is the word's own smoothed share of all tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.elias_fano import EliasFano, encode
from tickerflow.llm.shared_files import map_file, write_file
from tickerflow.llm.texts import SpanHashes, as_bytes, in_slices, lower_ascii, scrambled, stored, word_bounds
from tickerflow.session import run_folder

END = scrambled(np.array([1], np.uint64))[0]  # stands for the end of a text
DISCOUNT = 0.75
STEPS = 4096  # of the stored logarithms to a power of ten
DOCS_PER_SHARD = 4_000
COUNTED = 5_000_000  # tokens whose counts are merged before they are shuffled
SCORED = 2_000_000  # tokens looked up together, since every lookup opens all shards
TAILS = (32, 24)  # bits of a successor's hash beside the hash of one word, of two words
_U = np.uint64


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words with an end after each text, and where each text begins."""
    data = lower_ascii(as_bytes(b" ".join([*texts, b""])))
    starts, ends = word_bounds(data)
    after = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    tokens = np.insert(SpanHashes(data).of(starts, ends), after, END)
    return tokens, np.concatenate(([0], after[:-1] + np.arange(1, len(texts))))


def token_groups(column: pa.Array, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``tokens_of`` all texts of a column, joined until there are ``most`` tokens; texts are hashed a small slice at a time."""
    held, begins, size = [], [], 0
    for texts in in_slices(column):
        tokens, first = tokens_of(texts)
        held.append(tokens)
        begins.append(first + size)
        size += len(tokens)
        if size >= most:
            yield np.concatenate(held), np.concatenate(begins)
            held, begins, size = [], [], 0
    if held:
        yield np.concatenate(held), np.concatenate(begins)


def runs_of(tokens: np.ndarray) -> Iterator[np.ndarray]:
    """Each token with the one before it, then with the two before it: the context's hash above the token's.

    Before a text stand ends only.
    """
    before = np.concatenate(([END], tokens[:-1]))
    earlier = np.concatenate(([END], before[:-1]))
    earlier[before == END] = END
    for context, tail in zip((before, scrambled(scrambled(earlier) + before)), map(_U, TAILS)):
        yield (context >> tail << tail) | (tokens >> (_U(64) - tail))


def _logs(shares: np.ndarray) -> bytes:
    codes = np.round(-np.log10(np.maximum(shares, 1e-15)) * STEPS)
    return codes.astype(np.uint16).tobytes()


def successor_parts(runs: np.ndarray, counts: np.ndarray, tail: int) -> list[bytes]:
    """The sections of one level of successors from sorted runs with their counts."""
    contexts, first, seen = np.unique(runs >> _U(tail), return_index=True, return_counts=True)
    totals = np.add.reduceat(counts, first) if len(first) else np.zeros(0)
    successors = (np.repeat(np.arange(len(contexts), dtype=np.uint64), seen) << _U(tail)) | (runs & _U((1 << tail) - 1))
    return [encode(contexts), encode(np.append(first, len(runs))), encode(successors),
            _logs((counts - DISCOUNT) / np.repeat(totals, seen)), _logs(DISCOUNT * seen / totals)]


def shard_parts(levels: list[tuple[np.ndarray, np.ndarray]]) -> list[bytes]:
    """The sections of a shard file from sorted words, pairs and triples with their counts."""
    (words, counts), *runs = levels
    parts = [encode(words), counts.astype(np.int64).tobytes()]
    for (keys, n), tail in zip(runs, TAILS):
        parts += successor_parts(keys, n, tail)
    return [np.array([len(p) for p in parts], np.uint64).tobytes(), *(p + bytes(-len(p) % 8) for p in parts)]


class Successors:
    """One level of successors in a shard."""

    def __init__(self, sections: list[np.ndarray], tail: int) -> None:
        self.contexts, self.pointers, self.successors = map(EliasFano, sections[:3])
        self.shares, self.left = (section.view(np.uint16) for section in sections[3:])
        self.tail = _U(tail)

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Share of each run's last word after its context, and what the context leaves to shorter ones."""
        share, left = np.zeros(len(runs)), np.ones(len(runs))
        context = runs >> self.tail
        place = self.contexts.successor(context)
        known = np.flatnonzero(place < self.contexts.count)
        known = known[self.contexts.get(place[known]) == context[known]]
        place = place[known]
        left[known] = 10.0 ** (self.left[place] / -STEPS)
        run_end = self.pointers.get(place + 1).astype(np.int64)
        wanted = (place.astype(np.uint64) << self.tail) | (runs[known] & ((_U(1) << self.tail) - _U(1)))
        at = self.successors.successor(wanted)
        inside = np.flatnonzero(at < run_end)
        inside = inside[self.successors.get(at[inside]) == wanted[inside]]
        share[known[inside]] = 10.0 ** (self.shares[at[inside]] / -STEPS)
        return share, left


class Shard:
    def __init__(self, uri: str) -> None:
        data = map_file(uri)
        sections, at = [], 8 * (2 + 5 * len(TAILS))
        for size in data[:at].view(np.uint64).tolist():
            sections.append(data[at:at + size])
            at += size + -size % 8
        self.words, self.counts = EliasFano(sections[0]), sections[1].view(np.int64)
        self.levels = [Successors(sections[2 + 5 * i:7 + 5 * i], tail) for i, tail in enumerate(TAILS)]

    def count(self, words: np.ndarray) -> np.ndarray:
        return _found(self.words, words, self.counts, 0)


def _found(keys: EliasFano, wanted: np.ndarray, values: np.ndarray, other: int) -> np.ndarray:
    result = np.full(len(wanted), other, values.dtype)
    at = keys.successor(wanted)
    inside = np.flatnonzero(at < keys.count)
    inside = inside[keys.get(at[inside]) == wanted[inside]]
    result[inside] = values[at[inside]]
    return result


def shard_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> _U(63 - bits) >> _U(1)).astype(np.int64)


class Model:
    """All shards of a model, mapped into memory."""

    def __init__(self, folder: str, bits: int, shards: tuple[int, ...]) -> None:
        self.bits, self.shards = bits, {s: Shard(f"{folder}/{s:06d}.lm") for s in shards}

    def _by_shard(self, keys: np.ndarray) -> Iterator[tuple[Shard, slice]]:
        owner = shard_of(keys, self.bits)
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(owner)) + 1, [len(keys)]))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if b > a and int(owner[a]) in self.shards:
                yield self.shards[int(owner[a])], slice(a, b)

    def counts(self, tokens: np.ndarray) -> np.ndarray:
        words, inverse = np.unique(tokens, return_inverse=True)
        found = np.zeros(len(words), np.int64)
        for shard, part in self._by_shard(words):
            found[part] = shard.count(words[part])
        return found[inverse]

    def probabilities(self, tokens: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """Probability of each token after those before it, given its probability without them."""
        for level, keys in enumerate(runs_of(tokens)):
            runs, inverse = np.unique(keys, return_inverse=True)
            share, left = np.zeros(len(runs)), np.ones(len(runs))
            for shard, part in self._by_shard(runs):
                share[part], left[part] = shard.levels[level].find(runs[part])
            alone = share[inverse] + left[inverse] * alone
        return alone


@lru_cache(maxsize=1)
def open_model(folder: str, bits: int, shards: tuple[int, ...]) -> Model:
    """This process's view of a model."""
    return Model(folder, bits, shards)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)


def packed(values: np.ndarray) -> bytes:
    """Compressed values, byte by byte: all last bytes, then all bytes before them. Sorted keys share their leading bytes."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(parts: list[bytes], sizes: list[int], kind: type) -> np.ndarray:
    """The values of all parts end to end, given how many each has."""
    width, at = np.dtype(kind).itemsize, 0
    values = np.empty((sum(sizes), width), np.uint8)
    for part, size in zip(parts, sizes):
        planes = pa.decompress(part, size * width, codec="zstd", asbytes=True)
        values[at:at + size] = np.frombuffer(planes, np.uint8).reshape(width, -1).T
        at += size
    return values.reshape(-1).view(kind)


def train_model(texts: DataFrame, text_column: str = "text") -> tuple[str, int, tuple[int, ...], int, int]:
    """Count all words, pairs and triples of words and write the model's shards.

    Returns the folder, the number of bits that choose a shard, the shards written, the
    number of tokens and of distinct tokens. Null texts are empty: they have an end only.
    """
    spark = texts.sparkSession
    folder = run_folder(spark, "language-model")
    bits = (texts.count() // DOCS_PER_SHARD).bit_length()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, _ in token_groups(batch.column(0), COUNTED):
                for level, keys in enumerate((tokens, *runs_of(tokens))):
                    keys, n = np.unique(keys, return_counts=True)
                    shards, first = np.unique(shard_of(keys, bits), return_index=True)
                    cuts = list(zip(first.tolist(), [*first[1:].tolist(), len(keys)]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shards, pa.int32()), pa.array(np.full(len(shards), level, np.int8)),
                         pa.array([b - a for a, b in cuts], pa.int32()),
                         pa.array([packed(keys[a:b]) for a, b in cuts], pa.binary()),
                         pa.array([packed(n[a:b].astype(np.uint32)) for a, b in cuts], pa.binary())], ["shard", "level", "size", "keys", "n"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[list, list, list]] = [([], [], []) for _ in range(1 + len(TAILS))]
        for batch in batches:
            shard = batch.column("shard")[0].as_py()
            for level, *part in zip(*(batch.column(c).to_pylist() for c in ("level", "size", "keys", "n"))):
                for values, value in zip(held[level], part):
                    values.append(value)
        if not any(sizes for sizes, *_ in held):
            return
        levels = []
        while held:
            sizes, keys, n = held.pop(0)
            levels.append(summed(unpacked(keys, sizes, np.uint64), unpacked(n, sizes, np.uint32)))
        write_file(f"{folder}/{shard:06d}.lm", shard_parts(levels))
        words, counts = levels[0]
        yield pa.RecordBatch.from_pydict({"shard": [shard], "tokens": [int(counts.sum())], "words": [len(words)]})

    counts = texts.select(text_column).mapInArrow(count, "shard int, level tinyint, size int, keys binary, n binary")
    written = stored(counts.repartitionById(1 << bits, F.col("shard")).mapInArrow(write, "shard long, tokens long, words long"),
                     "model-shards").collect()
    return folder, bits, tuple(sorted(r["shard"] for r in written)), sum(r["tokens"] for r in written), sum(r["words"] for r in written)


def score_texts(
    docs: DataFrame, model: tuple[str, int, tuple[int, ...], int, int], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Log10 probability of every text under the model.

    Returns one row per input row: ``id_column``, ``n_tokens``, ``n_known`` (tokens met in
    training), ``train_tokens``, ``base_score`` (words on their own, smoothed by a tenth) and
    ``score`` (the model). A null text is an empty one: its end is scored.
    """
    folder, bits, shards, total, distinct = model
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = open_model(folder, bits, shards)
        for batch in batches:
            done = 0
            for tokens, begins in token_groups(batch.column("text"), SCORED):
                counts = known.counts(tokens)
                alone = (counts + 0.1) / (total + 0.1 * (distinct + 1))
                sums = [np.add.reduceat(v, begins) for v in
                        (np.ones(len(tokens), np.int64), (counts > 0).astype(np.int64), np.log10(alone), np.log10(known.probabilities(tokens, alone)))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(done, len(begins)), *map(pa.array, sums)], ["id", "n_tokens", "n_known", "base_score", "score"])
                done += len(begins)

    scored = source.mapInArrow(run, f"id {id_type}, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long")).withColumnRenamed("id", id_column)
