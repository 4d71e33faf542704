"""Remove passages that stand more than once in a corpus, by sorting positions into ranks.

As in the construction of a suffix array, positions are ranked by the text that begins at
them, ranks are refined with longer and longer text, and a position leaves as soon as its
text is unique or the threshold is reached. Only every hundredth position or so takes part:
the one with the smallest hash in some window of 256. Equal passages choose equal positions,
so every repeated string of 400 bytes meets its like at its chosen position. The text
compared grows from the 145 bytes that all strings of a position have in common, to blocks of
16 neighbouring strings, to single strings, and what is decided early does not go on.

Passages can be measured in words instead. Each word then stands as the eight bytes of its
hash, so a run of so many words is a string of one length, however long the words are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.texts import (
    ARROW_TYPES, SpanHashes, as_bytes, in_slices, recorded_tables, remove_recorded, scrambled, stored, word_bounds, word_hashes)

LENGTH = 400  # bytes that make a repeat
WORD = 8  # bytes that stand for a word where passages are measured in words
SPREAD = 256  # places a string may begin before its chosen position
GRAM = 16
BLOCK = 16
_U = np.uint64


def word_codes(text: bytes) -> bytes:
    """The hashes of a text's words, ``WORD`` bytes each."""
    return word_hashes(as_bytes(text)).tobytes()


def chosen_positions(hashes: SpanHashes, n: int, length: int) -> np.ndarray:
    """For every string of ``length`` bytes the position with the smallest hash among its first ``SPREAD``."""
    places = n - length + SPREAD
    if n < length:
        return np.zeros(0, np.int64)
    grams = scrambled((hashes.sums[GRAM:places + GRAM] - hashes.sums[:places]) * hashes.shifts[:places])
    ranked = (grams & _U(0xFFFFFFFF00000000)) | np.arange(places, dtype=np.uint64)
    padded = np.full(-(-places // SPREAD) * SPREAD, np.iinfo(np.uint64).max, np.uint64)
    padded[:places] = ranked
    blocks = padded.reshape(-1, SPREAD)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = n - length + 1
    smallest = np.minimum(onward[:starts], upto[SPREAD - 1:SPREAD - 1 + starts])
    return np.unique(smallest & _U(0xFFFFFFFF)).astype(np.int64)


def _clipped(hashes: SpanHashes, begin: np.ndarray, end: np.ndarray, first: np.ndarray | int, last: np.ndarray | int) -> np.ndarray:
    """Hashes of spans cut off at the ends of the text; how much is cut is part of the hash."""
    low, high = np.maximum(begin, first), np.minimum(end, last)
    cut = ((low - begin) * 4096 + (end - high)).astype(np.uint64)
    return scrambled(hashes.of(low, high) + cut * _U(0x9E3779B97F4A7C15))


def position_rows(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chosen positions, hash of what all their strings share, hash of all that their strings cover."""
    data = as_bytes(text)
    hashes = SpanHashes(data)
    at = chosen_positions(hashes, len(data), length)
    shared = hashes.of(at, at + length - SPREAD + 1) if len(at) else np.zeros(0, np.uint64)
    return at, shared, _clipped(hashes, at - SPREAD + 1, at + length, 0, len(data))


class Surroundings:
    """What stands around many chosen positions, end to end, and where each position is in it."""

    def __init__(self, parts: list[bytes], at: np.ndarray, length: int) -> None:
        self.length = length
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self.high = np.cumsum(lengths)[:, None]
        self.low = self.high - lengths[:, None]
        self.at = self.low + at[:, None]
        self.hashes = SpanHashes(as_bytes(b"".join(parts)))

    def blocks(self) -> tuple[np.ndarray, ...]:
        """Owner, number, shared and covered hash of the blocks of strings before each position."""
        numbers = np.arange(SPREAD // BLOCK)
        latest = self.at - numbers * BLOCK
        earliest = latest - BLOCK + 1
        owner, number = np.nonzero((latest >= self.low) & (earliest + self.length <= self.high))
        latest, earliest, low, high = latest[owner, number], earliest[owner, number], self.low[owner, 0], self.high[owner, 0]
        shared = scrambled(self.hashes.of(latest, earliest + self.length) + number.astype(np.uint64))
        return owner, number, shared, _clipped(self.hashes, earliest, latest + self.length, low, high)

    def strings(self, blocks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Owner, start within its part and hash of every string of one block before each position."""
        starts = self.at - blocks[:, None] * BLOCK - np.arange(BLOCK)
        owner, which = np.nonzero((starts >= self.low) & (starts + self.length <= self.high))
        starts = starts[owner, which]
        return owner, starts - self.low[owner, 0], self.hashes.of(starts, starts + self.length)


def _expanded(near: DataFrame, length: int, make: Callable[[Surroundings, pa.RecordBatch], list[np.ndarray]], schema: str) -> DataFrame:
    """Columns of whole numbers that ``make`` gives for the positions of ``near``."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                at = some.column("at").to_numpy() - some.column("low").to_numpy()
                columns = make(Surroundings(some.column("around").to_pylist(), at, length), some)
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names)

    return near.mapInArrow(run, schema)


def _rows(df: DataFrame, make: Callable[[dict], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``make`` yields for each row of ``df`` (strings as bytes)."""
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [ARROW_TYPES[part.split()[1]] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for small in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                columns = {c: small.column(c).cast(pa.binary()) if pa.types.is_string(small.schema.field(c).type) else small.column(c)
                           for c in small.schema.names}
                values = [v.to_pylist() for v in columns.values()]
                found = [row for given in zip(*values) for row in make(dict(zip(columns, given)))]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*found), kinds)], names)

    return df.mapInArrow(run, schema)


def _ranked(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Split rows (doc, at, ..., shared, covered) that have met their like.

    The first part holds all rows whose covered text stands elsewhere too: they are decided.
    The second holds one row for each different covered text among those that share a part:
    they go on with longer text. Rows that share nothing are gone.
    """
    rows = stored(rows.join(rows.groupBy("shared").count().where("count > 1").select("shared"), "shared", "left_semi"), name)
    one = F.min(F.struct(*[c for c in rows.columns if c not in ("shared", "covered")])).alias("one")
    kinds = rows.groupBy("shared", "covered").agg(F.count("*").alias("count"), one)
    same = rows.join(kinds.where("count > 1").select("shared", "covered"), ["shared", "covered"], "left_semi")
    several = kinds.groupBy("shared").count().where("count > 1").select("shared")
    return same, kinds.join(several, "shared", "left_semi").select("one.*")


def repeated_spans(texts: DataFrame, words: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Spans (``doc``, ``begin``, ``end``) of repeated strings in ``texts`` (doc, text), and the texts concerned.

    With ``words``, strings are runs of so many words and spans are places in ``word_codes``.
    """
    length = WORD * words if words else LENGTH
    if length < SPREAD + GRAM:
        raise ValueError(f"passages must have {-(-(SPREAD + GRAM) // WORD)} words or more")

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, done = batch.column("doc").to_numpy(), 0
            for bodies in in_slices(batch.column("text")):
                found = [position_rows(word_codes(t) if words else t, length) for t in bodies]
                at, shared, covered = (np.concatenate(x) for x in zip(*found))
                owner = np.repeat(docs[done:done + len(bodies)], [len(x[0]) for x in found])
                done += len(bodies)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner), pa.array(at), pa.array(shared.view(np.int64)), pa.array(covered.view(np.int64))],
                    ["doc", "at", "shared", "covered"])

    chosen = texts.mapInArrow(positions, "doc long, at long, shared long, covered long")
    same, apart = _ranked(chosen, "ranked-positions")
    whole = stored(same.select("doc", (F.col("at") - SPREAD + 1).alias("begin"), (F.col("at") + length).alias("end")), "repeated-spans")
    apart = stored(apart, "apart-positions")

    concerned = whole.select("doc").union(apart.select("doc")).distinct().hint("shuffle_hash")
    bodies = stored(texts.join(concerned, "doc", "left_semi").dropDuplicates(["doc"]), "repeating-texts")

    def around(row: dict) -> Iterator[tuple]:
        text = word_codes(row["text"]) if words else row["text"]
        for at in row["places"]:
            low = max(0, at - SPREAD + 1)
            yield row["doc"], at, low, text[low:at + length]

    places = apart.groupBy("doc").agg(F.collect_list("at").alias("places"))
    near = stored(_rows(bodies.join(places, "doc"), around, "doc long, at long, low long, around binary"), "near-positions")

    def number_blocks(around: Surroundings, rows: pa.RecordBatch) -> list[np.ndarray]:
        owner, number, shared, covered = around.blocks()
        return [rows.column("doc").to_numpy()[owner], rows.column("at").to_numpy()[owner], number, shared, covered]

    def number_strings(around: Surroundings, rows: pa.RecordBatch) -> list[np.ndarray]:
        owner, start, hashes = around.strings(rows.column("block").to_numpy())
        begin = rows.column("low").to_numpy()[owner] + start
        whole = begin % (WORD if words else 1) == 0  # runs of words begin where a word does
        return [rows.column("doc").to_numpy()[owner][whole], begin[whole], hashes[whole]]

    blocks = _expanded(near, length, number_blocks, "doc long, at long, block long, shared long, covered long")
    same, apart = _ranked(blocks, "ranked-blocks")
    # A block's strings begin up to BLOCK - 1 places before its latest one.
    latest = F.col("at") - F.col("block") * BLOCK
    by_block = same.select("doc", (latest - BLOCK + 1).alias("begin"), (latest + length).alias("end"))

    strings = stored(_expanded(near.join(apart, ["doc", "at"]), length, number_strings, "doc long, begin long, string long").distinct(),
                     "single-strings")
    twice = strings.groupBy("string").count().where("count > 1").select("string")
    single = strings.join(twice, "string", "left_semi").select("doc", "begin", (F.col("begin") + length).alias("end"))
    return whole.union(by_block).union(single), bodies


def spans_of_words(text: bytes, spans: list[dict]) -> list[dict]:
    """Spans of the text's bytes that hold the words which lie whole in ``spans`` of its ``word_codes``."""
    starts, ends = word_bounds(as_bytes(text))
    return [{"begin": int(starts[-(-max(0, s["begin"]) // WORD)]), "end": int(ends[min(len(ends), s["end"] // WORD) - 1])} for s in spans]


def remove_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
    """The text without the spans, the number of bytes removed and of runs removed."""
    steps = np.zeros(len(text) + 1, np.int64)
    np.add.at(steps, [max(0, s["begin"]) for s in spans], 1)
    np.add.at(steps, [min(len(text), s["end"]) for s in spans], -1)
    gone = np.cumsum(steps[:-1]) > 0
    runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
    return as_bytes(text)[~gone].tobytes(), int(np.count_nonzero(gone)), runs


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Remove every byte that a string of 400 bytes covers which also begins elsewhere in the corpus.

    With ``words``, runs of so many words take the place of the strings; the white space between words may differ.
    All occurrences go, the first included; strings never cross documents and may overlap.
    Returns one row per input row: ``id_column``, the columns of ``carry``, ``n_bytes``, ``n_removed``,
    ``n_spans``, ``kept_sha256`` and ``kept``, the text that is left (without characters that lost
    some of their bytes). A null text is treated as an empty one.
    """
    text = F.coalesce(text_column, F.lit(""))
    texts = docs.select(text.alias("text"), F.xxhash64(id_column, text).alias("doc"))
    working: list[str] = []
    with recorded_tables(working):
        spans, bodies = repeated_spans(texts, words)
    per_text = spans.distinct().groupBy("doc").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def cut(row: dict) -> Iterator[tuple]:
        kept, removed, runs = remove_spans(row["text"], spans_of_words(row["text"], row["spans"]) if words else row["spans"])
        yield row["doc"], removed, runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")

    changed = stored(_rows(bodies.join(per_text, "doc"), cut, "doc long, n_removed long, n_spans long, sha string, kept string"), "cut-texts")
    remove_recorded(docs.sparkSession, working)  # all texts are moved once more below, and need the room
    own = F.struct(id_column, *carry).alias("own")
    return docs.select(own, text.alias("text"), F.xxhash64(id_column, text).alias("doc")).join(changed, "doc", "left").select(
        "own.*", F.octet_length("text").cast("long").alias("n_bytes"), F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("sha", F.sha2("text", 256)).alias("kept_sha256"),
        F.coalesce("kept", "text").alias("kept"))
