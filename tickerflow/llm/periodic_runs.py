"""Find stretches of words that repeat with a fixed period, and keep their first period only.

For every period the places at its multiples form a grid. A stretch of four periods or more
holds three grid places in a row whose word equals the word one period later, so only such
places are looked at more closely: how far they agree with the text one period on says where
the stretch ends, and a search among the places before them where it begins. The grids of all
periods together have about n log n places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerflow.llm.common_extensions import CommonExtensions
from tickerflow.llm.texts import as_bytes, in_slices, scrambled, word_hashes

LEAST_PERIODS = 4
LEAST_WORDS = 6
GRID_AT_ONCE = 1 << 21
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _grids(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Text, period, number and count of the grid places of texts with ``counts`` words, some at a time."""
    periods = counts // LEAST_PERIODS
    text = np.repeat(np.arange(len(counts)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    places = (counts[text] - 1) // period
    upto = np.cumsum(places)
    begin = 0
    while begin < len(text):
        before = int(upto[begin - 1]) if begin else 0
        end = max(begin + 1, int(np.searchsorted(upto, before + GRID_AT_ONCE, "right")))
        some = places[begin:end]
        number = np.arange(int(some.sum())) - np.repeat(np.cumsum(some) - some, some)
        yield np.repeat(text[begin:end], some), np.repeat(period[begin:end], some), number, np.repeat(some, some)
        begin = end


def periodic_runs(texts: list[np.ndarray]) -> np.ndarray:
    """Rows (text, start, length, period) of all maximal runs in sequences of 64-bit values, in this order.

    A run has its smallest period at least four times, six values or more, and no neighbouring
    value continues it.
    """
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(texts)), counts).astype(np.uint64)
    # Words of different texts never agree, so no run crosses from one text into the next.
    codes = scrambled(np.concatenate([*texts, np.zeros(0, np.uint64)]) + owner * np.uint64(0x9E3779B97F4A7C15))
    extensions, found = None, []
    for text, period, number, places in _grids(counts):
        at = first[text] + number * period
        same = codes[at] == codes[at + period]
        held = np.flatnonzero(same[:-2] & same[1:-1] & same[2:] & (number[:-2] + 2 < places[:-2]))
        if not len(held):
            continue
        extensions = extensions or CommonExtensions(codes)
        at, period, text = at[held], period[held], text[held]
        ahead = extensions.of(at, at + period)
        # A grid place that the one before it reaches belongs to the same stretch.
        reached = np.append(False, (np.diff(held) == 1) & (number[held[1:]] > 0) & (ahead[:-1] > period[:-1]))
        keep = np.flatnonzero(~reached & (ahead > period * 2))
        at, period, text, ahead = at[keep], period[keep], text[keep], ahead[keep]
        low, high = np.maximum(first[text], at - period + 1), at.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            agrees = extensions.of(middle, middle + period[open_]) >= at[open_] - middle
            high[open_] = np.where(agrees, middle, high[open_])
            low[open_] = np.where(agrees, low[open_], middle + 1)
        length = at + ahead + period - high
        whole = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack((text, high - first[text], length, period), axis=1)[whole])
    runs = np.concatenate([*found, np.zeros((0, 4), np.int64)])
    # The same stretch also has the multiples of its period.
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))[:len(runs)]
    runs = runs[new]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The text's words, joined by single spaces, without what repeats the first period of a run."""
    words = text.split()
    if len(runs):
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, runs[:, 1] + runs[:, 3], 1)
        np.add.at(steps, runs[:, 1] + runs[:, 2], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return b" ".join(words)


def find_periodic_runs(docs: DataFrame, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of every row, its ``runs`` (start, length, period; counted in words) and ``collapsed`` text.

    A null text is empty; texts without words have no runs and collapse to an empty text. Rows
    are looked at one by one, so repeated ones give repeated results.
    """
    source = docs.select(docs[text_column].alias("__text"), *keep)
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in in_slices(batch.column("__text")):
                runs = periodic_runs([word_hashes(as_bytes(t)) for t in texts])
                ends = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
                short = [collapsed(t, runs[a:b]).decode() for t, a, b in zip(texts, ends, ends[1:])]
                fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(RUN))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(done, len(texts)) for c in batch.columns[1:]),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), fields), pa.array(short, pa.string())],
                    [*keep, "runs", "collapsed"])
                done += len(texts)

    return source.mapInArrow(run, f"{kept}runs array<struct<start:long,length:long,period:long>>, collapsed string")
