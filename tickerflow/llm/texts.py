"""Texts as byte arrays inside Arrow tasks: words, hashes of spans, batch helpers.

Words are runs of bytes other than the space and the control characters tab to carriage
return. UTF-8 never uses those bytes inside a longer character, so words can be cut on
bytes. Hashes are 64-bit polynomials over bytes: a running sum gives the hash of any span
in constant time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.session import run_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 64, 256, np.uint64)
ARROW_TYPES = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _BASE_INVERSE)}


_kept_functions: list[Callable] = []


def kept_between_tasks(function: Callable) -> Callable:
    """Mark a cached function whose results a worker process keeps for later tasks of the same kind."""
    _kept_functions.append(function)
    return function


def release_caches(but: Callable | None = None) -> None:
    """Drop what tasks of other kinds have left in this worker process."""
    for function in _kept_functions:
        if function is not but:
            function.cache_clear()


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64; the table is kept and doubled when short."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, 2 * len(_powers[base]), 1 << 16), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def as_bytes(text: bytes | None) -> np.ndarray:
    return np.frombuffer(text or b"", np.uint8)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a text."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


class SpanHashes:
    """Hashes of any spans of one sequence of bytes (or of 64-bit values)."""

    def __init__(self, data: np.ndarray) -> None:
        values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(data)), out=self.sums[1:])
        self.shifts = powers(_BASE_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scrambled((self.sums[ends] - self.sums[starts]) * self.shifts[starts])


def word_hashes(data: np.ndarray) -> np.ndarray:
    starts, ends = word_bounds(data)
    return SpanHashes(data).of(starts, ends)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(hashes) - size + 1)
    return SpanHashes(hashes).of(starts, starts + size)


def in_slices(column: pa.Array, most: int = 1 << 19) -> Iterator[list[bytes]]:
    """The texts of a column as bytes (null: empty), in runs of at most ``most`` bytes; a longer text stands alone."""
    column = column.cast(pa.binary())
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(), dtype=np.int64)
    begin, done = 0, 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(ends, done + most, "right")))
        yield [text or b"" for text in column.slice(begin, end - begin).to_pylist()]
        begin, done = end, int(ends[end - 1])


def map_rows(docs: DataFrame, text_column: str, row: Callable[[bytes], tuple], schema: str, *keep: str) -> DataFrame:
    """Apply ``row`` to the UTF-8 bytes of each text (null: empty); returns ``keep`` and the values of ``schema``."""
    source = docs.select(*keep, docs[text_column].alias("__text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "__text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_caches()
        for batch in batches:
            done = 0
            for texts in in_slices(batch.column("__text")):
                found = [row(t) for t in texts]
                columns = [batch.column(c).slice(done, len(texts)) for c in keep] + [pa.array(v, k) for v, k in zip(zip(*found), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                done += len(texts)

    out_schema = f"{kept}, {schema}"
    names = [*keep, *(part.split()[0] for part in schema.split(", "))]
    kinds = [ARROW_TYPES[part.split()[1]] for part in schema.split(", ")]
    return source.mapInArrow(run, out_schema)


_recorders: list[list[str]] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back, so that later steps need no recomputation."""
    path = run_folder(df.sparkSession, name)
    for folders in _recorders:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def recorded_tables(folders: list[str]) -> Iterator[None]:
    """Note in ``folders`` where ``stored`` writes to meanwhile."""
    _recorders.append(folders)
    try:
        yield
    finally:
        _recorders.pop()


def remove_recorded(spark: SparkSession, folders: list[str]) -> None:
    """Remove the tables noted by ``recorded_tables`` in this process, and forget them."""
    while folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def beside(keys: DataFrame, most: int = 2_000_000) -> DataFrame:
    """``keys`` for a join with long texts: sent to all tasks if there are at most ``most`` rows, else shuffled."""
    return F.broadcast(keys) if keys.count() <= most else keys
