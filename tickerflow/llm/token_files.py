"""Token id files: documents in id order, their ids end to end, with compact boundaries.

A file holds a small head, the end position of every document in Elias-Fano code and the
ids as 16-bit or 32-bit integers. Any document is found by selecting two boundaries; no
table of offsets is kept.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.elias_fano import EliasFano, encode
from tickerflow.llm.shared_files import map_file, write_file
from tickerflow.llm.texts import as_bytes, in_slices, stored
from tickerflow.llm.word_cache import CachedEncoder
from tickerflow.session import run_folder

SHARD_ROWS = 10_000

# Classes of ASCII bytes for cutting: 0 white space, 1 letter, 2 other, 3 apostrophe or not ASCII.
_KIND = np.full(256, 3, np.uint8)
_KIND[:128] = 2
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[ord("'")] = 3


class WordEncoder(CachedEncoder):
    """Encodes texts with a tokenizer that never joins across white space or from letters to signs.

    Texts are cut there and every distinct word is encoded once. ASCII capitals in front of
    ASCII bytes are lowered first, as the tokenizer itself does. The strings of its special
    tokens are words of their own, as they stand in the text.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        special = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, special)) or b"(?!)")

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def cut(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        joined = b" ".join([*texts, b""])
        special = [m.span() for m in self.special.finditer(joined)]
        data = as_bytes(joined)
        capital = (data >= ord("A")) & (data <= ord("Z"))
        capital[:-1] &= data[1:] < 128
        for a, b in special:
            capital[a:b] = False
        data = data + capital * np.uint8(32)
        kind = _KIND[data]
        one, two = kind[:-1], kind[1:]
        apart = (one != two) & ((one == 0) | (two == 0) | ((one != 3) & (two != 3)))
        for a, b in special:
            apart[max(0, a - 1):b] = False
            apart[[b - 1, *([a - 1] if a else [])]] = True
        starts = np.concatenate(([0], np.flatnonzero(apart) + 1))
        ends = np.append(starts[1:], len(data))
        words = kind[starts] != 0
        return data, starts[words], ends[words], np.cumsum([len(t) + 1 for t in texts])


@cache
def encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    return WordEncoder(path)


def write_token_files(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = 1,
    folder: str | None = None,
) -> DataFrame:
    """Encode all texts and write them in ascending id order; returns the list of files.

    Ids of documents are integers. Each text is followed by ``end_id``; a null text is empty. The list has ``shard``, ``file``,
    ``documents``, ``ids`` and ``start``, the number of ids in all files before. Rows that
    share an id stand side by side in the order of their text's hash; rows without an id come
    first.
    """
    spark = docs.sparkSession
    folder = folder or run_folder(spark, "token-files")
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    shards = max(spark.sparkContext.defaultParallelism, docs.count() // SHARD_ROWS)
    ordered = source.repartitionByRange(shards, "id").sortWithinPartitions("id", F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, known, parts, lengths, keys = TaskContext.get().partitionId(), encoder(tokenizer), [], [], []
        for batch in batches:
            keys.append(batch.column("id"))
            for some in in_slices(batch.column("text")):
                ids, counts = known.encode(some)
                parts.append(np.insert(ids, np.cumsum(counts), end_id).astype(np.uint16 if width == 2 else np.uint32))
                lengths.append(counts + 1)
        if not lengths:
            return
        counts = np.concatenate(lengths)
        ends = encode(np.cumsum(counts))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, pa.schema([("id", pa.int64())])) as out:
            out.write_batch(pa.RecordBatch.from_arrays([pa.concat_arrays(keys)], ["id"]))
        listed = sink.getvalue().to_pybytes()
        listed += bytes(-len(listed) % 8)
        file = f"{folder}/{shard:06d}.ids"
        write_file(file, [np.array([width, len(ends), len(listed)], np.uint64).tobytes(), ends, listed,
                          *(p.tobytes() for p in parts)])
        yield pa.RecordBatch.from_pydict(
            {"shard": [shard], "file": [file], "documents": [len(counts)], "ids": [int(counts.sum())]})

    from tokenizers import Tokenizer

    width = 2 if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    files = stored(ordered.mapInArrow(run, "shard long, file string, documents long, ids long"), "token-file-list")
    counts = sorted(files.select("shard", "ids").collect())
    starts = np.concatenate(([0], np.cumsum([c for _, c in counts]))).tolist()
    begun = spark.createDataFrame([(s, b) for (s, _), b in zip(counts, starts)], "shard long, start long")
    return files.join(F.broadcast(begun), "shard")


class TokenFile:
    """One file, mapped into memory."""

    def __init__(self, uri: str) -> None:
        data = map_file(uri)
        width, ends, listed = (int(x) for x in data[:24].view(np.uint64))
        self.ends = EliasFano(data[24:24 + ends])
        at = 24 + ends
        self.keys = pa.ipc.open_stream(data[at:at + listed].tobytes()).read_all().column("id").combine_chunks()
        self.ids = data[at + listed:].view(np.uint16 if width == 2 else np.uint32)

    def bounds(self, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First id and end of the documents at places ``i``."""
        ends = self.ends.get(i).astype(np.int64)
        starts = np.zeros(len(i), np.int64)
        later = np.flatnonzero(np.asarray(i) > 0)
        starts[later] = self.ends.get(np.asarray(i)[later] - 1).astype(np.int64)
        return starts, ends


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Per document of the files: id, ``start`` over all files, ``n_tokens`` and the CRC-32 of its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                file = TokenFile(uri)
                starts, ends = file.bounds(np.arange(file.ends.count))
                sums = [zlib.crc32(file.ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [file.keys, pa.array(starts + start), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["id", "start", "n_tokens", "ids_crc32"])

    return files.select("file", "start").repartition(max(1, files.count()), "file").mapInArrow(
        run, "id long, start long, n_tokens long, ids_crc32 long")
