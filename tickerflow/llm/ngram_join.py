"""Documents whose sets of word n-grams are nearly equal, by a grouped prefix join.

Two sets with a Jaccard similarity of at least t must share one of their first
``n - ceil(t n) + 1`` shingles in any common order. The order puts shingles that stand in
many documents last. Documents with equal sets are one node; nodes with equal prefixes and
sizes are one group, whose prefix is spread only once. Candidate pairs pass a filter on
sizes, on 512-bit parity sketches and on counts by hash range, which never overstate how many
shingles differ, and are then checked on the texts.

Only components are asked for, so a large group of near copies needs no pair for each two
of them: first every group is held against one partner per prefix shingle; after that only
pairs that still lie in different components are looked at, all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.components import connected_components
from tickerflow.llm.texts import (
    as_bytes, beside, in_slices, lower_ascii, map_rows, recorded_tables, release_caches, remove_recorded, scrambled, stored, windows,
    word_hashes)

SKETCH_LONGS = 8
SPREAD_COUNTS = 512
FREQUENT_SHARE = 2e-6  # of all shingles; at most half a million can be so frequent
PART_SHINGLES = 2_000_000  # counted at a time in a task
_SKETCH = [f"s{k}" for k in range(SKETCH_LONGS)]


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``size`` lower-cased words; a shorter text is one run."""
    words = word_hashes(lower_ascii(as_bytes(text)))
    return np.unique(windows(words, min(size, max(1, len(words)))))


def frequent_shingles(docs: DataFrame, text_column: str, words: int) -> np.ndarray:
    """Sorted hashes of the shingles that stand in most documents, for the common order only.

    A shingle frequent overall is frequent in at least one part of the data. So each task
    reports what is frequent in its parts, and the list is bounded by ``1 / FREQUENT_SHARE``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_caches()
        held: list[np.ndarray] = []
        size = 0

        def report() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts > max(3, FREQUENT_SHARE * sum(map(len, held)))
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

        for batch in batches:
            for text in chain.from_iterable(in_slices(batch.column(0))):
                held.append(shingle_set(text, words))
                size += len(held[-1])
                if size > PART_SHINGLES:
                    yield report()
                    held.clear()
                    size = 0
        if held:
            yield report()

    counted = docs.select(text_column).mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    most = counted.orderBy(F.desc("n"), "shingle").limit(int(1 / FREQUENT_SHARE)).select("shingle").toArrow()
    return np.sort(most.column(0).to_numpy().view(np.uint64))


def sketch_row(text: bytes, frequent: np.ndarray, percent: int, words: int) -> tuple:
    """Size, identity, prefix, counts by hash and parity sketch of a text's shingle set."""
    shingles = shingle_set(text, words)
    n = len(shingles)
    if not n:
        return (0, None, [], b"", *[0] * SKETCH_LONGS)
    identity = int(scrambled(shingles + np.uint64(n)).sum(dtype=np.uint64).view(np.int64))
    common = np.zeros(n, bool)
    if len(frequent):
        common = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles
    prefix = np.concatenate((shingles[~common], shingles[common]))[:n + 1 - -(-n * percent // 100)]
    odd = np.bincount((shingles >> np.uint64(7)).astype(np.int64) & (64 * SKETCH_LONGS - 1), minlength=64 * SKETCH_LONGS) & 1
    spread = np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (SPREAD_COUNTS - 1), minlength=SPREAD_COUNTS)
    return (n, identity, prefix.view(np.int64).tolist(), spread.astype(np.min_scalar_type(spread.max())).tobytes(), *np.packbits(odd.astype(bool), bitorder="little").view(np.int64).tolist())


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches of the rows ``a`` and ``b`` allow a similarity of ``percent``.

    With a similarity of p percent, at most (100 - p) / (100 + p) of the summed sizes differ,
    and every odd bit that differs between two sketches stands for a shingle that does.
    """
    apart = reduce(lambda x, y: x + y, [F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in _SKETCH])
    x, y = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & ((100 + percent) * apart <= (100 - percent) * (x + y))


def may_begin(a: str, b: str, percent: int) -> Column:
    """Whether the shingle at ``place`` of both rows can be the first that two similar sets share.

    Nothing before the first common shingle is shared, so at most the shorter rest is. Similar
    sets pass at their first common shingle; other pairs seldom pass anywhere.
    """
    rest = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return (100 + percent) * rest >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _near_counts(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose shingles, counted by ranges of their hashes, differ no more than is allowed.

    This bound is sharp for long texts too, whose parity sketches look all alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("x"), batch.column("y")):
                # Counts are as wide as the largest of a text needs.
                one, two = (np.frombuffer(v, f"u{len(v) // SPREAD_COUNTS}").astype(np.int64) for v in (one.as_py(), two.as_py()))
                keep.append((100 + percent) * int(np.abs(one - two).sum()) <= (100 - percent) * int(one.sum() + two.sum()))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(nodes.select(F.col("node").alias("a"), F.col("spread").alias("x")), "a")
            .join(nodes.select(F.col("node").alias("b"), F.col("spread").alias("y")), "b").mapInArrow(run, "a long, b long"))


def _verified(pairs: DataFrame, source: DataFrame, nodes: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs (``a``, ``b``) of ``nodes`` whose texts in ``source`` are similar enough."""
    pairs = stored(_near_counts(pairs, nodes, percent), "near-pairs")
    needed = nodes.select("node", "key").join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node")
    bodies = stored(source.select("key", "text").join(beside(needed), "key").select("node", F.col("text").alias("body"))
                    .dropDuplicates(["node"]), "near-texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(c).cast(pa.binary()) for c in ("x", "y"))
            keep = []
            for one, two in zip(x, y):
                one, two = shingle_set(one.as_py(), words), shingle_set(two.as_py(), words)
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = (pairs.join(bodies.select(F.col("node").alias("a"), F.col("body").alias("x")), "a")
             .join(bodies.select(F.col("node").alias("b"), F.col("body").alias("y")), "b"))
    return texts.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 90, words: int = 3
) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``id_column``, ``n_shingles`` and ``component_id``, the
    smallest id that links lead to. A document without words, null texts included, is alone.
    Rows that share an id are documents of their own.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("key", F.xxhash64("text"))
    working: list[str] = []
    with recorded_tables(working):
        found = _components(source, percent, words)
    found = stored(found, "near-groups")
    remove_recorded(docs.sparkSession, working)  # whoever joins the texts with the result needs the room
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _components(source: DataFrame, percent: int, words: int) -> DataFrame:
    """``id``, ``n`` and ``component`` (null: alone) of every row of ``source`` (id, text, key)."""
    spark = source.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_shingles(source, "text", words))
    schema = "n long, node long, prefix array<long>, spread binary, " + ", ".join(f"{s} long" for s in _SKETCH)
    sketched: list[str] = []
    with recorded_tables(sketched):
        rows = stored(map_rows(source, "text", lambda t: sketch_row(t, frequent.value, percent, words), schema, "id", "key"), "shingle-sketches")

    # Equal sets are one node; nodes with equal sizes and prefixes are one group.
    nodes = (rows.where("node is not null").groupBy("node")
             .agg(F.min("id").alias("id"), F.min("key").alias("key"), *[F.first(c).alias(c) for c in ("n", "prefix", "spread", *_SKETCH)])
             .withColumn("group", F.xxhash64("prefix", "n")))
    nodes = stored(nodes, "shingle-nodes")
    rows = stored(rows.select("id", "n", "node"), "shingle-counts")
    remove_recorded(spark, sketched)
    # Most groups have one node, which leads itself. Only the others are looked up, so that prefixes need not move for it.
    crowded = stored(nodes.groupBy("group").agg(F.min("node").alias("leader"), F.count("*").alias("members")).where("members > 1"), "crowded-groups")
    led = (nodes.join(beside(crowded), "group", "left")
           .withColumns({"leader": F.coalesce("leader", "node"), "members": F.coalesce("members", F.lit(1))}))
    # Every shingle of every prefix moves here, once, so its row is short: the leader stands for the group.
    spread = led.where("node = leader").select("leader", "members", F.posexplode("prefix").alias("place", "token")).repartition("token")
    # One partner per shingle, another for each, so that a large group is held against many.
    turn, holders = F.xxhash64("token"), Window.partitionBy("token")
    shared = (spread.withColumns({"holders": F.sum("members").over(holders), "least": F.min(F.col("leader").bitwiseXOR(turn)).over(holders)})
              .where("holders > 1").select("token", "place", "leader", F.col("least").bitwiseXOR(turn).alias("partner")))
    shared = stored(shared, "shared-shingles")
    first = (shared.where("leader <> partner").select(F.col("leader").alias("a"), F.col("partner").alias("b"))
             .union(led.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))).distinct())
    sketches = nodes.select("node", "n", *_SKETCH)
    first = (first.join(sketches.alias("x"), F.col("a") == F.col("x.node")).join(sketches.alias("y"), F.col("b") == F.col("y.node"))
             .where(may_link("x", "y", percent)).select("a", "b"))

    links = stored(_verified(first, source, nodes, percent, words), "near-links")
    labels = connected_components(links)

    # What still lies apart: every pair with a common prefix shingle and different labels.
    placed = (led.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
              .select("leader", "node", "label", "n", *_SKETCH))
    members = shared.select("token", "place", "leader").join(placed, "leader")
    apart = members.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("token")
    members = stored(members.join(apart, "token", "left_semi"), "apart-shingles")
    x, y = members.alias("x"), members.alias("y")
    second = (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.node") < F.col("y.node"))
                     & (F.col("x.label") != F.col("y.label")) & may_begin("x", "y", percent) & may_link("x", "y", percent))
              .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    more = stored(_verified(second, source, nodes, percent, words), "near-links")
    if more.limit(1).count():
        labels = connected_components(links.union(more))

    named = nodes.select("node", "id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = named.groupBy("label").agg(F.min("id").alias("component"))
    component = named.join(smallest, "label").select("node", "component")
    return rows.join(component, "node", "left").select("id", "n", "component")
