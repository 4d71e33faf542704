"""Mix sources to target weights by weighted fair queueing.

Each source's documents are shuffled by hash and queued, pass after pass. A document
finishes at virtual time ``tokens of its source up to and with it / the source's target``.
Serving all queues in order of finish time until the budget is spent gives each source its
share at every moment of the mix, as a fair queue does for network flows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.llm.texts import WORD_PATTERN, stored

ROWS_PER_RANGE = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(
    sizes: dict[str | None, int], weight: Callable[[int], float], budget: float, max_passes: float
) -> dict[str | None, float]:
    """Share ``budget`` over the sources by weight; no source gets more than ``max_passes`` times its size.

    ``weight`` maps a source's place in code point order (null last) to its weight. What a
    full source cannot take is shared again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: weight(i) for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    open_sources, left = list(order), budget
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if unit * weights[s] > max_passes * sizes[s]]
        if not full:
            return targets | {s: unit * weights[s] for s in open_sources}
        for s in full:
            targets[s] = float(max_passes * sizes[s])
            left -= targets[s]
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def _ranges(rows: int) -> int:
    return max(1, rows // ROWS_PER_RANGE)


def _budget_end(times: DataFrame, budget: float, rows: int) -> float:
    """The latest finish time at which all documents finished so far fit the budget."""
    n = _ranges(rows)
    ranged = times.withColumn("part", F.least(F.floor(F.col("finish") * n), F.lit(4 * n)).cast("long"))
    parts = ranged.groupBy("part").agg(F.sum("size").alias("part_size"))
    spent = parts.withColumn("spent", F.sum("part_size").over(Window.orderBy("part")) - F.col("part_size"))
    last = spent.where(F.col("spent") <= budget).orderBy(F.desc("part")).first()
    if last is None:
        return 0.0
    within = Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    end = (ranged.where(F.col("part") == last["part"])
           .withColumn("total", F.sum("size").over(within) + F.lit(last["spent"]))
           .where(F.col("total") <= budget).agg(F.max("finish")).first()[0])
    return end if end is not None else last["part"] / n


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_passes: int = 2, seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``id_column``, ``text_hash``, ``size`` (words),
    ``source_size``, ``target`` (words the mix wants from the source) and ``passes`` (0 to
    ``max_passes``). The mix holds ``share`` times all words, sources weigh ``weights`` in
    turn by code point order (null last). Documents without words are never taken. The
    shuffle is a hash of id and text, so reruns agree; rows equal in both are
    interchangeable. The driver holds one number per source; nothing else leaves the
    executors.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(source_column).alias("source"),
        word_count(F.col(text_column)).alias("size"),
        F.xxhash64(F.col(id_column), F.col(text_column), F.lit(seed)).alias("place")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sizes = {r["source"]: r["size"] for r in totals}
    rows, budget = sum(r["rows"] for r in totals), share * sum(sizes.values())
    targets = source_targets(sizes, lambda i: weights[i % len(weights)], budget, max_passes)
    table = spark.createDataFrame(
        [(s, sizes[s], float(t)) for s, t in targets.items()],
        T.StructType([T.StructField("named", T.StringType()), T.StructField("source_size", T.LongType()),
                      T.StructField("target", T.DoubleType())]))

    bits = _ranges(rows).bit_length()
    part = F.shiftrightunsigned("place", 64 - bits)
    ranged = sized.withColumn("part", part)
    before = (ranged.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
              .withColumn("before", F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size"))
              .select(F.col("source").alias("part_source"), F.col("part").alias("part_no"), "before"))
    within = Window.partitionBy("source", "part").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = (ranged.withColumn("within", F.sum("size").over(within))
              .join(before, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("part") == F.col("part_no")))
              .join(F.broadcast(table), F.col("source").eqNullSafe(F.col("named")))
              .select("id", "text_hash", "size", "source_size", "target", (F.col("before") + F.col("within")).alias("upto")))
    queued = stored(queued, "mix-queue")

    def finish(k: int) -> Column:
        return (F.col("upto") + k * F.col("source_size")) / F.col("target")

    served = queued.where("size > 0 and target > 0")
    times = served.select("size", F.explode(F.array(*[finish(k) for k in range(max_passes)])).alias("finish"))
    end = _budget_end(times.where("finish < 4"), sum(targets.values()), rows)
    taken = sum((F.when((F.col("size") > 0) & (finish(k) <= end), 1).otherwise(0) for k in range(max_passes)), F.lit(0))
    return queued.select(F.col("id").alias(id_column), "text_hash", "size", "source_size", "target", taken.alias("passes"))
