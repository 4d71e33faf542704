"""Row numbers and running totals over a global order without funnelling the rows into one task.

A window without partitions moves every row to a single task. For orderings whose size grows
with the data (all daily rows, all coins of a day) the rows are range-partitioned by the sort,
numbered or added up within each partition, and offset by what stands in the partitions before
them. Only one number per partition reaches the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickerflow.session import shared_root


def _in_ranges(df: DataFrame, order: list[Column], measure: Column) -> tuple[DataFrame, DataFrame]:
    """Rows sorted into range partitions (``_part``, ``_mono``), and ``_offset``: the measure of all partitions before each."""
    spark = df.sparkSession
    shared_root(spark)  # checkpoints go to the shared folder
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = {r["_part"]: r["n"] for r in tagged.groupBy("_part").agg(measure.alias("n")).collect()}
    parts = sorted(sizes)
    starts = [0, *accumulate(sizes[p] for p in parts)][:-1]
    # One row per partition: a bounded broadcast.
    return tagged, F.broadcast(spark.createDataFrame(list(zip(parts, starts)), "_part int, _offset long"))


def with_global_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal") -> DataFrame:
    """Number rows 1..n in ``order`` (which must be total for stable numbers)."""
    tagged, offsets = _in_ranges(df, order, F.count("*"))
    numbered = tagged.join(offsets, "_part").withColumn(
        name,
        F.col("_offset") + (F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)) + F.lit(1),
    )
    return numbered.drop("_part", "_mono", "_offset")


def with_running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of the whole-number column ``value`` over all rows up to this one in ``order`` (NULLs count as 0)."""
    tagged, offsets = _in_ranges(df, order, F.coalesce(F.sum(value), F.lit(0)))
    upto = Window.partitionBy("_part").orderBy("_mono").rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("_offset") + F.coalesce(F.sum(value).over(upto), F.lit(0))
    return tagged.join(offsets, "_part").withColumn(name, total.cast("long")).drop("_part", "_mono", "_offset")
