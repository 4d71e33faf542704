"""Writers: published views, partition-replacing appends, JSON reports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Give ``query`` a name in the catalog, for all sessions that share it; each read runs the query anew."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    The rebalance hint keeps each partition value's rows together (few files per value)
    while adaptive execution splits a value holding a large share of the rows over
    several tasks and merges tiny ones, so a hot day or batch is not written by one task.
    """
    return df.hint("rebalance", *partition_by)


def write_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet",
                     options: dict[str, str] | None = None, held: DataFrame | None = None, tasks: int | None = None) -> None:
    """Write ``df`` replacing only the partitions it holds; other partitions stay untouched.

    Used for idempotent appends: a replayed batch replaces its own partition. ``held`` lists
    partitions that ``df`` stands for; those that it no longer fills are left empty. ``tasks``
    is for many partitions of a row or two, which would all be merged into one task for their size.
    """
    dealt = df.repartition(tasks, *partition_by) if tasks else rebalanced(df, partition_by)
    writer = (
        dealt.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .options(**(options or {}))
    )
    writer.format(fmt).save(path)
    if held is not None:
        filled = df.select(*[df[c].alias(f"{c}_") for c in partition_by]).distinct()
        same = [held[c].eqNullSafe(filled[f"{c}_"]) for c in partition_by]
        # Only what a corrected batch has lost altogether, so hardly ever a row.
        for lost in held.join(filled, same, "left_anti").collect():
            df.drop(*partition_by).limit(0).write.mode("overwrite").format(fmt).save(f"{path}/{partition_folder(lost.asDict())}")


def partition_folder(values: dict[str, object]) -> str:
    """The folder of a partition below its table, named as Spark names it."""
    def text(value: object) -> str:
        if value is None or value == "":
            return "__HIVE_DEFAULT_PARTITION__"
        return re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", str(value))

    return "/".join(f"{name}={text(value)}" for name, value in values.items())


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as one JSON document with NULL fields kept, replacing the previous one."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_document(spark: SparkSession, path: str) -> DataFrame:
    """Read written JSON documents back as text, one row per document in column ``document``."""
    return spark.read.text(path).withColumnRenamed("value", "document")
