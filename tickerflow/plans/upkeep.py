"""Upkeep of a stored history: repeated loads are dropped and small files merged, day by day.

The history is Parquet partitioned by snapshot day. A day is rewritten whole and takes the old
one's place when the write is committed, so a failed run leaves the old history as it was, and
days that are not rewritten keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tickerflow.functions.times import extract_date
from tickerflow.operators.history import one_row_per_snapshot
from tickerflow.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from tickerflow.session import run_folder, shared_root
from tickerflow.sources.sinks import rebalanced, write_partitions
from tickerflow.sources.tables import read_history

DAY = "extract_date"
STORE_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField(DAY, T.DateType())])


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The stored history with its partition column."""
    return spark.read.schema(STORE_SCHEMA).option("basePath", path).parquet(path)


def append_days(history: DataFrame, path: str) -> None:
    """Add rows to the stored history as they are; a day gets new files beside those that it has."""
    rows = history.withColumn(DAY, extract_date("extraction_timestamp"))
    rebalanced(rows, [DAY]).write.mode("append").partitionBy(DAY).parquet(path)


def write_compact(history: DataFrame, path: str) -> None:
    """Put the rows of ``history``, without repeats, in place of what the store has of their days."""
    write_partitions(one_row_per_snapshot(history).withColumn(DAY, extract_date("extraction_timestamp")), path, [DAY])


def compact_days(spark: SparkSession, path: str) -> list:
    """Rewrite the days that have several files; returns them.

    A day in a single file needs nothing if its rows came through here: whatever was loaded
    since, repeats included, lies in files of its own.
    """
    shared_root(spark)  # the rows are checkpointed before their files are replaced
    stored = read_days(spark, path)
    files = stored.select(DAY, F.col("_metadata.file_path").alias("file")).distinct().groupBy(DAY).count()
    days = [r[DAY] for r in files.where("count > 1").select(DAY).orderBy(DAY).collect()]
    if days:
        write_compact(stored.where(F.col(DAY).isin(days)).select(*HISTORY_COLUMNS).checkpoint(), path)
    return days


def compact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history without repeats, one day beside the other, and read it back."""
    path = run_folder(spark, "history")
    write_compact(read_history(spark, tables_dir), path)
    return read_days(spark, path).select(*HISTORY_COLUMNS)


# --- DuckDB statement of the result ----------------------------------------------------

COMPACT_HISTORY_SQL = f"""
SELECT DISTINCT ON ({', '.join(c for c in HISTORY_COLUMNS if c not in ('id', 'created_at'))}) {', '.join(HISTORY_COLUMNS)}
FROM price_history
ORDER BY id DESC"""
