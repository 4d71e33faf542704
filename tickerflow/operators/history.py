"""Bookkeeping over loads of the history table: replays and the days each load touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickerflow.functions.times import extract_date
from tickerflow.schemas import HISTORY_COLUMNS

# A snapshot is identified by the coin, its extraction time and every value column.
SNAPSHOT_COLUMNS = ["coin_id", "extraction_timestamp"] + HISTORY_COLUMNS[HISTORY_COLUMNS.index("symbol"):HISTORY_COLUMNS.index("last_updated") + 1]


def history_replay_duplicates(history: DataFrame) -> DataFrame:
    """Rows repeating an earlier load of the same snapshot under a new id, with the kept (smallest) id.

    Copies of one id are collapsed first by an aggregation with map-side partial
    aggregation, so a row copied a huge number of times never lands whole in one task;
    the window then only sees one row per (snapshot, id), i.e. one per load of that
    snapshot. Snapshot columns compare NULLs as equal.
    """
    ids = history.select(*SNAPSHOT_COLUMNS, "id").dropDuplicates()
    w = Window.partitionBy(*SNAPSHOT_COLUMNS)
    return (
        ids.withColumn("kept_id", F.min("id").over(w))
        .where(F.col("id") != F.col("kept_id"))
        .select("id", "kept_id", "coin_id", "extraction_timestamp")
    )


def dates_touched_by_loads(history: DataFrame) -> DataFrame:
    """Per load (rows sharing created_at) and snapshot day: row count, and whether the day is late."""
    return (
        history.groupBy("created_at", extract_date("extraction_timestamp").alias("extract_date"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("late", F.col("extract_date") < F.to_date("created_at"))
    )


def one_row_per_snapshot(history: DataFrame) -> DataFrame:
    """History without repeats: of rows that differ in ``id`` and ``created_at`` only, the one with the highest id.

    Repeats collapse in a partial aggregation before the shuffle. NULLs compare as equal.
    """
    newest = F.max(F.struct("id", "created_at")).alias("newest")
    kept = history.groupBy(*SNAPSHOT_COLUMNS).agg(newest).withColumns({"id": F.col("newest.id"), "created_at": F.col("newest.created_at")})
    return kept.select(*HISTORY_COLUMNS)
