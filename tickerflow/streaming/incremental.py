"""Merging new history rows into the daily table, touching only the days they fall on.

The daily table is Parquet partitioned by extract_date and keeps the winner's
extraction time and id. A merge reads only the touched day partitions, picks the
winner among the stored rows and the new candidates, and replaces just those
partitions. Picking a maximum is idempotent, so replaying a micro-batch after a
restart changes nothing, and a late row corrects its own day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tickerflow.operators.daily import keep_latest, last_snapshot_per_day
from tickerflow.operators.staging import stage_prices
from tickerflow.schemas import DAILY_COLUMNS, HISTORY_SCHEMA
from tickerflow.sources.sinks import write_partitions

_TYPES = {f.name: f.dataType for f in HISTORY_SCHEMA.fields}
DAILY_STORE_SCHEMA = T.StructType(
    [T.StructField(c, T.DateType() if c == "extract_date" else _TYPES[c]) for c in DAILY_COLUMNS]
    + [T.StructField("extraction_timestamp", T.TimestampNTZType()), T.StructField("id", T.LongType())]
)


def read_daily_store(spark: SparkSession, path: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Read the daily table (optionally only some day partitions); absent reads as empty."""
    try:
        df = spark.read.schema(DAILY_STORE_SCHEMA).option("basePath", path).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        df = spark.createDataFrame([], DAILY_STORE_SCHEMA)
    df = df.select(*DAILY_STORE_SCHEMA.fieldNames())
    if dates is not None:
        df = df.where(F.col("extract_date").isin(dates))
    return df


def merge_daily(new_history: DataFrame, path: str) -> list[dt.date]:
    """Fold new history rows into the daily table at ``path``; returns the days it replaced."""
    spark = new_history.sparkSession
    candidates = last_snapshot_per_day(stage_prices(new_history), keep_tiebreak=True).persist()
    # One value per touched day: bounded by the days a load covers.
    dates = sorted(r["extract_date"] for r in candidates.select("extract_date").distinct().collect())
    if dates:
        stored = read_daily_store(spark, path, dates)
        merged = keep_latest(stored.unionByName(candidates)).select(*DAILY_STORE_SCHEMA.fieldNames())
        # Cut the lineage to the partitions about to be replaced before writing over them.
        merged = merged.checkpoint(eager=True)
        write_partitions(merged, path, ["extract_date"])
    candidates.unpersist()
    return dates
