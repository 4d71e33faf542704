"""The history table as Parquet, partitioned by snapshot day and batch, and its quarantine.

A load replaces its batches as a whole (dynamic partition overwrite), so a batch lands all
or nothing and replaying it changes nothing. The quarantine has a row or two for most batches
and is partitioned by the day of the batch alone: a folder for each batch would cost more
than all its rows. Beside the history stands a small ledger with one
row for each loaded batch: what it was made from and how many rows it has. Loads read it to know
what is pending and how large the history is, and open only the files of their own batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tickerflow.functions.times import wall_clock_literal
from tickerflow.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from tickerflow.sources.published import read_published, replace_published
from tickerflow.sources.sinks import write_partitions

PARTITIONS = ["extract_date", "batch_id"]
ORIGIN = [T.StructField("request_id", T.LongType()), T.StructField("pos", T.IntegerType())]
STORE_SCHEMA = T.StructType(
    HISTORY_SCHEMA.fields + ORIGIN + [T.StructField("extract_date", T.DateType()), T.StructField("batch_id", T.StringType())]
)
QUARANTINE_SCHEMA = T.StructType(ORIGIN + [T.StructField("reason", T.StringType()), T.StructField("batch_id", T.StringType())])
BATCH_DAY = "batch_day"  # the first eight characters of a batch key, YYYYMMDD
# Requests are those whose pages a batch was made from; batches that arrived transformed have none.
LEDGER_COLUMNS = "batch_id string, requests array<bigint>, rows bigint, loaded_at timestamp_ntz"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_history_rows(spark: SparkSession, path: str) -> DataFrame:
    """All columns of the store: history's own, the origin of each row and the partition columns."""
    return _read(spark, path, STORE_SCHEMA)


def read_history_store(spark: SparkSession, path: str, with_partitions: bool = False) -> DataFrame:
    """Read a history store; an absent store reads as an empty table."""
    return read_history_rows(spark, path).select(*HISTORY_COLUMNS, *(PARTITIONS if with_partitions else []))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected records with batch, request, position and reason."""
    return _quarantined(spark, path).select(*QUARANTINE_SCHEMA.fieldNames())


def _quarantined(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, T.StructType([*QUARANTINE_SCHEMA.fields, T.StructField(BATCH_DAY, T.StringType())]))


def _with_batch_day(df: DataFrame) -> DataFrame:
    return df.withColumn(BATCH_DAY, F.substring("batch_id", 1, 8))


def of_batches(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """What a table partitioned by batch holds of ``batches``; partitions outside their range are not opened."""
    first, last = batches.agg(F.min("batch_id"), F.max("batch_id")).first()
    near = stored.where(F.col("batch_id").between(F.lit(first), F.lit(last)))
    return near.join(batches.select("batch_id").distinct(), "batch_id", "left_semi").select(*stored.columns)


def append_history(rows: DataFrame, path: str, batches: DataFrame) -> None:
    """Replace what the store holds of ``batches`` (column ``batch_id``) by ``rows``."""
    out = rows.withColumn("extract_date", F.to_date("extraction_timestamp")).select(*STORE_SCHEMA.fieldNames())
    held = of_batches(read_history_rows(rows.sparkSession, path), batches).select(*PARTITIONS).distinct().checkpoint()
    write_partitions(out, path, PARTITIONS, held=held)


def write_quarantine(rejects: DataFrame, path: str, batches: DataFrame) -> None:
    """Replace what the quarantine holds of ``batches`` (column ``batch_id``) by ``rejects``.

    Other batches of the same days are written again with them, from a copy, since their partitions are replaced.
    """
    replaced = batches.select("batch_id").distinct()
    days = _with_batch_day(replaced).select(BATCH_DAY).distinct()
    stored = _quarantined(rejects.sparkSession, path).join(days, BATCH_DAY, "left_semi").checkpoint()
    kept = stored.join(replaced, "batch_id", "left_anti")
    out = _with_batch_day(rejects).unionByName(kept)
    write_partitions(out, path, [BATCH_DAY], held=stored.select(BATCH_DAY).distinct())


def with_other_requests(new: DataFrame, stored: DataFrame, requests: DataFrame) -> DataFrame:
    """``new`` plus what its batches already hold from requests other than ``requests``.

    The pages of one batch may arrive in several loads. The result is written out first,
    because the partitions that it is read from are replaced next.
    """
    kept = of_batches(stored, requests).join(requests.select("request_id"), "request_id", "left_anti")
    return new.unionByName(kept.select(*new.columns)).checkpoint()


# --- ledger --------------------------------------------------------------------------

def read_ledger(spark: SparkSession, history_path: str) -> DataFrame:
    """One row for each batch in the history at ``history_path``, batches without any accepted record included."""
    ledger = read_published(spark, f"{history_path.rstrip('/')}_ledger")
    return spark.createDataFrame([], LEDGER_COLUMNS) if ledger is None else ledger


def record_loads(loads: DataFrame, history_path: str, loaded_at: dt.datetime) -> int:
    """Enter ``loads`` (batch_id, requests, rows) in the ledger, each in place of its batch's entry.

    Requests are added to those that the batch had. Returns the number of rows in the history.
    """
    known = read_ledger(loads.sparkSession, history_path)
    earlier = known.select("batch_id", F.col("requests").alias("earlier"))
    entries = loads.join(earlier, "batch_id", "left").select(
        "batch_id", F.when(F.col("requests").isNotNull(), F.array_union("requests", F.coalesce("earlier", F.array().cast("array<bigint>"))))
        .alias("requests"), "rows", wall_clock_literal(loaded_at).alias("loaded_at"))
    ledger = known.join(loads, "batch_id", "left_anti").unionByName(entries)
    written = replace_published(ledger, f"{history_path.rstrip('/')}_ledger")
    return written.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
