"""Structured Streaming jobs over landed tables.

Each job reads its input with the file stream source, runs to the end of the
available input (``availableNow``) and keeps its progress in a checkpoint under the
shared folder, so a restarted job resumes where it stopped. Sinks are idempotent per
micro-batch: re-running a batch after a failure rewrites the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tickerflow.operators import ingest as I
from tickerflow.operators.daily import latest_day, with_daily_metrics
from tickerflow.operators.rankings import top_performers
from tickerflow.operators.staging import stage_prices
from tickerflow.plans.ingest import ingest_pages
from tickerflow.schemas import API_PAGE_SCHEMA, DAILY_COLUMNS, HISTORY_SCHEMA
from tickerflow.session import run_folder
from tickerflow.sources.history_store import of_batches, read_history_store
from tickerflow.sources.sinks import write_partitions
from tickerflow.sources.tables import read_history
from tickerflow.streaming.incremental import merge_daily, read_daily_store

LATEST_QUOTE_FIELDS = ["extraction_timestamp", "id", "symbol", "name", "current_price", "market_cap_rank"]


def table_stream_path(folder: str, name: str) -> str:
    """Stream source path of a landed table: the table's folder, or its single file as a one-file glob."""
    return f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


# Compressed bytes of a micro-batch where it is not measured in files. Its fixed cost, and what its tasks
# report to the driver, then come once for many small files.
BATCH_BYTES = 2 * 1024**3


def _arriving(spark: SparkSession, schema: T.StructType, source: str, files_per_batch: int | None) -> DataFrame:
    """Files as they land, ``files_per_batch`` to a micro-batch, or as many as ``BATCH_BYTES`` hold if that is None."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def _run(stream: DataFrame, checkpoint: str, handler, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
        .foreachBatch(handler).trigger(availableNow=True).start()
    )
    query.awaitTermination()


# --- daily snapshots ---------------------------------------------------------------

def maintain_daily(spark: SparkSession, source: str, daily_path: str, checkpoint: str,
                   files_per_batch: int | None = 1) -> None:
    """Keep the daily table current from history files as they land; late rows fix their day."""
    stream = _arriving(spark, HISTORY_SCHEMA, source, files_per_batch)
    _run(stream, checkpoint, lambda df, _epoch: merge_daily(df, daily_path))


def stream_daily_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows maintained from history read as a stream (run twice: a restart adds nothing)."""
    root = run_folder(spark, "stream_daily")
    for _ in range(2):
        maintain_daily(spark, table_stream_path(tables_dir, "price_history"), f"{root}/daily", f"{root}/checkpoint",
                       files_per_batch=None)
    return read_daily_store(spark, f"{root}/daily").select(*DAILY_COLUMNS)


def daily_metrics_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart kept current from history read as a stream, derived metrics included.

    Metrics and categories follow from a day's row alone, so they are worked out on reading.
    """
    return with_daily_metrics(stream_daily_snapshots(spark, tables_dir))


# --- latest quote per coin ---------------------------------------------------------

def maintain_latest_quote(spark: SparkSession, source: str, path: str, checkpoint: str,
                          files_per_batch: int | None = 1) -> None:
    """Keep each coin's latest staged quote in streaming state; each micro-batch writes the coins it changed.

    No watermark: a coin's state is kept for as long as it exists, so no late row is
    dropped, and an older late row simply does not win.
    """
    stream = _arriving(spark, HISTORY_SCHEMA, source, files_per_batch)
    staged = stage_prices(stream)
    latest = staged.groupBy("coin_id").agg(F.max(F.struct(*LATEST_QUOTE_FIELDS)).alias("q"))

    def write_updates(df: DataFrame, epoch: int) -> None:
        df.select("coin_id", "q.*").write.mode("overwrite").parquet(f"{path}/epoch={epoch}")

    _run(latest, checkpoint, write_updates, output_mode="update")


def read_latest_quote(spark: SparkSession, path: str) -> DataFrame:
    """Current quote per coin: the latest of its written updates."""
    updates = spark.read.parquet(path)
    best = updates.groupBy("coin_id").agg(F.max(F.struct(*LATEST_QUOTE_FIELDS)).alias("q"))
    return best.select("coin_id", "q.id", "q.symbol", "q.name", "q.current_price", "q.market_cap_rank",
                       "q.extraction_timestamp")


def stream_latest_quote(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "latest_quote")
    for _ in range(2):
        maintain_latest_quote(spark, table_stream_path(tables_dir, "price_history"), f"{root}/quotes",
                              f"{root}/checkpoint", files_per_batch=None)
    return read_latest_quote(spark, f"{root}/quotes")


# --- ingest ------------------------------------------------------------------------

def ingest_stream_to(spark: SparkSession, source: str, root: str, files_per_batch: int | None = 1) -> None:
    """Ingest landed page files as they arrive: history append, quarantine, run report, daily refresh."""
    stream = _arriving(spark, API_PAGE_SCHEMA, source, files_per_batch)

    def handle(pages: DataFrame, epoch: int) -> None:
        report = ingest_pages(pages, f"{root}/history", f"{root}/quarantine", merge=True)
        report.write.mode("overwrite").parquet(f"{root}/run_reports/epoch={epoch}")
        loaded = of_batches(read_history_store(spark, f"{root}/history", with_partitions=True), pages)
        if merge_daily(loaded, f"{root}/daily"):
            daily = read_daily_store(spark, f"{root}/daily").select(*DAILY_COLUMNS)
            top_performers(latest_day(daily)).write.mode("overwrite").parquet(f"{root}/top_performers")

    _run(stream, f"{root}/checkpoint", handle)


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History built by the streaming ingest of the page table (stopped and restarted once)."""
    root = run_folder(spark, "ingest_stream")
    for _ in range(2):
        ingest_stream_to(spark, table_stream_path(tables_dir, "api_pages"), root, files_per_batch=None)
    return read_history_store(spark, f"{root}/history")


# --- run report --------------------------------------------------------------------

def stream_run_report_to(spark: SparkSession, source: str, root: str, files_per_batch: int | None = 1) -> None:
    """Per-request counts written per micro-batch under its epoch, so a replayed epoch overwrites itself."""
    stream = _arriving(spark, API_PAGE_SCHEMA, source, files_per_batch)

    def handle(pages: DataFrame, epoch: int) -> None:
        classified = I.distinct_records(I.classify_elements(I.page_entries(pages, with_unreadable=True)))
        counts = classified.groupBy("request_id").agg(
            F.count_if(~F.col("unreadable")).alias("records_extracted"),
            F.count_if(F.col("reason").isNull()).alias("records_accepted"),
        )
        per_request = I.page_requests(pages).join(counts, "request_id", "left").fillna(0)
        per_request.write.mode("overwrite").parquet(f"{root}/requests/epoch={epoch}")

    _run(stream, f"{root}/checkpoint", handle)


def read_stream_run_report(spark: SparkSession, root: str) -> DataFrame:
    requests = spark.read.parquet(f"{root}/requests").drop("epoch").dropDuplicates(["request_id"])
    return requests.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("records_extracted").cast("bigint").alias("records_extracted"),
        F.sum("records_accepted").cast("bigint").alias("records_accepted"),
    )


def stream_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_run_report")
    for _ in range(2):
        stream_run_report_to(spark, table_stream_path(tables_dir, "api_pages"), root, files_per_batch=None)
    return read_stream_run_report(spark, root)


# --- refresh -----------------------------------------------------------------------

def refresh_in_waves(history: DataFrame, root: str, waves: int = 4) -> None:
    """Replay history as successive loads in created_at order, refreshing only the days each touches.

    Loads are grouped into ``waves`` by created_at quantiles (boundaries computed by
    Spark) and stored once by wave, so that a refresh reads its own loads only. After every
    refresh the leaderboards are rebuilt from the latest day.
    """
    spark, load = history.sparkSession, F.unix_micros(F.col("created_at").cast("timestamp"))
    bounds = history.select(load.alias("load")).approxQuantile("load", [i / waves for i in range(1, waves)], 0.01)
    wave = sum(((load > bound).cast("int") for bound in bounds), F.lit(0))
    write_partitions(history.withColumn("wave", wave), f"{root}/loads", ["wave"])
    loads = spark.read.schema(f"{_ddl(history)}, wave int").parquet(f"{root}/loads")
    for number in range(waves):
        if merge_daily(loads.where(F.col("wave") == number).drop("wave"), f"{root}/daily"):
            daily = read_daily_store(spark, f"{root}/daily").select(*DAILY_COLUMNS)
            top_performers(latest_day(daily)).write.mode("overwrite").parquet(f"{root}/top_performers")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "refresh_marts")
    refresh_in_waves(read_history(spark, tables_dir), root)
    return read_daily_store(spark, f"{root}/daily").select(*DAILY_COLUMNS)


# --- DuckDB statements of the results ------------------------------------------------

STREAM_LATEST_QUOTE_SQL = """
WITH staged AS (
  SELECT id, coin_id, upper(symbol) AS symbol, name, CASE WHEN current_price > 0 THEN current_price END AS current_price,
         market_cap_rank, extraction_timestamp
  FROM price_history WHERE current_price IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL)
SELECT DISTINCT coin_id, id, symbol, name, current_price, market_cap_rank, extraction_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY extraction_timestamp DESC, id DESC) AS rn
      FROM staged) s
WHERE rn = 1"""
