"""Ingest jobs: listing pages to history rows, transformed batches to history, and the checks
and reports around them."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerflow.functions.times import batch_key, batch_time, parse_iso_timestamp, report_time
from tickerflow.operators import ingest as I
from tickerflow.operators.ordering import with_running_total
from tickerflow.schemas import NORMALIZED_SCHEMA
from tickerflow.session import run_folder
from tickerflow.sources import sinks
from tickerflow.sources.history_store import (
    append_history as _append, of_batches, read_history_rows, read_history_store, read_quarantine, record_loads, with_other_requests,
    write_quarantine)
from tickerflow.sources.tables import read_api_pages, read_history, read_normalized_quotes


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _classified(spark: SparkSession, tables_dir: str, with_unreadable: bool = False) -> DataFrame:
    """Classified elements of the page table, each (request_id, pos) once."""
    entries = I.page_entries(read_api_pages(spark, tables_dir), with_unreadable)
    return I.distinct_records(I.classify_elements(entries))


# --- raw pages ---------------------------------------------------------------------

def read_raw_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of each distinct 200 page, or one corrupt row for an unreadable body."""
    return I.raw_elements(read_api_pages(spark, tables_dir)).select(
        "batch_id", "request_id", "page", "pos", "payload", "corrupt")


LANDED_SCHEMA = "request_id bigint, pos int, payload string, batch_id string"


def land_raw(elements: DataFrame, path: str, batches: DataFrame) -> DataFrame:
    """Write elements as JSON lines partitioned by batch_id, replacing all that ``batches`` had landed.

    Returns the number of landed records for each batch, 0 for those that have none.
    """
    spark = elements.sparkSession
    batches = batches.select("batch_id").distinct()
    held = of_batches(read_landed(spark, path), batches).select("batch_id").distinct().checkpoint()
    sinks.write_partitions(elements.select("batch_id", "request_id", "pos", "payload"), path, ["batch_id"], fmt="json",
                           options={"ignoreNullFields": "false"}, held=held)
    landed = of_batches(read_landed(spark, path), batches).groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"))
    return batches.join(landed, "batch_id", "left").fillna(0)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed elements; an absent landing reads as an empty table."""
    try:
        return spark.read.schema(LANDED_SCHEMA).json(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LANDED_SCHEMA)


def land_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every element as a JSON line, store the record count of each batch, and read the landing back."""
    pages = read_api_pages(spark, tables_dir)
    path = run_folder(spark, "landing")
    counts = land_raw(I.raw_elements(pages).where(~F.col("corrupt")), f"{path}/lines", I.page_requests(pages))
    counts.write.parquet(f"{path}/record_counts")
    return read_landed(spark, f"{path}/lines").select("batch_id", "request_id", "pos", "payload")


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, landings, unreadable and empty bodies per HTTP status."""
    pages = I.parse_bodies(read_api_pages(spark, tables_dir))
    return pages.groupBy("http_status").agg(
        F.countDistinct("request_id").alias("requests"),
        F.count(F.lit(1)).alias("landed"),
        F.countDistinct(F.when(F.col("items").isNull(), F.col("request_id"))).alias("bad_bodies"),
        F.countDistinct(F.when(F.size("items") == 0, F.col("request_id"))).alias("empty_pages"),
    )


def batch_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch key read as a time, and each fetch time formatted as a key and as ISO text."""
    pages = read_api_pages(spark, tables_dir).select("request_id", "batch_id", "fetched_at").dropDuplicates(["request_id"])
    return pages.select(
        "request_id", batch_time("batch_id").alias("batch_time"),
        batch_key("fetched_at").alias("key_of_fetch"), report_time("fetched_at").alias("iso_time"),
    )


# --- records from pages ------------------------------------------------------------

def normalize_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.normalize_snapshots(_classified(spark, tables_dir))


def coerce_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.coerce_numbers(_classified(spark, tables_dir))


def split_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.split_malformed(_classified(spark, tables_dir))


def stamp_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element stamped with its batch's extraction time (one value per batch)."""
    elements = I.page_elements(read_api_pages(spark, tables_dir)).select("request_id", "pos", "batch_id")
    return elements.dropDuplicates(["request_id", "pos"]).withColumn("extraction_timestamp", batch_time("batch_id"))


def ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.ingest_quarantine(_classified(spark, tables_dir, with_unreadable=True))


def ingest_pages(pages: DataFrame, history_path: str, quarantine_path: str,
                 loaded_at: dt.datetime | None = None, merge: bool = False) -> DataFrame:
    """Turn pages into history rows and append each batch once; rejected records go to quarantine.

    Returns the run report per batch: successful and failed page requests, records
    extracted, transformed and loaded, and the history total after the load. ``merge`` is
    for loads that may carry only some pages of a batch whose other pages are already
    stored. Records whose time text cannot be read are rejected as 'bad_time'.
    """
    spark = pages.sparkSession
    loaded_at = loaded_at or _now()
    entries = I.page_entries(pages, with_unreadable=True)
    classified = I.with_time_check(I.distinct_records(I.classify_elements(entries))).persist()
    good = I.conform_to_history(classified.where(F.col("reason").isNull()))
    rows = I.as_history(I.assign_ids(good, loaded_at, I.request_ids()))
    rejects = I.ingest_quarantine(classified)
    requests = I.page_requests(pages).checkpoint()  # read by every step below
    if merge:
        rows = with_other_requests(rows, read_history_rows(spark, history_path), requests)
        rejects = with_other_requests(rejects, read_quarantine(spark, quarantine_path), requests)
    if not requests.where(F.col("request_id") >= I.FIRST_LARGE_REQUEST).isEmpty():
        rows = I.with_large_request_ids(rows)
    _append(rows, history_path, requests)
    write_quarantine(rejects, quarantine_path, requests)
    counts = classified.where(~F.col("unreadable")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records_extracted"),
        F.count_if(F.col("is_object") & F.col("missing_key").isNull() & F.col("bad_field").isNull()
                   & F.col("identity_ok")).alias("records_transformed"),
        F.count_if(F.col("reason").isNull()).alias("records_loaded"),
    )
    ok = F.col("http_status") == 200
    outcomes = pages.groupBy("batch_id").agg(
        F.countDistinct(F.when(ok, F.col("request_id"))).alias("pages"),
        F.countDistinct(F.when(~ok, F.col("request_id"))).alias("pages_failed"))
    report = outcomes.join(counts, "batch_id", "left").fillna(0).checkpoint()
    # A merged batch also has the rows of its earlier loads.
    held = (rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")) if merge
            else report.select("batch_id", F.col("records_loaded").alias("rows")))
    loads = requests.groupBy("batch_id").agg(F.collect_list("request_id").alias("requests")).join(held, "batch_id", "left").fillna(0, ["rows"])
    total = record_loads(loads, history_path, loaded_at)
    classified.unpersist()
    return report.withColumn("total_records_in_db", F.lit(total).cast("bigint"))


def hourly_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all pages into a fresh history, replay them once, and read the history back."""
    root = run_folder(spark, "hourly_ingest")
    pages = read_api_pages(spark, tables_dir)
    for _ in range(2):
        report = ingest_pages(pages, f"{root}/history", f"{root}/quarantine")
        write_run_reports(report, f"{root}/run_reports")
    return read_history_store(spark, f"{root}/history")


# --- transformed batches -----------------------------------------------------------

def conform_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.conform_history(read_normalized_quotes(spark, tables_dir)).select(
        "batch_id", "pos", "current_price", "price_change_percentage_24h", "last_updated",
        "extraction_timestamp", "violation")


def strict_load_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.strict_load_gate(I.conform_history(read_normalized_quotes(spark, tables_dir)))


def assign_ids(spark: SparkSession, tables_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    rows = read_normalized_quotes(spark, tables_dir).select("batch_id", "pos").dropDuplicates(["batch_id", "pos"])
    return I.assign_ids(rows, loaded_at or _now()).select("batch_id", "pos", "id", "created_at")


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_normalized_quotes(spark, tables_dir).dropDuplicates(["batch_id", "pos"])
    return rows.select("batch_id", "pos", *[parse_iso_timestamp(c).alias(c) for c in
                                            ("ath_date", "atl_date", "last_updated", "extraction_timestamp")])


class BatchFailed(RuntimeError):
    """A strict load refused batches with constraint violations."""


def load_batches(normalized: DataFrame, history_path: str, quarantine_path: str, strict: bool = False,
                 loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load transformed batches into history once each; returns loaded count and history total per batch.

    Non-strict loads quarantine violating rows and append the rest. A strict load
    appends only batches without any violation and raises ``BatchFailed`` naming the
    others after the accepted ones are in.
    """
    spark = normalized.sparkSession
    conformed = I.conform_history(normalized).persist()
    if strict:
        gate = I.strict_load_gate(conformed)
        failed = gate.where(F.col("status") == "fail").select("batch_id")
        conformed = conformed.join(failed, "batch_id", "left_anti").unionByName(
            conformed.join(failed, "batch_id", "left_semi").withColumn(
                "violation", F.coalesce("violation", F.lit("batch_failed"))))
    good = conformed.where(F.col("violation").isNull())
    loaded_at = loaded_at or _now()
    rows = I.assign_ids(good, loaded_at)
    _append(I.as_history(rows), history_path, conformed)
    rejects = conformed.where(F.col("violation").isNotNull()).select(
        "batch_id", F.lit(None).cast("bigint").alias("request_id"), "pos", F.col("violation").alias("reason"))
    write_quarantine(rejects, quarantine_path, conformed)
    loaded = conformed.groupBy("batch_id").agg(F.count_if(F.col("violation").isNull()).alias("records_loaded")).checkpoint()
    conformed.unpersist()
    total = record_loads(loaded.select("batch_id", F.lit(None).cast("array<bigint>").alias("requests"),
                                       F.col("records_loaded").alias("rows")), history_path, loaded_at)
    report = loaded.withColumn("total_records_in_db", F.lit(total).cast("bigint"))
    if strict:
        refused = report.where("records_loaded = 0").count()
        if refused:
            raise BatchFailed(f"strict load refused {refused} batches with violations; reasons in {quarantine_path}")
    return report


def load_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all transformed batches into a fresh history (twice, to show replays add nothing)."""
    root = run_folder(spark, "load_normalized")
    normalized = read_normalized_quotes(spark, tables_dir)
    for _ in range(2):
        load_batches(normalized, f"{root}/history", f"{root}/quarantine").collect()
    return read_history_store(spark, f"{root}/history")


def append_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every batch to an empty target, then append every batch again; rows held per batch."""
    root = run_folder(spark, "append_history")
    normalized = read_normalized_quotes(spark, tables_dir)
    for _ in range(2):
        load_batches(normalized, f"{root}/history", f"{root}/quarantine").collect()
    held = read_history_store(spark, f"{root}/history", with_partitions=True)
    return held.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))


def normalized_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write transformed batches as JSON with explicit nulls, partitioned by batch, and read them back."""
    path = run_folder(spark, "normalized")
    normalized = read_normalized_quotes(spark, tables_dir)
    sinks.rebalanced(normalized, ["batch_id"]).write.partitionBy("batch_id").option("ignoreNullFields", "false").json(path)
    back = spark.read.schema(NORMALIZED_SCHEMA).option("basePath", path).json(path)
    return back.select(*NORMALIZED_SCHEMA.fieldNames())


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transformed batch: records extracted, transformed and loaded, and the running history total."""
    path = run_folder(spark, "run_reports")
    conformed = I.conform_history(read_normalized_quotes(spark, tables_dir))
    per_batch = conformed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records_transformed"),
        F.count_if(F.col("violation").isNull()).alias("records_loaded"),
    )
    sizes = I.parse_bodies(I.ok_pages(read_api_pages(spark, tables_dir))).select("batch_id", "request_id", F.size("items").alias("n"))
    elements = sizes.where("n > 0").distinct().groupBy("batch_id").agg(F.sum("n").alias("records_extracted"))
    base = read_history(spark, tables_dir).count()
    counts = per_batch.join(elements, "batch_id", "left").select(
        "batch_id", F.coalesce("records_extracted", F.lit(0)).cast("bigint").alias("records_extracted"),
        "records_transformed", "records_loaded").checkpoint()  # sorting reads it twice
    running = with_running_total(counts, [F.col("batch_id")], "records_loaded", "loaded_so_far")
    report = running.select(*counts.columns, (F.lit(base) + F.col("loaded_so_far")).alias("total_records_in_db")).checkpoint()
    write_run_reports(report, path)
    return report


def write_run_reports(report: DataFrame, path: str, now: dt.datetime | None = None) -> None:
    """One nested JSON report per batch (nulls kept), in the ingest's report shape."""
    stamp = (now or _now()).isoformat()
    pages = [c for c in ("pages", "pages_failed") if c in report.columns]
    nested = report.select(
        "batch_id",
        F.lit(stamp).alias("pipeline_execution_time"),
        F.struct(*pages, F.col("records_extracted").alias("records_extracted"),
                 F.col("batch_id").alias("extraction_time")).alias("extraction"),
        F.struct(F.col("records_transformed").alias("records_transformed"),
                 F.col("batch_id").alias("processing_time")).alias("transformation"),
        F.struct(F.col("records_loaded").alias("records_loaded"), F.col("total_records_in_db"),
                 F.lit(stamp).alias("load_timestamp")).alias("loading"),
    )
    sinks.write_partitions(nested, path, ["batch_id"], fmt="json", options={"ignoreNullFields": "false"},
                           tasks=report.sparkSession.sparkContext.defaultParallelism)


# --- DuckDB statements of the results ------------------------------------------------

_ISO = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"


def _iso_sql(column: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({column}, '{_ISO}', 1), '') AS TIMESTAMP)"


_DISTINCT_NORMALIZED = "(SELECT DISTINCT ON (batch_id, pos) * FROM normalized_quotes)"
_LOADABLE = """coin_id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL AND length(symbol) <= 10
    AND length(coin_id) <= 100 AND length(name) <= 100
    AND (current_price IS NULL OR TRY_CAST(current_price AS DECIMAL(20,8)) IS NOT NULL)
    AND (total_volume IS NULL OR TRY_CAST(total_volume AS DECIMAL(20,2)) IS NOT NULL)
    AND (price_change_24h IS NULL OR TRY_CAST(price_change_24h AS DECIMAL(20,8)) IS NOT NULL)
    AND (price_change_percentage_24h IS NULL OR TRY_CAST(price_change_percentage_24h AS DECIMAL(10,4)) IS NOT NULL)
    AND (price_change_percentage_7d IS NULL OR TRY_CAST(price_change_percentage_7d AS DECIMAL(10,4)) IS NOT NULL)
    AND (circulating_supply IS NULL OR TRY_CAST(circulating_supply AS DECIMAL(25,2)) IS NOT NULL)
    AND (total_supply IS NULL OR TRY_CAST(total_supply AS DECIMAL(25,2)) IS NOT NULL)
    AND (ath IS NULL OR TRY_CAST(ath AS DECIMAL(20,8)) IS NOT NULL)
    AND (atl IS NULL OR TRY_CAST(atl AS DECIMAL(20,8)) IS NOT NULL)"""
_TIMES_OK = " AND ".join(
    f"({c} IS NULL OR {_iso_sql(c)} IS NOT NULL)"
    for c in ("ath_date", "atl_date", "last_updated", "extraction_timestamp")
)

STRICT_LOAD_GATE_SQL = f"""
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE NOT ({_LOADABLE} AND {_TIMES_OK})) AS violations,
       CASE WHEN count(*) FILTER (WHERE NOT ({_LOADABLE} AND {_TIMES_OK})) = 0 THEN 'accept' ELSE 'fail' END AS status
FROM {_DISTINCT_NORMALIZED} d GROUP BY batch_id"""
APPEND_HISTORY_SQL = f"""
SELECT batch_id, count(*) AS rows FROM {_DISTINCT_NORMALIZED} d WHERE {_LOADABLE} AND {_TIMES_OK} GROUP BY batch_id"""
PARSE_TIMESTAMPS_SQL = f"""
SELECT batch_id, pos, {_iso_sql('ath_date')} AS ath_date, {_iso_sql('atl_date')} AS atl_date,
       {_iso_sql('last_updated')} AS last_updated, {_iso_sql('extraction_timestamp')} AS extraction_timestamp
FROM {_DISTINCT_NORMALIZED} d"""
BATCH_KEYS_SQL = """
SELECT request_id, TRY_STRPTIME(batch_id, '%Y%m%d_%H%M%S') AS batch_time,
       strftime(fetched_at, '%Y%m%d_%H%M%S') AS key_of_fetch, strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f') AS iso_time
FROM (SELECT DISTINCT ON (request_id) * FROM api_pages) p"""
FETCH_OUTCOMES_SQL = """
WITH p AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
  FROM api_pages)
SELECT http_status, count(DISTINCT request_id) AS requests, count(*) AS landed,
       count(DISTINCT request_id) FILTER (WHERE n IS NULL) AS bad_bodies,
       count(DISTINCT request_id) FILTER (WHERE n = 0) AS empty_pages
FROM p GROUP BY http_status"""
RUN_REPORT_SQL = f"""
WITH per AS (
  SELECT batch_id, count(*) AS records_transformed, count(*) FILTER (WHERE {_LOADABLE} AND {_TIMES_OK}) AS records_loaded
  FROM {_DISTINCT_NORMALIZED} d GROUP BY batch_id),
ext AS (
  SELECT batch_id, sum(n) AS records_extracted
  FROM (SELECT DISTINCT ON (request_id) batch_id,
               CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
        FROM api_pages WHERE http_status = 200) p
  GROUP BY batch_id)
SELECT per.batch_id, CAST(coalesce(ext.records_extracted, 0) AS BIGINT) AS records_extracted, records_transformed,
       records_loaded,
       CAST((SELECT count(*) FROM price_history)
            + sum(records_loaded) OVER (ORDER BY per.batch_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total_records_in_db
FROM per LEFT JOIN ext ON per.batch_id = ext.batch_id"""
STAMP_BATCH_SQL = """
WITH p AS (
  SELECT request_id, batch_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 0 END AS n
  FROM (SELECT DISTINCT ON (request_id) * FROM api_pages WHERE http_status = 200) d)
SELECT request_id, CAST(pos AS INTEGER) AS pos, batch_id,
       TRY_STRPTIME(batch_id, '%Y%m%d_%H%M%S') AS extraction_timestamp
FROM p, LATERAL (SELECT unnest(range(CAST(n AS BIGINT))) AS pos) e"""
