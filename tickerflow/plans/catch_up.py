"""Catching up: load what has not been loaded yet, then rebuild the marts from the completed history.

Batches reach history in three ways: loaded long ago (the history table itself), transformed
but waiting, or fetched only. Waiting batches are appended to two stores beside the history
table, one for each kind; the ledgers of the stores say what they already hold, so a batch is
loaded once however often the job runs, and pages that arrive late join their batch. Where
several sources have the same snapshot, the ids decide: fetched records have higher ids than
transformed ones, and those higher ids than the rows of the history table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerflow.operators import staging as S
from tickerflow.plans.ingest import ingest_pages, load_batches, write_run_reports
from tickerflow.plans.marts import STAGING_VIEW, build_and_test, marts_root
from tickerflow.session import run_folder
from tickerflow.sources import sinks
from tickerflow.sources.history_store import read_history_store, read_ledger
from tickerflow.sources.tables import read_api_pages, read_history, read_normalized_quotes, table_path


def pending_batches(normalized: DataFrame, history_path: str) -> DataFrame:
    """Transformed batches that the history at ``history_path`` does not have."""
    return normalized.join(read_ledger(normalized.sparkSession, history_path), "batch_id", "left_anti")


def pending_pages(pages: DataFrame, history_path: str) -> DataFrame:
    """Pages whose request has not been loaded; failed requests stay pending."""
    loaded = read_ledger(pages.sparkSession, history_path).select(F.explode("requests").alias("request_id"))
    return pages.join(loaded, "request_id", "left_anti")


def failed_requests(pages: DataFrame) -> DataFrame:
    """Each failed page request once, with its batch, page, time and status."""
    return (pages.where("http_status <> 200").select("request_id", "batch_id", "page", "fetched_at", "http_status")
            .dropDuplicates(["request_id"]))


def load_pending(normalized: DataFrame, pages: DataFrame, root: str, loaded_at: dt.datetime | None = None) -> dict[str, int]:
    """Append all waiting batches to the stores under ``root``; returns how many batches of each kind there were.

    Rejected records go to the stores' quarantines, and each fetched batch gets a run report.
    The failed requests of all pages are listed anew in ``failed_requests``.
    """
    waiting, new = pending_batches(normalized, f"{root}/transformed"), pending_pages(pages, f"{root}/fetched")
    found = {"transformed": waiting.select("batch_id").distinct().count(),
             "fetched": new.where("http_status = 200").select("batch_id").distinct().count()}
    if found["transformed"]:
        load_batches(waiting, f"{root}/transformed", f"{root}/transformed_quarantine", loaded_at=loaded_at)
    if found["fetched"]:
        report = ingest_pages(new, f"{root}/fetched", f"{root}/fetched_quarantine", loaded_at, merge=True)
        write_run_reports(report, f"{root}/run_reports", loaded_at)
    failed_requests(pages).write.mode("overwrite").parquet(f"{root}/failed_requests")
    return found


def completed_history(history: DataFrame, root: str) -> DataFrame:
    """The history table and all that was appended beside it."""
    appended = [read_history_store(history.sparkSession, f"{root}/{kind}") for kind in ("transformed", "fetched")]
    return history.unionByName(appended[0]).unionByName(appended[1])


def catch_up(spark: SparkSession, tables_dir: str, root: str, marts: str, loaded_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Load all pending batches into the stores under ``root`` and rebuild the marts under ``marts``.

    Returns what the build returns: the marts, the results of the data tests and the summary.
    """
    load_pending(read_normalized_quotes(spark, tables_dir), read_api_pages(spark, tables_dir), root, loaded_at)
    filled = [f"{root}/{kind}" for kind in ("transformed", "fetched") if not read_history_store(spark, f"{root}/{kind}").isEmpty()]
    sinks.publish_view(spark, STAGING_VIEW, S.staging_query([table_path(tables_dir, "price_history"), *filled]))
    return build_and_test(completed_history(read_history(spark, tables_dir), root), marts)


def catch_up_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart after every pending batch has been loaded."""
    return catch_up(spark, tables_dir, run_folder(spark, "catch_up"), marts_root(spark))["daily"]
