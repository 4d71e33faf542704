"""Catching up on pending batches, against the single jobs and a plain choice of each day's row."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerflow.operators.daily import with_daily_metrics
from tickerflow.plans import catch_up as C, ingest, marts
from tickerflow.schemas import DAILY_COLUMNS
from tickerflow.sources.history_store import read_history_store, read_ledger
from tickerflow.sources.tables import read_api_pages, read_history, read_normalized_quotes

from .helpers import rows_of


def expected_daily(spark, folder):
    """Sources ranked by hand: fetched before transformed before loaded, whatever their ids are."""
    sources = [read_history(spark, folder), ingest.load_normalized(spark, folder), ingest.hourly_ingest(spark, folder)]
    best = {}
    for rank, source in enumerate(sources):
        for r in source.where("symbol is not null and name is not null and current_price is not null").collect():
            key, order = (r.coin_id, r.extraction_timestamp.date()), (r.extraction_timestamp, rank, r.id)
            if key not in best or order > best[key][0]:
                best[key] = order, r
    positive = lambda v: v if v is not None and v > 0 else None
    rows = [{**r.asDict(), "extract_date": day, "symbol": r.symbol.upper(), "total_volume": r.total_volume if (r.total_volume or 0) >= 0 else None,
             **{c: positive(r[c]) for c in ("current_price", "market_cap", "circulating_supply", "total_supply")}}
            for (_, day), (_, r) in best.items()]
    schema = marts.last_snapshot_per_day(spark, folder).schema
    return with_daily_metrics(spark.createDataFrame([tuple(r[c] for c in DAILY_COLUMNS) for r in rows], schema))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_mart_has_all_sources_and_a_second_run_changes_nothing(spark, data_root, scale, tmp_path):
    folder, root = f"{data_root}/{scale}", str(tmp_path)
    built = C.catch_up(spark, folder, f"{root}/stores", f"{root}/marts")
    first = rows_of(built["daily"])
    assert first == rows_of(expected_daily(spark, folder))
    summary = spark.read.parquet(f"{root}/marts/summary").first()
    assert summary.total_coins == len(first) and set(summary.board_rows.values()) == {10} and len(summary.board_rows) == 4
    failed = read_api_pages(spark, folder).where("http_status <> 200").select("request_id").distinct().count()
    assert spark.read.parquet(f"{root}/stores/failed_requests").count() == failed

    ledger = rows_of(read_ledger(spark, f"{root}/stores/fetched"))
    assert C.load_pending(read_normalized_quotes(spark, folder), read_api_pages(spark, folder), f"{root}/stores") == {"transformed": 0, "fetched": 0}
    assert rows_of(C.catch_up(spark, folder, f"{root}/stores", f"{root}/marts")["daily"]) == first
    assert rows_of(read_ledger(spark, f"{root}/stores/fetched")) == ledger
    # The staging view spans all three sources.
    assert spark.newSession().table(marts.STAGING_VIEW).select("coin_id", F.to_date("extraction_timestamp")).distinct().count() == len(first)


def test_a_late_page_joins_its_batch(spark, sf0001, tmp_path):
    pages, nothing = read_api_pages(spark, sf0001), read_normalized_quotes(spark, sf0001).where("false")
    whole = pages.where("http_status = 200").groupBy("batch_id").count().first().batch_id
    batch = pages.where(F.col("batch_id") == whole).dropDuplicates(["request_id"]).limit(1)
    # A second page made up for the test: the same records under another request.
    late = batch.withColumn("request_id", F.lit(10**6).cast("long"))
    root, now = str(tmp_path), dt.datetime(2024, 1, 1)
    assert C.load_pending(nothing, batch, root, now) == {"transformed": 0, "fetched": 1}
    held = read_history_store(spark, f"{root}/fetched").count()
    assert C.load_pending(nothing, batch.unionByName(late), root, now) == {"transformed": 0, "fetched": 1}
    entry = read_ledger(spark, f"{root}/fetched").first()
    assert len(entry.requests) == 2 and entry.rows == 2 * held == read_history_store(spark, f"{root}/fetched").count()


def test_pages_with_large_request_numbers_are_loaded_once(spark, sf0001, tmp_path):
    pages, nothing = read_api_pages(spark, sf0001), read_normalized_quotes(spark, sf0001).where("false")
    batch = pages.where("http_status = 200").agg(F.min("batch_id")).first()[0]
    large = pages.where(F.col("batch_id") == batch).withColumn("request_id", F.col("request_id") + F.lit(10**13))  # made-up numbers
    assert C.load_pending(nothing, large, str(tmp_path)) == {"transformed": 0, "fetched": 1}
    loaded = rows_of(read_history_store(spark, f"{tmp_path}/fetched"))
    assert loaded and C.load_pending(nothing, large, str(tmp_path)) == {"transformed": 0, "fetched": 0}
    assert rows_of(read_history_store(spark, f"{tmp_path}/fetched")) == loaded
