"""Incremental and streamed jobs end equal to their batch counterparts, also after a restart."""

import pytest
from pyspark.sql import functions as F

from tickerflow.plans import ingest, marts, reports
from tickerflow.schemas import HISTORY_COLUMNS
from tickerflow.streaming import jobs as streams

from .helpers import duck_rows, rows_of

VALUE_COLUMNS = [c for c in HISTORY_COLUMNS if c not in ("id", "created_at")]


def test_stream_ingest_equals_batch_ingest(spark, sf0001):
    streamed = streams.ingest_stream(spark, sf0001)
    batch = ingest.hourly_ingest(spark, sf0001)
    assert rows_of(streamed.select(*VALUE_COLUMNS, "id")) == rows_of(batch.select(*VALUE_COLUMNS, "id"))


def test_stream_run_report_counts_pages_once(spark, sf0001):
    report = streams.stream_run_report(spark, sf0001)
    pages = spark.read.parquet(f"{sf0001}/api_pages.parquet").where("http_status = 200")
    expected = pages.dropDuplicates(["request_id"]).groupBy("batch_id").count()
    assert rows_of(report.select("batch_id", "pages")) == rows_of(expected)
    accepted = ingest.hourly_ingest(spark, sf0001).count()
    assert report.agg(F.sum("records_accepted")).first()[0] == accepted


def test_wave_refresh_equals_full_rebuild(spark, sf0001):
    assert rows_of(streams.refresh_marts(spark, sf0001)) == rows_of(marts.last_snapshot_per_day(spark, sf0001))


def test_inventory_reports_a_missing_layer(spark, sf0001):
    marts.publish_staging_view(spark, sf0001)
    inv = reports.table_inventory(spark, [("staging", "view", marts.STAGING_VIEW),
                                          ("daily", "table", "no_such_table_here")]).collect()
    by = {r["layer"]: r for r in inv}
    assert by["staging"]["present"] and by["staging"]["row_count"] > 0
    assert by["daily"]["present"] is False and by["daily"]["row_count"] is None


def _land_in_parts(df, folder, part):
    """Land ``df`` as one file per value of the ``part`` expression, in that value's order."""
    for (value,) in sorted(df.select(part.alias("p")).distinct().collect()):
        df.where(part == value).coalesce(1).write.parquet(f"{folder}/part={value:06d}")


def test_daily_stream_over_many_micro_batches_with_late_rows(spark, sf0001, tmp_path):
    from tickerflow.sources.tables import read_history
    from tickerflow.streaming.incremental import read_daily_store

    history = read_history(spark, sf0001)
    landing = str(tmp_path / "landing")
    # One file per load day, in load order: later files carry late rows for earlier days.
    _land_in_parts(history, landing, F.datediff(F.to_date("created_at"), F.lit("2024-01-01")))
    daily, cp = str(tmp_path / "daily"), str(tmp_path / "cp")
    source = f"{landing}/*/*.parquet"
    streams.maintain_daily(spark, source, daily, cp)
    streams.maintain_daily(spark, source, daily, cp)  # restart: nothing new, nothing doubled
    expected = marts.last_snapshot_per_day(spark, sf0001)
    assert rows_of(read_daily_store(spark, daily).select(*expected.columns)) == rows_of(expected)


def test_ingest_stream_with_a_batch_split_across_micro_batches(spark, sf001, tmp_path):
    from tickerflow.sources.history_store import read_history_store
    from tickerflow.sources.tables import read_api_pages

    pages = read_api_pages(spark, sf001)
    landing = str(tmp_path / "pages")
    # Consecutive requests (the pages of one batch) land in different files.
    _land_in_parts(pages, landing, F.col("request_id") % 3)
    root = str(tmp_path / "run")
    streams.ingest_stream_to(spark, f"{landing}/*/*.parquet", root)
    streams.ingest_stream_to(spark, f"{landing}/*/*.parquet", root)
    streamed = read_history_store(spark, f"{root}/history")
    batch = ingest.hourly_ingest(spark, sf001)
    assert rows_of(streamed.select(*VALUE_COLUMNS, "id")) == rows_of(batch.select(*VALUE_COLUMNS, "id"))


def test_latest_quote_with_late_rows_over_many_micro_batches(spark, sf0001, tmp_path):
    from tickerflow.sources.tables import read_history

    history = read_history(spark, sf0001)
    landing = str(tmp_path / "landing")
    # Newest days first: every later micro-batch brings only older (late) rows.
    _land_in_parts(history, landing, F.datediff(F.lit("2030-01-01"), F.to_date("extraction_timestamp")))
    quotes, cp = str(tmp_path / "quotes"), str(tmp_path / "cp")
    for _ in range(2):
        streams.maintain_latest_quote(spark, f"{landing}/*/*.parquet", quotes, cp)
    got = streams.read_latest_quote(spark, quotes)
    want = duck_rows(sf0001, streams.STREAM_LATEST_QUOTE_SQL)
    assert rows_of(got) == want


def test_streamed_mart_has_the_derived_metrics(spark, sf0001):
    streamed, rebuilt = streams.daily_metrics_incremental(spark, sf0001), marts.daily_metrics(spark, sf0001)
    assert streamed.columns == rebuilt.columns
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, rebuilt.collect()))


@pytest.mark.parametrize("job,folder", [("stream_latest_quote", "latest_quote"), ("stream_daily_snapshots", "stream_daily"), ("daily_metrics_incremental", "stream_daily")])
def test_many_small_files_make_one_micro_batch(spark, sf0001, tmp_path, monkeypatch, job, folder):
    from tickerflow.sources.tables import read_history

    wanted = rows_of(getattr(streams, job)(spark, sf0001))
    read_history(spark, sf0001).repartition(3).write.parquet(f"{tmp_path}/price_history.parquet")
    monkeypatch.setattr(streams, "run_folder", lambda _spark, name: f"{tmp_path}/{name}")
    assert rows_of(getattr(streams, job)(spark, str(tmp_path))) == wanted
    assert [f.name for f in (tmp_path / folder / "checkpoint" / "commits").glob("[0-9]*")] == ["0"]


def test_streamed_ingest_takes_large_request_numbers(spark, sf0001, tmp_path):
    from tickerflow.sources.tables import read_api_pages

    large = read_api_pages(spark, sf0001).withColumn("request_id", F.col("request_id") + F.lit(10**13))  # made-up numbers
    large.repartition(2).write.parquet(f"{tmp_path}/api_pages.parquet")
    streamed = streams.ingest_stream(spark, str(tmp_path))
    assert streamed.select("id").distinct().count() == streamed.count()
    assert rows_of(streamed.select(*VALUE_COLUMNS)) == rows_of(ingest.hourly_ingest(spark, sf0001).select(*VALUE_COLUMNS))
