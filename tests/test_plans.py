"""Physical plan shapes the jobs rely on at scale."""

from tickerflow.operators import daily as D, staging as S
from tickerflow.plans import ingest, marts
from tickerflow.sources.tables import read_history


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_window_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(D.last_snapshot_per_day(S.stage_prices(read_history(spark, sf001))))
    assert plan.count("WindowGroupLimit") >= 2


def test_latest_day_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(D.latest_daily(read_history(spark, sf001)))
    assert "PushedFilters: [IsNotNull(extraction_timestamp), GreaterThanOrEqual(extraction_timestamp" in plan


def test_boards_use_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(marts.top_gainers(spark, sf001))


def test_no_python_in_the_hot_paths(spark, sf001):
    for df in (marts.daily_metrics(spark, sf001), marts.top_performers(spark, sf001),
               ingest.normalize_snapshots(spark, sf001)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(marts.extract_date(spark, sf001))
    assert "ReadSchema: struct<id:bigint,extraction_timestamp:timestamp_ntz>" in plan


def test_latest_day_prunes_stored_day_partitions(spark, sf0001, tmp_path):
    from tickerflow.sources.history_store import read_history_store
    from tickerflow.plans.ingest import load_batches
    from tickerflow.sources.tables import read_normalized_quotes

    load_batches(read_normalized_quotes(spark, sf0001), str(tmp_path / "h"), str(tmp_path / "q")).collect()
    stored = read_history_store(spark, str(tmp_path / "h"), with_partitions=True)
    latest = D.latest_daily(stored)
    plan = plan_of(latest)
    assert "PartitionFilters: [isnotnull(extract_date" in plan and "= " in plan.split("PartitionFilters:")[1][:200]
    flat = D.latest_daily(stored.drop("extract_date", "batch_id"))
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, flat.collect()))
