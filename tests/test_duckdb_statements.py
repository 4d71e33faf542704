"""Each job against an independent DuckDB statement of its result, at two scales and on the odd tables."""

import pytest

from tickerflow.plans import ingest, marts, outcomes, quality, quotes, reports, upkeep
from tickerflow.streaming import jobs as streams

from .helpers import duck_columns, duck_rows, rows_of

TABLES = ("price_history", "normalized_quotes", "api_pages")

CASES = {
    "stage_prices": (marts.stage_prices, marts.STAGE_PRICES_SQL),
    "drop_incomplete": (marts.drop_incomplete, marts.DROP_INCOMPLETE_SQL),
    "null_invalid_values": (marts.null_invalid_values, marts.NULL_INVALID_VALUES_SQL),
    "normalize_symbol": (marts.normalize_symbol, marts.NORMALIZE_SYMBOL_SQL),
    "extract_date": (marts.extract_date, marts.EXTRACT_DATE_SQL),
    "market_cap_category": (marts.market_cap_category, marts.MARKET_CAP_CATEGORY_SQL),
    "price_movement_category": (marts.price_movement_category, marts.PRICE_MOVEMENT_CATEGORY_SQL),
    "last_snapshot_per_day": (marts.last_snapshot_per_day, marts.LAST_SNAPSHOT_PER_DAY_SQL),
    "latest_day": (marts.latest_day, marts.LATEST_DAY_SQL),
    "top_gainers": (marts.top_gainers, marts.TOP_GAINERS_SQL),
    "top_losers": (marts.top_losers, marts.TOP_LOSERS_SQL),
    "highest_volume": (marts.highest_volume, marts.HIGHEST_VOLUME_SQL),
    "top_market_cap": (marts.top_market_cap, marts.TOP_MARKET_CAP_SQL),
    "union_leaderboards": (marts.union_leaderboards, marts.UNION_LEADERBOARDS_SQL),
    "leaderboard_counts": (marts.leaderboard_counts, marts.LEADERBOARD_COUNTS_SQL),
    "rank_top_k": (marts.rank_top_k, marts.RANK_TOP_K_SQL),
    "top_by_rank": (marts.top_by_rank, marts.TOP_BY_RANK_SQL),
    "top_movers": (marts.top_movers, marts.TOP_MOVERS_SQL),
    "order_by_tier": (marts.order_by_tier, marts.ORDER_BY_TIER_SQL),
    "ordered_marts": (marts.ordered_marts, marts.ORDERED_MARTS_SQL),
    "tier_distribution": (marts.tier_distribution, marts.TIER_DISTRIBUTION_SQL),
    "scale_bars": (marts.scale_bars, marts.SCALE_BARS_SQL),
    "daily_tier_distribution": (marts.daily_tier_distribution, marts.DAILY_TIER_DISTRIBUTION_SQL),
    "mart_coverage": (marts.mart_coverage, marts.MART_COVERAGE_SQL),
    "daily_leaderboards_all_days": (marts.daily_leaderboards_all_days, marts.DAILY_LEADERBOARDS_ALL_DAYS_SQL),
    "check_unique": (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    "check_not_null": (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "quality_suite": (quality.quality_suite, quality.QUALITY_SUITE_SQL),
    "history_replay_duplicates": (quality.history_replay_duplicates, quality.HISTORY_REPLAY_DUPLICATES_SQL),
    "dates_touched_by_loads": (quality.dates_touched_by_loads, quality.DATES_TOUCHED_BY_LOADS_SQL),
    "latest_batch": (reports.latest_batch, reports.LATEST_BATCH_SQL),
    "stream_latest_quote": (streams.stream_latest_quote, streams.STREAM_LATEST_QUOTE_SQL),
    "stream_daily_snapshots": (streams.stream_daily_snapshots, marts.LAST_SNAPSHOT_PER_DAY_SQL),
    "refresh_marts": (streams.refresh_marts, marts.LAST_SNAPSHOT_PER_DAY_SQL),
    "publish_staging_view": (marts.publish_staging_view, marts.STAGE_PRICES_SQL),
    "strict_load_gate": (ingest.strict_load_gate, ingest.STRICT_LOAD_GATE_SQL),
    "append_history": (ingest.append_history, ingest.APPEND_HISTORY_SQL),
    "parse_timestamps": (ingest.parse_timestamps, ingest.PARSE_TIMESTAMPS_SQL),
    "batch_keys": (ingest.batch_keys, ingest.BATCH_KEYS_SQL),
    "fetch_outcomes": (ingest.fetch_outcomes, ingest.FETCH_OUTCOMES_SQL),
    "run_report": (ingest.run_report, ingest.RUN_REPORT_SQL),
    "stamp_batch": (ingest.stamp_batch, ingest.STAMP_BATCH_SQL),
    "supplied_change_check": (quotes.supplied_change_check, quotes.SUPPLIED_CHANGE_CHECK_SQL),
    "daily_candles": (quotes.daily_candles, quotes.DAILY_CANDLES_SQL),
    "coin_identity_history": (quotes.coin_identity_history, quotes.COIN_IDENTITY_HISTORY_SQL),
    "leaderboard_outcomes": (outcomes.leaderboard_outcomes, outcomes.LEADERBOARD_OUTCOMES_SQL),
    "market_index": (outcomes.market_index, outcomes.MARKET_INDEX_SQL),
    "compact_history": (upkeep.compact_history, upkeep.COMPACT_HISTORY_SQL),
    "hourly_coverage": (quotes.hourly_coverage, quotes.HOURLY_COVERAGE_SQL),
}

FAST = ["stage_prices", "last_snapshot_per_day", "union_leaderboards", "top_by_rank", "quality_suite",
        "history_replay_duplicates", "order_by_tier", "strict_load_gate", "parse_timestamps", "fetch_outcomes",
        "batch_keys", "run_report", "stamp_batch", "supplied_change_check", "compact_history", "leaderboard_outcomes", "market_index",
        "daily_candles", "coin_identity_history", "hourly_coverage"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, sf001, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    assert df.columns == duck_columns(sf001, sql, TABLES)
    assert rows_of(df) == duck_rows(sf001, sql)


@pytest.mark.parametrize("name", FAST)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_duckdb_statement_other_tables(spark, data_root, scale, name):
    job, sql = CASES[name]
    folder = f"{data_root}/{scale}"
    assert rows_of(job(spark, folder)) == duck_rows(folder, sql)
