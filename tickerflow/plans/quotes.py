"""Jobs over single quotes: checks of supplied changes, candles, coin names over time, coverage of the hourly loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import quotes as Q
from tickerflow.session import shared_root
from tickerflow.sources.tables import read_api_pages, read_history, read_normalized_quotes


def supplied_change_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24h and 7d changes that the source supplied beside those recomputed from stored prices."""
    return Q.supplied_change_check(read_history(spark, tables_dir))


def daily_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low and close price of every coin and day."""
    return Q.daily_candles(read_history(spark, tables_dir))


def coin_identity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Under which symbol and name each coin was listed, and from when to when."""
    return Q.coin_identity_history(read_history(spark, tables_dir))


def hourly_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which hours are loaded, waiting, failed or missing, so that gaps can be fetched or loaded again."""
    shared_root(spark)  # intermediate hours are checkpointed there
    return Q.hourly_coverage(read_history(spark, tables_dir), read_normalized_quotes(spark, tables_dir), read_api_pages(spark, tables_dir))


# --- DuckDB statements of the results ------------------------------------------------

_QUOTES = """
quotes AS (
  SELECT DISTINCT ON (coin_id, extraction_timestamp) * FROM price_history
  WHERE symbol IS NOT NULL AND name IS NOT NULL AND current_price > 0
  ORDER BY coin_id, extraction_timestamp, id DESC)"""


def _change_sql(earlier: str, hours: int) -> str:
    return (f"CASE WHEN {earlier}.extraction_timestamp >= q.extraction_timestamp - INTERVAL {hours + 2} HOUR "
            f"THEN (q.current_price - {earlier}.current_price)::DOUBLE / {earlier}.current_price::DOUBLE * 100 END")


SUPPLIED_CHANGE_CHECK_SQL = f"""
WITH {_QUOTES}
SELECT q.coin_id, q.extraction_timestamp, q.id, q.current_price, q.price_change_percentage_24h AS supplied_24h_pct,
       {_change_sql('d', 24)} AS computed_24h_pct, q.price_change_percentage_7d AS supplied_7d_pct, {_change_sql('w', 168)} AS computed_7d_pct
FROM quotes q
ASOF LEFT JOIN quotes d ON q.coin_id = d.coin_id AND q.extraction_timestamp - INTERVAL 24 HOUR >= d.extraction_timestamp
ASOF LEFT JOIN quotes w ON q.coin_id = w.coin_id AND q.extraction_timestamp - INTERVAL 168 HOUR >= w.extraction_timestamp"""
DAILY_CANDLES_SQL = f"""
WITH {_QUOTES}
SELECT coin_id, CAST(extraction_timestamp AS DATE) AS extract_date, arg_min(current_price, extraction_timestamp) AS open_price,
       max(current_price) AS high_price, min(current_price) AS low_price, arg_max(current_price, extraction_timestamp) AS close_price,
       count(*) AS quotes
FROM quotes GROUP BY ALL"""
COIN_IDENTITY_HISTORY_SQL = """
WITH listed AS (
  SELECT DISTINCT ON (coin_id, extraction_timestamp) coin_id, extraction_timestamp AS t, upper(symbol) AS symbol, name
  FROM price_history WHERE symbol IS NOT NULL AND name IS NOT NULL ORDER BY coin_id, extraction_timestamp, id DESC),
changed AS (
  SELECT *, lag(symbol) OVER w IS DISTINCT FROM symbol OR lag(name) OVER w IS DISTINCT FROM name AS starts
  FROM listed WINDOW w AS (PARTITION BY coin_id ORDER BY t))
SELECT coin_id, t AS valid_from, lead(t) OVER (PARTITION BY coin_id ORDER BY t) AS valid_to, symbol, name FROM changed WHERE starts"""
HOURLY_COVERAGE_SQL = """
WITH seen AS (
  SELECT date_trunc('hour', extraction_timestamp) AS h, 0 AS stage, NULL AS failed FROM price_history
  UNION ALL SELECT date_trunc('hour', TRY_STRPTIME(batch_id, '%Y%m%d_%H%M%S')), 1, NULL FROM normalized_quotes
  UNION ALL SELECT date_trunc('hour', fetched_at), if(http_status = 200, 2, 3), if(http_status = 200, NULL, request_id) FROM api_pages),
hours AS (SELECT h, min(stage) AS stage, count(DISTINCT failed) AS failed FROM seen WHERE h IS NOT NULL GROUP BY h),
calendar AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM hours),
staged AS (SELECT h, coalesce(stage, 4) AS stage, coalesce(failed, 0) AS failed FROM calendar LEFT JOIN hours USING (h)),
runs AS (SELECT *, row_number() OVER (ORDER BY h) - row_number() OVER (PARTITION BY stage ORDER BY h) AS run FROM staged)
SELECT min(h) AS first_hour, max(h) AS last_hour, count(*) AS hours,
       ['loaded', 'transformed', 'fetched', 'failed', 'missing'][stage + 1] AS stage, CAST(sum(failed) AS BIGINT) AS failed_requests
FROM runs GROUP BY runs.stage, run"""
