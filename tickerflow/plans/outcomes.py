"""Jobs on how the market and the coins on the leaderboards did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import daily as D, outcomes as O, staging as S
from tickerflow.plans.marts import DAILY_LEADERBOARDS_ALL_DAYS_SQL
from tickerflow.session import shared_root
from tickerflow.sources.tables import read_history


def leaderboard_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every leaderboard entry was worth one and seven days later, against the whole market."""
    shared_root(spark)  # the daily rows are read several times, so they are checkpointed there
    return O.leaderboard_outcomes(D.last_snapshot_per_day(S.stage_prices(read_history(spark, tables_dir))).checkpoint())


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market's daily index, weighted by market cap."""
    shared_root(spark)
    return O.market_index(O.daily_closes(read_history(spark, tables_dir)).checkpoint())


# --- DuckDB statements of the results ------------------------------------------------

LEADERBOARD_OUTCOMES_SQL = DAILY_LEADERBOARDS_ALL_DAYS_SQL.replace("SELECT extract_date, category, CAST(rank", """, entries AS (
SELECT extract_date, category, CAST(rank""") + """),
outcomes AS (
  SELECT a.coin_id, a.extract_date, (b.current_price - a.current_price)::DOUBLE / a.current_price::DOUBLE * 100 AS d,
         (c.current_price - a.current_price)::DOUBLE / a.current_price::DOUBLE * 100 AS w
  FROM daily a LEFT JOIN daily b ON a.coin_id = b.coin_id AND b.extract_date = a.extract_date + 1
  LEFT JOIN daily c ON a.coin_id = c.coin_id AND c.extract_date = a.extract_date + 7),
market AS (SELECT extract_date, avg(d) AS md, avg(w) AS mw FROM outcomes GROUP BY extract_date)
SELECT extract_date, category, rank, coin_id, d AS pct_after_1d, w AS pct_after_7d, md AS market_after_1d, mw AS market_after_7d
FROM entries JOIN outcomes USING (coin_id, extract_date) JOIN market USING (extract_date)"""
MARKET_INDEX_SQL = """
WITH RECURSIVE closes AS (
  SELECT DISTINCT ON (coin_id, extraction_timestamp::DATE) coin_id, extraction_timestamp::DATE AS d, current_price::DOUBLE AS p, market_cap AS m
  FROM price_history WHERE symbol IS NOT NULL AND name IS NOT NULL AND current_price > 0 AND market_cap > 0
  ORDER BY coin_id, extraction_timestamp::DATE, extraction_timestamp DESC, id DESC),
days AS (
  SELECT d, row_number() OVER (ORDER BY d) AS k, lag(d) OVER (ORDER BY d) AS before, count(*) AS coins, sum(m) AS total, max(m) AS largest
  FROM closes GROUP BY d),
steps AS (
  SELECT k, coalesce((SELECT sum(a.m * b.p / a.p) / sum(a.m) FROM closes a JOIN closes b USING (coin_id)
                      WHERE a.d = days.before AND b.d = days.d), 1) AS step FROM days),
chain AS (SELECT 1::BIGINT AS k, 100.0::DOUBLE AS v UNION ALL SELECT s.k, c.v * s.step FROM chain c JOIN steps s ON s.k = c.k + 1)
SELECT d AS extract_date, coins, total::DECIMAL(38,0) AS total_market_cap, largest::DOUBLE / total::DOUBLE * 100 AS largest_share_pct,
       v AS index_value
FROM days JOIN chain USING (k)"""
