"""Staging, the daily mart and the leaderboards, as jobs over a folder of landed tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerflow.functions import metrics as M
from tickerflow.functions.symbols import normalize_symbol as _upper
from tickerflow.functions.times import extract_date as _extract_date
from tickerflow.operators import daily as D, rankings as R, staging as S
from tickerflow.operators import aggregates as A
from tickerflow.plans.quality import run_tests
from tickerflow.session import run_folder, shared_root
from tickerflow.sources import sinks
from tickerflow.sources.published import publish_table
from tickerflow.sources.tables import read_history, table_path

LOG = logging.getLogger(__name__)

STAGING_VIEW = "stg_crypto_prices"
DAILY_TABLE = "crypto_daily_metrics"
BOARDS_TABLE = "crypto_top_performers"


def marts_root(spark: SparkSession) -> str:
    """The folder of the published marts, the same for every run and session that shares ``spark.checkpoint.dir``."""
    return f"{shared_root(spark)}/tickerflow/marts"


def _per_id(history: DataFrame, **derived) -> DataFrame:
    """One row per distinct id with columns derived from that row's raw values."""
    return history.select("id", *[c.alias(n) for n, c in derived.items()]).dropDuplicates(["id"])


# --- per-row functions -------------------------------------------------------------

def normalize_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct non-NULL raw symbol with its upper-cased form."""
    symbols = read_history(spark, tables_dir).select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return symbols.select("symbol", _upper("symbol").alias("symbol_norm"))


def extract_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_id(read_history(spark, tables_dir), extract_date=_extract_date("extraction_timestamp"))


def market_cap_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_id(read_history(spark, tables_dir), market_cap_category=M.market_cap_category("market_cap_rank"))


def price_movement_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_id(read_history(spark, tables_dir),
                   price_movement_category=M.price_movement_category("price_change_percentage_24h"))


def calculated_market_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_id(read_history(spark, tables_dir),
                   calculated_market_cap=M.calculated_market_cap("current_price", "circulating_supply"))


def volume_to_mcap_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_id(read_history(spark, tables_dir),
                   volume_to_mcap_ratio=M.volume_to_mcap_ratio("total_volume", "market_cap"))


def distance_from_ath(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_id(read_history(spark, tables_dir),
                   distance_from_ath_pct=M.distance_from_ath_pct("current_price", "ath"))


def distance_from_atl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_id(read_history(spark, tables_dir),
                   distance_from_atl_pct=M.distance_from_atl_pct("current_price", "atl"))


# --- staging -----------------------------------------------------------------------

def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.drop_incomplete(read_history(spark, tables_dir))


def null_invalid_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.null_invalid_values(read_history(spark, tables_dir))


def stage_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.stage_prices(read_history(spark, tables_dir))


def publish_staging_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the staging view over history and read it back through its name.

    The view is stored as SQL text, so each read lists the history files anew and sees
    rows added after publishing.
    """
    return sinks.publish_view(spark, STAGING_VIEW, S.staging_query([table_path(tables_dir, "price_history")]))


# --- daily mart --------------------------------------------------------------------

def last_snapshot_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.last_snapshot_per_day(S.stage_prices(read_history(spark, tables_dir)))


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart, written as a table partitioned by extract_date and read back."""
    daily = D.daily_metrics(read_history(spark, tables_dir))
    return publish_table(daily, marts_root(spark), DAILY_TABLE, partition_by=["extract_date"])


def latest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.latest_daily(read_history(spark, tables_dir))


def ordered_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = D.last_snapshot_per_day(S.stage_prices(read_history(spark, tables_dir)))
    ranked = R.ordered_by_rank(daily.select("coin_id", "extract_date", "market_cap_rank"))
    return ranked.select("ordinal", "coin_id", "extract_date", "market_cap_rank")


def daily_tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_tier_distribution(D.last_snapshot_per_day(S.stage_prices(read_history(spark, tables_dir))))


def daily_leaderboards_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four boards for every day, written partitioned by extract_date and read back."""
    daily = D.last_snapshot_per_day(S.stage_prices(read_history(spark, tables_dir)))
    path = run_folder(spark, "daily_leaderboards")
    R.boards_per_day(daily).write.partitionBy("extract_date").parquet(path)
    return spark.read.parquet(path).select("extract_date", "category", "rank", "coin_id", "metric_value")


# --- leaderboards ------------------------------------------------------------------

def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.latest_daily(read_history(spark, tables_dir))


def rank_top_k(spark: SparkSession, tables_dir: str, metric: str = "price_change_percentage_7d",
               descending: bool = True, k: int = 10) -> DataFrame:
    """Generic top-k on the latest day; the default instance ranks the 7d change."""
    ranked = R.rank_top_k(_latest(spark, tables_dir), metric, descending, k)
    return ranked.select(F.col("rank").cast("int"), "coin_id", F.col(metric).alias("metric_value"))


def top_gainers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_gainers(_latest(spark, tables_dir))


def top_losers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_losers(_latest(spark, tables_dir))


def highest_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.highest_volume(_latest(spark, tables_dir))


def top_market_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_market_cap(_latest(spark, tables_dir))


def union_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.all_boards(_latest(spark, tables_dir))


def top_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard mart, replacing its table in full, read back."""
    boards = R.top_performers(_latest(spark, tables_dir))
    return publish_table(boards, marts_root(spark), BOARDS_TABLE).orderBy("category", "rank")


def top_by_rank(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_by_rank(_latest(spark, tables_dir), k).select(
        "ordinal", "coin_id", "name", "symbol", "current_price", "market_cap", "market_cap_rank",
        "price_change_percentage_24h",
    )


def top_movers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return R.top_movers(_latest(spark, tables_dir), k).select(
        "direction", "ordinal", "coin_id", "name", "symbol", "price_change_percentage_24h"
    )


def order_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.order_by_tier(_latest(spark, tables_dir)).select("ordinal", "coin_id", "market_cap_category", "tier_order")


def leaderboard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.leaderboard_counts(R.all_boards(_latest(spark, tables_dir)))


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.tier_distribution(_latest(spark, tables_dir))


def tier_price_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.tier_price_profile(_latest(spark, tables_dir))


def scale_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.scale_bars(A.tier_distribution(_latest(spark, tables_dir)))


def mart_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.mart_summary(D.last_snapshot_per_day(S.stage_prices(read_history(spark, tables_dir))))


def mart_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins and days of the daily mart; staged rows have the same ones, so no day's winner is picked."""
    staged = S.stage_prices(read_history(spark, tables_dir))
    return A.mart_coverage(staged.select("coin_id", _extract_date("extraction_timestamp").alias("extract_date")))


def approx_mart_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_coverage(S.stage_prices(read_history(spark, tables_dir)))


# --- builds ------------------------------------------------------------------------

def build_marts(history: DataFrame, root: str) -> dict[str, DataFrame]:
    """Replace the daily and leaderboard tables.

    The daily table is written once, partitioned by extract_date; the boards then read
    only its latest partition.
    """
    daily = publish_table(D.daily_metrics(history), root, DAILY_TABLE, partition_by=["extract_date"])
    boards = publish_table(R.top_performers(D.latest_day(daily)), root, BOARDS_TABLE)
    return {"daily": daily, "boards": boards}


def build_and_test(history: DataFrame, root: str) -> dict[str, DataFrame]:
    """Build the marts, store their summary and the tests' failing rows, and warn of each failed test.

    A failed test never fails the build. Adds the stored ``summary`` and ``tests`` to what
    ``build_marts`` returns; the summary has the number of rows of each board in ``board_rows``.
    """
    spark = history.sparkSession
    built = build_marts(history, root)
    boards = F.map_from_entries(F.collect_list(F.struct("category", "count"))).alias("board_rows")
    summary = A.mart_summary(built["daily"]).crossJoin(A.leaderboard_counts(built["boards"]).agg(boards))
    for name, rows in (("tests", run_tests(history, f"{root}/test_failures")), ("summary", summary)):
        rows.write.mode("overwrite").parquet(f"{root}/{name}")
        built[name] = spark.read.parquet(f"{root}/{name}")
    for test in built["tests"].where("status = 'warn'").collect():
        LOG.warning("Data test %s found %d failures", test.test_name, test.failures)
    return built


def mart_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full rebuild of the marts from history, with tests and summary; returns the leaderboard table."""
    publish_staging_view(spark, tables_dir)
    return build_and_test(read_history(spark, tables_dir), marts_root(spark))["boards"]


def publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the daily metrics and leaderboard tables and report their row counts."""
    built = build_marts(read_history(spark, tables_dir), marts_root(spark))
    daily_n = built["daily"].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("daily_metrics").alias("table_name"), "row_count")
    boards_n = built["boards"].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("top_performers").alias("table_name"), "row_count")
    return daily_n.unionByName(boards_n)


# --- DuckDB statements of the results ------------------------------------------------
# Independent statements of what the jobs above return, over views named after the
# landed tables; the tests compare each job with its statement.

STAGED_DAILY_CTE = """
staged AS (
  SELECT id, coin_id, upper(symbol) AS symbol, name,
         CASE WHEN current_price > 0 THEN current_price END AS current_price,
         CASE WHEN market_cap > 0 THEN market_cap END AS market_cap, market_cap_rank,
         CASE WHEN total_volume >= 0 THEN total_volume END AS total_volume,
         price_change_24h, price_change_percentage_24h, price_change_percentage_7d,
         CASE WHEN circulating_supply > 0 THEN circulating_supply END AS circulating_supply,
         CASE WHEN total_supply > 0 THEN total_supply END AS total_supply,
         ath, ath_date, atl, atl_date, last_updated, extraction_timestamp, created_at
  FROM price_history
  WHERE current_price IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL
),
daily AS (
  SELECT coin_id, symbol, name, extract_date, current_price, market_cap, market_cap_rank, total_volume,
         price_change_24h, price_change_percentage_24h, price_change_percentage_7d, circulating_supply,
         total_supply, ath, atl
  FROM (SELECT *, CAST(extraction_timestamp AS DATE) AS extract_date,
               row_number() OVER (PARTITION BY coin_id, CAST(extraction_timestamp AS DATE)
                                  ORDER BY extraction_timestamp DESC, id DESC) AS rn
        FROM staged) s
  WHERE rn = 1
),
latest AS (SELECT * FROM daily WHERE extract_date = (SELECT max(extract_date) FROM daily)),
tiers AS (
  SELECT *, CASE WHEN market_cap_rank <= 10 THEN 'Large Cap' WHEN market_cap_rank <= 50 THEN 'Mid Cap'
                 WHEN market_cap_rank <= 200 THEN 'Small Cap' ELSE 'Micro Cap' END AS market_cap_category
  FROM latest
)
"""


def _board_sql(category: str, metric: str, direction: str, metric_type: str) -> str:
    return f"""
SELECT '{category}' AS category, CAST(row_number() OVER (ORDER BY {metric} {direction}, coin_id) AS INTEGER) AS rank,
       coin_id, symbol, name, current_price, CAST({metric} AS {metric_type}) AS metric_value, market_cap_rank
FROM (SELECT * FROM latest WHERE {metric} IS NOT NULL ORDER BY {metric} {direction}, coin_id LIMIT 10) t"""


STAGE_PRICES_SQL = f"WITH {STAGED_DAILY_CTE} SELECT * FROM staged"
DROP_INCOMPLETE_SQL = (
    "SELECT * FROM price_history WHERE current_price IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL"
)
NULL_INVALID_VALUES_SQL = """
SELECT id, coin_id, symbol, name, CASE WHEN current_price > 0 THEN current_price END AS current_price,
       CASE WHEN market_cap > 0 THEN market_cap END AS market_cap, market_cap_rank,
       CASE WHEN total_volume >= 0 THEN total_volume END AS total_volume, price_change_24h,
       price_change_percentage_24h, price_change_percentage_7d,
       CASE WHEN circulating_supply > 0 THEN circulating_supply END AS circulating_supply,
       CASE WHEN total_supply > 0 THEN total_supply END AS total_supply,
       ath, ath_date, atl, atl_date, last_updated, extraction_timestamp, created_at
FROM price_history"""
EXTRACT_DATE_SQL = "SELECT DISTINCT id, CAST(extraction_timestamp AS DATE) AS extract_date FROM price_history"
MARKET_CAP_CATEGORY_SQL = """
SELECT DISTINCT id, CASE WHEN market_cap_rank <= 10 THEN 'Large Cap' WHEN market_cap_rank <= 50 THEN 'Mid Cap'
                         WHEN market_cap_rank <= 200 THEN 'Small Cap' ELSE 'Micro Cap' END AS market_cap_category
FROM price_history"""
PRICE_MOVEMENT_CATEGORY_SQL = """
SELECT DISTINCT id, CASE WHEN price_change_percentage_24h >= 10 THEN 'Strong Pump'
                         WHEN price_change_percentage_24h >= 5 THEN 'Pump'
                         WHEN price_change_percentage_24h >= -5 THEN 'Stable'
                         WHEN price_change_percentage_24h >= -10 THEN 'Dump' ELSE 'Strong Dump' END
       AS price_movement_category
FROM price_history"""
LAST_SNAPSHOT_PER_DAY_SQL = f"WITH {STAGED_DAILY_CTE} SELECT * FROM daily"
LATEST_DAY_SQL = f"WITH {STAGED_DAILY_CTE} SELECT * FROM latest"
TOP_GAINERS_SQL = f"WITH {STAGED_DAILY_CTE}" + _board_sql("Top Gainers 24h", "price_change_percentage_24h", "DESC", "DECIMAL(10,4)")
TOP_LOSERS_SQL = f"WITH {STAGED_DAILY_CTE}" + _board_sql("Top Losers 24h", "price_change_percentage_24h", "ASC", "DECIMAL(10,4)")
HIGHEST_VOLUME_SQL = f"WITH {STAGED_DAILY_CTE}" + _board_sql("Highest Volume", "total_volume", "DESC", "DECIMAL(20,2)")
TOP_MARKET_CAP_SQL = f"WITH {STAGED_DAILY_CTE}" + _board_sql("Top Market Cap", "market_cap", "DESC", "BIGINT")
_BOARDS_UNION = " UNION ALL ".join(
    f"SELECT category, rank, coin_id, symbol, name, current_price, metric_value, market_cap_rank "
    f"FROM ({_board_sql(c, m, d, 'DECIMAL(24,4)')}) b"
    for c, m, d in [("Top Gainers 24h", "price_change_percentage_24h", "DESC"),
                    ("Top Losers 24h", "price_change_percentage_24h", "ASC"),
                    ("Highest Volume", "total_volume", "DESC"), ("Top Market Cap", "market_cap", "DESC")]
)
UNION_LEADERBOARDS_SQL = f"WITH {STAGED_DAILY_CTE} {_BOARDS_UNION}"
LEADERBOARD_COUNTS_SQL = (
    f"WITH {STAGED_DAILY_CTE}, boards AS ({_BOARDS_UNION}) "
    "SELECT category, count(*) AS count FROM boards GROUP BY category ORDER BY category"
)
RANK_TOP_K_SQL = f"WITH {STAGED_DAILY_CTE}" + """
SELECT CAST(row_number() OVER (ORDER BY price_change_percentage_7d DESC, coin_id) AS INTEGER) AS rank, coin_id,
       price_change_percentage_7d AS metric_value
FROM (SELECT * FROM latest WHERE price_change_percentage_7d IS NOT NULL
      ORDER BY price_change_percentage_7d DESC, coin_id LIMIT 10) t"""
TOP_BY_RANK_SQL = f"WITH {STAGED_DAILY_CTE}" + """
SELECT CAST(row_number() OVER (ORDER BY market_cap_rank ASC NULLS LAST, coin_id) AS INTEGER) AS ordinal,
       coin_id, name, symbol, current_price, market_cap, market_cap_rank, price_change_percentage_24h
FROM (SELECT * FROM latest ORDER BY market_cap_rank ASC NULLS LAST, coin_id LIMIT 10) t"""
TOP_MOVERS_SQL = f"WITH {STAGED_DAILY_CTE}" + """
SELECT 'up' AS direction, CAST(row_number() OVER (ORDER BY price_change_percentage_24h DESC, coin_id) AS INTEGER) AS ordinal,
       coin_id, name, symbol, price_change_percentage_24h
FROM (SELECT * FROM latest WHERE price_change_percentage_24h IS NOT NULL
      ORDER BY price_change_percentage_24h DESC, coin_id LIMIT 5) u
UNION ALL
SELECT 'down', CAST(row_number() OVER (ORDER BY price_change_percentage_24h ASC, coin_id) AS INTEGER),
       coin_id, name, symbol, price_change_percentage_24h
FROM (SELECT * FROM latest WHERE price_change_percentage_24h IS NOT NULL
      ORDER BY price_change_percentage_24h ASC, coin_id LIMIT 5) d"""
_TIER_ORDER = ("CAST(CASE market_cap_category WHEN 'Large Cap' THEN 1 WHEN 'Mid Cap' THEN 2 "
               "WHEN 'Small Cap' THEN 3 ELSE 4 END AS INTEGER)")
ORDER_BY_TIER_SQL = f"WITH {STAGED_DAILY_CTE}" + f"""
SELECT CAST(row_number() OVER (ORDER BY {_TIER_ORDER}, coin_id) AS INTEGER) AS ordinal, coin_id, market_cap_category,
       {_TIER_ORDER} AS tier_order
FROM tiers"""
ORDERED_MARTS_SQL = f"WITH {STAGED_DAILY_CTE}" + """
SELECT row_number() OVER (ORDER BY market_cap_rank ASC NULLS LAST, coin_id, extract_date) AS ordinal,
       coin_id, extract_date, market_cap_rank
FROM daily"""
TIER_DISTRIBUTION_SQL = f"WITH {STAGED_DAILY_CTE}" + f"""
SELECT market_cap_category, {_TIER_ORDER} AS tier_order, count(*) AS count
FROM tiers GROUP BY market_cap_category ORDER BY tier_order"""
SCALE_BARS_SQL = f"WITH {STAGED_DAILY_CTE}" + """
, counts AS (SELECT market_cap_category, count(*) AS count FROM tiers GROUP BY market_cap_category)
SELECT market_cap_category, count, CAST(count AS DOUBLE) / (SELECT max(count) FROM counts) * 150 + 50 AS bar
FROM counts"""
DAILY_TIER_DISTRIBUTION_SQL = f"WITH {STAGED_DAILY_CTE}" + """
SELECT extract_date, CASE WHEN market_cap_rank <= 10 THEN 'Large Cap' WHEN market_cap_rank <= 50 THEN 'Mid Cap'
                          WHEN market_cap_rank <= 200 THEN 'Small Cap' ELSE 'Micro Cap' END AS market_cap_category,
       count(*) AS count
FROM daily GROUP BY ALL"""
MART_COVERAGE_SQL = f"WITH {STAGED_DAILY_CTE}" + """
SELECT count(DISTINCT coin_id) AS unique_coins, count(DISTINCT extract_date) AS unique_dates,
       min(extract_date) AS first_date, max(extract_date) AS last_date
FROM daily"""
DAILY_LEADERBOARDS_ALL_DAYS_SQL = f"WITH {STAGED_DAILY_CTE}" + """
, stacked AS (
  SELECT extract_date, coin_id, 'Top Gainers 24h' AS category, CAST(price_change_percentage_24h AS DECIMAL(24,4)) AS metric_value, -CAST(price_change_percentage_24h AS DECIMAL(24,4)) AS k FROM daily
  UNION ALL SELECT extract_date, coin_id, 'Top Losers 24h', CAST(price_change_percentage_24h AS DECIMAL(24,4)), CAST(price_change_percentage_24h AS DECIMAL(24,4)) FROM daily
  UNION ALL SELECT extract_date, coin_id, 'Highest Volume', CAST(total_volume AS DECIMAL(24,4)), -CAST(total_volume AS DECIMAL(24,4)) FROM daily
  UNION ALL SELECT extract_date, coin_id, 'Top Market Cap', CAST(market_cap AS DECIMAL(24,4)), -CAST(market_cap AS DECIMAL(24,4)) FROM daily
)
SELECT extract_date, category, CAST(rank AS INTEGER) AS rank, coin_id, metric_value
FROM (SELECT *, row_number() OVER (PARTITION BY extract_date, category ORDER BY k, coin_id) AS rank
      FROM stacked WHERE metric_value IS NOT NULL) r
WHERE rank <= 10"""
NORMALIZE_SYMBOL_SQL = "SELECT DISTINCT symbol, upper(symbol) AS symbol_norm FROM price_history WHERE symbol IS NOT NULL"
