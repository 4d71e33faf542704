"""Data-quality jobs over the raw history: the test suite, failing rows and replay checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerflow.operators import history as H, quality as Q
from tickerflow.session import run_folder
from tickerflow.sources.tables import read_history

UNIQUE_TEST = f"unique_{Q.UNIQUE_COLUMN}"


def quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and failure count of the seven source tests; failing rows are stored, failures only warn."""
    return run_tests(read_history(spark, tables_dir), run_folder(spark, "test_failures"))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_unique(read_history(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_not_null(read_history(spark, tables_dir))


def run_tests(history: DataFrame, root: str) -> DataFrame:
    """Replace every test's stored failing rows under ``root`` and report what was stored.

    History is read twice: once for repeated ids, once for all missing values together.
    Tests without failures get an empty set.
    """
    spark = history.sparkSession
    repeated, missing = f"{root}/{UNIQUE_TEST}", f"{root}/not_null"
    Q.check_unique(history).write.mode("overwrite").parquet(repeated)
    Q.null_failures(history).write.mode("overwrite").partitionBy("test_name").parquet(missing)
    for column in Q.NOT_NULL_COLUMNS:
        # Appending no rows leaves a set as it is, and makes one where there is none.
        history.where(F.lit(False)).write.mode("append").parquet(f"{missing}/test_name=not_null_{column}")
    failures = (spark.read.parquet(repeated).select(F.lit(UNIQUE_TEST).alias("test_name"))
                .unionByName(spark.read.parquet(missing).select("test_name")))
    return Q.summarise_failures(failures)


def store_test_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the failure sets twice into one folder, showing that a run replaces the previous set."""
    history = read_history(spark, tables_dir)
    root = run_folder(spark, "test_failures")
    run_tests(history, root)
    return run_tests(history, root).select("test_name", F.col("failures").alias("stored_rows"))


def history_replay_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.history_replay_duplicates(read_history(spark, tables_dir))


def dates_touched_by_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.dates_touched_by_loads(read_history(spark, tables_dir))


# --- DuckDB statements of the results ------------------------------------------------

CHECK_UNIQUE_SQL = "SELECT id, count(*) AS n FROM price_history WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"
CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, id, coin_id, extraction_timestamp FROM price_history WHERE {c} IS NULL"
    for c in ["id", "coin_id", "symbol", "name", "current_price", "extraction_timestamp"]
)
QUALITY_SUITE_SQL = """
WITH t AS (
  SELECT 'unique_id' AS test_name, 'id' AS column_name,
         (SELECT count(*) FROM (SELECT id FROM price_history WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d)
         AS failures
  UNION ALL """ + " UNION ALL ".join(
    f"SELECT 'not_null_{c}', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM price_history"
    for c in ["id", "coin_id", "symbol", "name", "current_price", "extraction_timestamp"]
) + """)
SELECT test_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status
FROM t"""
HISTORY_REPLAY_DUPLICATES_SQL = """
WITH h AS (SELECT DISTINCT * FROM price_history),
k AS (SELECT *, min(id) OVER (PARTITION BY coin_id, extraction_timestamp, symbol, name, current_price, market_cap,
        market_cap_rank, total_volume, price_change_24h, price_change_percentage_24h, price_change_percentage_7d,
        circulating_supply, total_supply, ath, ath_date, atl, atl_date, last_updated) AS kept_id FROM h)
SELECT id, kept_id, coin_id, extraction_timestamp FROM k WHERE id <> kept_id"""
DATES_TOUCHED_BY_LOADS_SQL = """
SELECT created_at, CAST(extraction_timestamp AS DATE) AS extract_date, count(*) AS rows,
       CAST(extraction_timestamp AS DATE) < CAST(created_at AS DATE) AS late
FROM price_history GROUP BY ALL"""
