"""Leaderboards and other rankings of one day's daily rows.

Top-k is ``orderBy(...).limit(k)`` (planned as ``TakeOrderedAndProject``: each task
keeps k rows), and ranks are numbered afterwards over those k rows only. Ties are
broken by coin_id ascending so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickerflow.functions.metrics import market_cap_category, tier_order
from tickerflow.operators.ordering import with_global_ordinal

# The four boards of the leaderboard mart: (category, metric column, descending).
BOARDS = [
    ("Top Gainers 24h", "price_change_percentage_24h", True),
    ("Top Losers 24h", "price_change_percentage_24h", False),
    ("Highest Volume", "total_volume", True),
    ("Top Market Cap", "market_cap", True),
]
BOARD_SIZE = 10
METRIC_TYPE = "decimal(24,4)"
BOARD_COLUMNS = ["category", "rank", "coin_id", "symbol", "name", "current_price", "metric_value", "market_cap_rank"]


def _metric_order(metric: str, descending: bool) -> list[Column]:
    m = F.col(metric)
    return [m.desc() if descending else m.asc(), F.col("coin_id").asc()]


def rank_top_k(df: DataFrame, metric: str, descending: bool = True, k: int = BOARD_SIZE,
               rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows by ``metric`` with NULL metrics dropped, numbered 1..k; ties by coin_id."""
    order = _metric_order(metric, descending)
    top = df.where(F.col(metric).isNotNull()).orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def leaderboard(daily: DataFrame, category: str, metric: str, descending: bool, k: int = BOARD_SIZE) -> DataFrame:
    """One board: category, rank, the coin's identity and price, metric_value and supplied rank."""
    return rank_top_k(daily, metric, descending, k).select(
        F.lit(category).alias("category"), F.col("rank").cast("int").alias("rank"), "coin_id", "symbol", "name",
        "current_price", F.col(metric).alias("metric_value"), "market_cap_rank",
    )


def top_gainers(daily: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """'Top Gainers 24h': 24h percentage descending; no sign filter, so gainers may be negative."""
    return leaderboard(daily, *BOARDS[0], k=k)


def top_losers(daily: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """'Top Losers 24h': 24h percentage ascending; no sign filter."""
    return leaderboard(daily, *BOARDS[1], k=k)


def highest_volume(daily: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """'Highest Volume': total volume descending."""
    return leaderboard(daily, *BOARDS[2], k=k)


def top_market_cap(daily: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """'Top Market Cap': market cap descending, ignoring the supplied rank."""
    return leaderboard(daily, *BOARDS[3], k=k)


def union_leaderboards(*boards: DataFrame) -> DataFrame:
    """Stack boards into one table; metric_value widens to decimal(24,4), exact for all four metrics."""
    out = None
    for b in boards:
        b = b.withColumn("metric_value", F.col("metric_value").cast(METRIC_TYPE)).select(*BOARD_COLUMNS)
        out = b if out is None else out.unionByName(b)
    return out


def _stacked_boards(daily: DataFrame, by: list[str], carry: list[str], k: int) -> DataFrame:
    """All four boards in one pass: each row is stacked once per board and a single window
    over ``by`` + category numbers them. The ``rank <= k`` filter lets Spark keep only k
    rows per group on each side of the shuffle (``WindowGroupLimit``)."""
    stacked = daily.select(
        *by, "coin_id", *carry,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("category"), F.col(m).cast(METRIC_TYPE).alias("metric_value"),
                     F.lit(d).alias("descending"))
            for c, m, d in BOARDS
        ])).alias("b"),
    ).select(*by, "coin_id", *carry, "b.*").where(F.col("metric_value").isNotNull())
    key = F.when(F.col("descending"), -F.col("metric_value")).otherwise(F.col("metric_value"))
    w = Window.partitionBy(*by, "category").orderBy(key.asc(), F.col("coin_id").asc())
    return stacked.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def all_boards(daily: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """The four boards over the given daily rows (one day), stacked, in one scan and one window."""
    carry = ["symbol", "name", "current_price", "market_cap_rank"]
    return _stacked_boards(daily, [], carry, k).select(*BOARD_COLUMNS)


def top_performers(daily_latest: DataFrame, k: int = BOARD_SIZE, now: Column | None = None) -> DataFrame:
    """The leaderboard mart: four boards of the latest day, stamped with the build time."""
    built = now if now is not None else F.current_timestamp()
    return all_boards(daily_latest, k).withColumn("created_at", built.cast("timestamp"))


def boards_per_day(daily: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """The four boards for every extract_date at once."""
    return _stacked_boards(daily, ["extract_date"], [], k).select(
        "extract_date", "category", "rank", "coin_id", "metric_value")


def top_by_rank(daily_latest: DataFrame, k: int) -> DataFrame:
    """First k rows by supplied market-cap rank, NULL ranks last, ties by coin_id; ordinal 1..k."""
    order = [F.col("market_cap_rank").asc_nulls_last(), F.col("coin_id").asc()]
    top = daily_latest.orderBy(*order).limit(k)
    return top.withColumn("ordinal", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_movers(daily_latest: DataFrame, k: int) -> DataFrame:
    """Biggest 24h movers each way among rows with a known change: direction 'up' and 'down'."""
    metric = "price_change_percentage_24h"
    parts = []
    for direction, descending in (("up", True), ("down", False)):
        parts.append(
            rank_top_k(daily_latest, metric, descending, k, rank_col="ordinal")
            .withColumn("direction", F.lit(direction))
            .withColumn("ordinal", F.col("ordinal").cast("int"))
        )
    return parts[0].unionByName(parts[1])


def order_by_tier(df: DataFrame) -> DataFrame:
    """Rows in business tier order Large, Mid, Small, Micro, then coin_id; numbered from 1."""
    tiered = df.withColumn("market_cap_category", market_cap_category("market_cap_rank")).withColumn(
        "tier_order", tier_order("market_cap_category")
    )
    out = with_global_ordinal(tiered, [F.col("tier_order").asc(), F.col("coin_id").asc()])
    return out.withColumn("ordinal", F.col("ordinal").cast("int"))


def ordered_by_rank(daily: DataFrame) -> DataFrame:
    """Daily rows by supplied rank with NULL ranks last, then coin_id and extract_date; numbered from 1."""
    order = [F.col("market_cap_rank").asc_nulls_last(), F.col("coin_id").asc(), F.col("extract_date").asc()]
    return with_global_ordinal(daily, order)
