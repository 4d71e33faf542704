"""How the market did: a daily index, and what became of the coins on each day's leaderboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickerflow.functions.times import extract_date
from tickerflow.operators.rankings import boards_per_day

HORIZONS = (1, 7)


def _change(now: str, later: str) -> Column:
    return (F.col(later) - F.col(now)).cast("double") / F.col(now).cast("double") * 100


def leaderboard_outcomes(daily: DataFrame) -> DataFrame:
    """Every entry of every day's boards with its price change one and seven days later, beside the mean of all coins.

    A later price counts only if it stands exactly so many days on; otherwise the outcome is NULL.
    """
    outcomes = daily.select("coin_id", "extract_date", "current_price")
    for days in HORIZONS:
        later = daily.select("coin_id", F.date_sub("extract_date", days).alias("extract_date"), F.col("current_price").alias("later"))
        outcomes = (outcomes.join(later, ["coin_id", "extract_date"], "left")
                    .withColumn(f"pct_after_{days}d", _change("current_price", "later")).drop("later"))
    market = outcomes.groupBy("extract_date").agg(*[F.avg(f"pct_after_{d}d").alias(f"market_after_{d}d") for d in HORIZONS])
    boards = boards_per_day(daily).select("extract_date", "category", "rank", "coin_id")
    return (boards.join(outcomes.drop("current_price"), ["coin_id", "extract_date"], "left").join(market, "extract_date", "left")
            .select("extract_date", "category", "rank", "coin_id", "pct_after_1d", "pct_after_7d", "market_after_1d", "market_after_7d"))


def daily_closes(history: DataFrame) -> DataFrame:
    """Price and market cap of each coin's last quote of a day, among quotes that have both."""
    quotes = history.where("symbol IS NOT NULL AND name IS NOT NULL AND current_price > 0 AND market_cap > 0")
    last = F.max(F.struct("extraction_timestamp", "id", "current_price", "market_cap")).alias("last")
    return quotes.groupBy("coin_id", extract_date("extraction_timestamp").alias("extract_date")).agg(last).select(
        "coin_id", "extract_date", F.col("last.current_price").alias("price"), F.col("last.market_cap").alias("cap"))


def market_index(closes: DataFrame) -> DataFrame:
    """Index of ``daily_closes``, 100 on the first day, with the number of coins, their total value and the largest share.

    From one day to the next it moves as the coins do that have a close on both, weighted by
    their earlier market caps, so coins that come, go or miss a day do not move it.
    """
    days = closes.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("coins"), F.sum(F.col("cap").cast("decimal(28,0)")).alias("total"), F.max("cap").alias("largest"))
    order = Window.orderBy("extract_date")  # one row for each day of the calendar
    dated = days.select("extract_date", F.lag("extract_date").over(order).alias("before"))
    earlier = closes.select("coin_id", F.col("extract_date").alias("before"), F.col("price").alias("old"), F.col("cap").alias("weight"))
    moved = F.col("weight") * F.col("price").cast("double") / F.col("old").cast("double")
    steps = (closes.join(F.broadcast(dated), "extract_date").join(earlier, ["coin_id", "before"]).groupBy("extract_date")
             .agg((F.sum(moved) / F.sum(F.col("weight").cast("double"))).alias("step")))
    growth = F.sum(F.log(F.coalesce("step", F.lit(1.0)))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return days.join(steps, "extract_date", "left").select(
        "extract_date", "coins", F.col("total").cast("decimal(38,0)").alias("total_market_cap"),
        (F.col("largest").cast("double") / F.col("total").cast("double") * 100).alias("largest_share_pct"), (100 * F.exp(growth)).alias("index_value"))
