"""Summaries of the history and the daily mart: overviews, coverage, tier counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickerflow.functions.metrics import market_cap_category, tier_order
from tickerflow.functions.times import extract_date, wall_clock_literal


def latest_batch(history: DataFrame, key: str = "extraction_timestamp") -> DataFrame:
    """Raw rows (repeats included) at the table's maximum ``key`` (a zone-less timestamp column).

    The maximum comes back as a literal so the equality filter reaches the scan.
    """
    top = history.agg(F.max(key).alias("m")).first()["m"]
    if top is None:
        return history.where(F.lit(False))
    return history.where(F.col(key) == wall_clock_literal(top))


def _overview(rows: DataFrame, last_update) -> DataFrame:
    return rows.agg(
        F.count(F.lit(1)).alias("total_coins"),
        F.avg("current_price").cast("double").alias("avg_price"),
        F.sum("market_cap").cast("bigint").alias("total_market_cap"),
        last_update.alias("last_update"),
    )


def market_overview(history: DataFrame) -> DataFrame:
    """Row count, mean price, total market cap and time of the latest raw batch (uncleaned rows)."""
    return _overview(latest_batch(history), F.max("extraction_timestamp"))


def market_overview_hourly(history: DataFrame) -> DataFrame:
    """The overview over every raw row in the same clock hour as the latest extraction time."""
    top = history.agg(F.max("extraction_timestamp").alias("m")).first()["m"]
    if top is None:
        return _overview(history.where(F.lit(False)), F.max("extraction_timestamp"))
    hour = top.replace(minute=0, second=0, microsecond=0)
    ts = F.col("extraction_timestamp")
    rows = history.where((ts >= wall_clock_literal(hour)) & (ts <= wall_clock_literal(top)))
    return _overview(rows, F.max("extraction_timestamp"))


def mart_summary(daily: DataFrame) -> DataFrame:
    """Coin-days (named total_coins), distinct days and mean price over all daily rows."""
    return daily.agg(
        F.count(F.lit(1)).alias("total_coins"),
        F.countDistinct("extract_date").alias("days_of_data"),
        F.avg("current_price").cast("double").alias("avg_price"),
    )


def mart_coverage(daily: DataFrame) -> DataFrame:
    """Distinct coins and days, first and last day of the daily rows."""
    return daily.agg(
        F.countDistinct("coin_id").alias("unique_coins"),
        F.countDistinct("extract_date").alias("unique_dates"),
        F.min("extract_date").alias("first_date"),
        F.max("extract_date").alias("last_date"),
    )


def approx_coverage(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct coins and days, for histories too large to count exactly."""
    return staged.agg(
        F.approx_count_distinct("coin_id", rsd).cast("double").alias("unique_coins"),
        F.approx_count_distinct(extract_date("extraction_timestamp"), rsd).cast("double").alias("unique_dates"),
    )


def approx_daily_distinct_coins(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct coins quoted per day; repeats and replays add nothing."""
    return history.groupBy(extract_date("extraction_timestamp").alias("extract_date")).agg(
        F.approx_count_distinct("coin_id", rsd).cast("double").alias("coins")
    )


def leaderboard_counts(boards: DataFrame) -> DataFrame:
    """Rows per leaderboard category, ordered by category."""
    return boards.groupBy("category").agg(F.count(F.lit(1)).alias("count")).orderBy("category")


def _with_tier(df: DataFrame) -> DataFrame:
    return df.withColumn("market_cap_category", market_cap_category("market_cap_rank"))


def tier_distribution(daily_latest: DataFrame) -> DataFrame:
    """Rows per size tier in business order; empty tiers are omitted, NULL ranks are Micro Cap."""
    return (
        _with_tier(daily_latest).groupBy("market_cap_category")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("market_cap_category", tier_order("market_cap_category").alias("tier_order"), "count")
        .orderBy("tier_order")
    )


def tier_price_profile(daily_latest: DataFrame) -> DataFrame:
    """Rows and mean non-NULL price per size tier, in business order."""
    return (
        _with_tier(daily_latest).groupBy("market_cap_category")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("current_price").cast("double").alias("avg_price"))
        .select("market_cap_category", tier_order("market_cap_category").alias("tier_order"), "count", "avg_price")
        .orderBy("tier_order")
    )


def daily_tier_distribution(daily: DataFrame) -> DataFrame:
    """Rows per day and size tier, for every day of history."""
    return _with_tier(daily).groupBy("extract_date", "market_cap_category").agg(F.count(F.lit(1)).alias("count"))


def scale_bars(tiers: DataFrame, low: float = 50.0, span: float = 150.0) -> DataFrame:
    """Bar height per tier: count / largest count * span + low, so the largest tier gets low + span."""
    top = tiers.agg(F.max("count").alias("m")).first()["m"] or 1
    return tiers.select(
        "market_cap_category", "count",
        (F.col("count").cast("double") / F.lit(float(top)) * F.lit(span) + F.lit(low)).alias("bar"),
    )
