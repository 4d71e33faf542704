"""Report datasets: the dashboard payload, the health report, the table inventory and the
display columns behind them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickerflow.functions import display as X
from tickerflow.functions.times import clock_text
from tickerflow.operators import aggregates as A, daily as D, rankings as R
from tickerflow.session import run_folder
from tickerflow.sources import sinks
from tickerflow.sources.tables import read_history, table_path

DASHBOARD_TOP_COINS = 10
DASHBOARD_MOVERS = 5
HEALTH_TOP_COINS = 5
HEALTH_MOVERS = 3


def _last_update_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.ffffff' only when the time has a fraction."""
    whole, frac = clock_text(ts)
    return F.when(frac == "000000", whole).otherwise(F.concat(whole, F.lit("."), frac))


def overview_struct(history: DataFrame) -> DataFrame:
    """The dashboard overview with report defaults: NULL numbers 0, missing time 'N/A'."""
    o = A.market_overview(history)
    return o.select(F.struct(
        X.number_or_zero("total_coins", "bigint").alias("total_coins"),
        X.number_or_zero("avg_price").alias("avg_price"),
        X.number_or_zero("total_market_cap", "bigint").alias("total_market_cap"),
        X.text_or_missing(_last_update_text(F.col("last_update"))).alias("last_update"),
    ).alias("overview"))


def report_defaults(daily_latest: DataFrame, k: int = DASHBOARD_TOP_COINS) -> DataFrame:
    """Top coins by rank with report values: decimals as floats, NULL numbers as 0."""
    top = R.top_by_rank(daily_latest, k)
    return top.select(
        "ordinal", "name", "symbol",
        X.number_or_zero("current_price").alias("price"),
        X.number_or_zero("market_cap", "bigint").alias("market_cap"),
        X.number_or_zero("market_cap_rank", "int").alias("rank"),
        X.number_or_zero("price_change_percentage_24h").alias("change_24h"),
    )


def display_columns(daily_latest: DataFrame, k: int = DASHBOARD_TOP_COINS) -> DataFrame:
    """Display text of the top coins: price, cap and signed change with its class."""
    top = R.top_by_rank(daily_latest, k)
    return top.select(
        "ordinal",
        X.price_text("current_price").alias("price_text"),
        X.cap_text("market_cap").alias("cap_text"),
        X.change_text("price_change_percentage_24h").alias("change_text"),
        X.change_class("price_change_percentage_24h").alias("change_class"),
    )


def dashboard_payload(history: DataFrame, daily_latest: DataFrame) -> DataFrame:
    """One row: overview struct and four ordered lists (top coins, gainers, losers, tier counts).

    The sections are stacked as tagged rows and folded by one global aggregate; every
    list is bounded (at most ten entries), so the fold handles a few dozen rows.
    """
    coins = report_defaults(daily_latest).select(
        F.lit("top_coins").alias("section"), "ordinal",
        F.struct("name", "symbol", "price", "market_cap", "rank", "change_24h").alias("coin"))
    movers = R.top_movers(daily_latest, DASHBOARD_MOVERS).select(
        F.when(F.col("direction") == "up", "top_gainers").otherwise("top_losers").alias("section"), "ordinal",
        F.struct("name", "symbol", F.col("price_change_percentage_24h").cast("double").alias("change")).alias("mover"))
    tiers = A.tier_distribution(daily_latest).select(
        F.lit("categories").alias("section"), F.col("tier_order").alias("ordinal"),
        F.struct(F.col("market_cap_category").alias("category"), "count").alias("tier"))
    overview = overview_struct(history).select(F.lit("overview").alias("section"), F.lit(0).alias("ordinal"), "overview")
    stacked = overview.unionByName(coins, allowMissingColumns=True).unionByName(
        movers, allowMissingColumns=True).unionByName(tiers, allowMissingColumns=True)

    def ordered(section: str, field: str) -> Column:
        picked = F.collect_list(F.when(F.col("section") == section, F.struct("ordinal", field)))
        return F.transform(F.array_sort(picked), lambda x: x[field]).alias(section)

    return stacked.agg(
        F.max("overview").alias("overview"),
        ordered("top_coins", "coin"), ordered("top_gainers", "mover"),
        ordered("top_losers", "mover"), ordered("categories", "tier"),
    )


def table_inventory(spark: SparkSession, layers: list[tuple[str, str, str]]) -> DataFrame:
    """Kind, presence and row count of each layer, given as (layer, kind, catalog name).

    A layer whose name is not registered is reported with present false and a NULL
    count; the others are still counted.
    """
    parts = []
    for layer, kind, name in layers:
        if spark.catalog.tableExists(name):
            parts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(kind).alias("kind"), F.lit(True).alias("present"), "row_count"))
        else:
            parts.append(spark.range(1).select(
                F.lit(layer).alias("layer"), F.lit(kind).alias("kind"), F.lit(False).alias("present"),
                F.lit(None).cast("bigint").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def health_report(built: dict[str, DataFrame], inventory: DataFrame) -> DataFrame:
    """The health report as (section, ordinal, item, value) rows, sections independent of each other."""
    daily = built["daily"]
    latest = D.latest_day(daily)

    def rows(df: DataFrame, section: str, ordinal: Column, item: Column, value: Column) -> DataFrame:
        return df.select(F.lit(section).alias("section"), ordinal.cast("int").alias("ordinal"),
                         item.cast("string").alias("item"), value.cast("string").alias("value"))

    def stacked(df: DataFrame, section: str, columns: list[str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(i + 1).alias("o"), F.lit(c).alias("i"), F.col(c).cast("string").alias("v"))
            for i, c in enumerate(columns)])).alias("kv")).select(
            F.lit(section).alias("section"), F.col("kv.o").alias("ordinal"), F.col("kv.i").alias("item"),
            F.col("kv.v").alias("value"))

    cov = A.mart_coverage(daily)
    summ = A.mart_summary(daily)
    counts = A.leaderboard_counts(built["boards"])
    top = R.top_by_rank(latest, HEALTH_TOP_COINS)
    movers = R.top_movers(latest, HEALTH_MOVERS)
    profile = A.tier_price_profile(latest)
    parts = [
        rows(inventory, "inventory", F.lit(None), F.col("layer"), F.col("row_count")),
        stacked(cov, "coverage", ["unique_coins", "unique_dates", "first_date", "last_date"]),
        stacked(summ, "summary", ["total_coins", "days_of_data", "avg_price"]),
        rows(counts, "leaderboard_counts", F.lit(None), F.col("category"), F.col("count")),
        rows(top, "top_by_rank", F.col("ordinal"), F.concat_ws(" ", "name", F.concat(F.lit("("), "symbol", F.lit(")"))),
             X.price_text("current_price")),
        rows(movers, "movers", F.col("ordinal"), F.concat_ws(": ", "direction", "name"),
             X.change_text("price_change_percentage_24h")),
        rows(profile, "tier_price_profile", F.col("tier_order"), F.col("market_cap_category"),
             F.concat_ws(" / ", F.col("count").cast("string"), F.format_number(F.coalesce("avg_price", F.lit(0.0)), 2))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- jobs --------------------------------------------------------------------------

def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.latest_daily(read_history(spark, tables_dir))


def latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.latest_batch(read_history(spark, tables_dir))


def market_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.market_overview(read_history(spark, tables_dir))


def market_overview_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.market_overview_hourly(read_history(spark, tables_dir))


def approx_daily_distinct_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_daily_distinct_coins(read_history(spark, tables_dir))


def report_defaults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_defaults(_latest(spark, tables_dir))


def display_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return display_columns(_latest(spark, tables_dir))


def dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard payload row, written as one JSON document (nulls kept) and read back."""
    history = read_history(spark, tables_dir)
    payload = dashboard_payload(history, D.latest_daily(history, materialize=True))
    path = run_folder(spark, "dashboard") + "/payload"
    sinks.write_json_document(payload, path)
    return spark.read.schema(payload.schema).json(path)


def write_report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dashboard payload as one JSON document (twice, to show it is replaced) and read it back."""
    history = read_history(spark, tables_dir)
    payload = dashboard_payload(history, D.latest_daily(history, materialize=True))
    path = run_folder(spark, "dashboard") + "/payload"
    sinks.write_json_document(payload, path)
    sinks.write_json_document(payload, path)
    return sinks.read_json_document(spark, path)


def _built_layers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    from tickerflow.plans.marts import BOARDS_TABLE, DAILY_TABLE, STAGING_VIEW, build_marts, marts_root, publish_staging_view

    history = read_history(spark, tables_dir)
    sinks.publish_view(spark, "crypto_prices", f"SELECT * FROM parquet.`{table_path(tables_dir, 'price_history')}`")
    publish_staging_view(spark, tables_dir)
    built = build_marts(history, marts_root(spark))
    inventory = table_inventory(spark, [
        ("history", "table", "crypto_prices"), ("staging", "view", STAGING_VIEW),
        ("daily", "table", DAILY_TABLE), ("leaderboards", "table", BOARDS_TABLE),
    ])
    return history, built, inventory


def table_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _built_layers(spark, tables_dir)[2]


def health_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, built, inventory = _built_layers(spark, tables_dir)
    return health_report(built, inventory)


# --- DuckDB statements of the results ------------------------------------------------

LATEST_BATCH_SQL = (
    "SELECT * FROM price_history WHERE extraction_timestamp = (SELECT max(extraction_timestamp) FROM price_history)"
)
