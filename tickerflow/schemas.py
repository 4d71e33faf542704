"""Column lists and Spark schemas of the datasets the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The loaded price history, in table order.
HISTORY_COLUMNS = [
    "id", "coin_id", "symbol", "name", "current_price", "market_cap", "market_cap_rank",
    "total_volume", "price_change_24h", "price_change_percentage_24h",
    "price_change_percentage_7d", "circulating_supply", "total_supply", "ath", "ath_date",
    "atl", "atl_date", "last_updated", "extraction_timestamp", "created_at",
]

# Decimal shapes of the history table; values outside them do not load.
PRICE = T.DecimalType(20, 8)
VOLUME = T.DecimalType(20, 2)
PERCENT = T.DecimalType(10, 4)
SUPPLY = T.DecimalType(25, 2)

HISTORY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("coin_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("current_price", PRICE),
    T.StructField("market_cap", T.LongType()),
    T.StructField("market_cap_rank", T.IntegerType()),
    T.StructField("total_volume", VOLUME),
    T.StructField("price_change_24h", PRICE),
    T.StructField("price_change_percentage_24h", PERCENT),
    T.StructField("price_change_percentage_7d", PERCENT),
    T.StructField("circulating_supply", SUPPLY),
    T.StructField("total_supply", SUPPLY),
    T.StructField("ath", PRICE),
    T.StructField("ath_date", T.TimestampNTZType()),
    T.StructField("atl", PRICE),
    T.StructField("atl_date", T.TimestampNTZType()),
    T.StructField("last_updated", T.TimestampNTZType()),
    T.StructField("extraction_timestamp", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

# Target type of every numeric history column, used when conforming loads.
HISTORY_NUMERIC_TYPES = {
    f.name: f.dataType
    for f in HISTORY_SCHEMA.fields
    if isinstance(f.dataType, (T.DecimalType, T.LongType, T.IntegerType)) and f.name != "id"
}

# One row per coin and day: the winning staged snapshot's columns.
DAILY_COLUMNS = [
    "coin_id", "symbol", "name", "extract_date", "current_price", "market_cap",
    "market_cap_rank", "total_volume", "price_change_24h", "price_change_percentage_24h",
    "price_change_percentage_7d", "circulating_supply", "total_supply", "ath", "atl",
]

DAILY_METRIC_COLUMNS = DAILY_COLUMNS + [
    "calculated_market_cap", "volume_to_mcap_ratio", "distance_from_ath_pct",
    "distance_from_atl_pct", "market_cap_category", "price_movement_category",
]

# The transformed batch: the 18 normalized fields plus the batch key and position.
NORMALIZED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("coin_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("market_cap", T.LongType()),
    T.StructField("market_cap_rank", T.IntegerType()),
    T.StructField("total_volume", T.DoubleType()),
    T.StructField("price_change_24h", T.DoubleType()),
    T.StructField("price_change_percentage_24h", T.DoubleType()),
    T.StructField("price_change_percentage_7d", T.DoubleType()),
    T.StructField("circulating_supply", T.DoubleType()),
    T.StructField("total_supply", T.DoubleType()),
    T.StructField("ath", T.DoubleType()),
    T.StructField("ath_date", T.StringType()),
    T.StructField("atl", T.DoubleType()),
    T.StructField("atl_date", T.StringType()),
    T.StructField("last_updated", T.StringType()),
    T.StructField("extraction_timestamp", T.StringType()),
])

# One fetched listing page as landed.
API_PAGE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("vs_currency", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LEADERBOARD_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("coin_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("current_price", PRICE),
    T.StructField("metric_value", T.DecimalType(24, 4)),
    T.StructField("market_cap_rank", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])
