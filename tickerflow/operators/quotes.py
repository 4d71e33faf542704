"""Studies of single quotes: earlier prices, daily candles, names over time, coverage of the hourly loads.

A quote is a history row with symbol, name and a positive price. Where a coin has several at one
time, the row with the highest id counts, so copies and repeated loads change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickerflow.functions.symbols import normalize_symbol
from tickerflow.functions.times import batch_time, extract_date
from tickerflow.operators.ordering import with_running_total

TOLERANCE = "INTERVAL 2 HOURS"
STAGES = ["loaded", "transformed", "fetched", "failed", "missing"]
HOUR = "INTERVAL 1 HOUR"


def distinct_quotes(history: DataFrame, *columns: str) -> DataFrame:
    """``coin_id``, ``extraction_timestamp``, ``id``, ``current_price`` and ``columns`` of every quote."""
    quotes = history.where("symbol IS NOT NULL AND name IS NOT NULL AND current_price > 0")
    newest = F.max(F.struct("id", "current_price", *columns)).alias("quote")
    return quotes.groupBy("coin_id", "extraction_timestamp").agg(newest).select("coin_id", "extraction_timestamp", "quote.*")


# --- price changes -------------------------------------------------------------------

def with_earlier_price(quotes: DataFrame, hours: int, name: str) -> DataFrame:
    """Add ``name``: the coin's latest price at or up to two hours before the moment ``hours`` earlier, else NULL.

    Quotes and the moments asked for are sorted together, coin by coin and day by day; a quote
    of the last two hours of a day also stands at the start of the next. No two quotes are
    paired, and a coin with very many quotes is spread over its days.
    """
    ts = F.col("extraction_timestamp")
    asked = quotes.withColumn("_at", F.expr(f"extraction_timestamp - INTERVAL {hours} HOURS")).withColumn("_day", F.to_date("_at"))
    days = F.array_distinct(F.array(F.to_date(ts), F.to_date(F.expr(f"extraction_timestamp + {TOLERANCE}"))))
    known = quotes.select("coin_id", ts.alias("_at"), F.struct(ts.alias("at"), "current_price").alias("_known"), F.explode(days).alias("_day"))
    before = (Window.partitionBy("coin_id", "_day").orderBy("_at", F.col("_known").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.last("_known", ignorenulls=True).over(before)
    found = asked.unionByName(known, allowMissingColumns=True).withColumn("_last", last).where(F.col("_known").isNull())
    near = F.col("_last.at") >= F.expr(f"_at - {TOLERANCE}")
    return found.select(*quotes.columns, F.when(near, F.col("_last.current_price")).alias(name))


def supplied_change_check(history: DataFrame) -> DataFrame:
    """Every quote with the 24h and 7d changes that the source supplied and those that history gives."""
    quotes = distinct_quotes(history, "price_change_percentage_24h", "price_change_percentage_7d")
    compared = with_earlier_price(with_earlier_price(quotes, 24, "_day_ago"), 168, "_week_ago")

    def change(earlier: str) -> Column:
        return (F.col("current_price") - F.col(earlier)).cast("double") / F.col(earlier).cast("double") * 100

    return compared.select(
        "coin_id", "extraction_timestamp", "id", "current_price",
        F.col("price_change_percentage_24h").alias("supplied_24h_pct"), change("_day_ago").alias("computed_24h_pct"),
        F.col("price_change_percentage_7d").alias("supplied_7d_pct"), change("_week_ago").alias("computed_7d_pct"))


# --- candles -------------------------------------------------------------------------

def daily_candles(history: DataFrame) -> DataFrame:
    """First, highest, lowest and last price of each coin and day, and the number of quotes."""
    quotes = distinct_quotes(history).withColumn("extract_date", extract_date("extraction_timestamp"))
    return quotes.groupBy("coin_id", "extract_date").agg(
        F.min_by("current_price", "extraction_timestamp").alias("open_price"),
        F.max("current_price").alias("high_price"), F.min("current_price").alias("low_price"),
        F.max_by("current_price", "extraction_timestamp").alias("close_price"), F.count(F.lit(1)).alias("quotes"))


# --- identity ------------------------------------------------------------------------

def coin_identity_history(history: DataFrame) -> DataFrame:
    """Periods during which a coin kept its symbol and name, whatever its prices.

    Changes are first looked for within each day of a coin. Only a day's first row and its
    changes go on to be compared over the coin's whole life, so no task holds all rows of a coin.
    """
    rows = history.where("symbol IS NOT NULL AND name IS NOT NULL").select(
        "coin_id", F.col("extraction_timestamp").alias("valid_from"), "id", normalize_symbol("symbol").alias("symbol"), "name",
        extract_date("extraction_timestamp").alias("_day"))
    in_day = Window.partitionBy("coin_id", "_day").orderBy("valid_from", "id")
    newest = rows.withColumn("_next", F.lead("valid_from").over(in_day)).where("NOT valid_from <=> _next")

    def changes(df: DataFrame, window) -> DataFrame:
        identity = F.struct("symbol", "name")
        return df.withColumn("_before", F.lag(identity).over(window)).where(~identity.eqNullSafe(F.col("_before")))

    in_life = Window.partitionBy("coin_id").orderBy("valid_from")
    periods = changes(changes(newest, in_day), in_life)
    return periods.select("coin_id", "valid_from", F.lead("valid_from").over(in_life).alias("valid_to"), "symbol", "name")


# --- coverage ------------------------------------------------------------------------

def _hour(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_coverage(history: DataFrame, normalized: DataFrame, pages: DataFrame) -> DataFrame:
    """How far each hour of the hourly loads has come, as runs of consecutive hours in the same stage.

    The stage is the first of ``STAGES`` that fits. Hours without any data between the first
    and the last one are missing. Runs are numbered over range partitions of the calendar.
    """
    ok = F.col("http_status") == 200
    requests = pages.select("request_id", "http_status", "fetched_at").dropDuplicates(["request_id"])

    def stage(df: DataFrame, ts: Column, number: Column, failed: Column = F.lit(0)) -> DataFrame:
        return df.select(_hour(ts).alias("hour"), number.alias("stage"), failed.alias("failed"))

    seen = [stage(history, F.col("extraction_timestamp"), F.lit(0)), stage(normalized, batch_time("batch_id"), F.lit(1)),
            stage(requests, F.col("fetched_at"), F.when(ok, 2).otherwise(3), F.when(ok, 0).otherwise(1))]
    hours = (reduce(DataFrame.unionByName, seen).where("hour IS NOT NULL")
             .groupBy("hour").agg(F.min("stage").alias("stage"), F.sum("failed").alias("failed")).checkpoint())
    calendar = hours.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).select(F.explode(F.expr(f"sequence(a, b, {HOUR})")).alias("hour"))
    staged = calendar.join(hours, "hour", "left").fillna({"stage": len(STAGES) - 1, "failed": 0})
    before = staged.select(F.expr(f"hour + {HOUR}").alias("hour"), F.col("stage").alias("before"))
    marked = staged.join(before, "hour", "left").withColumn("starts", (~F.col("stage").eqNullSafe(F.col("before"))).cast("int"))
    runs = with_running_total(marked, [F.col("hour")], "starts", "run").groupBy("run", "stage")
    return runs.agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.count(F.lit(1)).alias("hours"),
                    F.sum("failed").alias("failed_requests")).select(
        "first_hour", "last_hour", "hours", F.get(F.array(*map(F.lit, STAGES)), "stage").alias("stage"), "failed_requests")
