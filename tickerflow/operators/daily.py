"""The daily snapshot: each coin's last staged observation per calendar day.

The winner per (coin_id, extract_date) is the row with the latest extraction time,
ties to the higher id. It is a ``row_number() == 1`` window, which Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle: every map task forwards at most
one row per coin and day, so even a coin quoted every few seconds shuffles only a
handful of rows per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from tickerflow.functions import metrics as M
from tickerflow.functions.times import extract_date, wall_clock_literal
from tickerflow.operators.staging import is_complete, stage_prices
from tickerflow.schemas import DAILY_COLUMNS, DAILY_METRIC_COLUMNS
from tickerflow.session import shared_root

def winner_order() -> list:
    """Latest extraction time first, then the higher id."""
    return [F.col("extraction_timestamp").desc(), F.col("id").desc()]


def keep_latest(rows: DataFrame) -> DataFrame:
    """Keep the winning row per (coin_id, extract_date): latest extraction time, then higher id."""
    w = Window.partitionBy("coin_id", "extract_date").orderBy(*winner_order())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def last_snapshot_per_day(staged: DataFrame, keep_tiebreak: bool = False) -> DataFrame:
    """One row per coin and day, taken whole from the latest staged snapshot; its NULLs stay.

    ``keep_tiebreak`` also keeps ``extraction_timestamp`` and ``id`` of the winner, which
    incremental maintenance needs to merge a late row into an existing day.
    """
    ranked = keep_latest(staged.withColumn("extract_date", extract_date("extraction_timestamp")))
    extra = ["extraction_timestamp", "id"] if keep_tiebreak else []
    return ranked.select(*DAILY_COLUMNS, *extra)


def with_daily_metrics(daily: DataFrame) -> DataFrame:
    """Add the valuation metrics and the size and movement categories to daily rows."""
    return daily.select(
        *DAILY_COLUMNS,
        M.calculated_market_cap("current_price", "circulating_supply").alias("calculated_market_cap"),
        M.volume_to_mcap_ratio("total_volume", "market_cap").alias("volume_to_mcap_ratio"),
        M.distance_from_ath_pct("current_price", "ath").alias("distance_from_ath_pct"),
        M.distance_from_atl_pct("current_price", "atl").alias("distance_from_atl_pct"),
        M.market_cap_category("market_cap_rank").alias("market_cap_category"),
        M.price_movement_category("price_change_percentage_24h").alias("price_movement_category"),
    )


def daily_metrics(history: DataFrame) -> DataFrame:
    """The daily mart from raw history: staging, last snapshot per day, metrics and categories."""
    return with_daily_metrics(last_snapshot_per_day(stage_prices(history))).select(*DAILY_METRIC_COLUMNS)


def latest_extract_date(history: DataFrame) -> dt.date | None:
    """The largest day holding a staged row, or None for an empty history.

    A one-value aggregate over four columns; the day comes back to the driver as a
    literal so that the latest-day filter can be pushed into the scan.
    """
    row = history.where(is_complete()).agg(F.max("extraction_timestamp").alias("m")).first()
    return None if row is None or row["m"] is None else row["m"].date()


def day_window(day: dt.date, partitioned: bool = False):
    """Filter for snapshots taken on ``day``, as a range on the raw extraction time.

    With ``partitioned`` (history stored by extract_date) the same day also selects the
    partition, so only that day's files are opened.
    """
    start = dt.datetime.combine(day, dt.time())
    ts = F.col("extraction_timestamp")
    cond = (ts >= wall_clock_literal(start)) & (ts < wall_clock_literal(start + dt.timedelta(days=1)))
    return cond & (F.col("extract_date") == F.lit(day)) if partitioned else cond


def latest_daily(history: DataFrame, materialize: bool = False) -> DataFrame:
    """Daily rows of the single latest day; coins without a staged row that day are absent.

    The latest day is found first, then history is read only for that day, so the
    window sees one day of data instead of the whole table. ``materialize`` checkpoints
    the (one day, one row per coin) result for callers that read it several times.
    """
    day = latest_extract_date(history)
    partitioned = "extract_date" in history.columns
    rows = history.where(F.lit(False) if day is None else day_window(day, partitioned))
    if partitioned:
        rows = rows.drop("extract_date")
    daily = last_snapshot_per_day(stage_prices(rows))
    if not materialize:
        return daily
    shared_root(history.sparkSession)
    return daily.checkpoint(eager=True)


def latest_day(daily: DataFrame) -> DataFrame:
    """Rows of an existing daily dataset at its table-wide largest extract_date."""
    top = daily.agg(F.max("extract_date").alias("d")).first()
    if top is None or top["d"] is None:
        return daily.where(F.lit(False))
    return daily.where(F.col("extract_date") == F.lit(top["d"]))
