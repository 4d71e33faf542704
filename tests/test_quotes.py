"""Rules for single quotes on history rows made up for the test."""

import datetime as dt
from decimal import Decimal

from tickerflow.operators import quotes as Q
from tickerflow.schemas import HISTORY_SCHEMA

START = dt.datetime(2024, 3, 10, 1, 30)


def history(spark, rows):
    """History with rows of (id, coin, hours after the start, price, symbol, name)."""
    names = HISTORY_SCHEMA.fieldNames()
    full = [{"id": i, "coin_id": coin, "extraction_timestamp": START + dt.timedelta(hours=h), "created_at": START,
             "current_price": None if price is None else Decimal(price), "symbol": symbol, "name": name}
            for i, coin, h, price, symbol, name in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in full], HISTORY_SCHEMA)


def priced(*rows):
    return [(i, "c", h, p, "C", "Coin") for i, (h, p) in enumerate(rows)]


def test_an_earlier_price_may_be_two_hours_older_but_no_more(spark):
    second = 1 / 3600
    rows = priced((0, 100), (24, 110), (26, 120), (26 + second, 130), (50, 60), (74, 30))
    found = {r.id: r.computed_24h_pct for r in Q.supplied_change_check(history(spark, rows)).collect()}
    # 26 h: the quote at 0 h is exactly two hours too old and counts; a second later it does not.
    assert found == {0: None, 1: 10.0, 2: 20.0, 3: None, 4: -50.0, 5: -50.0}


def test_prices_a_week_ago_and_repeated_loads(spark):
    rows = priced((0, 100), (168, 150), (168, 200)) + [(0, "c", 0, 100, "C", "Coin"), (9, "c", 167, 0, "C", "Coin"), (10, "d", 168, 5, "D", "D")]
    found = {(r.coin_id, r.id): r.computed_7d_pct for r in Q.supplied_change_check(history(spark, rows)).collect()}
    assert found == {("c", 0): None, ("c", 2): 100.0, ("d", 10): None}


def test_a_returning_name_starts_a_new_period_and_late_rows_take_their_place(spark):
    rows = [(1, "c", 0, 1, "abc", "Old"), (2, "c", 30, None, "ABC", "Old"), (3, "c", 60, 1, "ABC", "New"), (4, "c", 90, 1, "ABC", "Old"),
            (5, "c", 40, 1, "ABC", "old"), (6, "c", 60, 1, "ABC", "Newer"), (7, "c", 95, 1, None, "Gone"), (8, "d", 0, 1, "D", "D")]
    found = [(r.coin_id, (r.valid_from - START).total_seconds() / 3600, r.valid_to and (r.valid_to - START).total_seconds() / 3600, r.symbol, r.name)
             for r in Q.coin_identity_history(history(spark, rows)).orderBy("coin_id", "valid_from").collect()]
    assert found == [("c", 0, 40, "ABC", "Old"), ("c", 40, 60, "ABC", "old"), ("c", 60, 90, "ABC", "Newer"), ("c", 90, None, "ABC", "Old"),
                     ("d", 0, None, "D", "D")]


def test_candles_use_the_newest_row_of_each_time(spark):
    rows = priced((0, 5), (0, 6), (1, 9), (2, 2), (3, 4), (30, 7))
    found = Q.daily_candles(history(spark, [*rows, rows[1]])).orderBy("extract_date").collect()
    assert [tuple(map(int, (r.open_price, r.high_price, r.low_price, r.close_price, r.quotes))) for r in found] == [(6, 9, 2, 4, 4), (7, 7, 7, 7, 1)]


def test_runs_of_hours_are_not_split_between_partitions(spark):
    loaded = history(spark, [(h, "c", h, 1, "C", "C") for h in range(3000) if h not in (1000, 1001)])
    batches = spark.createDataFrame([("20240310_000000",), ("not a time",)], "batch_id string")
    pages = spark.createDataFrame([(1, 500, START + dt.timedelta(hours=1000)), (1, 500, START + dt.timedelta(hours=1000)), (2, 503, START)],
                                  "request_id long, http_status int, fetched_at timestamp_ntz")
    runs = [(r.stage, r.hours, r.failed_requests) for r in Q.hourly_coverage(loaded, batches, pages).orderBy("first_hour").collect()]
    assert runs == [("transformed", 1, 0), ("loaded", 1000, 1), ("failed", 1, 1), ("missing", 1, 0), ("loaded", 1998, 0)]
    assert Q.hourly_coverage(loaded.limit(0), batches.limit(0), pages.limit(0)).collect() == []
