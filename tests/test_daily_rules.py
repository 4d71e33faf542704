"""Staging, daily snapshot, categories and boards on small made-up histories."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickerflow.functions import metrics as M
from tickerflow.operators import daily as D, rankings as R, staging as S
from tickerflow.schemas import HISTORY_SCHEMA

T0 = dt.datetime(2024, 1, 1, 9, 0)


def history(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in HISTORY_SCHEMA.fieldNames()}
        base.update(id=i + 1, coin_id="alpha", symbol="alp", name="Alpha", current_price=Decimal("50"),
                    extraction_timestamp=T0, created_at=T0, market_cap=50000, market_cap_rank=3,
                    circulating_supply=Decimal("1000"), ath=Decimal("200"), atl=Decimal("10"),
                    total_volume=Decimal("1000"), price_change_percentage_24h=Decimal("5.2632"))
        base.update(r)
        full.append(tuple(base[c] for c in HISTORY_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, HISTORY_SCHEMA)


def test_daily_metrics_of_the_sample_record(spark):
    r = D.daily_metrics(history(spark, [{}])).collect()[0]
    assert r["calculated_market_cap"] == 50000.0
    assert r["volume_to_mcap_ratio"] == 2.0
    assert r["distance_from_ath_pct"] == -75.0 and r["distance_from_atl_pct"] == 400.0
    assert r["market_cap_category"] == "Large Cap" and r["price_movement_category"] == "Pump"


def test_non_positive_price_survives_staging_and_wins(spark):
    h = history(spark, [{}, {"current_price": Decimal("-1"), "extraction_timestamp": T0 + dt.timedelta(hours=1)}])
    day = D.last_snapshot_per_day(S.stage_prices(h)).collect()
    assert len(day) == 1 and day[0]["current_price"] is None


def test_null_raw_price_lets_earlier_row_win(spark):
    h = history(spark, [{}, {"current_price": None, "extraction_timestamp": T0 + dt.timedelta(hours=1)}])
    assert D.last_snapshot_per_day(S.stage_prices(h)).collect()[0]["current_price"] == Decimal("50")


def test_midnight_splits_days_and_ties_go_to_higher_id(spark):
    late = dt.datetime(2024, 1, 1, 23, 59, 59)
    h = history(spark, [{"extraction_timestamp": late}, {"extraction_timestamp": late + dt.timedelta(seconds=1)},
                        {"extraction_timestamp": late, "market_cap_rank": 99}])
    rows = sorted(D.last_snapshot_per_day(S.stage_prices(h)).collect(), key=lambda r: r["extract_date"])
    assert len(rows) == 2 and rows[0]["market_cap_rank"] == 99


def test_zero_high_and_low_give_null_distances(spark):
    r = D.daily_metrics(history(spark, [{"ath": Decimal("0"), "atl": Decimal("0")}])).collect()[0]
    assert r["distance_from_ath_pct"] is None and r["distance_from_atl_pct"] is None


def test_volume_rules(spark):
    rows = D.daily_metrics(history(spark, [
        {"coin_id": "a", "total_volume": Decimal("-1")}, {"coin_id": "b", "total_volume": Decimal("0")}])).collect()
    by = {r["coin_id"]: r for r in rows}
    assert by["a"]["total_volume"] is None and by["b"]["total_volume"] == 0
    assert by["a"]["volume_to_mcap_ratio"] is None and by["b"]["volume_to_mcap_ratio"] is None


def test_tier_and_movement_boundaries(spark):
    ranks = [10, 11, 50, 51, 200, 201, None]
    df = spark.createDataFrame([(r,) for r in ranks], "r int")
    assert [x[0] for x in df.select(M.market_cap_category("r")).collect()] == [
        "Large Cap", "Mid Cap", "Mid Cap", "Small Cap", "Small Cap", "Micro Cap", "Micro Cap"]
    pcts = ["10", "5", "4.9999", "-5", "-10", "-10.0001", None]
    df = spark.createDataFrame([(Decimal(p) if p else None,) for p in pcts], "p decimal(10,4)")
    assert [x[0] for x in df.select(M.price_movement_category("p")).collect()] == [
        "Strong Pump", "Pump", "Stable", "Stable", "Dump", "Strong Dump", "Strong Dump"]


def test_three_falling_coins_fill_all_boards(spark):
    h = history(spark, [{"coin_id": c, "price_change_percentage_24h": Decimal(p)}
                        for c, p in [("a", "-1"), ("b", "-2"), ("c", "-3")]])
    boards = R.all_boards(D.latest_daily(h)).collect()
    assert len(boards) == 12
    gainers = [r["coin_id"] for r in sorted(boards, key=lambda r: r["rank"]) if r["category"] == "Top Gainers 24h"]
    assert gainers == ["a", "b", "c"]


def test_coin_missing_on_latest_day_is_on_no_board(spark):
    h = history(spark, [{"coin_id": "old", "extraction_timestamp": T0 - dt.timedelta(days=1)}, {"coin_id": "new"}])
    assert {r["coin_id"] for r in R.all_boards(D.latest_daily(h)).collect()} == {"new"}


def test_null_rank_listed_last(spark):
    h = history(spark, [{"coin_id": "a", "market_cap_rank": None}, {"coin_id": "b", "market_cap_rank": 7}])
    assert [r["coin_id"] for r in R.top_by_rank(D.latest_daily(h), 10).orderBy("ordinal").collect()] == ["b", "a"]


def test_global_ordinal_matches_single_task_numbering(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k"))
    from tickerflow.operators.ordering import with_global_ordinal

    got = with_global_ordinal(df, [F.col("k")]).collect()
    assert sorted((r["k"], r["ordinal"]) for r in got) == [(k, k + 1) for k in range(5000)]
