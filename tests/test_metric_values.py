"""Double-valued metrics and means against DuckDB within a relative tolerance."""

import math

import duckdb
import pytest

from tickerflow.plans import marts, reports


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    """Rows exactly as DuckDB returns them (no rounding)."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW price_history AS SELECT * FROM read_parquet('{tables_dir}/price_history.parquet')")
    out = con.execute(sql).fetchall()
    con.close()
    return out

TOL = 1e-12

DAILY_SQL = f"WITH {marts.STAGED_DAILY_CTE}" + """
SELECT coin_id, extract_date,
       CASE WHEN circulating_supply > 0 AND current_price IS NOT NULL
            THEN CAST(current_price AS DOUBLE) * CAST(circulating_supply AS DOUBLE) END,
       CASE WHEN total_volume > 0 AND market_cap > 0 THEN CAST(total_volume AS DOUBLE) / market_cap * 100 END,
       CASE WHEN ath > 0 AND current_price IS NOT NULL THEN (CAST(current_price AS DOUBLE) - CAST(ath AS DOUBLE)) / CAST(ath AS DOUBLE) * 100 END,
       CASE WHEN atl > 0 AND current_price IS NOT NULL THEN (CAST(current_price AS DOUBLE) - CAST(atl AS DOUBLE)) / CAST(atl AS DOUBLE) * 100 END,
       CASE WHEN market_cap_rank <= 10 THEN 'Large Cap' WHEN market_cap_rank <= 50 THEN 'Mid Cap'
            WHEN market_cap_rank <= 200 THEN 'Small Cap' ELSE 'Micro Cap' END,
       CASE WHEN price_change_percentage_24h >= 10 THEN 'Strong Pump' WHEN price_change_percentage_24h >= 5 THEN 'Pump'
            WHEN price_change_percentage_24h >= -5 THEN 'Stable' WHEN price_change_percentage_24h >= -10 THEN 'Dump'
            ELSE 'Strong Dump' END
FROM daily"""


def close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=TOL, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_metrics_values(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {(r["coin_id"], r["extract_date"]): r for r in marts.daily_metrics(spark, folder).collect()}
    want = duck_rows(folder, DAILY_SQL)
    assert len(got) == len(want)
    for coin_id, day, cap, ratio, ath, atl, tier, move in want:
        r = got[(coin_id, day)]
        for name, value in [("calculated_market_cap", cap), ("volume_to_mcap_ratio", ratio),
                            ("distance_from_ath_pct", ath), ("distance_from_atl_pct", atl),
                            ("market_cap_category", tier), ("price_movement_category", move)]:
            assert close(r[name], value), (coin_id, day, name, r[name], value)


def test_means(spark, sf001):
    summary = marts.mart_summary(spark, sf001).collect()[0]
    (n, days, avg), = duck_rows(sf001, f"WITH {marts.STAGED_DAILY_CTE} SELECT count(*), count(DISTINCT extract_date), "
                                       "avg(CAST(current_price AS DOUBLE)) FROM daily")
    assert (summary["total_coins"], summary["days_of_data"]) == (n, days) and close(summary["avg_price"], avg)
    profile = {r["market_cap_category"]: r for r in marts.tier_price_profile(spark, sf001).collect()}
    for tier, count, mean in duck_rows(sf001, f"WITH {marts.STAGED_DAILY_CTE} SELECT market_cap_category, count(*), "
                                               "avg(CAST(current_price AS DOUBLE)) FROM tiers GROUP BY ALL"):
        assert profile[tier]["count"] == count and close(profile[tier]["avg_price"], mean)
    overview = reports.market_overview(spark, sf001).collect()[0]
    (rows, mean, total, last), = duck_rows(sf001, """
        SELECT count(*), avg(CAST(current_price AS DOUBLE)), sum(market_cap), max(extraction_timestamp)
        FROM price_history WHERE extraction_timestamp = (SELECT max(extraction_timestamp) FROM price_history)""")
    assert overview["total_coins"] == rows and close(overview["avg_price"], mean)
    assert overview["total_market_cap"] == total and overview["last_update"] == last


def test_a_market_cap_beyond_decimals_does_not_fail(spark):
    from tickerflow.functions.metrics import calculated_market_cap

    row = spark.sql("select cast(999999999999 as decimal(20,8)) p, cast('9e22' as decimal(25,2)) s")
    assert row.select(calculated_market_cap("p", "s")).first()[0] == 999999999999.0 * 9e22
