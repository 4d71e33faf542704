"""Report datasets: the dashboard payload on empty input, display text and the health report."""

from decimal import Decimal

from tickerflow.operators import daily as D
from tickerflow.plans import reports
from tickerflow.schemas import HISTORY_SCHEMA


def test_dashboard_on_empty_history(spark):
    empty = spark.createDataFrame([], HISTORY_SCHEMA)
    row = reports.dashboard_payload(empty, D.latest_daily(empty)).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["overview"]["total_coins"], r["overview"]["avg_price"], r["overview"]["total_market_cap"],
            r["overview"]["last_update"]) == (0, 0.0, 0, "N/A")
    assert r["top_coins"] == [] and r["top_gainers"] == [] and r["top_losers"] == [] and r["categories"] == []


def test_dashboard_lists_are_ordered(spark, sf001):
    r = reports.dashboard(spark, sf001).collect()[0]
    ranks = [c["rank"] for c in r["top_coins"]]
    assert len(ranks) == 10 and ranks[:-1] == sorted(ranks[:-1])
    gains = [g["change"] for g in r["top_gainers"]]
    assert gains == sorted(gains, reverse=True) and len(gains) == 5
    order = [c["category"] for c in r["categories"]]
    assert order == [c for c in ["Large Cap", "Mid Cap", "Small Cap", "Micro Cap"] if c in order]


def test_display_text(spark):
    df = spark.createDataFrame(
        [(Decimal("1234.005"), 1234567, Decimal("-1.2")), (None, None, None), (Decimal("0.5"), 0, Decimal("0"))],
        "p decimal(20,8), c bigint, x decimal(10,4)")
    from tickerflow.functions import display as X

    out = df.select(X.price_text("p"), X.cap_text("c"), X.change_text("x"), X.change_class("x")).collect()
    assert [tuple(r) for r in out] == [
        ("$1,234.00", "$1,234,567", "-1.20%", "negative"),
        ("$0.00", "$0", "+0.00%", "positive"),
        ("$0.50", "$0", "+0.00%", "positive"),
    ]


def test_health_report_sections(spark, sf0001):
    out = reports.health_report_job(spark, sf0001)
    sections = {r["section"] for r in out.collect()}
    assert {"inventory", "coverage", "summary", "leaderboard_counts", "top_by_rank", "movers",
            "tier_price_profile"} <= sections
