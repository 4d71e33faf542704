"""Results do not depend on the session's time zone: all times are zone-less wall-clock values."""

import pytest

from tickerflow.plans import marts, reports

from .helpers import duck_rows, rows_of


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
def test_latest_day_and_batch_in_other_zones(spark, sf001, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert rows_of(marts.latest_day(spark, sf001)) == duck_rows(sf001, marts.LATEST_DAY_SQL)
        assert rows_of(reports.latest_batch(spark, sf001)) == duck_rows(sf001, reports.LATEST_BATCH_SQL)
        hourly = reports.market_overview_hourly(spark, sf001).collect()[0]
        (n,), = duck_rows(sf001, """SELECT count(*) FROM price_history WHERE extraction_timestamp >=
            date_trunc('hour', (SELECT max(extraction_timestamp) FROM price_history))""")
        assert hourly["total_coins"] == n
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
