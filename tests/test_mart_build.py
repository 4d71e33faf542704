"""The mart build's stored tests, summary and warnings, on history rows changed for the test."""

from pyspark.sql import functions as F

from tickerflow.plans.marts import build_and_test
from tickerflow.plans.quality import run_tests
from tickerflow.sources.tables import read_history


def some_history(spark, folder):
    rows = read_history(spark, folder)
    return rows.where("coin_id is not null and symbol is not null and name is not null and current_price > 0").dropDuplicates(["id"])


def test_failures_are_stored_counted_and_replaced(spark, sf0001, tmp_path):
    good = some_history(spark, sf0001).orderBy("id").limit(20)
    nameless = good.limit(3).withColumn("name", F.lit(None).cast("string")).withColumn("symbol", F.lit(None).cast("string"))
    root = str(tmp_path / "failures")
    found = {r.test_name: (r.failures, r.status) for r in run_tests(good.unionAll(nameless), root).collect()}
    assert len(found) == 7
    assert {t: f for t, f in found.items() if f[0]} == {
        "unique_id": (3, "warn"), "not_null_name": (3, "warn"), "not_null_symbol": (3, "warn")}
    assert spark.read.parquet(f"{root}/not_null/test_name=not_null_name").count() == 3
    assert spark.read.parquet(f"{root}/not_null/test_name=not_null_coin_id").count() == 0

    assert all(r.failures == 0 and r.status == "pass" for r in run_tests(good, root).collect())
    assert spark.read.parquet(f"{root}/not_null/test_name=not_null_name").count() == 0


def test_build_stores_its_summary_and_warns_of_failed_tests(spark, sf0001, tmp_path, caplog):
    good = some_history(spark, sf0001).orderBy("id").limit(20)
    root = str(tmp_path / "marts")
    built = build_and_test(good.unionAll(good.limit(2)), root)
    assert [r.getMessage() for r in caplog.records if r.name.startswith("tickerflow")] == ["Data test unique_id found 2 failures"]
    days = good.select("coin_id", F.to_date("extraction_timestamp").alias("day")).distinct()
    summary = spark.read.parquet(f"{root}/summary").first()
    assert (summary.total_coins, summary.days_of_data) == (days.count(), days.select("day").distinct().count())
    assert built["boards"].count() > 0
