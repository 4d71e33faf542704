"""The published staging view follows its history."""

from tickerflow.plans import marts
from tickerflow.sources.tables import read_history

from .helpers import rows_of


def test_view_shows_rows_added_after_publishing(spark, sf0001, tmp_path):
    history = read_history(spark, sf0001)
    target = str(tmp_path / "price_history.parquet")
    history.where("id % 2 = 0").write.parquet(target)
    marts.publish_staging_view(spark, str(tmp_path))
    before = spark.table(marts.STAGING_VIEW).count()
    history.where("id % 2 = 1").write.mode("append").parquet(target)
    expected = marts.stage_prices(spark, sf0001)
    view = spark.table(marts.STAGING_VIEW)
    assert before < view.count() and view.dtypes == expected.dtypes
    assert rows_of(view) == rows_of(expected)
