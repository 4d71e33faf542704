"""Published tables: switched in one step, found by other sessions, never half written."""

import os

import pytest
from pyspark.sql import functions as F

from tickerflow.sources import market_api
from tickerflow.sources.published import SLOTS, publish_table, read_published, replace_published


def numbers(df):
    return sorted(r[0] for r in df.select("id").collect())


def test_other_sessions_find_the_current_version_by_name(spark, tmp_path):
    root, other = str(tmp_path), spark.newSession()
    for n in range(1, SLOTS + 3):
        table = publish_table(spark.range(n).withColumn("day", F.expr("date '2024-01-01' + cast(id as int)")), root, "numbers_mart", ["day"])
        assert numbers(other.table("numbers_mart")) == numbers(table) == list(range(n))
        assert other.table("numbers_mart").dtypes == [("id", "bigint"), ("day", "date")]
    assert len(os.listdir(tmp_path / "numbers_mart" / "versions")) == SLOTS  # older ones are gone
    publish_table(spark.range(0).withColumn("day", F.current_date()), root, "numbers_mart", ["day"])
    assert numbers(other.table("numbers_mart")) == []


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    folder = str(tmp_path / "t")
    assert read_published(spark, folder) is None
    for n in range(1, SLOTS + 2):
        replace_published(spark.range(n), folder)
        broken = spark.range(9).withColumn("id", F.when(F.col("id") < 5, F.col("id")).otherwise(F.raise_error(F.lit("made up")).cast("long")))
        with pytest.raises(Exception, match="made up"):
            replace_published(broken, folder)
        assert numbers(read_published(spark, folder)) == list(range(n))


def test_a_table_can_be_replaced_by_what_is_derived_from_it(spark, tmp_path):
    folder = str(tmp_path / "t")
    table = replace_published(spark.range(3), folder)
    for n in range(4, 9):
        table = replace_published(table.union(spark.range(n - 1, n)), folder)
        assert numbers(table) == list(range(n))


def test_a_page_answered_with_an_error_fails_the_fetch(spark):
    source = market_api.register(spark, lambda url, params, timeout: (404 if params["page"] == 2 else 200, "[]"))
    reader = spark.read.format(source.name()).option("url", "http://market.example")
    assert reader.option("pages", 1).load().count() == 1
    with pytest.raises(Exception, match="HTTP status 404"):
        reader.option("pages", 2).load().collect()
