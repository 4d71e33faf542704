"""Compacting a stored history that got late rows and repeated loads."""

import os

from pyspark.sql import functions as F

from tickerflow.operators.daily import daily_metrics
from tickerflow.operators.history import one_row_per_snapshot
from tickerflow.plans import upkeep as U
from tickerflow.schemas import HISTORY_COLUMNS
from tickerflow.sources.tables import read_history

from .helpers import rows_of


def files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_only_days_with_new_files_are_rewritten(spark, sf0001, tmp_path):
    history, path = read_history(spark, sf0001), str(tmp_path / "history")
    U.write_compact(history, path)
    assert U.compact_days(spark, path) == []
    before, whole = files(path), rows_of(U.read_days(spark, path))
    day = history.agg(F.min(F.to_date("extraction_timestamp"))).first()[0]
    # The day's rows are loaded once more under new ids.
    again = history.where(F.to_date("extraction_timestamp") == F.lit(day)).withColumn("id", F.col("id") + 10**9)
    U.append_days(again, path)
    assert U.compact_days(spark, path) == [day] and U.compact_days(spark, path) == []
    assert {f for f in before if f"extract_date={day}" not in f} <= files(path)
    stored = U.read_days(spark, path).select(*HISTORY_COLUMNS)
    assert stored.count() == len(whole)
    assert rows_of(stored) == rows_of(one_row_per_snapshot(history.unionByName(again)))
    assert rows_of(daily_metrics(stored)) == rows_of(daily_metrics(history))
