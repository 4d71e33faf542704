"""Source data tests on the raw history: one unique and six not-null checks.

Failures are reported, stored and warned about; they never fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

NOT_NULL_COLUMNS = ["id", "coin_id", "symbol", "name", "current_price", "extraction_timestamp"]
UNIQUE_COLUMN = "id"


def check_unique(df: DataFrame, column: str = UNIQUE_COLUMN) -> DataFrame:
    """Each non-NULL value of ``column`` occurring in more than one row, with its row count ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, columns: list[str] = NOT_NULL_COLUMNS,
                   keep: tuple[str, ...] = ("id", "coin_id", "extraction_timestamp")) -> DataFrame:
    """One row per (tested column, offending row), in a single scan of ``df``."""
    failing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return (
        df.where(F.size(failing) > 0)
        .select(F.explode(failing).alias("column_name"), *keep)
    )


def null_failures(df: DataFrame, not_null: list[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """The failing rows of all not-null tests in one scan, each with its ``test_name``."""
    failing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null_{c}")) for c in not_null]))
    return df.where(F.size(failing) > 0).select("*", F.explode(failing).alias("test_name"))


def summarise_failures(failures: DataFrame, not_null: list[str] = NOT_NULL_COLUMNS, unique: str = UNIQUE_COLUMN) -> DataFrame:
    """Status and failure count of every test from the ``test_name`` of each failure, tests without one included."""
    tests = [(f"unique_{unique}", unique), *[(f"not_null_{c}", c) for c in not_null]]
    counts = failures.agg(*[F.count_if(F.col("test_name") == name).alias(name) for name, _ in tests])
    rows = F.array(*[F.struct(F.lit(name).alias("test_name"), F.lit(column).alias("column_name"),
                              F.col(name).alias("failures")) for name, column in tests])
    return counts.select(F.inline(rows)).withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("warn"))
