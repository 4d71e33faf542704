"""Cleaning of the raw price history into the staging dataset.

Order matters: completeness is tested on the *raw* values, so a row whose price is
0 or below survives staging with a NULL price (and can win its day later), while a
row whose raw price is NULL is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tickerflow.schemas import HISTORY_COLUMNS

# Columns set to NULL when not strictly positive.
POSITIVE_ONLY = ["current_price", "market_cap", "circulating_supply", "total_supply"]
# Columns set to NULL when negative (zero volume stays).
NON_NEGATIVE_ONLY = ["total_volume"]
# Raw price, name and symbol are all present.
COMPLETE = "current_price IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL"


def is_complete() -> Column:
    """Raw price, name and symbol are all present."""
    return F.expr(COMPLETE)


def drop_incomplete(history: DataFrame) -> DataFrame:
    """Keep rows whose raw price, name and symbol are present; repeats stay."""
    return history.where(COMPLETE)


def _cleaned(name: str) -> str:
    if name in POSITIVE_ONLY:
        return f"if({name} > 0, {name}, NULL) AS {name}"
    if name in NON_NEGATIVE_ONLY:
        return f"if({name} >= 0, {name}, NULL) AS {name}"
    return name


def null_invalid_values(df: DataFrame) -> DataFrame:
    """NULL out non-positive prices, caps and supplies and negative volumes; other columns unchanged."""
    return df.selectExpr(*[_cleaned(c) for c in df.columns])


def _staged_columns() -> list[str]:
    return ["upper(symbol) AS symbol" if c == "symbol" else _cleaned(c) for c in HISTORY_COLUMNS]


def stage_prices(history: DataFrame) -> DataFrame:
    """The staging dataset: completeness on raw values, then value cleaning and upper-cased symbols."""
    return drop_incomplete(history).selectExpr(*_staged_columns())


def staging_query(paths: list[str]) -> str:
    """The staging dataset over the history in Parquet files at ``paths``, as SQL text."""
    rows = " UNION ALL ".join(f"SELECT {', '.join(HISTORY_COLUMNS)} FROM parquet.`{path}`" for path in paths)
    return f"SELECT {', '.join(_staged_columns())} FROM ({rows}) WHERE {COMPLETE}"
