"""Evaluate expensive expressions once per row.

Catalyst freely inlines a projected expression into every later reference, and into
filters pushed below the projection. For costly expressions (parsing, higher-order
functions over variants) referenced many times, that multiplies the work. Columns
produced by a generator are not inlined, so ``with_columns_once`` adds columns through
``inline`` over a one-element array: the same rows, each expression evaluated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df.withColumns(columns)``, but each new column is computed once per row and never re-inlined."""
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    if not set(columns) & set(df.columns):
        return df.select("*", F.inline(packed))
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(packed))
