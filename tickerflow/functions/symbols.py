"""Ticker symbol normalisation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def normalize_symbol(symbol: Column | str) -> Column:
    """Upper-case a ticker symbol, as ingest and staging both do.

    Spark's ``upper`` applies full Unicode case mapping and leaves white space and
    characters without case alone, so applying it twice equals applying it once.
    """
    return F.upper(F.col(symbol) if isinstance(symbol, str) else symbol)
