"""Report-ready values: defaults for missing numbers and display text with signs."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Shown instead of a missing update time.
MISSING_TIME_TEXT = "N/A"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_or_zero(value: Column | str, as_type: str = "double") -> Column:
    """A report number: decimals become floats, NULL becomes 0."""
    return F.coalesce(_col(value).cast(as_type), F.lit(0).cast(as_type))


def text_or_missing(value: Column | str, missing: str = MISSING_TIME_TEXT) -> Column:
    """A report text: NULL becomes the missing-value text."""
    return F.coalesce(_col(value).cast("string"), F.lit(missing))


def price_text(price: Column | str) -> Column:
    """'$1,234.56': thousands separators, two decimals, half-even on the exact decimal."""
    return F.concat(F.lit("$"), F.format_number(F.coalesce(_col(price), F.lit(0)), 2))


def cap_text(market_cap: Column | str) -> Column:
    """'$1,234': thousands separators, no decimals."""
    return F.concat(F.lit("$"), F.format_number(F.coalesce(_col(market_cap), F.lit(0)), 0))


def change_text(change: Column | str) -> Column:
    """'+1.20%' or '-1.20%': the true sign, then the absolute value to two decimals."""
    c = F.coalesce(_col(change), F.lit(0))
    digits = F.bround(F.abs(c), 2).cast("decimal(38,2)").cast("string")
    return F.concat(F.when(c >= 0, "+").otherwise("-"), digits, F.lit("%"))


def change_class(change: Column | str) -> Column:
    """'positive' when the change is zero or more (NULL counts as 0), else 'negative'."""
    c = F.coalesce(_col(change), F.lit(0))
    return F.when(c >= 0, "positive").otherwise("negative")
