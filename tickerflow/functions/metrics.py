"""Valuation metrics and size and movement categories of a daily snapshot.

A failed guard or a NULL operand gives NULL, never an error. Arithmetic is done in
exact decimals and the result is handed out as a double.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Size tiers by supplied market-cap rank, in business order, with their upper rank bounds.
MARKET_CAP_TIERS = [("Large Cap", 10), ("Mid Cap", 50), ("Small Cap", 200)]
LAST_TIER = "Micro Cap"
TIER_ORDER = {"Large Cap": 1, "Mid Cap": 2, "Small Cap": 3, "Micro Cap": 4}

# Movement classes by 24h percentage change, lower bounds inclusive; note +5 is a
# Pump while -5 is Stable, and +10 is a Strong Pump while -10 is a Dump.
MOVEMENT_CLASSES = [("Strong Pump", 10), ("Pump", 5), ("Stable", -5), ("Dump", -10)]
LAST_MOVEMENT = "Strong Dump"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calculated_market_cap(price: Column | str, supply: Column | str) -> Column:
    """Market cap implied by price times circulating supply, when that supply is positive."""
    price, supply = _col(price), _col(supply)
    return F.when((supply > 0) & price.isNotNull(), price.cast("double") * supply.cast("double"))


def volume_to_mcap_ratio(volume: Column | str, market_cap: Column | str) -> Column:
    """Traded volume as a percentage of market cap; NULL unless both are positive."""
    volume, cap = _col(volume), _col(market_cap)
    exact = volume / cap.cast("decimal(20,0)") * F.lit(100)
    return F.when((volume > 0) & (cap > 0), exact).cast("double")


def _distance_pct(price: Column, ref: Column) -> Column:
    return F.when((ref > 0) & price.isNotNull(), (price - ref) / ref * F.lit(100)).cast("double")


def distance_from_ath_pct(price: Column | str, ath: Column | str) -> Column:
    """Percent distance of the price from its all-time high; NULL unless the high is positive."""
    return _distance_pct(_col(price), _col(ath))


def distance_from_atl_pct(price: Column | str, atl: Column | str) -> Column:
    """Percent distance of the price from its all-time low; NULL unless the low is positive."""
    return _distance_pct(_col(price), _col(atl))


def market_cap_category(rank: Column | str) -> Column:
    """Size tier from the supplied rank; a NULL rank falls through to Micro Cap."""
    rank = _col(rank)
    expr = None
    for label, bound in MARKET_CAP_TIERS:
        expr = F.when(rank <= bound, label) if expr is None else expr.when(rank <= bound, label)
    return expr.otherwise(LAST_TIER)


def tier_order(category: Column | str) -> Column:
    """Business order of a size tier: Large 1, Mid 2, Small 3, Micro 4."""
    category = _col(category)
    expr = None
    for label, order in TIER_ORDER.items():
        expr = F.when(category == label, order) if expr is None else expr.when(category == label, order)
    return expr.cast("int")


def price_movement_category(pct_24h: Column | str) -> Column:
    """Movement class of the 24h percentage change; NULL falls through to Strong Dump."""
    pct = _col(pct_24h)
    expr = None
    for label, bound in MOVEMENT_CLASSES:
        expr = F.when(pct >= bound, label) if expr is None else expr.when(pct >= bound, label)
    return expr.otherwise(LAST_MOVEMENT)
