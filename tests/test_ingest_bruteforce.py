"""The Spark ingest against a plain-Python statement of the same rules, on the landed page tables."""

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb
import pytest

from tickerflow.plans import ingest

REQUIRED = ["id", "symbol", "name", "current_price", "market_cap", "market_cap_rank", "total_volume",
            "price_change_24h", "price_change_percentage_24h", "circulating_supply", "total_supply", "ath",
            "ath_date", "atl", "atl_date", "last_updated"]
NUMERIC = [("current_price", "current_price", False), ("market_cap", "market_cap", True),
           ("market_cap_rank", "market_cap_rank", True), ("total_volume", "total_volume", False),
           ("price_change_24h", "price_change_24h", False),
           ("price_change_percentage_24h", "price_change_percentage_24h", False),
           ("price_change_percentage_7d", "price_change_percentage_7d_in_currency", False),
           ("circulating_supply", "circulating_supply", False), ("total_supply", "total_supply", False),
           ("ath", "ath", False), ("atl", "atl", False)]
SCALES = {"current_price": (20, 8), "total_volume": (20, 2), "price_change_24h": (20, 8),
          "price_change_percentage_24h": (10, 4), "price_change_percentage_7d": (10, 4),
          "circulating_supply": (25, 2), "total_supply": (25, 2), "ath": (20, 8), "atl": (20, 8)}
REAL = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
WHOLE = re.compile(r"^\s*[+-]?\d+\s*$")
BAD = object()


def convert(value, whole):
    """Truthiness coercion: falsy -> None, numbers and numeric text convert, else BAD."""
    if not value:
        return None
    if isinstance(value, bool):
        return BAD
    if isinstance(value, (int, float)):
        if isinstance(value, float) and not math.isfinite(value):
            return BAD
        return int(value) if whole else float(value)
    if isinstance(value, str):
        if whole:
            return int(value) if WHOLE.match(value) else BAD
        if REAL.match(value):
            f = float(value)
            return f if math.isfinite(f) else BAD
    return BAD


def fits(value, precision, scale):
    try:
        d = Decimal(repr(value)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return False
    return len(d.as_tuple().digits) - max(0, -d.as_tuple().exponent) <= precision - scale or d == 0


def expected(folder):
    con = duckdb.connect()
    pages = con.execute(
        f"SELECT DISTINCT ON (request_id) request_id, batch_id, body FROM read_parquet('{folder}/api_pages.parquet') "
        "WHERE http_status = 200").fetchall()
    normalized, reasons = {}, {}
    for request_id, batch_id, body in pages:
        try:
            items = json.loads(body)
        except ValueError:
            items = None
        if not isinstance(items, list):
            reasons[(request_id, None)] = "bad_body"
            continue
        for pos, el in enumerate(items):
            key = (request_id, pos)
            if not isinstance(el, dict):
                reasons[key] = "not_object"
                continue
            if any(k not in el for k in REQUIRED):
                reasons[key] = "missing_key"
                continue
            values = {f: convert(el.get(k), w) for f, k, w in NUMERIC}
            if any(v is BAD for v in values.values()):
                reasons[key] = "bad_number"
                continue
            if not all(isinstance(el[k], str) for k in ("id", "symbol", "name")):
                reasons[key] = "null_identity"
                continue
            normalized[key] = (el["id"], el["symbol"].upper(), el["name"], values)
            symbol = el["symbol"].upper()
            if len(symbol) > 10:
                reasons[key] = "too_long"
            elif (values["market_cap"] is not None and not -2**63 <= values["market_cap"] < 2**63) or (
                    values["market_cap_rank"] is not None and not -2**31 <= values["market_cap_rank"] < 2**31) or any(
                    values[f] is not None and not fits(values[f], *SCALES[f]) for f in SCALES):
                reasons[key] = "overflow"
    return normalized, reasons


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_normalize_and_quarantine_match_plain_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    normalized, reasons = expected(folder)
    got = {(r["request_id"], r["pos"]): r for r in ingest.normalize_snapshots(spark, folder).collect()}
    assert set(got) == set(normalized)
    for key, (coin_id, symbol, name, values) in normalized.items():
        r = got[key]
        assert (r["coin_id"], r["symbol"], r["name"]) == (coin_id, symbol, name)
        for f, v in values.items():
            assert r[f] == v, (key, f)
    q = {(r["request_id"], r["pos"]): r["reason"] for r in ingest.ingest_quarantine(spark, folder).collect()}
    assert q == reasons
    loaded = ingest.hourly_ingest(spark, folder).count()
    assert loaded == len([k for k in normalized if k not in reasons])
