"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, (dt.datetime, dt.date, str, int, bool)) or value is None:
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(tables_dir: str, sql: str, tables=("price_history", "normalized_quotes", "api_pages")) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(normalize(v) for v in r) for r in out), key=repr)


def duck_columns(tables_dir: str, sql: str, tables=("price_history",)) -> list[str]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cols = [d[0] for d in con.execute(sql).description]
    con.close()
    return cols
