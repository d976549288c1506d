"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = [
    "access_log", "doc_lines", "market_lines", "score_lines", "school_lines", "account_lines",
    "web_stat", "cells", "cell_puts", "accounts", "account_changes", "city_pings",
]


def duck(table_root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())


def diff(df, con, sql: str, show: int = 5) -> str:
    """Empty string when equal; otherwise a short description of the difference."""
    a, b = spark_rows(df), duck_rows(con, sql)
    if a == b:
        return ""
    only_a = list((a - b).items())[:show]
    only_b = list((b - a).items())[:show]
    return (f"spark rows {sum(a.values())}, sql rows {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in sql: {only_b}")
