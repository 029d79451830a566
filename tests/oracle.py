"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

STORE_TABLES = ["messages", "acks", "subscriptions", "outbox", "receipts", "unsubscriptions", "settlements"]


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STORE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_dir}/{name}.parquet')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, bytes | bytearray):
        return bytes(value)
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def rows_of_spark(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_sort_key)


def rows_of_sql(con, sql: str):
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def assert_same(df, con, sql: str) -> None:
    want_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == want_cols, f"columns differ: {df.columns} != {want_cols}"
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\n got  {g}\n want {w}"
