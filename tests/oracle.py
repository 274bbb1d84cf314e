"""Comparing a Spark query with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def tables_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every ``<name>.parquet`` of ``folder`` as a view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dict) and v and all(isinstance(k, str) for k in v):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    order = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in order) for r in rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    """Empty when equal as multisets, else a short description of the differences."""
    got = spark_rows(spark_df)
    want = duckdb_rows(con, sql, spark_df.columns)
    if got == want:
        return ""
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return (
        f"spark {sum(got.values())} rows, sql {sum(want.values())} rows\n"
        f"only in spark: {extra}\nonly in sql: {missing}"
    )
