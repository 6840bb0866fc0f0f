"""Comparison of a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as _dt
import math

import duckdb

RAW_TABLES = ("customers_raw", "sales_raw", "after_sales_raw", "address_drops")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}"))
    if isinstance(v, int):
        return (1, v)
    if isinstance(v, _dt.datetime):
        return (2, v.isoformat())
    if isinstance(v, _dt.date):
        return (2, v.isoformat())
    return (3, str(v))


def rows_of_spark(df) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 8) -> str:
    """Empty when equal as multisets, else a short description of the difference."""
    if spark_rows == sql_rows:
        return ""
    from collections import Counter

    a, b = Counter(spark_rows), Counter(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {len(spark_rows)} rows, sql {len(sql_rows)} rows\nonly spark: {only_a}\nonly sql: {only_b}"
