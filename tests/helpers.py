"""Shared test helpers: DuckDB views over a table folder and result comparison."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value):
    if value is None:
        return (0,)
    if isinstance(value, bool):
        return (1, value)
    if isinstance(value, (int, decimal.Decimal, float)):
        f = float(value)
        if math.isnan(f):
            return (2, "nan")
        if f == 0:
            return (2, 0.0)
        return (2, float(f"{f:.9g}"))
    if isinstance(value, str):
        return (3, value)
    if isinstance(value, dict):
        return (4, tuple(_canon(v) for v in value.values()))
    if isinstance(value, (list, tuple)):
        return (5, tuple(_canon(v) for v in value))
    if isinstance(value, (datetime.date, datetime.datetime)):
        return (6, value.isoformat())
    if hasattr(value, "asDict"):
        return (4, tuple(_canon(v) for v in value))
    return (7, repr(value))


def canonical_rows(rows) -> list:
    """Rows as sorted, comparable tuples (floats to 9 significant digits)."""
    return sorted(tuple(_canon(v) for v in row) for row in rows)


def spark_rows(df) -> list:
    return canonical_rows([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str) -> list:
    return canonical_rows(con.sql(sql).fetchall())


def first_difference(left: list, right: list) -> str:
    """A short description of how two canonical row lists differ."""
    if len(left) != len(right):
        return f"{len(left)} rows vs {len(right)} rows"
    for a, b in zip(left, right):
        if a != b:
            return f"first differing rows:\n  {a}\n  {b}"
    return ""
