"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

TABLES = (
    "expansion", "recovery_fish", "recovery_result", "checked_tag", "checked_mark",
    "pooled_expansion", "pooled_adjustment", "expansion_adjustment",
    "fishery_lut", "species_lut", "result_type_lut", "mark_lut",
)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table of ``base`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if v is None:
        return ("~",)
    return (type(v).__name__, v)


def rows(values) -> list:
    return sorted(tuple(norm(v) for v in r) for r in values)


def spark_rows(df) -> list:
    return rows(tuple(r) for r in df.collect())


def sql_rows(con, sql: str) -> list:
    return rows(con.sql(sql).fetchall())


def sql_columns(con, sql: str) -> list:
    return list(con.sql(sql).columns)
