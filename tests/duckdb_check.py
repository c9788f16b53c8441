"""Comparing a Spark result with DuckDB running a SQL statement of it over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "invoice_lines",
    "deliveries",
    "country_dimension",
    "customer_dimension",
    "product_dimension",
    "time_dimension",
    "sales_fact",
)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in values), key=repr)


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return rows_of(con.sql(sql).fetchall())


def assert_same(df, tables_dir: str, sql: str) -> None:
    got = rows_of(tuple(r) for r in df.collect())
    expected = duckdb_rows(tables_dir, sql)
    if got != expected:
        got_set, expected_set = set(got), set(expected)
        missing = [r for r in expected if r not in got_set][:3]
        extra = [r for r in got if r not in expected_set][:3]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing} extra {extra}")
