"""Comparing Spark results with DuckDB results and with hand-written rows."""

from __future__ import annotations

import decimal
import math

import duckdb

STAR_VIEWS = ("fact_sales", "dim_customer", "dim_product", "dim_region", "dim_channel",
              "mix_weights")


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() + 0
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in df.collect()]


def duckdb_rows(star_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in STAR_VIEWS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{star_dir}/{name}.parquet')")
    return [tuple(normalise(v) for v in r) for r in con.sql(sql).fetchall()]


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(map(repr, a)) == sorted(map(repr, b))
