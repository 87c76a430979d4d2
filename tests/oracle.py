"""Run a DuckDB statement over the same Parquet tables and compare results."""

from __future__ import annotations

import collections
import os

import duckdb

TABLES = ["layoffs", "retail_transactions", "industry_overrides", "location_fixes"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def as_bag(rows) -> collections.Counter:
    return collections.Counter(tuple(r) for r in rows)


def diff(got, expected, limit: int = 5) -> str:
    g, e = as_bag(got), as_bag(expected)
    return (f"only in spark: {list((g - e).items())[:limit]}\n"
            f"only in duckdb: {list((e - g).items())[:limit]}")
