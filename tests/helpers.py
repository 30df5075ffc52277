"""Helpers for comparing Spark results with DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb

from roastlab.schemas import RAW_TABLES


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table registered as a view of its Parquet file."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    g = [tuple(_norm(x) for x in r) for r in got]
    w = [tuple(_norm(x) for x in r) for r in want]
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    if g == w:
        return True, ""
    missing = [r for r in w if r not in g][:5]
    extra = [r for r in g if r not in w][:5]
    return False, f"rows got={len(g)} want={len(w)}; missing={missing}; extra={extra}"
