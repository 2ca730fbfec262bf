"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "claim_record",
    "claims_header",
    "claims_detail",
    "claim_patient",
    "claim_diagnosis",
    "service_line",
    "dx_code_list",
)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def as_bag(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((x is None, repr(type(x)), repr(x)) for x in r))


def assert_same_bag(got: list[tuple], want: list[tuple]) -> None:
    g, w = as_bag(got), as_bag(want)
    if g != w:
        gs, ws = set(g), set(w)
        only_got = [r for r in g if r not in ws][:5]
        only_want = [r for r in w if r not in gs][:5]
        raise AssertionError(
            f"{len(g)} rows vs {len(w)} expected; only in result: {only_got}; only expected: {only_want}"
        )
