"""Helpers for comparing a job's rows with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

from parcelscope.plans import sql as reference_sql
from parcelscope.sources.schema import SCHEMAS


def duckdb_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in SCHEMAS:
        path = os.path.join(location, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(df: DataFrame, location: str, sql: str) -> None:
    cols, expected = duckdb_rows(location, sql)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(expected)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


def assert_matches_reference(df: DataFrame, location: str, name: str) -> None:
    assert_same_rows(df, location, reference_sql.query(name))
