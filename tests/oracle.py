"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("patient_records", "ipp_lifecycle", "address_history", "research_optouts")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        v = list(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql):
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, limit=5):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    if got != want:
        extra = list((got - want).items())[:limit]
        missing = list((want - got).items())[:limit]
        raise AssertionError(
            f"spark rows {sum(got.values())}, oracle rows {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in oracle: {missing}")
