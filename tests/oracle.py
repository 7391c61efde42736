"""Run DuckDB expected-result SQL over a folder of tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def normalize(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def duck(folder: str, sql: str):
    """(column names, rows) of ``sql`` over views named after the Parquet tables in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    rows = con.execute(sql).fetchall()
    return [d[0] for d in con.description], rows


def rows_of(df):
    return sorted(repr(tuple(normalize(x) for x in r)) for r in df.collect())


def assert_same(df, folder: str, sql: str):
    cols, rows = duck(folder, sql)
    assert df.columns == cols
    expected = sorted(repr(tuple(normalize(x) for x in r)) for r in rows)
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
