"""Comparing Spark results with DuckDB statements over the same Parquet files."""

from __future__ import annotations

import math

import duckdb

from fleetgold.schemas import INPUT_NAMES


def duck(root) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in INPUT_NAMES:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{root}/{n}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(root, sql):
    res = duck(root).execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)


def assert_same(df, root, sql):
    cols, expected = sql_rows(root, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
