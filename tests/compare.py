"""Helpers to compare Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in (r.asDict(recursive=True).values() if hasattr(r, "asDict") else r))
           for r in rows]
    return sorted(out, key=repr)


def sql_rows(root: str, sql: str) -> list[tuple]:
    return normalized(duck(root).execute(sql).fetchall())


def assert_same(spark_df, root: str, sql: str) -> None:
    got = normalized(spark_df.collect())
    want = sql_rows(root, sql)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:5]
