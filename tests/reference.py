"""Run a job on Spark and its reference SQL on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ("case_reports", "vaccination_reports", "indicator_feed")


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, normalized(rel.fetchall())


def assert_matches_sql(df, root: str, sql: str) -> None:
    want_cols, want = duckdb_rows(root, sql)
    got = normalized(df.collect())
    assert [c.lower() for c in df.columns] == [c.lower() for c in want_cols]
    assert len(got) == len(want)
    assert got == want
