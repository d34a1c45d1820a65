"""Test helpers: hand-built tables and comparison with independent SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from scoreline import schemas

TABLES = ("athletes", "medals", "coaches", "coding_log", "social_log")


def write_tables(spark, folder: str, **tables) -> str:
    """Writes each ``name=[row tuples]`` as ``<folder>/<name>.parquet`` with its schema."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def log_rows(lines, start=dt.datetime(2026, 3, 2)):
    """Event-log rows with increasing line ids and receive times, one second apart."""
    return [(i + 1, start + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows, columns=None):
    out = Counter()
    for r in rows:
        d = r.asDict(recursive=True) if hasattr(r, "asDict") else dict(r)
        cols = columns or sorted(d)
        out[tuple(_norm(d[c]) for c in cols)] += 1
    return out


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def assert_same_as_sql(df, data_dir: str, sql: str):
    expected = duckdb_rows(data_dir, sql)
    got = df.collect()
    cols = list(df.columns)
    assert sorted(expected[0].keys()) == sorted(cols) if expected else True
    assert as_bag(got, cols) == as_bag(expected, cols)
