"""Helpers to run reference SQL in DuckDB and compare it with a job's rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("forum_comments", "comment_feed", "topic_seeds", "word_vectors", "topic_judgments")


def run_sql(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    con.close()
    return cols, rows


def norm(v, places: int = 6):
    if isinstance(v, bool) or v is None or isinstance(v, (int, str)):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def as_multiset(rows, places: int = 6) -> Counter:
    return Counter(tuple(norm(x, places) for x in r) for r in rows)


def assert_same(df, sql: str, data_dir: str, places: int = 6):
    cols, expected = run_sql(sql, data_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    got = as_multiset(df.collect(), places)
    want = as_multiset(expected, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:2]}, extra e.g. {list(extra)[:2]}"
    )
