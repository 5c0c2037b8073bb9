"""Comparison helpers: Spark results against DuckDB reference SQL, as multisets."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = [
    "contact_rows", "csv_lines", "api_calls", "removals",
    "dir_states", "dir_cities", "dir_companies", "dir_departments",
    "dir_contacts", "dir_addresses", "dir_phones", "dir_memberships",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = as_multiset(spark_df.collect())
    cur = con.execute(sql)
    want = as_multiset(cur.fetchall())
    cols_got = [f.name for f in spark_df.schema.fields]
    cols_want = [d[0] for d in cur.description]
    assert cols_got == cols_want, (cols_got, cols_want)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
