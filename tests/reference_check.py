"""Run a job's reference SQL on DuckDB over the same Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["listing_docs", "feed_rows", "feed_files", "crm_contacts", "crm_neighborhoods",
          "crm_contact_neighborhoods", "crm_timeline", "crm_tasks", "crm_requests", "sync_runs"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


# Spark column types and the DuckDB types a statement must produce for them.
SPARK_TO_DUCKDB = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "double": "DOUBLE",
                   "boolean": "BOOLEAN", "timestamp": "TIMESTAMP WITH TIME ZONE", "decimal(18,2)": "DECIMAL(18,2)",
                   "array<string>": "VARCHAR[]"}


def reference_rows(root: str, sql: str):
    con = duck(root)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    return names, types, cur.fetchall()


def compare(df, root: str, sql: str) -> tuple[bool, str]:
    """(equal, message): same column names and the same multiset of rows."""
    names, types, want = reference_rows(root, sql)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != names:
        return False, f"columns differ: {df.columns} vs {names}"
    spark_types = [SPARK_TO_DUCKDB.get(t, t) for _, t in df.dtypes]
    if spark_types != types:
        return False, f"types differ: {spark_types} vs {types}"
    a, b = normalize(got), normalize(want)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    extra, missing = a - b, b - a
    return False, (f"{sum(a.values())} vs {sum(b.values())} rows; spark only: {list(extra.items())[:3]}; "
                   f"sql only: {list(missing.items())[:3]}")
