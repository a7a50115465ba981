"""Row-multiset comparison of a Spark DataFrame with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):  # Decimal
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (name[:-8] for name in os.listdir(root) if name.endswith(".parquet")):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def multiset(rows, cols=None, order=None):
    if order is not None:
        idx = [cols.index(c) for c in order]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, sql: str, root: str):
    """Return (missing_in_spark, extra_in_spark) as Counters, comparing by column name."""
    cols, rows = duckdb_rows(sql, root)
    spark_cols = spark_df.columns
    expected = multiset(rows, cols, spark_cols)
    got = multiset([tuple(r) for r in spark_df.collect()])
    return expected - got, got - expected
