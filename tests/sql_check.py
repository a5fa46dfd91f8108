"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["landed_files", "posts", "customer_profiles", "products", "purchases", "purchase_lines",
          "transaction_exports"]


def normalize(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(normalize(v) for v in value)
    return value


def duckdb_rows(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(normalize(r[i]) for i in idx) for r in rows]


def spark_rows(df, columns: list[str]):
    return [tuple(normalize(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_same(df, folder: str, sql: str, columns: list[str] | None = None):
    columns = columns or df.columns
    got = sorted(spark_rows(df, columns), key=repr)
    want = sorted(duckdb_rows(folder, sql, columns), key=repr)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}")
