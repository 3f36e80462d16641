"""Helpers to compare a Spark result with result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "order_headers", "order_details", "accounts", "sales_reps", "products", "bom_edges",
    "flights", "tickets", "passengers", "staff", "runways", "bag_events", "nation", "enrollments", "fines",
]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def as_bag(rows, cols=None) -> Counter:
    out = Counter()
    for r in rows:
        values = [r[c] for c in cols] if cols is not None else list(r)
        out[tuple(_norm(v) for v in values)] += 1
    return out


def diff(spark_rows, spark_cols, duck_cols, duck_rows_) -> str | None:
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return f"columns differ: {spark_cols} vs {duck_cols}"
    a = as_bag(spark_rows)
    b = as_bag(duck_rows_)
    if a == b:
        return None
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return (
        f"rows differ: spark {sum(a.values())} duckdb {sum(b.values())}; "
        f"only in spark {only_a}; only in duckdb {only_b}"
    )
