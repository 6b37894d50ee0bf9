"""Run a reference SQL statement in DuckDB over a source folder and compare results."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import duckdb

from tradestar.sources.specs import SOURCE_SPECS


def duckdb_result(source_dir: str, sql: str):
    con = duckdb.connect()
    for name in SOURCE_SPECS:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = as_multiset(spark_rows), as_multiset(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark only: {only_a}\nsql only: {only_b}"
