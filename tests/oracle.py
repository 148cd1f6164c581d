"""Comparison of Spark results with the reference SQL run by DuckDB."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

FEEDS = ("processors", "fx_rates", "merchants", "merchant_extracts", "payment_transactions", "settlements", "disputes", "marketing_spend")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(spark_df, folder: str, sql: str, float_tol: float = 1e-9) -> list[str]:
    """Return a list of differences (empty when the results agree as multisets)."""
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: spark {got_cols} vs sql {cols}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(exp):
        problems.append(f"row count: spark {len(got)} vs sql {len(exp)}")
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        if g != e:
            same = all(
                (a == b) or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= float_tol * max(1, abs(b)))
                for a, b in zip(g, e)
            )
            if not same:
                problems.append(f"first differing row:\n  spark {g}\n  sql   {e}")
                break
    return problems
