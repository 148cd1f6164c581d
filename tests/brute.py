"""Brute-force, row-at-a-time versions of stateful jobs, for testing only."""

from __future__ import annotations

import datetime as dt

import duckdb


def mask(email):
    if email is None:
        return None
    at = email.find("@")
    if at >= 0:
        return email[:2] + "*****" + email[at:]
    return email[:1] + "*****"


def staged_rows(rows):
    out = set()
    for r in rows:
        (mid, name, email, cat, country, signup, status, slm) = r
        st = status.strip().lower() if status is not None else None
        out.add((mid, name, mask(email), cat, country, signup, st, slm))
    return out


def scd2_history(folder: str, register_at=dt.datetime(2026, 1, 1, 1, 0)):
    """Apply each extract, then the register, one merchant at a time."""
    con = duckdb.connect()
    ext = con.execute(
        f"SELECT extracted_at, merchant_id, merchant_name, merchant_email, category, country, signup_date, status, "
        f"source_last_modified FROM read_parquet('{folder}/merchant_extracts.parquet')"
    ).fetchall()
    reg = con.execute(
        f"SELECT merchant_id, merchant_name, merchant_email, category, country, signup_date, status, "
        f"source_last_modified FROM read_parquet('{folder}/merchants.parquet')"
    ).fetchall()
    extracts = {}
    for r in ext:
        extracts.setdefault(r[0], []).append(r[1:])
    runs = [(t, staged_rows(extracts[t])) for t in sorted(extracts)] + [(register_at, staged_rows(reg))]
    versions = []  # [record, valid_from, valid_to]
    open_by = {}
    last_close = {}
    for at, rows in runs:
        current = {r[0]: r for r in rows}
        assert len(current) == len(rows)
        for mid in list(open_by):
            if mid not in current:
                v = open_by.pop(mid)
                v[2] = at
                last_close[mid] = at
        for mid, rec in current.items():
            if mid in open_by:
                v = open_by[mid]
                if rec[7] > v[0][7]:
                    v[2] = rec[7]
                    nv = [rec, rec[7], None]
                    versions.append(nv)
                    open_by[mid] = nv
            else:
                start = rec[7] if mid not in last_close else max(rec[7], last_close[mid])
                nv = [rec, start, None]
                versions.append(nv)
                open_by[mid] = nv
    return [tuple(v[0]) + (v[1], v[2]) for v in versions]


def replay_daily_sql(folder: str, first_day: dt.date, last_day: dt.date):
    """The daily refresh replayed one day at a time in DuckDB with the reference SQL."""
    from ledgerline.plans import sql

    base = (sql._DIR / "_base.sql").read_text().rstrip()
    con = duckdb.connect()
    arrival = {"payment_transactions": "loaded_at", "settlements": "loaded_at", "disputes": "loaded_at", "fx_rates": "published_at"}
    for name in ("processors", "merchants", "merchant_extracts"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    for name in arrival:
        con.execute(f"CREATE TABLE all_{name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")

    def cut(day):
        for name, col in arrival.items():
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM all_{name} WHERE {col} < TIMESTAMP '{day} 00:00:00'")

    cut(first_day)
    con.execute(f"CREATE TABLE state AS {base} SELECT * FROM ledger")
    day = first_day
    while day < last_day:
        day += dt.timedelta(days=1)
        cut(day)
        con.execute(
            f"""CREATE OR REPLACE TABLE marks AS SELECT
                coalesce(max(dispute_resolved_at), TIMESTAMP '1900-01-01') AS dm,
                coalesce(max(coalesce(settled_at, transaction_at)), TIMESTAMP '1900-01-01') AS am FROM state"""
        )
        con.execute(
            f"""CREATE OR REPLACE TABLE fresh AS {base},
                changed AS (
                    SELECT transaction_id FROM settled, marks WHERE coalesce(settled_at, created_at) > am
                    UNION SELECT transaction_id FROM enriched, marks WHERE coalesce(resolved_at, opened_at) > dm)
                SELECT * FROM ledger WHERE transaction_id IN (SELECT transaction_id FROM changed)"""
        )
        con.execute(
            """CREATE OR REPLACE TABLE state AS
               SELECT * FROM state WHERE transaction_id NOT IN (SELECT transaction_id FROM fresh)
               UNION ALL SELECT * FROM fresh"""
        )
    return con.execute("SELECT * FROM state").fetchall()
