"""Merchant history: brute-force agreement, idempotence, deletion and return, as-of lookups."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

import brute
from ledgerline.operators import history as hist
from ledgerline.plans import history, queries
from ledgerline.sources.store import TableStore, shared_root

COLS = "merchant_id string, merchant_name string, merchant_email string, category string, country string, " \
       "signup_date date, status string, source_last_modified timestamp_ntz"


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_snapshot_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = sorted((tuple(r) for r in queries.merchant_scd2_snapshot(spark, folder).collect()), key=_key)
    assert got == sorted(brute.scd2_history(folder), key=_key)


def _store(spark):
    return TableStore(spark, shared_root(spark, f"test-history-{uuid.uuid4().hex[:8]}"))


def _extract(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_change_delete_return_and_ignored_edit(spark):
    # Made-up merchants for the test.
    t0, t1, t2, t3 = (dt.datetime(2024, m, 1, 1) for m in (1, 4, 7, 10))
    a0 = ("m1", "Alpha", "a@x.example", "Retail", "US", dt.date(2023, 1, 1), "active", dt.datetime(2023, 1, 1))
    b0 = ("m2", "Beta", None, None, "gb", dt.date(2023, 6, 1), " Active", dt.datetime(2023, 6, 1))
    a1 = a0[:6] + ("suspended", dt.datetime(2024, 3, 15))
    a1_renamed_same_time = ("m1", "Alpha Renamed") + a1[2:]
    store = _store(spark)

    def apply(rows, at):
        history.apply_extract(store, hist.staged_extract(_extract(spark, rows)), at)

    apply([a0, b0], t0)
    apply([a1, b0], t1)                    # m1 changes status with a later timestamp
    apply([a1_renamed_same_time], t2)      # rename without a later timestamp is ignored; m2 deleted
    apply([a1, b0], t3)                    # m2 returns
    apply([a1, b0], t3)                    # re-applying the same extract changes nothing
    rows = store.read(history.HISTORY_TABLE).orderBy("merchant_id", "valid_from").collect()
    got = [(r.merchant_id, r.merchant_name, r.status, r.valid_from, r.valid_to) for r in rows]
    assert got == [
        ("m1", "Alpha", "active", dt.datetime(2023, 1, 1), dt.datetime(2024, 3, 15)),
        ("m1", "Alpha", "suspended", dt.datetime(2024, 3, 15), None),
        ("m2", "Beta", "active", dt.datetime(2023, 6, 1), t2),
        ("m2", "Beta", "active", t2, None),
    ]
    assert store.read(history.HISTORY_TABLE).filter(F.col("merchant_id") == "m1").select("merchant_email_masked").first()[0] == "a@*****@x.example"


def test_older_extract_is_skipped_and_duplicates_fail(spark):
    store = _store(spark)
    from ledgerline.operators.staging import stage_merchants

    a = ("m1", "Alpha", None, None, "US", dt.date(2023, 1, 1), "active", dt.datetime(2023, 1, 1))
    b = ("m2", "Beta", None, None, "US", dt.date(2023, 1, 1), "active", dt.datetime(2023, 1, 1))
    assert history.apply_extract(store, stage_merchants(_extract(spark, [a, b])), dt.datetime(2024, 6, 1))
    assert not history.apply_extract(store, stage_merchants(_extract(spark, [a])), dt.datetime(2024, 1, 1))
    assert store.read(history.HISTORY_TABLE).filter("valid_to is not null").count() == 0
    twice = [a, a[:1] + ("Alpha Two",) + a[2:]]
    with pytest.raises(hist.DuplicateSourceRows):
        history.apply_extract(store, hist.staged_extract(_extract(spark, twice)), dt.datetime(2024, 9, 1))
    # Made-up addresses that look the same once masked.
    hidden = [a[:2] + (email,) + a[3:] for email in ("anna@shop.example", "alex@shop.example")]
    with pytest.raises(hist.DuplicateSourceRows):
        history.apply_extract(store, hist.staged_extract(_extract(spark, hidden)), dt.datetime(2024, 9, 1))


def test_versions_never_overlap(spark, odd_dir):
    h = queries.merchant_scd2_snapshot(spark, odd_dir)
    a, b = h.alias("a"), h.alias("b")
    overlaps = a.join(b, (F.col("a.merchant_id") == F.col("b.merchant_id")) & (F.col("a.valid_from") < F.col("b.valid_from"))
                      & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") > F.col("b.valid_from"))))
    assert overlaps.count() == 0
    assert h.groupBy("merchant_id").agg(F.count_if(F.col("valid_to").isNull()).alias("open")).filter("open > 1").count() == 0


def test_status_as_of_picks_the_covering_version(spark):
    history_rows = spark.createDataFrame(
        [("m1", dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1), "active"), ("m1", dt.datetime(2024, 6, 1), None, "suspended")],
        "merchant_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, status string",
    )
    events = spark.createDataFrame(
        [("t1", "m1", dt.datetime(2023, 12, 31)), ("t2", "m1", dt.datetime(2024, 6, 1)), ("t3", "m1", dt.datetime(2024, 5, 31)),
         ("t4", None, dt.datetime(2024, 5, 31)), ("t5", "m9", dt.datetime(2024, 5, 31))],
        "transaction_id string, merchant_id string, created_at timestamp_ntz",
    )
    got = dict(hist.status_as_of(events, history_rows).select("transaction_id", "merchant_status_at_txn").collect())
    assert got == {"t1": None, "t2": "suspended", "t3": "active", "t4": None, "t5": None}


def _with_history(folder, body):
    """Run ``body`` in DuckDB over the base expressions plus the brute-force history as ``hist``."""
    import duckdb
    import pandas as pd

    from ledgerline.plans import sql

    rows = brute.scd2_history(folder)
    cols = ["merchant_id", "merchant_name", "merchant_email_masked", "category", "country", "signup_date", "status",
            "source_last_modified", "valid_from", "valid_to"]
    con = duckdb.connect()
    for name in ("processors", "fx_rates", "merchants", "merchant_extracts", "payment_transactions", "settlements", "disputes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    frame = pd.DataFrame(rows, columns=cols)
    con.register("hist_frame", frame)
    con.execute("CREATE TABLE hist AS SELECT merchant_id, status, CAST(valid_from AS TIMESTAMP) AS valid_from, CAST(valid_to AS TIMESTAMP) AS valid_to FROM hist_frame")
    base = (sql._DIR / "_base.sql").read_text().rstrip()
    return con.execute(base + "\n" + body).fetchall()


AS_OF_SQL = """
, t AS (SELECT DISTINCT transaction_id, merchant_id, created_at FROM fct_txn)
SELECT t.transaction_id, t.merchant_id, t.created_at, h.status AS merchant_status_at_txn
FROM t LEFT JOIN hist h ON h.merchant_id = t.merchant_id AND h.valid_from <= t.created_at
     AND (h.valid_to IS NULL OR t.created_at < h.valid_to)
"""

BAD_DEBT_SQL = """
, t AS (SELECT DISTINCT transaction_id, merchant_id, created_at FROM fct_txn),
s AS (
    SELECT t.transaction_id, h.status FROM t LEFT JOIN hist h ON h.merchant_id = t.merchant_id
        AND h.valid_from <= t.created_at AND (h.valid_to IS NULL OR t.created_at < h.valid_to)
)
SELECT CAST(date_trunc('month', l.transaction_at) AS DATE) AS period_month, coalesce(s.status, 'unknown') AS merchant_status,
       count(*)::BIGINT AS writeoff_entries, sum(l.bad_debt_writeoff_usd)::DECIMAL(24,8) AS bad_debt_writeoff_usd
FROM ledger l LEFT JOIN s ON s.transaction_id = l.transaction_id
WHERE l.revenue_category = 'bad_debt_writeoff'
GROUP BY ALL
"""

TRANSITIONS_SQL = """
, v AS (
    SELECT merchant_id, valid_from, status,
           lag(status) OVER (PARTITION BY merchant_id ORDER BY valid_from) AS from_status,
           row_number() OVER (PARTITION BY merchant_id ORDER BY valid_from) AS n
    FROM hist
)
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS change_month, from_status, status AS to_status, count(*)::BIGINT AS versions
FROM v WHERE n > 1 GROUP BY ALL
"""


@pytest.mark.parametrize(
    "name, body",
    [("merchant_status_as_of_transaction", AS_OF_SQL), ("bad_debt_by_merchant_status", BAD_DEBT_SQL),
     ("merchant_status_transitions", TRANSITIONS_SQL)],
)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_history_reports_match_sql_over_the_history(spark, request, which, name, body):
    from decimal import Decimal

    folder = request.getfixturevalue(which)

    def norm(row):
        return tuple(v.normalize() if isinstance(v, Decimal) else v for v in row)

    got = sorted((norm(r) for r in getattr(queries, name)(spark, folder).collect()), key=_key)
    assert got == sorted((norm(r) for r in _with_history(folder, body)), key=_key)
