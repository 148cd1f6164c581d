"""Period-end jobs against figures worked out by hand from small rows made for the tests, and closes against the ledger of each day."""

from __future__ import annotations

import datetime as dt

import pytest

import oracle
from ledgerline.operators import ledger, watchlist
from ledgerline.plans import queries, sql

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


def test_watchlist_runs_end_at_the_limit_and_without_charges(spark):
    def day(n):
        return dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=n)

    # Trailing window of 3 days, limit one half.
    charges = [("a", "charge", day(n)) for n in (0, 1, 1, 9)] + [("a", "refund", day(0)), (None, "charge", day(2)), ("b", "charge", day(0)), ("b", "charge", day(0))]
    disputes = [("a", day(0)), ("a", day(9)), (None, day(2)), ("b", day(0)), ("c", day(1))]
    facts = spark.createDataFrame(charges, "merchant_id string, transaction_type string, created_at timestamp_ntz")
    disputed = spark.createDataFrame(disputes, "merchant_id string, opened_at timestamp_ntz")
    rows = watchlist.chargeback_watchlist(facts, disputed, day(10).date(), window_days=3, limit=0.5).collect()
    assert {tuple(r) for r in rows} == {
        ("a", day(0).date(), day(0).date(), 1.0, day(0).date()),
        ("a", day(9).date(), day(10).date(), 1.0, day(9).date()),  # still over the limit at the end
        (None, day(2).date(), day(4).date(), 1.0, day(2).date()),
    }  # b is exactly at the limit, c has no charges
