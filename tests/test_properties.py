"""Property tests of the ledger over small invented feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.functions import REVENUE_CATEGORIES
from ledgerline.operators import quality
from ledgerline.plans.pipeline import Pipeline
from ledgerline.sources.schemas import FEED_SCHEMAS

BASE = dt.datetime(2025, 3, 1)

# Made-up payment feeds for the tests: a few transactions with legs and disputes.
txn_rows = st.lists(
    st.tuples(
        st.integers(0, 7),                                   # transaction number
        st.sampled_from(["m1", "m2", None]),
        st.sampled_from(["P01", "P02", "P99", None]),
        st.sampled_from(["charge", " Refund", "CHARGE", "adjustment"]),
        st.integers(-50_000, 50_000),
        st.sampled_from(["USD", "eur", "GBP ", None, "CHF"]),
        st.one_of(st.none(), st.integers(0, 2_000)),
        st.sampled_from(["captured", "failed", "disputed", " refunded", "pending"]),
        st.integers(0, 40),                                  # created day offset
        st.integers(0, 3),                                   # delivery number
    ),
    min_size=1, max_size=12,
)
leg_rows = st.lists(
    st.tuples(st.integers(0, 9), st.integers(0, 7), st.integers(-50_000, 50_000), st.sampled_from(["usd", "EUR"]), st.integers(0, 45)),
    max_size=8,
)
dispute_rows = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 7), st.sampled_from(["open", "WON", "lost ", "under_review"]), st.integers(0, 40), st.integers(0, 2)),
    max_size=6,
)


def _feeds(spark, txns, legs, disputes):
    t = [
        (f"t{n}", m, p, typ, g, cur, fee, status, BASE + dt.timedelta(days=d), BASE + dt.timedelta(days=d + 1, hours=k))
        for n, m, p, typ, g, cur, fee, status, d, k in txns
    ]
    s = [
        (f"s{i}", f"t{n}", a, cur, Decimal("1"), BASE + dt.timedelta(days=d), f"po{d % 3}", BASE + dt.timedelta(days=d + 1))
        for i, n, a, cur, d in legs
    ]
    d = [
        (f"d{i}", f"t{n}", "fraudulent", status, 1000, BASE + dt.timedelta(days=o), BASE + dt.timedelta(days=o + 9) if status != "open" else None,
         BASE + dt.timedelta(days=o + 1 + k))
        for i, n, status, o, k in disputes
    ]
    fx = [("EUR", (BASE + dt.timedelta(days=i)).date(), Decimal("1.080000"), BASE + dt.timedelta(days=i)) for i in range(0, 50, 2)]
    procs = [("P01", "One", "USD", 2), ("P02", "Two", "EUR", 1)]
    raw = {
        "payment_transactions": spark.createDataFrame(t, FEED_SCHEMAS["payment_transactions"]),
        "settlements": spark.createDataFrame(s, FEED_SCHEMAS["settlements"]),
        "disputes": spark.createDataFrame(d, FEED_SCHEMAS["disputes"]),
        "fx_rates": spark.createDataFrame(fx, FEED_SCHEMAS["fx_rates"]),
        "processors": spark.createDataFrame(procs, FEED_SCHEMAS["processors"]),
    }
    return Pipeline(spark, raw)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(txns=txn_rows, legs=leg_rows, disputes=dispute_rows)
def test_ledger_invariants(spark, txns, legs, disputes):
    p = _feeds(spark, txns, legs, disputes)
    ledger = p.ledger.collect()
    settled = p.settled.collect()
    assert len(ledger) == len(settled)
    assert {r.transaction_id for r in ledger} == {r.transaction_id for r in p.transactions.collect() if r.processor_id in ("P01", "P02")}
    for r in ledger:
        assert r.revenue_category in REVENUE_CATEGORIES
        assert r.bad_debt_writeoff_usd is None or r.bad_debt_writeoff_usd >= 0
        if r.settlement_status == "unsettled":
            assert r.fx_gain_loss_usd == 0
    known = p.settlements.join(p.transactions.filter("processor_id in ('P01', 'P02')").select("transaction_id"), "transaction_id", "left_semi")
    assert quality.reconcile_settlements(known, p.fx_rates, p.ledger).first().passed
