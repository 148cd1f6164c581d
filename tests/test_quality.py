"""Every check catches a planted fault, and the suite counts each check even when others fail."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.operators.quality import Check
from ledgerline.plans.checks import KEYED_TABLES, standard_checks


def test_generic_checks_flag_planted_rows(spark):
    df = spark.createDataFrame(
        [("a", "x", 1), ("a", "y", -1), (None, "z", 5), ("b", None, None), (None, "z", 7)], "k string, s string, v int"
    )
    assert [r[0] for r in quality.check_unique(df, "k").collect()] == ["a"]
    assert quality.check_not_null(df, "k").count() == 2
    assert quality.check_accepted_values(df, "s", ["x", "y"]).count() == 2
    assert quality.check_range(df, "v", 0, 5).count() == 2
    assert quality.check_unique(df, "k", "s").count() == 0
    parent = spark.createDataFrame([("a",)], "k string")
    assert [r.k for r in quality.check_relationship(df, "k", parent, "k").collect()] == ["b"]


def test_suite_counts_every_check(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "k string, v int")
    parent = spark.createDataFrame([("b",)], "k string")
    checks = [
        Check("unique", "t", ("k",)), Check("not_null", "t", ("k",)), Check("range", "t", ("v",), max_value=2),
        Check("relationships", "t", ("k",), parent="p", parent_column="k"),
        Check("custom", "t", ("v",), custom=df.filter("v > 1")),
    ]
    got = {r.check_name: r.failures for r in quality.run_suite({"t": df, "p": parent}, checks).collect()}
    assert got == {"unique:t.k": 1, "not_null:t.k": 1, "range:t.v": 1, "relationships:t.k": 2, "custom:t.v": 2}


def test_standard_suite_has_the_declared_checks(spark, small_dir):
    from ledgerline.plans.pipeline import Pipeline

    p = Pipeline.from_folder(spark, small_dir)
    tables = {
        "fct_disputes": p.fct_disputes, "fct_transactions": p.fct_transactions,
        "stage_settlements": p.settlements, "stage_fx_rates": p.fx_rates, "build_ledger": p.ledger,
    }
    names = [c.name for c in standard_checks(tables)]
    assert len(names) == len(set(names)) == 42
    for table, col in KEYED_TABLES:
        assert f"unique:{table}.{col}" in names and f"not_null:{table}.{col}" in names


def _ledger(spark, rows):
    return spark.createDataFrame(rows, "payout_id string, settlement_status string, settled_amount_usd decimal(24,8)")


def test_reconciliation_catches_a_cent_and_counts_null_as_zero(spark):
    stl = spark.createDataFrame(
        [("s1", "t1", 1000, "EUR", dt.datetime(2024, 1, 2), "p1"), ("s2", "t2", 500, "USD", dt.datetime(2024, 1, 2), None)],
        "settlement_id string, transaction_id string, settled_amount_cents bigint, settlement_currency string, settled_at timestamp_ntz, payout_id string",
    )
    fx = spark.createDataFrame([("EUR", dt.date(2024, 1, 2), Decimal("1.100000"))], "currency string, rate_date date, usd_rate decimal(12,6)")
    good = _ledger(spark, [("p1", "settled", Decimal("11")), (None, "settled", Decimal("5"))])
    off = _ledger(spark, [("p1", "settled", Decimal("11.02")), (None, "settled", Decimal("5")), ("p9", "unsettled", Decimal("1"))])
    assert quality.reconcile_settlements(stl, fx, good).first().passed
    bad = quality.reconcile_settlements(stl, fx, off).first()
    assert not bad.passed and bad.diff_usd == Decimal("0.02")
    empty = quality.reconcile_settlements(stl, fx, off.limit(0)).first()
    assert empty.ledger_settled_usd == Decimal("0.00") and not empty.passed
    per = {r.payout_id: (r.source_usd, r.ledger_usd, r.matched) for r in quality.reconcile_by_payout(stl, fx, off).collect()}
    assert per == {"p1": (Decimal("11.00"), Decimal("11.02"), False), None: (Decimal("5.00"), Decimal("5.00"), True)}


def test_dispute_amount_check(spark):
    d = spark.createDataFrame([("d1", "t1", Decimal("10.02")), ("d2", "t1", Decimal("10.01"))], "dispute_id string, transaction_id string, dispute_amount decimal(14,2)")
    t = spark.createDataFrame([("t1", Decimal("-10.00"))], "transaction_id string, gross_amount_usd decimal(24,8)")
    assert [r.dispute_id for r in quality.check_dispute_amounts(d, t).collect()] == ["d1"]
