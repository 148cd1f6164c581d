"""Unit tests of the column functions: money, masking, categories, dates."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import (
    REVENUE_CATEGORIES,
    categorize_revenue,
    cents_to_amount,
    fx_gain_loss,
    mask_pii,
    month_start,
    months_between_boundaries,
    recognize_bad_debt,
    round_ratio,
)
from ledgerline.functions.dates import day_of_week_sunday0, floor_div, micros_between, period_start


def test_cents_to_amount_is_exact(spark):
    df = spark.createDataFrame([(12345,), (-7500,), (1,), (None,), (99999999999999,)], "c bigint")
    got = [r[0] for r in df.select(cents_to_amount(F.col("c"))).collect()]
    assert got == [Decimal("123.45"), Decimal("-75.00"), Decimal("0.01"), None, Decimal("999999999999.99")]
    assert df.select(cents_to_amount(F.col("c"))).schema[0].dataType.simpleString() == "decimal(14,2)"


@pytest.mark.parametrize(
    "email, masked",
    [
        ("billing@x.example", "bi*****@x.example"),
        ("a@x", "a@*****@x"),
        ("ab@c@d", "ab*****@c@d"),
        ("plain", "p*****"),
        ("", "*****"),
        (None, None),
        ("ÉLodie@exämple.fr", "ÉL*****@exämple.fr"),
    ],
)
def test_mask_pii(spark, email, masked):
    df = spark.createDataFrame([(email,)], "e string")
    assert df.select(mask_pii(F.col("e"))).first()[0] == masked


def test_categorize_revenue_truth_table(spark):
    rows = []
    for typ in ("charge", "refund", None):
        for dispute in ("lost", "open", "won", None):
            for settled in ("settled", "unsettled"):
                rows.append((typ, dispute, settled))
    df = spark.createDataFrame(rows, "t string, d string, s string")
    got = df.select("t", "d", "s", categorize_revenue(F.col("t"), F.col("d"), F.col("s")).alias("c")).collect()

    def expected(t, d, s):
        if d == "lost" and s == "settled":
            return "bad_debt_writeoff"
        if d == "open":
            return "pending_dispute_hold"
        if t == "refund":
            return "revenue_reversal"
        if t == "charge" and s == "settled":
            return "gross_revenue"
        return "unrecognized"

    for r in got:
        assert r["c"] == expected(r["t"], r["d"], r["s"]), r
        assert r["c"] in REVENUE_CATEGORIES


def test_fx_gain_loss_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("10.00000000"), Decimal("10.00500000")), (Decimal("10.00500000"), Decimal("10.00000000")),
         (Decimal("1.00000000"), Decimal("1.00499999"))],
        "t decimal(24,8), s decimal(24,8)",
    )
    got = [r[0] for r in df.select(fx_gain_loss(F.col("t"), F.col("s"))).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.00")]


def test_recognize_bad_debt(spark):
    df = spark.createDataFrame(
        [("bad_debt_writeoff", Decimal("-484.33")), ("gross_revenue", Decimal("5")), ("bad_debt_writeoff", None)],
        "c string, v decimal(24,8)",
    )
    got = [r[0] for r in df.select(recognize_bad_debt(F.col("c"), F.col("v"))).collect()]
    assert got == [Decimal("484.33"), Decimal("0"), None]


def _exact(n: Decimal, d: Decimal, places: int) -> Decimal:
    q = (n / d) if d else None
    if q is None:
        return None
    from decimal import getcontext

    getcontext().prec = 80
    q = n / d
    return q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@settings(max_examples=60, deadline=None)
@given(
    n=st.integers(min_value=-10**15, max_value=10**15),
    d=st.integers(min_value=-10**15, max_value=10**15).filter(lambda x: x != 0),
)
def test_round_ratio_matches_exact_rational(spark, n, d):
    nd, dd = Decimal(n).scaleb(-8), Decimal(d).scaleb(-8)
    df = spark.createDataFrame([(nd, dd)], "n decimal(24,8), d decimal(24,8)")
    got = df.select(round_ratio(F.col("n"), F.col("d"), 4, out_precision=30)).first()[0]
    assert got == _exact(nd, dd, 4)


def test_round_ratio_ties_and_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (145, 100000), (5, 0), (None, 3)], "n bigint, d bigint")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2, num_scale=0, den_scale=0)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.00"), None, None]
    got4 = df.select(round_ratio(F.col("n"), F.col("d"), 4, num_scale=0, den_scale=0)).collect()[2][0]
    assert got4 == Decimal("0.0015")


def test_date_helpers(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 7, 1, 23, 0), dt.datetime(2026, 7, 2, 1, 0), dt.date(2025, 11, 15), dt.date(2026, 2, 1))],
        "a timestamp_ntz, b timestamp_ntz, c date, d date",
    )
    r = df.select(
        month_start("a").alias("m"),
        F.datediff(F.to_date("b"), F.to_date("a")).alias("days"),
        months_between_boundaries(F.col("c"), F.col("d")).alias("months"),
        months_between_boundaries(F.col("d"), F.col("c")).alias("back"),
        period_start(F.col("a"), "week").alias("w"),
        period_start(F.col("a"), "quarter").alias("q"),
        day_of_week_sunday0(F.lit(dt.date(2026, 7, 5))).alias("sunday"),
        micros_between(F.col("b"), F.col("a")).alias("neg"),
        floor_div(F.lit(-1), 60).alias("fl"),
    ).first()
    assert r["m"] == dt.date(2026, 7, 1)
    assert r["days"] == 1
    assert (r["months"], r["back"]) == (3, -3)
    assert r["w"] == dt.date(2026, 6, 29)
    assert r["q"] == dt.date(2026, 7, 1)
    assert r["sunday"] == 0
    assert r["neg"] == -2 * 3600 * 10**6
    assert r["fl"] == -1


def test_unknown_grain_is_rejected():
    with pytest.raises(ValueError):
        period_start(F.col("x"), "fortnight")
