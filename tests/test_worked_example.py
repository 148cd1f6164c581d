"""A worked example: three merchants whose monthly figures are known."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.metrics import query_metrics, semantic_models
from ledgerline.plans.pipeline import Pipeline
from ledgerline.sources.schemas import FEED_SCHEMAS

# merchant, day, type, status, currency, gross and fee in cents, settlement (currency, cents, day)
TRANSACTIONS = [
    ("M002", 1, "charge", "captured", "USD", 29900, 897, ("USD", 29003, 3)),
    ("M002", 8, "charge", "captured", "USD", 29900, 897, ("USD", 29003, 10)),
    ("M002", 10, "charge", "failed", "USD", 29900, 897, None),
    ("M002", 15, "charge", "captured", "USD", 29900, 897, ("USD", 29003, 17)),
    ("M005", 4, "charge", "captured", "GBP", 7500, 255, ("EUR", 8494, 7)),
    ("M005", 11, "charge", "captured", "GBP", 7500, 255, ("EUR", 8496, 14)),
    ("M005", 13, "refund", "refunded", "GBP", -7500, -255, ("EUR", -8509, 16)),
    ("M005", 18, "charge", "captured", "GBP", 7500, 255, ("EUR", 8515, 21)),
    ("M006", 5, "charge", "disputed", "USD", 49900, 1467, None),
    ("M006", 6, "charge", "captured", "USD", 49900, 1467, ("USD", 48433, 8)),
    ("M006", 12, "charge", "captured", "USD", 49900, 1467, ("USD", 48433, 14)),
]
# merchant and day of the transaction, outcome, day opened, day resolved
DISPUTES = [("M002", 8, "won", 12, 20), ("M006", 5, "open", 6, None), ("M006", 12, "lost", 15, 25)]
RATES = [
    ("GBP", 4, "1.27"), ("GBP", 11, "1.265"), ("GBP", 13, "1.272"), ("GBP", 18, "1.266"),
    ("EUR", 7, "1.0815"), ("EUR", 14, "1.08"), ("EUR", 16, "1.0805"), ("EUR", 21, "1.081"),
]
EXPECTED = {
    "M002": {"gmv": "897", "refunds_usd": "0", "bad_debt_writeoff_usd": "0", "fx_gain_loss_usd": "0", "processor_cost_usd": "26.91",
             "charge_count": "4", "disputed_transaction_count": "1", "net_revenue_usd": "897", "gross_profit_usd": "870.09",
             "take_rate": "0.03", "contribution_margin_pct": "0.97", "chargeback_rate": "0.25"},
    "M005": {"gmv": "285.075", "refunds_usd": "-95.4", "bad_debt_writeoff_usd": "0", "fx_gain_loss_usd": "0.51", "processor_cost_usd": "9.69255",
             "charge_count": "3", "disputed_transaction_count": "0", "net_revenue_usd": "189.675", "gross_profit_usd": "179.98245",
             "take_rate": "0.034", "contribution_margin_pct": "0.9489", "chargeback_rate": "0"},
    "M006": {"gmv": "1497", "refunds_usd": "0", "bad_debt_writeoff_usd": "484.33", "fx_gain_loss_usd": "0", "processor_cost_usd": "44.01",
             "charge_count": "3", "disputed_transaction_count": "2", "net_revenue_usd": "1012.67", "gross_profit_usd": "968.66",
             "take_rate": "0.0294", "contribution_margin_pct": "0.9565", "chargeback_rate": "0.6667"},
}
CATEGORIES = {"gross_revenue": 7, "unrecognized": 1, "revenue_reversal": 1, "pending_dispute_hold": 1, "bad_debt_writeoff": 1}


def _at(day: int | None) -> dt.datetime | None:
    return None if day is None else dt.datetime(2026, 7, day, 9)


@pytest.fixture(scope="module")
def pipeline(spark):
    loaded, rows = dt.datetime(2026, 8, 1), {name: [] for name in FEED_SCHEMAS}
    for merchant, day, kind, status, currency, gross, fee, settled in TRANSACTIONS:
        key = f"{merchant}-{day}"
        rows["payment_transactions"].append((key, merchant, "P01", kind, gross, currency, fee, status, _at(day), loaded))
        if settled:
            rows["settlements"].append((f"S-{key}", key, settled[1], settled[0], None, _at(settled[2]), "PO1", loaded))
    for merchant, day, outcome, opened, resolved in DISPUTES:
        rows["disputes"].append((f"D-{merchant}-{day}", f"{merchant}-{day}", "fraud", outcome, 100, _at(opened), _at(resolved), loaded))
    rows["fx_rates"] = [(currency, dt.date(2026, 7, day), Decimal(rate), loaded) for currency, day, rate in RATES]
    rows["processors"] = [("P01", "One", "USD", 2)]
    rows["merchants"] = [(m, m, f"shop@{m}.example", "retail", "US", dt.date(2026, 1, 5), "active", loaded) for m in EXPECTED]
    return Pipeline(spark, {name: spark.createDataFrame(rows[name], schema) for name, schema in FEED_SCHEMAS.items()})


def test_monthly_revenue(pipeline):
    found = {r["merchant_id"]: r.asDict() for r in pipeline.revenue.collect()}
    assert {m: {k: Decimal(found[m][k]) for k in want} for m, want in EXPECTED.items()} == {
        m: {k: Decimal(v) for k, v in want.items()} for m, want in EXPECTED.items()}


def test_ledger_categories_and_lifetime_value(pipeline):
    assert dict(map(tuple, pipeline.ledger.groupBy("revenue_category").count().collect())) == CATEGORIES
    ratios = {r.merchant_id: r.ltv_to_cac_ratio_placeholder for r in pipeline.merchant_metrics.collect()}
    assert ratios == {"M002": Decimal("5.98"), "M005": Decimal("1.26"), "M006": Decimal("6.75")}


def test_named_metrics(pipeline):
    models = semantic_models(pipeline.fct_transactions, pipeline.ledger, pipeline.fct_disputes, pipeline.dim_merchant)
    result = query_metrics(models, ["take_rate", "contribution_margin_pct"], ["merchant", "metric_time__month"], order_by=["merchant"])
    rows = result.filter(F.col("merchant") != "M005").collect()
    assert [(r.merchant, round(r.take_rate, 7), round(r.contribution_margin_pct, 6)) for r in rows] == [
        ("M002", 0.03, 0.97), ("M006", 0.0293988, 0.956541)]
