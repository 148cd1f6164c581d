"""Named metrics: additivity across groupings, NULL rules, and clear errors."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.metrics import query_metrics, semantic_models
from ledgerline.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def models(spark, odd_dir):
    p = Pipeline.from_folder(spark, odd_dir)
    return semantic_models(p.fct_transactions, p.ledger, p.fct_disputes, p.dim_merchant), p


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or Decimal(0)


def test_additive_metrics_sum_equally_at_every_grouping(models):
    m, _ = models
    names = ["gmv", "refunds_usd", "charge_count", "bad_debt_writeoff_usd", "dispute_count"]
    groupings = [["metric_time__day"], ["metric_time__year"], ["merchant_id", "metric_time__month"], ["merchant__category"]]
    totals = [tuple(_total(query_metrics(m, names, g), n) for n in names) for g in groupings]
    assert len(set(totals)) == 1


def test_unreachable_grouping_is_an_error(models):
    m, _ = models
    with pytest.raises(ValueError, match="processor_id"):
        query_metrics(m, ["bad_debt_writeoff_usd"], ["processor_id"])
    with pytest.raises(ValueError):
        query_metrics(m, ["gmv"], ["metric_time__fortnight"])


def test_metrics_differ_from_the_mart_where_documented(models):
    m, p = models
    metrics = query_metrics(m, ["gmv", "refunds_usd", "dispute_count", "net_revenue", "chargeback_rate"], ["merchant_id", "metric_time__month"])
    refund_only = metrics.filter(F.col("gmv").isNull() & F.col("refunds_usd").isNotNull())
    assert refund_only.filter(F.col("net_revenue").isNotNull()).count() == 0
    dispute_only = metrics.filter(F.col("gmv").isNull() & F.col("refunds_usd").isNull() & F.col("dispute_count").isNotNull())
    mart_keys = p.revenue.select("merchant_id", F.col("period_month").alias("metric_time__month"))
    assert dispute_only.join(mart_keys, ["merchant_id", "metric_time__month"], "left_semi").filter(F.col("merchant_id").isNotNull()).count() == 0
    assert dispute_only.filter(F.col("chargeback_rate").isNotNull()).count() == 0


def test_where_filter_keeps_only_matching_merchants(models):
    m, p = models
    us = query_metrics(m, ["charge_count"], ["metric_time__year"], where=F.col("merchant__country") == "US", where_dimensions=["merchant__country"])
    ids = p.dim_merchant.filter(F.col("country") == "US").select("merchant_id")
    expected = p.fct_transactions.join(ids, "merchant_id", "left_semi").filter(F.col("transaction_type") == "charge").count()
    assert _total(us, "charge_count") == expected
