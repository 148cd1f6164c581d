"""Totals stay the same under every grouping, and entities and their dimensions can be used by name."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators import metrics
from ledgerline.plans.pipeline import Pipeline


def test_totals_do_not_depend_on_the_grouping(spark, small_dir):
    p = Pipeline.from_folder(spark, small_dir)
    models = metrics.semantic_models(p.fct_transactions, p.ledger, p.fct_disputes, p.dim_merchant)

    def totals(by: str) -> tuple:
        found = metrics.query_metrics(models, ["gmv", "fx_gain_loss_usd"], [by], order_by=[by])
        return tuple(found.agg(F.sum("gmv"), F.sum("fx_gain_loss_usd")).first())

    groupings = ["metric_time__year", "merchant", "merchant__category", "transaction__txn_currency", "transaction__revenue_category"]
    assert len({totals(g) for g in groupings}) == 1
    merchants = [r.merchant for r in metrics.query_metrics(models, ["gmv"], ["merchant"], order_by=["merchant"]).collect()]
    assert merchants == sorted(merchants, key=lambda m: (m is not None, m or ""))
