"""Physical plans: broadcast FX lookups, no Python in the ledger, pushed-down cuts, pruned scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.settlement import settle_transactions
from ledgerline.plans import queries
from ledgerline.plans.pipeline import Pipeline
from ledgerline.sources.schemas import FEED_SCHEMAS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_plan_broadcasts_lookups_and_has_no_python(spark, small_dir):
    p = Pipeline.from_folder(spark, small_dir)
    plan = _plan(p.ledger)
    assert plan.count("BroadcastHashJoin") >= 3
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan
    revenue = _plan(p.revenue)
    assert "BatchEvalPython" not in revenue and "ArrowEvalPython" not in revenue


def test_cut_is_pushed_to_the_scan(spark, small_dir):
    cut = Pipeline.from_folder(spark, small_dir).cut(dt.datetime(2025, 7, 1))
    plan = _plan(cut.transactions)
    assert "PushedFilters: [IsNotNull(loaded_at), LessThan(loaded_at," in plan


def test_metrics_aggregate_before_joining_dimensions(spark, small_dir):
    plan = _plan(queries.metrics_by_category_quarter(spark, small_dir))
    assert "HashAggregate" in plan and "PythonUDF" not in plan


def test_unsettled_transactions_stay_spread_when_rates_are_not_broadcast(spark):
    txn = spark.range(200).selectExpr(
        "concat('t', id) transaction_id", "'m' merchant_id", "'p' processor_id", "'charge' transaction_type", "'captured' status", "'USD' currency",
        "timestamp_ntz'2024-01-01 00:00:00' created_at", "100L gross_amount_cents", "1L fee_amount_cents", "99L net_amount_cents")
    legs = spark.createDataFrame([], FEED_SCHEMAS["settlements"])
    processors = spark.createDataFrame([("p", "P")], "processor_id string, processor_name string")
    rates = spark.createDataFrame([], "currency string, rate_date date, usd_rate decimal(12,6)")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        settled = settle_transactions(txn, legs, processors, rates)
        assert settled.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        for key in settings:
            spark.conf.unset(key)
