"""Comparisons of table versions and of two ways to compute one figure, on small rows made for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerline.operators import comparisons
from ledgerline.plans import queries

MEASURES = {"gmv": "sales", "charge_count": "charges"}


def differing(spark, left, right):
    a = spark.createDataFrame(left, "merchant_id string, gmv decimal(24,8), charge_count long")
    b = spark.createDataFrame(right, "merchant_id string, sales decimal(24,8), charges long")
    return sorted(map(tuple, comparisons.differing_figures(a, b, ["merchant_id"], MEASURES, ("one", "other")).collect()), key=str)


def test_equal_tables_have_no_differing_figures(spark):
    rows = [("a", D("10.00"), 3), (None, D("5.00"), None), ("c", None, 0)]
    assert differing(spark, rows, rows) == []
    assert differing(spark, rows, [("a", D("10.01"), 3), (None, D("4.99"), 0), ("c", D("0"), None)]) == []


def test_each_planted_difference_is_found(spark):
    left = [("a", D("10.00"), 3), (None, D("5.00"), 1), ("left", None, 2)]
    right = [("a", D("10.02"), 3), (None, D("5.00"), 2), ("right", D("1.00"), None)]
    assert differing(spark, left, right) == sorted([
        ("a", "gmv", D("10.00"), D("10.02")), (None, "charge_count", D(1), D(2)),
        ("left", "charge_count", D(2), None), ("right", "gmv", None, D("1.00"))], key=str)


def test_the_bridge_explains_every_kind_of_move(spark):
    may, july = dt.datetime(2025, 5, 9), dt.datetime(2025, 7, 9)
    schema = "transaction_id string, transaction_at timestamp_ntz, revenue_category string, transaction_amount_usd decimal(24,8)"
    before = [("same", may, "gross", D(5)), ("lost", may, "gross", D(7)), ("lost", may, "gross", D(7)), ("gone", may, "gross", None), ("moved", may, "gross", D(1))]
    after = [("same", may, "gross", D(5)), ("lost", may, "debt", D(7)), ("late", may, "gross", D(2)), ("moved", july, "gross", D(1)), ("new", july, "gross", D(9))]
    bridge = comparisons.restatement_bridge(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), dt.date(2025, 6, 1))
    month = dt.date(2025, 5, 1)
    assert sorted(map(tuple, bridge.collect()), key=str) == sorted([
        (month, "gross", "gross", 1, D(5), D(5), D(0)), (month, "gross", "debt", 1, D(14), D(7), D(-7)),
        (month, "gross", None, 1, D(0), D(0), D(0)), (month, None, "gross", 1, D(0), D(2), D(2))], key=str)


def test_categories_add_up_to_the_metrics_of_a_merchant_month(spark, small_dir):
    names = ["gmv", "refunds_usd", "processor_cost_usd", "charge_count", "bad_debt_writeoff_usd", "dispute_count"]
    by_category = queries.metrics_by_merchant_and_revenue_category(spark, small_dir)
    months = [r[0] for r in by_category.select("metric_time__month").collect()]
    assert months == sorted(months) and months
    sums = by_category.groupBy("merchant", "metric_time__month").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    whole = queries.metrics_by_merchant_month(spark, small_dir).select("merchant_id", "metric_time__month", *[F.coalesce(n, F.lit(0)).alias(n) for n in names])
    assert {tuple(r) for r in sums.collect()} == {tuple(r) for r in whole.collect()}
