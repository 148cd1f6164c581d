"""Cohort payback, the loss triangle and conversion markup against figures worked out by hand from small rows made for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline.operators import reports


def test_cohorts_that_pay_back_late_or_never(spark):
    jan, feb, mar, apr, may = (dt.date(2024, m, 1) for m in range(1, 6))
    merchants = spark.createDataFrame(
        [("a", dt.date(2024, 1, 5)), ("b", dt.date(2024, 1, 31)), ("c", feb), ("d", dt.date(2024, 4, 2)), ("e", may)], "merchant_id string, signup_date date")
    # The first cohort's refund in month 1 delays its payback to month 2.
    activity = [("a", jan, 0, D(60)), ("b", jan, 1, D(-20)), ("a", jan, 2, D(65)), ("c", feb, 0, D(10)), ("e", may, 3, D(9))]
    activity = spark.createDataFrame(activity, "merchant_id string, cohort_month date, months_since_signup int, net_revenue_usd decimal(24,8)")
    spend = [(jan, D("50.00")), (jan, D("50.00")), (jan, D("-0.01")), (feb, D("10.01")), (mar, D("7.00")), (may, D("-1.00"))]
    spend = spark.createDataFrame(spend, "cohort_month date, spend_usd decimal(14,2)")
    found = sorted(map(tuple, reports.cohort_payback(merchants, activity, spend).collect()))
    assert found == [
        (jan, 2, D("99.99"), D("50.00"), D(105), D("1.05"), 2),
        (feb, 1, D("10.01"), D("10.01"), D(10), D("1.00"), None),  # never pays back
        (mar, 0, D("7.00"), None, D(0), None, None),  # no merchants
        (apr, 1, None, None, D(0), None, None),  # no spend
        (may, 1, D("-1.00"), D("-1.00"), D(9), None, None),  # credits only
    ]
