"""Exact percentiles agree with sorting; approximate ones stay within their bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import nearest_rank
from ledgerline.plans import queries


def _brute(values, p):
    s = sorted(values)
    return s[max(1, math.ceil(p * len(s) / 100)) - 1]


def test_nearest_rank_with_a_hot_group_and_ties(spark):
    rng = np.random.default_rng(7)
    hot = rng.integers(-5 * 10**9, 10**12, 3000).tolist() + [42] * 500
    rows = [("hot", int(v)) for v in hot] + [("g%d" % (i % 5), int(v)) for i, v in enumerate(rng.integers(0, 10**6, 1500))]
    rows += [("single", 7), ("pair", 1), ("pair", 2)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: r for r in nearest_rank(df, ["g"], "v", {"p50": 50, "p90": 90, "p99": 99}).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, values in groups.items():
        assert got[g].rows == len(values)
        for name, p in (("p50", 50), ("p90", 90), ("p99", 99)):
            assert got[g][name] == _brute(values, p), (g, name)


def test_approximate_queries_meet_their_error_bounds(spark, small_dir):
    from ledgerline.plans.pipeline import Pipeline

    p = Pipeline.from_folder(spark, small_dir)
    exact = p.transactions.groupBy(F.to_date("created_at").alias("activity_date")).agg(F.count_distinct("merchant_id").alias("exact"))
    approx = queries.approx_active_merchants_by_day(spark, small_dir)
    joined = approx.join(exact, "activity_date", "full").collect()
    assert all(abs((r.active_merchants or 0) - (r.exact or 0)) <= max(1, 0.05 * (r.exact or 0)) for r in joined)

    charges = p.fct_transactions.filter((F.col("transaction_type") == "charge") & (F.col("transaction_status") != "failed") & F.col("gross_amount_usd").isNotNull())
    groups = {}
    for r in charges.select("merchant_id", F.trunc(F.to_date("created_at"), "month").alias("m"), "gross_amount_usd").collect():
        groups.setdefault((r.merchant_id, r.m), []).append(r.gross_amount_usd)
    for r in queries.approx_ticket_size_quantiles(spark, small_dir).collect():
        values = sorted(groups[(r.merchant_id, r.period_month)])
        n = len(values)
        assert r.charges == n
        for q, v in ((0.5, r.p50_usd), (0.9, r.p90_usd), (0.99, r.p99_usd)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(pos - q * n) for pos in positions) <= max(1, 0.01 * n)


@pytest.mark.parametrize("share", [1])
def test_heavy_hitters_are_exactly_the_merchants_above_the_share(spark, small_dir, share):
    from ledgerline.plans.pipeline import Pipeline

    charges = Pipeline.from_folder(spark, small_dir).transactions.filter(F.col("transaction_type") == "charge")
    counts = {}
    for r in charges.select(F.trunc(F.to_date("created_at"), "month").alias("m"), "merchant_id").collect():
        counts.setdefault(r.m, {}).setdefault(r.merchant_id, 0)
        counts[r.m][r.merchant_id] += 1
    got = {(r.period_month, r.merchant_id): r.estimated_charges for r in queries.approx_heavy_hitter_merchants(spark, small_dir).collect()}
    expected = {
        (m, k): c for m, per in counts.items() for k, c in per.items()
        if k is not None and c * 100 >= sum(per.values()) * share
    }
    assert got == expected
