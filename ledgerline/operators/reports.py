"""Monthly finance marts: revenue per merchant-month, merchant activity and lifetime value.

Each source is aggregated to merchant-month before anything is joined, so
joins run on small aggregates and a merchant holding a large share of rows
is absorbed by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions import FX_AMOUNT, USD, month_start, months_between_boundaries, round_ratio

# Placeholder customer acquisition cost in USD for the LTV to CAC ratio.
ASSUMED_CAC_USD = 150

REVENUE_COLUMNS = [
    "merchant_id", "period_month", "gmv", "refunds_usd", "bad_debt_writeoff_usd", "fx_gain_loss_usd",
    "processor_cost_usd", "charge_count", "disputed_transaction_count", "net_revenue_usd",
    "gross_profit_usd", "take_rate", "contribution_margin_pct", "chargeback_rate",
]


def _good_charge():
    return (F.col("transaction_type") == "charge") & (F.col("transaction_status") != "failed")


def _transaction_sums() -> list:
    zero = F.lit(0).cast(USD)
    good = _good_charge()
    refund = F.col("transaction_type") == "refund"
    return [
        F.sum(F.when(good, F.col("gross_amount_usd")).otherwise(zero)).cast(USD).alias("gmv"),
        F.sum(F.when(refund, F.col("gross_amount_usd")).otherwise(zero)).cast(USD).alias("refunds_usd"),
        F.sum(F.when(good, F.col("fee_amount_usd")).otherwise(zero)).cast(USD).alias("processor_cost_usd"),
        F.count_if(F.col("transaction_type") == "charge").alias("charge_count"),
    ]


def _ledger_sums() -> list:
    return [
        F.sum("bad_debt_writeoff_usd").cast(USD).alias("bad_debt_writeoff_usd"),
        F.sum("fx_gain_loss_usd").cast(FX_AMOUNT).alias("fx_gain_loss_usd"),
    ]


def monthly_transactions(fct_txn: DataFrame) -> DataFrame:
    """GMV, refunds, processor cost and charge count per merchant and created month.

    Rows outside a measure's condition add 0; failed charges count in
    ``charge_count`` but not in GMV; every settlement row counts.
    """
    return fct_txn.groupBy("merchant_id", month_start("created_at").alias("period_month")).agg(*_transaction_sums())


def monthly_ledger(ledger: DataFrame) -> DataFrame:
    """Bad debt and FX gain or loss per merchant and the transaction's month."""
    return ledger.groupBy("merchant_id", month_start("transaction_at").alias("period_month")).agg(*_ledger_sums())


def monthly_entries(entries: DataFrame) -> DataFrame:
    """The sums of :func:`monthly_transactions` and :func:`monthly_ledger` in one pass over classified entries.

    Write-offs and FX results belong to known merchants and months only.
    """
    sums = entries.groupBy("merchant_id", month_start("created_at").alias("period_month")).agg(*_transaction_sums(), *_ledger_sums())
    known = F.col("merchant_id").isNotNull() & F.col("period_month").isNotNull()
    return sums.withColumns({c: F.when(known, F.col(c)) for c in ("bad_debt_writeoff_usd", "fx_gain_loss_usd")})


def monthly_disputes(fct_dsp: DataFrame) -> DataFrame:
    """Dispute rows per merchant and the month each dispute opened, any status."""
    return (
        fct_dsp.withColumn("period_month", month_start("opened_at"))
        .groupBy("merchant_id", "period_month")
        .agg(F.count(F.lit(1)).alias("disputed_transaction_count"))
    )


def revenue_by_merchant_month(txn_monthly: DataFrame, ledger_monthly: DataFrame, dispute_monthly: DataFrame) -> DataFrame:
    """Monthly profit and loss per merchant, driven by transaction months.

    Ledger and dispute aggregates attach on equal non-NULL merchant and month;
    a missing match is 0. Ratios are exact quotients rounded half away from
    zero to 4 places, NULL when the divisor is not positive.
    """
    return monthly_profit(txn_monthly.join(ledger_monthly, ["merchant_id", "period_month"], "left"), dispute_monthly)


def monthly_profit(entries_monthly: DataFrame, dispute_monthly: DataFrame) -> DataFrame:
    """:func:`revenue_by_merchant_month` where transaction and ledger sums are already together."""
    joined = entries_monthly.join(dispute_monthly, ["merchant_id", "period_month"], "left")
    bad_debt = F.coalesce(F.col("bad_debt_writeoff_usd"), F.lit(0).cast(USD)).cast(USD)
    fx = F.coalesce(F.col("fx_gain_loss_usd"), F.lit(0).cast(FX_AMOUNT)).cast(FX_AMOUNT)
    disputes = F.coalesce(F.col("disputed_transaction_count"), F.lit(0)).cast("bigint")
    out = joined.select(
        "merchant_id", "period_month", "gmv", "refunds_usd", bad_debt.alias("bad_debt_writeoff_usd"),
        fx.alias("fx_gain_loss_usd"), "processor_cost_usd", "charge_count",
        disputes.alias("disputed_transaction_count"),
    )
    out = out.withColumn(
        "net_revenue_usd", (F.col("gmv") + F.col("refunds_usd") - F.col("bad_debt_writeoff_usd")).cast(USD)
    ).withColumn("gross_profit_usd", (F.col("net_revenue_usd") - F.col("processor_cost_usd")).cast(USD))
    return out.select(
        *REVENUE_COLUMNS[:11],
        F.when(F.col("gmv") > 0, round_ratio(F.col("processor_cost_usd"), F.col("gmv"), 4)).alias("take_rate"),
        F.when(
            F.col("net_revenue_usd") > 0, round_ratio(F.col("gross_profit_usd"), F.col("net_revenue_usd"), 4)
        ).alias("contribution_margin_pct"),
        F.when(
            F.col("charge_count") > 0,
            round_ratio(F.col("disputed_transaction_count"), F.col("charge_count"), 4, num_scale=0, den_scale=0),
        ).alias("chargeback_rate"),
    )


def merchant_activity(staged_merchants: DataFrame, revenue: DataFrame) -> DataFrame:
    """Each revenue merchant-month of a registered merchant with its signup cohort and age."""
    cohort = staged_merchants.select("merchant_id", month_start("signup_date").alias("cohort_month"))
    joined = revenue.select("merchant_id", "period_month", "gmv", "net_revenue_usd").join(cohort, "merchant_id", "inner")
    return joined.select(
        "merchant_id",
        "cohort_month",
        "period_month",
        months_between_boundaries(F.col("cohort_month"), F.col("period_month")).cast("int").alias("months_since_signup"),
        "gmv",
        "net_revenue_usd",
    )


def cac_from_spend(staged_merchants: DataFrame, spend: DataFrame) -> DataFrame:
    """Acquisition cost per merchant: each signup month's spend over the merchants it acquired.

    ``spend`` holds ``cohort_month`` and ``spend_usd``; the result holds
    ``merchant_id`` and ``cac_usd`` (NULL for cohorts without spend).
    """
    cohorts = staged_merchants.select("merchant_id", month_start("signup_date").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("_n"))
    per = spend.groupBy("cohort_month").agg(F.sum("spend_usd").alias("_spend")).join(sizes, "cohort_month")
    per = per.select("cohort_month", round_ratio(F.col("_spend"), F.col("_n"), 2, out_precision=24, num_scale=8, den_scale=0).alias("cac_usd"))
    return cohorts.join(per, "cohort_month", "left").select("merchant_id", "cac_usd")


def cohort_payback(staged_merchants: DataFrame, activity: DataFrame, spend: DataFrame) -> DataFrame:
    """Acquisition cost, lifetime value and payback time of each signup month.

    ``spend`` holds bookings: all rows of a month add up, equal ones too.
    ``payback_months`` is the first month since signup by which the cohort's
    running net revenue reaches its spend; NULL if it never does. It and the
    ratio are NULL for months without merchants or without positive spend.
    """
    sizes = staged_merchants.groupBy(month_start("signup_date").alias("cohort_month")).agg(F.count(F.lit(1)).alias("merchants"))
    booked = spend.groupBy(month_start("cohort_month").alias("cohort_month")).agg(F.sum("spend_usd").cast(FX_AMOUNT).alias("spend_usd"))
    monthly = activity.groupBy("cohort_month", "months_since_signup").agg(F.sum("net_revenue_usd").cast(USD).alias("_net"))
    # At most one row for each month of the calendar in a window.
    so_far = Window.partitionBy("cohort_month").orderBy("months_since_signup").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = monthly.withColumn("_total", F.sum("_net").over(so_far)).join(booked, "cohort_month", "left")
    earned = running.groupBy("cohort_month").agg(
        F.sum("_net").cast(USD).alias("_earned"),
        F.min(F.when(F.col("_total") >= F.col("spend_usd"), F.col("months_since_signup"))).alias("_payback"))
    cohorts = sizes.join(booked, "cohort_month", "full").join(earned, "cohort_month", "left")
    merchants, lifetime = F.coalesce("merchants", F.lit(0)).cast("bigint"), F.coalesce("_earned", F.lit(0)).cast(USD)
    valid = (F.col("spend_usd") > 0) & (merchants > 0)
    return cohorts.select(
        "cohort_month", merchants.alias("merchants"), "spend_usd",
        round_ratio(F.col("spend_usd"), merchants, 2, out_precision=24, num_scale=2, den_scale=0).alias("cac_usd"),
        lifetime.alias("lifetime_net_revenue_usd"),
        F.when(valid, round_ratio(lifetime, F.col("spend_usd"), 2, out_precision=24, den_scale=2)).alias("ltv_to_cac_ratio"),
        F.when(valid, F.col("_payback")).cast("int").alias("payback_months"))


def merchant_metrics_with_cac(staged_merchants: DataFrame, activity: DataFrame, cac: DataFrame) -> DataFrame:
    """:func:`merchant_metrics` with a per-merchant acquisition cost instead of the placeholder."""
    base = merchant_metrics(staged_merchants, activity).drop("assumed_cac_usd", "ltv_to_cac_ratio_placeholder")
    joined = base.join(cac, "merchant_id", "left")
    ratio = F.when(
        F.col("cac_usd") > 0,
        round_ratio(F.col("lifetime_net_revenue_usd"), F.col("cac_usd"), 2, out_precision=24, num_scale=8, den_scale=2),
    )
    return joined.withColumn("ltv_to_cac_ratio", ratio)


def merchant_metrics(staged_merchants: DataFrame, activity: DataFrame, assumed_cac_usd: int = ASSUMED_CAC_USD) -> DataFrame:
    """Per merchant, idle ones included: cohort, activity span, lifetime net revenue, LTV/CAC."""
    lifetime = activity.groupBy("merchant_id").agg(
        F.min("cohort_month").alias("cohort_month"),
        F.count_distinct("period_month").alias("active_months"),
        F.max("period_month").alias("last_active_month"),
        F.sum("net_revenue_usd").cast(USD).alias("lifetime_net_revenue_usd"),
    )
    base = staged_merchants.select("merchant_id", "merchant_name", "category", "status")
    joined = base.join(lifetime, "merchant_id", "left")
    lifetime_usd = F.coalesce(F.col("lifetime_net_revenue_usd"), F.lit(0).cast(USD)).cast(USD)
    cac = F.lit(assumed_cac_usd)
    ratio = (
        round_ratio(lifetime_usd, cac, 2, out_precision=24, den_scale=0)
        if assumed_cac_usd > 0
        else F.lit(None).cast(DecimalType(24, 2))
    )
    return joined.select(
        "merchant_id", "merchant_name", "category", "status", "cohort_month", "active_months",
        "last_active_month", lifetime_usd.alias("lifetime_net_revenue_usd"),
        cac.cast("int").alias("assumed_cac_usd"), ratio.alias("ltv_to_cac_ratio_placeholder"),
    )


def cohort_retention(staged_merchants: DataFrame, activity: DataFrame) -> DataFrame:
    """Share of each signup cohort active in each month since signup (age 0 and later)."""
    sizes = (
        staged_merchants.withColumn("cohort_month", month_start("signup_date"))
        .groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    active = (
        activity.filter(F.col("months_since_signup") >= 0)
        .groupBy("cohort_month", "months_since_signup")
        .agg(F.count_distinct("merchant_id").alias("active_merchants"))
    )
    joined = active.join(sizes, "cohort_month", "left")
    return joined.select(
        "cohort_month",
        "months_since_signup",
        "active_merchants",
        "cohort_size",
        round_ratio(F.col("active_merchants"), F.col("cohort_size"), 4, num_scale=0, den_scale=0).alias("retention"),
    )


def cohort_revenue(activity: DataFrame) -> DataFrame:
    """Net revenue of each signup cohort by month since signup, with its running total.

    The running total is a window over one cohort's months (bounded by the
    calendar), computed after aggregation.
    """
    per = (
        activity.filter(F.col("months_since_signup") >= 0)
        .groupBy("cohort_month", "months_since_signup")
        .agg(F.count_distinct("merchant_id").alias("active_merchants"), F.sum("net_revenue_usd").cast(USD).alias("net_revenue_usd"))
    )
    w = Window.partitionBy("cohort_month").orderBy("months_since_signup").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("cumulative_net_revenue_usd", F.sum("net_revenue_usd").over(w).cast(USD))


def top_merchants_by_gmv(txn_monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the largest GMV per month and their share of the month.

    The rank runs over the merchant-month aggregate; Spark applies the
    per-month limit before the window's shuffle as well as after it.
    """
    totals = txn_monthly.groupBy("period_month").agg(F.sum("gmv").alias("_month_gmv"))
    w = Window.partitionBy("period_month").orderBy(F.desc_nulls_last("gmv"), F.asc("merchant_id"))
    ranked = (
        txn_monthly.filter(F.col("merchant_id").isNotNull())
        .withColumn("gmv_rank", F.row_number().over(w))
        .filter(F.col("gmv_rank") <= k)
    )
    joined = ranked.join(totals, "period_month", "left")
    share = F.when(
        F.col("_month_gmv") > 0, round_ratio(F.col("gmv"), F.col("_month_gmv").cast(USD), 6, out_precision=12)
    )
    return joined.select(
        "period_month", F.col("gmv_rank").cast("int"), "merchant_id", F.col("gmv").cast(USD), share.alias("gmv_share")
    )
