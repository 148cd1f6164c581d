"""Settlement and FX enrichment of staged transactions and disputes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import AMOUNT, RATE, cents_to_amount, settlement_status, to_usd

SETTLED_COLUMNS = [
    "transaction_id", "merchant_id", "processor_id", "processor_name", "transaction_type",
    "transaction_status", "txn_currency", "created_at", "gross_amount", "gross_amount_usd",
    "fee_amount", "fee_amount_usd", "net_amount", "net_amount_usd", "settlement_id", "settled_at",
    "settlement_currency", "payout_id", "settlement_status", "settled_amount", "settled_amount_usd",
]

ENRICHED_DISPUTE_COLUMNS = [
    "dispute_id", "transaction_id", "reason", "dispute_status", "dispute_amount", "opened_at",
    "resolved_at", "merchant_id", "processor_id", "settlement_status", "settled_amount_usd",
]


def attach_usd_rate(df: DataFrame, fx: DataFrame, currency: str, at: str, out: str, default=1) -> DataFrame:
    """Add ``out``, the USD rate of ``currency`` on the calendar day of ``at``.

    An exact-day left lookup. A missing rate (USD has none) becomes ``default``
    (1 for conversion, or None to leave it NULL). Staged FX rates hold one row
    per currency and day, so the lookup never multiplies rows. Spark
    broadcasts them by their size, which currencies and calendar days bound.
    """
    rates = fx.select(
        F.col("currency").alias(f"_{out}_cur"),
        F.col("rate_date").alias(f"_{out}_day"),
        F.col("usd_rate").alias(f"_{out}_rate"),
    )
    cond = (F.col(currency) == F.col(f"_{out}_cur")) & (F.to_date(F.col(at)) == F.col(f"_{out}_day"))
    joined = df.join(rates, cond, "left")
    rate: Column = F.col(f"_{out}_rate")
    if default is not None:
        rate = F.coalesce(rate, F.lit(default).cast(RATE))
    return joined.withColumn(out, rate.cast(RATE)).drop(f"_{out}_cur", f"_{out}_day", f"_{out}_rate")


def settle_transactions(
    transactions: DataFrame, settlements: DataFrame, processors: DataFrame, fx: DataFrame,
) -> DataFrame:
    """One row per transaction and settlement leg, with native and USD amounts.

    Transactions of a NULL or unknown processor are dropped (inner lookup of
    the processor register). Legs join by
    ``transaction_id``; a transaction without legs keeps one row with NULL
    settlement columns. Both FX lookups add the rate in place, and Spark
    broadcasts them by their size, so the big sides are shuffled once, by transaction.
    Legs get their rate before that join: where rates are too many to
    broadcast, transactions without a leg would all meet under one empty key.
    """
    procs = processors.select("processor_id", "processor_name")
    txn = transactions.join(procs, "processor_id", "inner")
    fx = fx.select("currency", "rate_date", "usd_rate")
    txn = attach_usd_rate(txn, fx, "currency", "created_at", "_txn_rate")
    legs = settlements.select(
        "transaction_id", "settlement_id", "settled_at", "settlement_currency", "payout_id", "settled_amount_cents"
    )
    legs = attach_usd_rate(legs, fx, "settlement_currency", "settled_at", "_stl_rate")
    joined = txn.join(legs, "transaction_id", "left")
    gross = cents_to_amount(F.col("gross_amount_cents"))
    fee = cents_to_amount(F.col("fee_amount_cents"))
    net = cents_to_amount(F.col("net_amount_cents"))
    settled = cents_to_amount(F.col("settled_amount_cents"))
    rate = F.col("_txn_rate")
    return joined.select(
        "transaction_id",
        "merchant_id",
        "processor_id",
        "processor_name",
        "transaction_type",
        F.col("status").alias("transaction_status"),
        F.col("currency").alias("txn_currency"),
        "created_at",
        gross.alias("gross_amount"),
        to_usd(gross, rate).alias("gross_amount_usd"),
        fee.alias("fee_amount"),
        to_usd(fee, rate).alias("fee_amount_usd"),
        net.alias("net_amount"),
        to_usd(net, rate).alias("net_amount_usd"),
        "settlement_id",
        "settled_at",
        "settlement_currency",
        "payout_id",
        settlement_status(F.col("settlement_id")).alias("settlement_status"),
        settled.alias("settled_amount"),
        to_usd(settled, F.col("_stl_rate")).alias("settled_amount_usd"),
    )


def enrich_disputes(disputes: DataFrame, settled: DataFrame) -> DataFrame:
    """Each staged dispute with the merchant, processor and settlement facts of its transaction.

    Disputes of transactions absent from ``settled`` drop; a transaction with
    two legs gives two rows per dispute.
    """
    facts = settled.select("transaction_id", "merchant_id", "processor_id", "settlement_status", "settled_amount_usd")
    return disputes.join(facts, "transaction_id", "inner").select(
        "dispute_id",
        "transaction_id",
        "reason",
        F.col("status").alias("dispute_status"),
        cents_to_amount(F.col("amount_cents")).cast(AMOUNT).alias("dispute_amount"),
        "opened_at",
        "resolved_at",
        "merchant_id",
        "processor_id",
        "settlement_status",
        "settled_amount_usd",
    )


def latest_dispute(disputes: DataFrame) -> DataFrame:
    """The governing dispute per transaction: latest opened, ties to the greatest dispute_id.

    Accepts staged disputes (``status``) or enriched ones (``dispute_status``);
    repeated rows of one dispute count once because the pick is a max.
    """
    status = "dispute_status" if "dispute_status" in disputes.columns else "status"
    best = F.max(F.struct("opened_at", "dispute_id", F.col(status).alias("s"), "resolved_at")).alias("_d")
    return disputes.groupBy("transaction_id").agg(best).select(
        "transaction_id",
        F.col("_d.dispute_id").alias("dispute_id"),
        F.col("_d.s").alias("dispute_status"),
        F.col("_d.opened_at").alias("dispute_opened_at"),
        F.col("_d.resolved_at").alias("dispute_resolved_at"),
    )
