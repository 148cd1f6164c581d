"""Landing of the raw feeds: latest delivery per key, normalized codes, quarantine.

Every feed is append-only and may re-deliver a record. Staging keeps, per key,
the delivery with the greatest ``loaded_at``; exact re-deliveries count once.
Records whose codes fall outside the accepted lists are not dropped silently:
they go to the quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import mask_pii, normalize_code, normalize_currency
from ledgerline.operators.common import latest_per_key

TRANSACTION_TYPES = ("charge", "refund")
TRANSACTION_STATUSES = ("captured", "refunded", "disputed", "failed")
DISPUTE_STATUSES = ("open", "won", "lost")
MERCHANT_STATUSES = ("active", "suspended", "churned")

STAGED_TRANSACTION_COLUMNS = [
    "transaction_id", "merchant_id", "processor_id", "transaction_type", "gross_amount_cents",
    "currency", "fee_amount_cents", "net_amount_cents", "status", "created_at", "loaded_at",
]
STAGED_DISPUTE_COLUMNS = [
    "dispute_id", "transaction_id", "reason", "status", "amount_cents", "opened_at",
    "resolved_at", "loaded_at",
]
STAGED_MERCHANT_COLUMNS = [
    "merchant_id", "merchant_name", "merchant_email_masked", "category", "country",
    "signup_date", "status", "source_last_modified",
]


def _in(col, values):
    """Membership that treats NULL as not a member."""
    return F.coalesce(col.isin(*values), F.lit(False))


def land_transactions(raw: DataFrame) -> DataFrame:
    """Latest delivery per transaction, normalized, with ``reject_reason`` (NULL when valid)."""
    latest = latest_per_key(raw, ["transaction_id"], ["loaded_at"])
    typ = normalize_code(F.col("transaction_type"))
    status = normalize_code(F.col("status"))
    landed = latest.select(
        "transaction_id",
        "merchant_id",
        "processor_id",
        typ.alias("transaction_type"),
        "gross_amount_cents",
        normalize_currency(F.col("currency")).alias("currency"),
        "fee_amount_cents",
        (F.col("gross_amount_cents") - F.col("fee_amount_cents")).alias("net_amount_cents"),
        status.alias("status"),
        "created_at",
        "loaded_at",
    )
    reason = (
        F.when(~_in(F.col("transaction_type"), TRANSACTION_TYPES), F.lit("bad_transaction_type"))
        .when(~_in(F.col("status"), TRANSACTION_STATUSES), F.lit("bad_status"))
    )
    return landed.withColumn("reject_reason", reason)


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Valid staged transactions, one row per transaction_id."""
    return land_transactions(raw).filter(F.col("reject_reason").isNull()).select(*STAGED_TRANSACTION_COLUMNS)


def land_disputes(raw: DataFrame) -> DataFrame:
    """Current state of each dispute (latest delivery), normalized, with ``reject_reason``."""
    latest = latest_per_key(raw, ["dispute_id"], ["loaded_at"])
    reason = normalize_code(F.col("reason"))
    landed = latest.select(
        "dispute_id",
        "transaction_id",
        F.when(reason == "", F.lit(None).cast("string")).otherwise(reason).alias("reason"),
        normalize_code(F.col("status")).alias("status"),
        "amount_cents",
        "opened_at",
        "resolved_at",
        "loaded_at",
    )
    return landed.withColumn(
        "reject_reason", F.when(~_in(F.col("status"), DISPUTE_STATUSES), F.lit("bad_status"))
    )


def stage_disputes(raw: DataFrame) -> DataFrame:
    """Valid staged disputes, one row per dispute_id; disputes of unknown transactions stay."""
    return land_disputes(raw).filter(F.col("reject_reason").isNull()).select(*STAGED_DISPUTE_COLUMNS)


def quarantine(landed_transactions: DataFrame, landed_disputes: DataFrame) -> DataFrame:
    """Rejected records of both feeds with the reason, so nothing is dropped silently."""
    txn = landed_transactions.filter(F.col("reject_reason").isNotNull()).select(
        F.lit("payment_transactions").alias("source_table"),
        F.col("transaction_id").alias("record_id"),
        "loaded_at",
        F.col("reject_reason").alias("reason"),
    )
    dsp = landed_disputes.filter(F.col("reject_reason").isNotNull()).select(
        F.lit("disputes").alias("source_table"),
        F.col("dispute_id").alias("record_id"),
        "loaded_at",
        F.col("reject_reason").alias("reason"),
    )
    return txn.unionByName(dsp)


def stage_settlements(raw: DataFrame) -> DataFrame:
    """One row per settlement leg, re-deliveries collapsed, currency upper-cased.

    Grouping by ``(transaction_id, settlement_id)`` instead of the leg id alone
    gives the same rows (copies of a leg share its transaction). Re-deliveries
    collapse in partial aggregation before the shuffle, so a key delivered
    many times never reaches one task whole.
    """
    latest = latest_per_key(raw, ["transaction_id", "settlement_id"], ["loaded_at"])
    return latest.select(
        "settlement_id",
        "transaction_id",
        "settled_amount_cents",
        normalize_currency(F.col("settlement_currency")).alias("settlement_currency"),
        "fx_rate_applied",
        "settled_at",
        "payout_id",
        "loaded_at",
    )


def stage_fx_rates(raw: DataFrame) -> DataFrame:
    """One rate per currency and day: the latest published wins, then the larger rate."""
    norm = raw.select(
        normalize_currency(F.col("currency")).alias("currency"), "rate_date", "published_at", "usd_rate"
    )
    best = F.max(F.struct("published_at", "usd_rate")).alias("_best")
    return norm.groupBy("currency", "rate_date").agg(best).select(
        "currency", "rate_date", F.col("_best.usd_rate").alias("usd_rate")
    )


def stage_merchants(raw: DataFrame) -> DataFrame:
    """The merchant register with the e-mail masked and status normalized.

    The raw e-mail column does not survive this step.
    """
    return raw.select(
        "merchant_id",
        "merchant_name",
        mask_pii(F.col("merchant_email")).alias("merchant_email_masked"),
        "category",
        "country",
        "signup_date",
        normalize_code(F.col("status")).alias("status"),
        "source_last_modified",
    )


def stage_processors(raw: DataFrame) -> DataFrame:
    """The processor register, four columns."""
    return raw.select("processor_id", "processor_name", "settlement_currency", "payout_delay_days")
