"""Accounting policy expressed as columns: revenue category, bad debt, settlement outcome."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.money import USD

# The five revenue categories, in the order their rules are tried.
REVENUE_CATEGORIES = (
    "bad_debt_writeoff",
    "pending_dispute_hold",
    "revenue_reversal",
    "gross_revenue",
    "unrecognized",
)


def settlement_status(settlement_id: Column) -> Column:
    """'settled' when a settlement leg matched, else 'unsettled'."""
    return F.when(settlement_id.isNotNull(), F.lit("settled")).otherwise(F.lit("unsettled"))


def categorize_revenue(transaction_type: Column, dispute_status: Column, settlement: Column) -> Column:
    """First matching rule wins; the transaction's own status is not consulted.

    1. dispute lost and settled      -> bad_debt_writeoff
    2. dispute open                  -> pending_dispute_hold
    3. refund, settled or not        -> revenue_reversal
    4. charge and settled            -> gross_revenue
    5. anything else                 -> unrecognized
    """
    settled = settlement == F.lit("settled")
    return (
        F.when((dispute_status == "lost") & settled, F.lit("bad_debt_writeoff"))
        .when(dispute_status == "open", F.lit("pending_dispute_hold"))
        .when(transaction_type == "refund", F.lit("revenue_reversal"))
        .when((transaction_type == "charge") & settled, F.lit("gross_revenue"))
        .otherwise(F.lit("unrecognized"))
    )


def recognize_bad_debt(category: Column, net_usd: Column) -> Column:
    """The absolute net USD amount of a write-off entry, 0 for every other entry."""
    return F.when(category == "bad_debt_writeoff", F.abs(net_usd)).otherwise(F.lit(0)).cast(USD)
