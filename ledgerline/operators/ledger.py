"""The accounting ledger: build, high-water marks, changed keys, keyed merge.

One entry per settled leg or unsettled transaction, classified into a revenue
category with its FX gain or loss and bad-debt write-off. Incremental refresh
re-derives only transactions that moved past the stored marks and merges
them by ``transaction_id``; rows are never deleted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import FX_AMOUNT, USD, categorize_revenue, fx_gain_loss, recognize_bad_debt
from ledgerline.operators.settlement import latest_dispute
from ledgerline.functions.dates import ntz

LEDGER_COLUMNS = [
    "transaction_id", "merchant_id", "processor_id", "transaction_type", "txn_currency",
    "transaction_at", "settlement_status", "settled_at", "payout_id", "transaction_amount_usd",
    "settled_amount_usd", "dispute_status", "dispute_resolved_at", "revenue_category",
    "fx_gain_loss_usd", "bad_debt_writeoff_usd",
]

# Marks of an empty ledger.
MARK_FLOOR = _dt.datetime(1900, 1, 1)


def classify_entries(settled: DataFrame, disputes: DataFrame) -> DataFrame:
    """Settled transactions with their governing dispute, revenue category, FX gain or loss and write-off.

    ``disputes`` may be staged or enriched disputes; only the latest opened
    per transaction counts. The dispute pick is an aggregation on
    ``transaction_id`` and ``settled`` is already clustered on that key after
    the settlement join, so the left join adds a shuffle only on the small
    dispute side.
    """
    governing = latest_dispute(disputes).select("transaction_id", "dispute_status", "dispute_resolved_at")
    category = categorize_revenue(F.col("transaction_type"), F.col("dispute_status"), F.col("settlement_status"))
    fx = F.when(
        F.col("settlement_status") == "settled", fx_gain_loss(F.col("net_amount_usd"), F.col("settled_amount_usd"))
    ).otherwise(F.lit(0).cast(FX_AMOUNT))
    return (
        settled.join(governing, "transaction_id", "left")
        .withColumns({"revenue_category": category, "fx_gain_loss_usd": fx.cast(FX_AMOUNT)})
        .withColumn("bad_debt_writeoff_usd", recognize_bad_debt(F.col("revenue_category"), F.col("net_amount_usd").cast(USD)))
    )


def build_ledger(settled: DataFrame, disputes: DataFrame) -> DataFrame:
    """Ledger entries from settled transactions and their disputes, as :func:`classify_entries` derives them."""
    renamed = {
        "transaction_at": F.col("created_at"),
        "transaction_amount_usd": F.col("net_amount_usd").cast(USD),
        "settled_amount_usd": F.col("settled_amount_usd").cast(USD),
    }
    return classify_entries(settled, disputes).select(*[renamed.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS])


def high_water_marks(ledger: DataFrame) -> DataFrame:
    """One row: the greatest dispute resolution and the greatest activity time in the ledger."""
    floor = ntz(MARK_FLOOR)
    return ledger.agg(
        F.coalesce(F.max("dispute_resolved_at"), floor).alias("dispute_mark"),
        F.coalesce(F.max(F.coalesce("settled_at", "transaction_at")), floor).alias("activity_mark"),
    )


def changed_keys(settled: DataFrame, enriched_disputes: DataFrame, marks: DataFrame) -> DataFrame:
    """Transactions to re-derive: activity or a dispute strictly after the marks.

    ``marks`` is the one-row output of :func:`high_water_marks`; each mark is
    read as a scalar subquery, evaluated once. ``reason`` is 'activity' when
    an entry moved past the activity mark, else 'dispute'.
    """
    activity_mark = marks.select("activity_mark").scalar()
    dispute_mark = marks.select("dispute_mark").scalar()
    activity = settled.filter(F.coalesce("settled_at", "created_at") > activity_mark).select(
        "transaction_id", F.lit(1).alias("_a")
    )
    disputed = enriched_disputes.filter(F.coalesce("resolved_at", "opened_at") > dispute_mark).select(
        "transaction_id", F.lit(0).alias("_a")
    )
    return (
        activity.unionByName(disputed)
        .groupBy("transaction_id")
        .agg(F.max("_a").alias("_a"))
        .select("transaction_id", F.when(F.col("_a") == 1, "activity").otherwise("dispute").alias("reason"))
    )


def upsert(target: DataFrame, changes: DataFrame, key: str | list[str], replaced: DataFrame | None = None) -> DataFrame:
    """Replace target rows whose key appears in ``changes`` and add the rest; never delete.

    ``replaced`` names the keys to replace instead; those without a row in
    ``changes`` lose theirs.

    Columns new in ``changes`` are added (NULL on untouched rows); columns only
    in ``target`` stay (NULL on changed rows). Output columns follow
    ``changes`` then the target-only ones.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join((changes if replaced is None else replaced).select(*keys).distinct(), keys, "left_anti")
    merged = kept.unionByName(changes, allowMissingColumns=True)
    order = list(changes.columns) + [c for c in target.columns if c not in changes.columns]
    return merged.select(*order)


def refresh_ledger(previous: DataFrame, settled: DataFrame, disputes: DataFrame, enriched: DataFrame) -> DataFrame:
    """Next ledger state: unchanged entries of ``previous`` plus re-derived changed ones.

    Changed keys come from the marks of ``previous``; their entries are
    re-derived from *all* of each key's disputes, not only those past the mark.
    Columns that ``previous`` lacks are added, and columns only it has stay.
    """
    keys = changed_keys(settled, enriched, high_water_marks(previous)).select("transaction_id")
    fresh = build_ledger(
        settled.join(keys, "transaction_id", "left_semi"), disputes.join(keys, "transaction_id", "left_semi")
    )
    return upsert(previous, fresh, "transaction_id")
