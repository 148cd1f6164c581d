"""The standard check suite over the staged and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import REVENUE_CATEGORIES
from ledgerline.operators import quality
from ledgerline.operators.quality import Check
from ledgerline.operators.staging import DISPUTE_STATUSES, MERCHANT_STATUSES, TRANSACTION_STATUSES, TRANSACTION_TYPES

# Tables and the key column that must be unique and present in each.
KEYED_TABLES = [
    ("stage_merchants", "merchant_id"),
    ("processors", "processor_id"),
    ("stage_transactions", "transaction_id"),
    ("stage_settlements", "settlement_id"),
    ("stage_disputes", "dispute_id"),
    ("dim_merchant", "merchant_id"),
    ("dim_processor", "processor_id"),
    ("dim_date", "date_day"),
    ("build_ledger", "transaction_id"),
    ("fct_transactions", "transaction_id"),
    ("fct_disputes", "dispute_id"),
    ("merchant_metrics", "merchant_id"),
]

# Tables the suite reads.
SUITE_TABLES = sorted({t for t, _ in KEYED_TABLES} | {"stage_fx_rates", "revenue_by_merchant_month"})


def standard_checks(tables: dict[str, DataFrame]) -> list[Check]:
    """Declared checks on keys, codes, references and ranges, plus the two finance checks."""
    checks: list[Check] = []
    for table, col in KEYED_TABLES:
        checks.append(Check("unique", table, (col,)))
        checks.append(Check("not_null", table, (col,)))
    checks += [
        Check("not_null", "stage_fx_rates", ("currency",)),
        Check("not_null", "stage_fx_rates", ("rate_date",)),
        Check("accepted_values", "stage_merchants", ("status",), MERCHANT_STATUSES),
        Check("accepted_values", "stage_transactions", ("transaction_type",), TRANSACTION_TYPES),
        Check("accepted_values", "stage_transactions", ("status",), TRANSACTION_STATUSES),
        Check("accepted_values", "stage_disputes", ("status",), DISPUTE_STATUSES),
        Check("accepted_values", "build_ledger", ("revenue_category",), REVENUE_CATEGORIES),
        Check("relationships", "stage_transactions", ("merchant_id",), parent="stage_merchants", parent_column="merchant_id"),
        Check("relationships", "revenue_by_merchant_month", ("merchant_id",), parent="stage_merchants", parent_column="merchant_id"),
        Check("relationships", "stage_transactions", ("processor_id",), parent="processors", parent_column="processor_id"),
        Check("relationships", "stage_settlements", ("transaction_id",), parent="stage_transactions", parent_column="transaction_id"),
        Check("relationships", "stage_disputes", ("transaction_id",), parent="stage_transactions", parent_column="transaction_id"),
        Check("range", "build_ledger", ("bad_debt_writeoff_usd",), min_value=0),
        Check("range", "revenue_by_merchant_month", ("gmv",), min_value=0),
        Check("range", "revenue_by_merchant_month", ("take_rate",), min_value=0, max_value=1),
        Check("unique_combination", "revenue_by_merchant_month", ("merchant_id", "period_month")),
        Check(
            "dispute_amounts", "fct_disputes", ("dispute_amount",),
            custom=quality.check_dispute_amounts(tables["fct_disputes"], tables["fct_transactions"]),
        ),
        Check(
            "reconcile", "build_ledger", ("settled_amount_usd",),
            custom=quality.reconcile_settlements(tables["stage_settlements"], tables["stage_fx_rates"], tables["build_ledger"])
            .select(F.when(F.col("passed"), 0).otherwise(1).cast("bigint").alias("failures")),
        ),
    ]
    return checks


def run_standard_suite(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.run_suite(tables, standard_checks(tables))
