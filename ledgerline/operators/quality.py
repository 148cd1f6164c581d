"""Data-quality checks and finance reconciliations.

Each check returns the offending rows; an empty result means it passes. NULL
passes every kind of check except ``not_null``. :func:`run_suite` evaluates a
whole suite as one Spark job: row-level predicates on one table share a
single aggregation, and every check is counted even when others fail.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions import FX_AMOUNT, USD, cents_to_amount
from ledgerline.operators.settlement import attach_usd_rate

# Tolerance of the settled-USD reconciliation, in USD.
RECONCILE_TOLERANCE = "0.01"


# -- generic checks (violating rows) -------------------------------------------

def check_unique(df: DataFrame, *cols: str) -> DataFrame:
    """Non-NULL values (or combinations) that occur more than once, with their count."""
    present = None
    for c in cols:
        p = F.col(c).isNotNull()
        present = p if present is None else present & p
    return df.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1")


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def accepted_values_violation(col: str, values) -> Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(*values)


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    return df.filter(accepted_values_violation(col, values))


def range_violation(col: str, min_value=None, max_value=None, inclusive: bool = True) -> Column:
    c = F.col(col)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < F.lit(min_value)) if inclusive else (c <= F.lit(min_value)))
    if max_value is not None:
        bad = bad | ((c > F.lit(max_value)) if inclusive else (c >= F.lit(max_value)))
    return c.isNotNull() & bad


def check_range(df: DataFrame, col: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    return df.filter(range_violation(col, min_value, max_value, inclusive))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no exactly equal parent key."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return child.filter(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


# -- finance checks -------------------------------------------------------------

def check_dispute_amounts(fct_dsp: DataFrame, fct_txn: DataFrame) -> DataFrame:
    """Disputes claiming more than the transaction's gross USD plus a cent (native vs USD, as stored)."""
    t = fct_txn.select("transaction_id", F.col("gross_amount_usd").alias("transaction_gross_amount"))
    joined = fct_dsp.select("dispute_id", "transaction_id", "dispute_amount").join(t, "transaction_id")
    return joined.filter(
        F.col("dispute_amount") > F.abs(F.col("transaction_gross_amount")) + F.lit(0.01).cast(DecimalType(3, 2))
    ).select("dispute_id", "transaction_id", "dispute_amount", "transaction_gross_amount")


def check_dispute_amounts_usd(fct_dsp: DataFrame, settled: DataFrame, fx: DataFrame) -> DataFrame:
    """Disputes exceeding the transaction once the dispute is converted at the transaction's rate."""
    t = attach_usd_rate(
        settled.select("transaction_id", "txn_currency", "created_at", "gross_amount_usd"),
        fx, "txn_currency", "created_at", "_rate",
    )
    joined = fct_dsp.select("dispute_id", "transaction_id", "dispute_amount").join(t, "transaction_id")
    usd = (F.col("dispute_amount") * F.col("_rate")).cast(USD)
    return (
        joined.withColumn("dispute_amount_usd", usd)
        .filter(F.col("dispute_amount_usd") > F.abs(F.col("gross_amount_usd")) + F.lit(0.01).cast(DecimalType(3, 2)))
        .select("dispute_id", "transaction_id", "dispute_amount_usd", "gross_amount_usd")
    )


def _settled_usd_from_source(settlements: DataFrame, fx: DataFrame) -> DataFrame:
    """Settled USD recomputed from staged legs, independently of the ledger's conversion."""
    with_rate = attach_usd_rate(settlements, fx, "settlement_currency", "settled_at", "_rate")
    return with_rate.withColumn(
        "_usd", (cents_to_amount(F.col("settled_amount_cents")) * F.col("_rate")).cast(USD)
    )


def reconcile_settlements(settlements: DataFrame, fx: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row comparing total settled USD from source legs with the ledger's, within a cent.

    Both totals come from one aggregation over a tagged union, so no join of
    the two sides is needed. A NULL total counts as 0.
    """
    src = _settled_usd_from_source(settlements, fx).select(F.lit(True).alias("_src"), F.col("_usd"))
    led = ledger.filter(F.col("settlement_status") == "settled").select(
        F.lit(False).alias("_src"), F.col("settled_amount_usd").alias("_usd")
    )
    zero = F.lit(0).cast(FX_AMOUNT)
    totals = src.unionByName(led).agg(
        F.coalesce(F.round(F.sum(F.when(F.col("_src"), F.col("_usd"))), 2).cast(FX_AMOUNT), zero).alias("source_settled_usd"),
        F.coalesce(F.round(F.sum(F.when(~F.col("_src"), F.col("_usd"))), 2).cast(FX_AMOUNT), zero).alias("ledger_settled_usd"),
    )
    diff = F.abs(F.col("source_settled_usd") - F.col("ledger_settled_usd")).cast(FX_AMOUNT)
    return totals.select(
        "source_settled_usd", "ledger_settled_usd", diff.alias("diff_usd"),
        (diff <= F.lit(RECONCILE_TOLERANCE).cast(DecimalType(3, 2))).alias("passed"),
    )


def reconcile_by_payout(settlements: DataFrame, fx: DataFrame, ledger: DataFrame) -> DataFrame:
    """Settled USD per payout on both sides; a payout on one side only gets 0 on the other."""
    src = _settled_usd_from_source(settlements, fx).select("payout_id", F.lit(True).alias("_src"), F.col("_usd"))
    led = ledger.filter(F.col("settlement_status") == "settled").select(
        "payout_id", F.lit(False).alias("_src"), F.col("settled_amount_usd").alias("_usd")
    )
    zero = F.lit(0).cast(FX_AMOUNT)
    sums = src.unionByName(led).groupBy("payout_id").agg(
        F.coalesce(F.round(F.sum(F.when(F.col("_src"), F.col("_usd"))), 2).cast(FX_AMOUNT), zero).alias("source_usd"),
        F.coalesce(F.round(F.sum(F.when(~F.col("_src"), F.col("_usd"))), 2).cast(FX_AMOUNT), zero).alias("ledger_usd"),
    )
    diff = (F.col("source_usd") - F.col("ledger_usd")).cast(FX_AMOUNT)
    return sums.select(
        "payout_id", "source_usd", "ledger_usd", diff.alias("diff_usd"),
        (F.abs(diff) <= F.lit(RECONCILE_TOLERANCE).cast(DecimalType(3, 2))).alias("matched"),
    )


def check_settlement_legs(settlements: DataFrame) -> DataFrame:
    """Transactions with two or more settlement legs."""
    return (
        settlements.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.sum("settled_amount_cents").cast("bigint").alias("total_settled_cents"),
            F.count_distinct("settlement_currency").alias("currencies"),
        )
        .filter(F.col("legs") >= 2)
    )


def check_fx_coverage(transactions: DataFrame, settlements: DataFrame, fx: DataFrame) -> DataFrame:
    """Non-USD amounts that would be converted at the default rate because no rate exists."""
    rates = fx.select(F.col("currency").alias("_c"), F.col("rate_date").alias("_d"))
    t = transactions.filter(F.col("currency").isNotNull() & (F.col("currency") != "USD")).select(
        F.lit("payment_transactions").alias("source_table"), F.col("transaction_id").alias("record_id"),
        "currency", F.to_date("created_at").alias("rate_date"),
    )
    s = settlements.filter(F.col("settlement_currency").isNotNull() & (F.col("settlement_currency") != "USD")).select(
        F.lit("settlements").alias("source_table"), F.col("settlement_id").alias("record_id"),
        F.col("settlement_currency").alias("currency"), F.to_date("settled_at").alias("rate_date"),
    )
    cond = (F.col("currency") == F.col("_c")) & (F.col("rate_date") == F.col("_d"))
    return t.join(rates, cond, "left_anti").unionByName(s.join(rates, cond, "left_anti"))


def check_orphans(transactions: DataFrame, settlements: DataFrame, disputes: DataFrame, merchants: DataFrame, processors: DataFrame) -> DataFrame:
    """Staged records whose reference has no exactly equal parent key."""
    def orphans(name, child, child_key, ref, parent, parent_key):
        return check_relationship(child, ref, parent, parent_key).select(
            F.lit(name).alias("relationship"), F.col(child_key).alias("child_id"), F.col(ref).alias("missing_key")
        )

    return (
        orphans("transaction_merchant", transactions, "transaction_id", "merchant_id", merchants, "merchant_id")
        .unionByName(orphans("transaction_processor", transactions, "transaction_id", "processor_id", processors, "processor_id"))
        .unionByName(orphans("settlement_transaction", settlements, "settlement_id", "transaction_id", transactions, "transaction_id"))
        .unionByName(orphans("dispute_transaction", disputes, "dispute_id", "transaction_id", transactions, "transaction_id"))
    )


def check_merchant_status(merchants: DataFrame, accepted=("active", "suspended", "churned")) -> DataFrame:
    return check_accepted_values(merchants, "status", accepted).select("merchant_id", "status")


# -- suites ---------------------------------------------------------------------

@dataclass(frozen=True)
class Check:
    """One named check: ``kind`` is unique, not_null, accepted_values, relationships,
    range, unique_combination, or a custom kind given as violating rows."""

    kind: str
    table: str
    columns: tuple[str, ...]
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None
    min_value: object = None
    max_value: object = None
    custom: object = None

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.table}.{','.join(self.columns)}"


def _row_predicate(check: Check) -> Column | None:
    col = check.columns[0]
    if check.kind == "not_null":
        return F.col(col).isNull()
    if check.kind == "accepted_values":
        return accepted_values_violation(col, check.values)
    if check.kind == "range":
        return range_violation(col, check.min_value, check.max_value)
    return None


def run_suite(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Failure count per check: ``check_name``, ``table_name``, ``failures``.

    For unique checks the count is of distinct values occurring more than
    once; for the others, of offending rows. Custom checks give a DataFrame
    of violations, or a one-row frame with a ``failures`` column.
    """
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    row_checks: dict[str, list[Check]] = {}
    for c in checks:
        if _row_predicate(c) is not None:
            row_checks.setdefault(c.table, []).append(c)
    for table, group in row_checks.items():
        agg = tables[table].agg(*[F.count_if(_row_predicate(c)).alias(f"c{i}") for i, c in enumerate(group)])
        stack = ", ".join(f"'{c.name}', c{i}" for i, c in enumerate(group))
        parts.append(
            agg.selectExpr(f"stack({len(group)}, {stack}) as (check_name, failures)").select(
                "check_name", F.lit(table).alias("table_name"), F.col("failures").cast("bigint")
            )
        )
    for c in checks:
        if _row_predicate(c) is not None:
            continue
        if c.kind in ("unique", "unique_combination"):
            bad = check_unique(tables[c.table], *c.columns)
        elif c.kind == "relationships":
            bad = check_relationship(tables[c.table], c.columns[0], tables[c.parent], c.parent_column)
        elif c.custom is not None:
            bad = c.custom
        else:
            raise ValueError(f"unknown check kind {c.kind!r}")
        if "failures" in bad.columns and c.custom is not None:
            counted = bad.select(F.col("failures").cast("bigint"))
        else:
            counted = bad.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
        parts.append(counted.select(F.lit(c.name).alias("check_name"), F.lit(c.table).alias("table_name"), "failures"))
    if not parts:
        return spark.createDataFrame([], "check_name string, table_name string, failures bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
