"""Comparisons of figures that should agree: two versions of a table, or two ways to compute it.

Both sides are tagged, put together and grouped by key, so NULL keys match
and keys on one side only are kept.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import USD, month_start


def restatement_bridge(before: DataFrame, after: DataFrame, closed_through: _dt.date) -> DataFrame:
    """How the ledger amounts of closed months moved between two versions of the ledger, by revenue category.

    Every transaction in either version counts in the month it has in
    ``after``, or in ``before`` if it is gone. A category is NULL where the
    version lacks the transaction.
    """
    def side(ledger: DataFrame, is_after: bool) -> DataFrame:
        return ledger.select("transaction_id", "transaction_at", "revenue_category", "transaction_amount_usd", F.lit(is_after).alias("_after"))

    late = F.col("_after")
    zero = F.lit(0).cast(USD)

    def amount(version: Column) -> Column:
        return F.coalesce(F.sum(F.when(version, F.col("transaction_amount_usd"))), zero).cast(USD)

    moved = side(before, False).unionByName(side(after, True)).groupBy("transaction_id").agg(
        F.coalesce(F.max(F.when(late, F.col("transaction_at"))), F.max("transaction_at")).alias("_at"),
        F.max(F.when(~late, F.col("revenue_category"))).alias("category_before"),
        F.max(F.when(late, F.col("revenue_category"))).alias("category_after"),
        amount(~late).alias("_before"), amount(late).alias("_now"))
    closed = moved.withColumn("period_month", month_start("_at")).filter(F.col("period_month") <= F.lit(closed_through))
    return closed.groupBy("period_month", "category_before", "category_after").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("_before").cast(USD).alias("amount_before_usd"),
        F.sum("_now").cast(USD).alias("amount_after_usd"), F.sum(F.col("_now") - F.col("_before")).cast(USD).alias("change_usd"))


def differing_figures(left: DataFrame, right: DataFrame, keys: list[str], measures: dict[str, str], names: tuple[str, str],
                      tolerance: float = 0.01) -> DataFrame:
    """The figures on which two tables with one row per key disagree by more than ``tolerance``.

    ``measures`` maps columns of ``left`` to those of ``right``. The result has
    a row per key and measure, with both values in the columns ``names``; a
    missing or NULL value counts as 0.
    """
    def side(table: DataFrame, columns, at: int) -> DataFrame:
        values = [F.col(c).cast(USD) for c in columns]
        none = [F.lit(None).cast(USD)] * len(values)
        sides = [none, none]
        sides[at] = values
        return table.select(*keys, *[c.alias(f"_{i}_{j}") for i, column in enumerate(sides) for j, c in enumerate(column)])

    both = side(left, measures.keys(), 0).union(side(right, measures.values(), 1)).groupBy(*keys)
    both = both.agg(*[F.max(f"_{i}_{j}").alias(f"_{i}_{j}") for i in (0, 1) for j in range(len(measures))])
    figures = [F.struct(F.lit(m).alias("measure"), *[F.col(f"_{i}_{j}").alias(names[i]) for i in (0, 1)]) for j, m in enumerate(measures)]
    listed = both.select(*keys, F.explode(F.array(*figures)).alias("_f")).select(*keys, "_f.*")
    gap = F.coalesce(F.col(names[0]), F.lit(0)) - F.coalesce(F.col(names[1]), F.lit(0))
    return listed.filter(F.abs(gap) > tolerance)
