"""Published facts and dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import day_of_week_sunday0

FCT_TRANSACTION_COLUMNS = [
    "transaction_id", "merchant_id", "processor_id", "transaction_type", "transaction_status",
    "txn_currency", "created_at", "transaction_date", "gross_amount_usd", "fee_amount_usd",
    "net_amount_usd", "settlement_status", "settled_at", "settled_amount_usd",
]


def fct_transactions(settled: DataFrame) -> DataFrame:
    """Transaction fact: USD amounts, statuses and settlement outcome per settled row."""
    return settled.withColumn("transaction_date", F.to_date("created_at")).select(*FCT_TRANSACTION_COLUMNS)


def fct_disputes(enriched: DataFrame) -> DataFrame:
    """Dispute fact with calendar days to resolve (NULL while open)."""
    return enriched.select(
        "dispute_id",
        "transaction_id",
        "merchant_id",
        "processor_id",
        "reason",
        "dispute_status",
        "dispute_amount",
        "opened_at",
        "resolved_at",
        F.datediff(F.to_date("resolved_at"), F.to_date("opened_at")).cast("int").alias("days_to_resolve"),
        F.col("settlement_status").alias("transaction_settlement_status"),
    )


def dim_merchant(staged_merchants: DataFrame) -> DataFrame:
    """Current merchant dimension; attributes are as of now, masked e-mail only."""
    return staged_merchants.drop("source_last_modified")


def dim_processor(processors: DataFrame) -> DataFrame:
    """Processor dimension."""
    return processors.select("processor_id", "processor_name", "settlement_currency", "payout_delay_days")


def date_spine(spark, start: Column | str, end: Column | str, name: str = "date_day") -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end``.

    Bounds are DATE columns or 'YYYY-MM-DD' strings. The spine is generated
    from a one-row frame, so its size is the calendar span, not the data.
    """
    lo = F.to_date(F.lit(start)) if isinstance(start, str) else start
    hi = F.to_date(F.lit(end)) if isinstance(end, str) else end
    one = spark.range(1)
    days = one.select(
        F.explode(
            F.when(hi > lo, F.sequence(lo, F.date_sub(hi, 1), F.expr("interval 1 day"))).otherwise(F.array())
        ).alias(name)
    )
    return days


def dim_date(spine: DataFrame) -> DataFrame:
    """Calendar attributes of each day of a spine (Sunday is 0; weekend is Saturday and Sunday)."""
    d = F.col("date_day")
    dow = day_of_week_sunday0(d)
    return spine.select(
        d,
        F.year(d).alias("year_number"),
        F.month(d).alias("month_number"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.quarter(d).alias("quarter_number"),
        dow.alias("day_of_week_number"),
        F.coalesce(dow.isin(0, 6), F.lit(False)).alias("is_weekend"),
    )


def spine_for(transactions: DataFrame) -> DataFrame:
    """A date spine covering whole years of transaction activity.

    The bounds are aggregated from the data on the executors; no value passes
    through the driver.
    """
    bounds = transactions.agg(
        F.trunc(F.to_date(F.min("created_at")), "year").alias("lo"),
        F.add_months(F.trunc(F.to_date(F.max("created_at")), "year"), 12).alias("hi"),
    )
    return bounds.select(
        F.explode(F.sequence("lo", F.date_sub("hi", 1), F.expr("interval 1 day"))).alias("date_day")
    )


def time_spine(spine: DataFrame) -> DataFrame:
    """The day spine alone, for metric queries."""
    return spine.select(F.col("date_day").cast("date"))
