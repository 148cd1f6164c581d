"""Merchants whose chargeback rate stays above the tolerated limit."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chargeback_watchlist(fct_txn: DataFrame, fct_dsp: DataFrame, as_of: _dt.date, window_days: int = 90, limit: float = 0.01) -> DataFrame:
    """Each merchant's unbroken runs of days on which disputes over charges of the last ``window_days`` days exceed ``limit``.

    Facts are counted per merchant and day first. A day's counts join the
    trailing window on that day and leave it ``window_days`` later, and the
    rate is constant in between, so only days on which it can change are
    looked at. A merchant thus has at most two rows for each day of the
    calendar, however many transactions it has. Without charges there is no
    rate, which ends a run.
    """
    last = F.lit(as_of)
    charges = fct_txn.filter(F.col("transaction_type") == "charge").select("merchant_id", F.to_date("created_at").alias("_day"), F.lit(1).alias("_c"), F.lit(0).alias("_d"))
    disputes = fct_dsp.select("merchant_id", F.to_date("opened_at").alias("_day"), F.lit(0).alias("_c"), F.lit(1).alias("_d"))
    daily = charges.unionByName(disputes).filter(F.col("_day") <= last).groupBy("merchant_id", "_day").agg(F.sum("_c").alias("_c"), F.sum("_d").alias("_d"))
    leaving = daily.select("merchant_id", F.date_add("_day", window_days).alias("_day"), (-F.col("_c")).alias("_c"), (-F.col("_d")).alias("_d"))
    steps = daily.unionByName(leaving.filter(F.col("_day") <= last)).groupBy("merchant_id", "_day").agg(F.sum("_c").alias("_c"), F.sum("_d").alias("_d"))

    in_order = Window.partitionBy("merchant_id").orderBy("_day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_window = F.sum("_c").over(so_far)
    rates = steps.select(
        "merchant_id", "_day", F.when(in_window > 0, F.sum("_d").over(so_far) / in_window).alias("_rate"),
        F.coalesce(F.date_sub(F.lead("_day").over(in_order), 1), last).alias("_until"))
    over = F.coalesce(F.col("_rate") > limit, F.lit(False))
    # Days under the limit are counted, so that all days of one run share a number.
    runs = rates.withColumn("_run", F.sum(F.when(over, 0).otherwise(1)).over(so_far)).filter(over)
    peak = F.max(F.struct("_rate", (-F.unix_date("_day")).alias("_earliest")))
    return runs.groupBy("merchant_id", "_run").agg(F.min("_day").alias("starts_on"), F.max("_until").alias("ends_on"), peak.alias("_peak")).select(
        "merchant_id", "starts_on", "ends_on", F.col("_peak._rate").alias("peak_rate"), F.date_from_unix_date(-F.col("_peak._earliest")).alias("peak_on"))
