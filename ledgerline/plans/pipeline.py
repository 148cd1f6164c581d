"""The pipeline over one set of raw feeds, as named lazy DataFrames.

``Pipeline`` wires the operators in dependency order. Nothing runs until a
caller writes or collects a result; every attribute is a lazy plan built
once per pipeline, so a job that uses several of them shares one lineage.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import facts, ledger, reports, settlement, staging
from ledgerline.sources.readers import read_feeds
from ledgerline.functions.dates import ntz

# Feeds cut by load time, and the column that stamps each row's arrival.
ARRIVAL_COLUMNS = {
    "payment_transactions": "loaded_at",
    "settlements": "loaded_at",
    "disputes": "loaded_at",
    "fx_rates": "published_at",
}


class Pipeline:
    """Staging, enrichment, ledger, facts and marts over raw feeds."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame]):
        self.spark = spark
        self.raw = raw

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Pipeline":
        return cls(spark, read_feeds(spark, folder))

    def cut(self, before: _dt.datetime) -> "Pipeline":
        """The feeds as they stood at ``before``: rows that arrived strictly earlier.

        Registers (processors, merchants, extracts) are taken whole.
        """
        ts = ntz(before)
        raw = {name: self.raw[name] for name in self.raw}
        for name, col in ARRIVAL_COLUMNS.items():
            raw[name] = raw[name].filter(F.col(col) < ts)
        return Pipeline(self.spark, raw)

    # -- staging -------------------------------------------------------
    @cached_property
    def landed_transactions(self) -> DataFrame:
        return staging.land_transactions(self.raw["payment_transactions"])

    @cached_property
    def transactions(self) -> DataFrame:
        return self.landed_transactions.filter(F.col("reject_reason").isNull()).select(
            *staging.STAGED_TRANSACTION_COLUMNS
        )

    @cached_property
    def landed_disputes(self) -> DataFrame:
        return staging.land_disputes(self.raw["disputes"])

    @cached_property
    def disputes(self) -> DataFrame:
        return self.landed_disputes.filter(F.col("reject_reason").isNull()).select(*staging.STAGED_DISPUTE_COLUMNS)

    @cached_property
    def quarantine(self) -> DataFrame:
        return staging.quarantine(self.landed_transactions, self.landed_disputes)

    @cached_property
    def settlements(self) -> DataFrame:
        return staging.stage_settlements(self.raw["settlements"])

    @cached_property
    def fx_rates(self) -> DataFrame:
        return staging.stage_fx_rates(self.raw["fx_rates"])

    @cached_property
    def merchants(self) -> DataFrame:
        return staging.stage_merchants(self.raw["merchants"])

    @cached_property
    def processors(self) -> DataFrame:
        return staging.stage_processors(self.raw["processors"])

    # -- enrichment and ledger -----------------------------------------
    @cached_property
    def settled(self) -> DataFrame:
        return settlement.settle_transactions(
            self.transactions, self.settlements, self.processors, self.fx_rates
        )

    @cached_property
    def enriched_disputes(self) -> DataFrame:
        return settlement.enrich_disputes(self.disputes, self.settled)

    @cached_property
    def ledger(self) -> DataFrame:
        return ledger.build_ledger(self.settled, self.disputes)

    # -- facts and dimensions ------------------------------------------
    @cached_property
    def fct_transactions(self) -> DataFrame:
        return facts.fct_transactions(self.settled)

    @cached_property
    def fct_disputes(self) -> DataFrame:
        return facts.fct_disputes(self.enriched_disputes)

    @cached_property
    def dim_merchant(self) -> DataFrame:
        return facts.dim_merchant(self.merchants)

    @cached_property
    def dim_processor(self) -> DataFrame:
        return facts.dim_processor(self.processors)

    @cached_property
    def date_spine(self) -> DataFrame:
        return facts.spine_for(self.transactions)

    @cached_property
    def dim_date(self) -> DataFrame:
        return facts.dim_date(self.date_spine)

    @cached_property
    def time_spine(self) -> DataFrame:
        return facts.time_spine(self.date_spine)

    # -- marts ---------------------------------------------------------
    @cached_property
    def monthly_transactions(self) -> DataFrame:
        return reports.monthly_transactions(self.fct_transactions)

    @cached_property
    def monthly_ledger(self) -> DataFrame:
        return reports.monthly_ledger(self.ledger)

    @cached_property
    def monthly_disputes(self) -> DataFrame:
        return reports.monthly_disputes(self.fct_disputes)

    @cached_property
    def revenue(self) -> DataFrame:
        entries = ledger.classify_entries(self.settled, self.disputes)
        return reports.monthly_profit(reports.monthly_entries(entries), self.monthly_disputes)

    @cached_property
    def merchant_activity(self) -> DataFrame:
        return reports.merchant_activity(self.merchants, self.revenue)

    @cached_property
    def merchant_metrics(self) -> DataFrame:
        return reports.merchant_metrics(self.merchants, self.merchant_activity)
