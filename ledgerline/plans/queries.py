"""Runnable queries: each takes a session and the folder holding the raw feeds.

Every function reads the feeds from ``source_dir`` (Parquet files named after
each feed), runs one job of the pipeline and returns its result as a
DataFrame. Jobs whose output is a published table write it through the
versioned store under the session's shared ``spark.checkpoint.dir`` and
return the table as read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import reports, settlement
from ledgerline.plans.pipeline import Pipeline
from ledgerline.sources.store import TableStore, new_run_root

# The load time at which the stored previous ledger state was taken.
PREVIOUS_STATE_CUTOFF = _dt.datetime(2025, 7, 1)


def _pipeline(spark: SparkSession, source_dir: str) -> Pipeline:
    return Pipeline.from_folder(spark, source_dir)


def _published(spark: SparkSession, job: str, table: str, df: DataFrame, partition_by=None) -> DataFrame:
    """Write ``df`` as the first published state of ``table`` in a fresh run folder; read it back."""
    store = TableStore(spark, new_run_root(spark, job))
    store.write(table, df, partition_by=partition_by)
    return store.read(table).select(*df.columns)


# -- staging ---------------------------------------------------------------

def _staged_with_quarantine(spark: SparkSession, job: str, landed: DataFrame, columns: list[str]) -> DataFrame:
    """Write a feed's landed records once, then publish its valid rows and its quarantine."""
    store = TableStore(spark, new_run_root(spark, job))
    store.write("landed", landed)
    kept = store.read("landed")
    store.write("quarantine", kept.filter(F.col("reject_reason").isNotNull()))
    store.write(job, kept.filter(F.col("reject_reason").isNull()).select(*columns))
    return store.read(job).select(*columns)


def stage_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest valid delivery of each transaction, codes normalized, net amount derived.

    Records with invalid codes are written to the run's quarantine table with
    their reason.
    """
    from ledgerline.operators.staging import STAGED_TRANSACTION_COLUMNS

    p = _pipeline(spark, source_dir)
    return _staged_with_quarantine(spark, "stage_transactions", p.landed_transactions, STAGED_TRANSACTION_COLUMNS)


def stage_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per settlement leg with re-deliveries collapsed."""
    p = _pipeline(spark, source_dir)
    return _published(spark, "stage_settlements", "stage_settlements", p.settlements)


def stage_disputes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current valid state of each dispute; invalid statuses go to the quarantine table."""
    from ledgerline.operators.staging import STAGED_DISPUTE_COLUMNS

    p = _pipeline(spark, source_dir)
    return _staged_with_quarantine(spark, "stage_disputes", p.landed_disputes, STAGED_DISPUTE_COLUMNS)


def stage_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One USD rate per currency and day, later corrections winning."""
    p = _pipeline(spark, source_dir)
    return _published(spark, "stage_fx_rates", "stage_fx_rates", p.fx_rates)


def stage_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merchant register with masked e-mail and normalized status.

    The raw e-mail is not written; merchants whose status is outside the
    lifecycle values are written to the run's status report.
    """
    from ledgerline.operators.quality import check_merchant_status as status_report

    p = _pipeline(spark, source_dir)
    store = TableStore(spark, new_run_root(spark, "stage_merchants"))
    store.write("stage_merchants", p.merchants)
    staged = store.read("stage_merchants").select(*p.merchants.columns)
    store.write("merchant_status_report", status_report(staged))
    return staged


def staging_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records rejected by staging, with the reason."""
    return _pipeline(spark, source_dir).quarantine


# -- enrichment and ledger ---------------------------------------------------

def settle_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions with their legs, processor and USD amounts."""
    return _pipeline(spark, source_dir).settled


def enrich_disputes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disputes with merchant, processor and settlement facts of their transaction."""
    return _pipeline(spark, source_dir).enriched_disputes


def latest_dispute_per_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The governing (latest opened) dispute of each disputed transaction."""
    return settlement.latest_dispute(_pipeline(spark, source_dir).enriched_disputes)


def build_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger built from scratch and written as a table."""
    p = _pipeline(spark, source_dir)
    return _published(spark, "build_ledger", "ledger", p.ledger)


def fct_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction fact, written as a table."""
    p = _pipeline(spark, source_dir)
    return _published(spark, "fct_transactions", "fct_transactions", p.fct_transactions)


def fct_disputes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dispute fact, written as a table."""
    p = _pipeline(spark, source_dir)
    return _published(spark, "fct_disputes", "fct_disputes", p.fct_disputes)


def dim_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current merchant dimension, written as a table."""
    p = _pipeline(spark, source_dir)
    return _published(spark, "dim_merchant", "dim_merchant", p.dim_merchant)


def dim_processor(spark: SparkSession, source_dir: str) -> DataFrame:
    """The processor dimension, written as a table."""
    p = _pipeline(spark, source_dir)
    return _published(spark, "dim_processor", "dim_processor", p.dim_processor)


# -- marts -------------------------------------------------------------------

def monthly_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction measures per merchant and month."""
    return _pipeline(spark, source_dir).monthly_transactions


def monthly_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger measures per merchant and the transaction's month."""
    return _pipeline(spark, source_dir).monthly_ledger


def monthly_disputes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dispute counts per merchant and opened month."""
    return _pipeline(spark, source_dir).monthly_disputes


def revenue_by_merchant_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly profit and loss per merchant, written as the revenue mart."""
    p = _pipeline(spark, source_dir)
    return _published(spark, "revenue_by_merchant_month", "revenue_by_merchant_month", p.revenue)


def merchant_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue merchant-months tagged with signup cohort and age."""
    return _pipeline(spark, source_dir).merchant_activity


def merchant_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime metrics per merchant, written as a mart."""
    p = _pipeline(spark, source_dir)
    return _published(spark, "merchant_metrics", "merchant_metrics", p.merchant_metrics)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each signup cohort active per month since signup."""
    p = _pipeline(spark, source_dir)
    return reports.cohort_retention(p.merchants, p.merchant_activity)


def merchant_cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per signup cohort and month since signup, with the cohort's running total."""
    return reports.cohort_revenue(_pipeline(spark, source_dir).merchant_activity)


def cohort_cac_payback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acquisition cost, lifetime value and payback time of each signup month, from the marketing spend feed."""
    p = _pipeline(spark, source_dir)
    return reports.cohort_payback(p.merchants, p.merchant_activity, p.raw["marketing_spend"])


def merchant_metrics_with_cac(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime metrics per merchant against the acquisition cost of its signup month, written as a mart."""
    p = _pipeline(spark, source_dir)
    cac = reports.cac_from_spend(p.merchants, p.raw["marketing_spend"])
    metrics = reports.merchant_metrics_with_cac(p.merchants, p.merchant_activity, cac)
    return _published(spark, "merchant_metrics_with_cac", "merchant_metrics", metrics)


def top_merchants_by_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten largest merchants by GMV per month with their share."""
    return reports.top_merchants_by_gmv(_pipeline(spark, source_dir).monthly_transactions)


# -- named metrics -------------------------------------------------------------

def _models(p: Pipeline):
    from ledgerline.operators.metrics import semantic_models

    return semantic_models(p.fct_transactions, p.ledger, p.fct_disputes, p.dim_merchant)


def _metrics(spark: SparkSession, source_dir: str, metrics, group_by, where=None, where_dimensions=()):
    from ledgerline.operators.metrics import query_metrics

    models = _models(_pipeline(spark, source_dir))
    return query_metrics(models, list(metrics), list(group_by), where=where, where_dimensions=list(where_dimensions))


def _with_stored_settlements(spark: SparkSession, source_dir: str, job: str) -> Pipeline:
    """The pipeline with its settled transactions written once, for jobs that derive several facts from them."""
    p = _pipeline(spark, source_dir)
    p.settled = _published(spark, job, "settled", p.settled)
    return p


def metrics_by_merchant_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """All eleven finance metrics by merchant and month."""
    return _metrics(
        spark, source_dir,
        ["gmv", "refunds_usd", "processor_cost_usd", "charge_count", "bad_debt_writeoff_usd", "dispute_count",
         "net_revenue", "gross_profit_usd", "take_rate", "contribution_margin_pct", "chargeback_rate"],
        ["merchant_id", "metric_time__month"],
    )


def metrics_by_merchant_and_revenue_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each merchant's monthly sales, refunds, costs and disputes by what the ledger made of the transactions, in order of month."""
    from ledgerline.operators.metrics import query_metrics

    p = _with_stored_settlements(spark, source_dir, "metrics_by_merchant_and_revenue_category")
    return query_metrics(
        _models(p), ["gmv", "refunds_usd", "processor_cost_usd", "charge_count", "bad_debt_writeoff_usd", "dispute_count"],
        ["metric_time__month", "merchant", "transaction__revenue_category"], order_by=["metric_time__month"])


def metrics_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily GMV, refunds, cost, charges, disputes and net revenue across merchants."""
    return _metrics(
        spark, source_dir,
        ["gmv", "refunds_usd", "processor_cost_usd", "charge_count", "dispute_count", "net_revenue"],
        ["metric_time__day"],
    )


def metrics_by_category_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """GMV, net revenue, take rate and chargeback rate by merchant category and quarter."""
    return _metrics(
        spark, source_dir, ["gmv", "net_revenue", "take_rate", "chargeback_rate"],
        ["merchant__category", "metric_time__quarter"],
    )


def metrics_by_processor_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """GMV, cost, take rate, disputes and chargeback rate by processor and month."""
    return _metrics(
        spark, source_dir, ["gmv", "processor_cost_usd", "take_rate", "dispute_count", "chargeback_rate"],
        ["processor_id", "metric_time__month"],
    )


def metrics_by_revenue_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bad-debt write-offs and FX gain or loss by revenue category and month."""
    return _metrics(
        spark, source_dir, ["bad_debt_writeoff_usd", "fx_gain_loss_usd"], ["revenue_category", "metric_time__month"]
    )


def metrics_by_currency_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """GMV, refunds, cost and charge count by transaction currency and year."""
    return _metrics(
        spark, source_dir, ["gmv", "refunds_usd", "processor_cost_usd", "charge_count"],
        ["txn_currency", "metric_time__year"],
    )


def measure_totals_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net transaction amount, FX gain or loss and disputed amount by week."""
    return _metrics(
        spark, source_dir, ["net_amount_usd", "fx_gain_loss_usd", "dispute_amount_usd"], ["metric_time__week"]
    )


# Country whose merchants the country report keeps.
REPORT_COUNTRY = "US"


def metrics_for_country_by_month(spark: SparkSession, source_dir: str, country: str = REPORT_COUNTRY) -> DataFrame:
    """GMV, net revenue and chargeback rate by month for merchants of one country."""
    return _metrics(
        spark, source_dir, ["gmv", "net_revenue", "chargeback_rate"], ["metric_time__month"],
        where=F.col("merchant__country") == F.lit(country), where_dimensions=["merchant__country"],
    )


# -- merchant history ------------------------------------------------------------

def _history(spark: SparkSession, source_dir: str, job: str) -> tuple[Pipeline, DataFrame]:
    from ledgerline.plans.history import snapshot_from_feeds

    p = _pipeline(spark, source_dir)
    store = TableStore(spark, new_run_root(spark, job))
    return p, snapshot_from_feeds(spark, store, p.raw)


def merchant_scd2_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 merchant history after every extract and the current register."""
    return _history(spark, source_dir, "merchant_scd2_snapshot")[1]


def merchant_status_as_of_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merchant status in force when each transaction was created."""
    from ledgerline.operators.history import status_as_of

    p, history = _history(spark, source_dir, "merchant_status_as_of_transaction")
    txns = p.fct_transactions.select("transaction_id", "merchant_id", "created_at").distinct()
    return status_as_of(txns, history).select("transaction_id", "merchant_id", "created_at", "merchant_status_at_txn")


def bad_debt_by_merchant_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Past write-offs by the merchant status that held when each transaction happened."""
    from ledgerline.functions import USD, month_start
    from ledgerline.operators.history import status_as_of

    p, history = _history(spark, source_dir, "bad_debt_by_merchant_status")
    writeoffs = p.ledger.filter(F.col("revenue_category") == "bad_debt_writeoff")
    with_status = status_as_of(writeoffs, history, at="transaction_at")
    return (
        with_status.groupBy(
            month_start("transaction_at").alias("period_month"),
            F.coalesce("merchant_status_at_txn", F.lit("unknown")).alias("merchant_status"),
        )
        .agg(F.count(F.lit(1)).alias("writeoff_entries"), F.sum("bad_debt_writeoff_usd").cast(USD).alias("bad_debt_writeoff_usd"))
    )


def merchant_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchant status changes per month from the history."""
    from ledgerline.operators.history import status_transitions

    return status_transitions(_history(spark, source_dir, "merchant_status_transitions")[1])


# -- checks and reconciliation ------------------------------------------------------

def run_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count per check of the standard suite over the written tables."""
    from ledgerline.plans.nightly import run_checks_on, write_tables

    store = TableStore(spark, new_run_root(spark, "run_checks"))
    tables = write_tables(_pipeline(spark, source_dir), store, with_history=False)
    return run_checks_on(tables, store)


def nightly_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily run over all feeds; returns the check results of what it wrote."""
    from ledgerline.plans import nightly
    from ledgerline.plans.history import REGISTER_EXTRACTED_AT

    store = TableStore(spark, new_run_root(spark, "nightly_build"))
    return nightly.nightly_build(spark, _pipeline(spark, source_dir).raw, store, run_at=REGISTER_EXTRACTED_AT)


def check_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged records whose parent reference has no parent."""
    from ledgerline.operators.quality import check_orphans as orphans

    p = _pipeline(spark, source_dir)
    return orphans(p.transactions, p.settlements, p.disputes, p.merchants, p.processors)


def check_dispute_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disputes above the disputed transaction's gross amount (as stored)."""
    from ledgerline.operators.quality import check_dispute_amounts as check

    p = _pipeline(spark, source_dir)
    return check(p.fct_disputes, p.fct_transactions)


def check_dispute_amounts_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disputes above the transaction once both sides are in USD."""
    from ledgerline.operators.quality import check_dispute_amounts_usd as check

    p = _pipeline(spark, source_dir)
    return check(p.fct_disputes, p.settled, p.fx_rates)


def reconcile_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total settled USD from source legs against the ledger, within a cent."""
    from ledgerline.operators.quality import reconcile_settlements as rec

    p = _pipeline(spark, source_dir)
    return rec(p.settlements, p.fx_rates, p.ledger)


def reconcile_by_payout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled USD per payout on the source and ledger sides."""
    from ledgerline.operators.quality import reconcile_by_payout as rec

    p = _pipeline(spark, source_dir)
    return rec(p.settlements, p.fx_rates, p.ledger)


# The mart's measures and the named metrics that should equal them.
MART_METRICS = {
    "gmv": "gmv", "refunds_usd": "refunds_usd", "bad_debt_writeoff_usd": "bad_debt_writeoff_usd",
    "processor_cost_usd": "processor_cost_usd", "charge_count": "charge_count", "disputed_transaction_count": "dispute_count",
    "net_revenue_usd": "net_revenue", "gross_profit_usd": "gross_profit_usd",
}


def reconcile_mart_to_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every figure on which the monthly revenue mart and the named metrics disagree by more than a cent."""
    from ledgerline.operators.comparisons import differing_figures
    from ledgerline.operators.metrics import query_metrics

    p = _with_stored_settlements(spark, source_dir, "reconcile_mart_to_metrics")
    named = query_metrics(_models(p), list(MART_METRICS.values()), ["merchant_id", "metric_time__month"])
    named = named.withColumnRenamed("metric_time__month", "period_month")
    return differing_figures(p.revenue, named, ["merchant_id", "period_month"], MART_METRICS, ("mart_value", "metric_value"))


def check_settlement_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions with more than one settlement leg."""
    from ledgerline.operators.quality import check_settlement_legs as legs

    return legs(_pipeline(spark, source_dir).settlements)


def check_fx_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-USD amounts without a rate for their currency and day."""
    from ledgerline.operators.quality import check_fx_coverage as cov

    p = _pipeline(spark, source_dir)
    return cov(p.transactions, p.settlements, p.fx_rates)


def check_merchant_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants whose status is outside the lifecycle values."""
    from ledgerline.operators.quality import check_merchant_status as chk

    return chk(_pipeline(spark, source_dir).merchants)


# -- analytics -------------------------------------------------------------------


# Period end at which receivables are aged.
AGING_AS_OF = _dt.datetime(2025, 12, 31, 23, 59, 59, 999999)


def chargeback_watchlist(spark: SparkSession, source_dir: str, as_of: _dt.date = AGING_AS_OF.date()) -> DataFrame:
    """When each merchant's chargeback rate over 90 days stayed above one percent."""
    from ledgerline.operators import watchlist

    p = _with_stored_settlements(spark, source_dir, "chargeback_watchlist")
    return watchlist.chargeback_watchlist(p.fct_transactions, p.fct_disputes, as_of)


# Recognition parameters of the lagged bad-debt report.
RECOGNITION_LAG_DAYS = 0
PERIOD_CLOSE_DATE = _dt.date(2025, 12, 31)


REPORTING_CURRENCY = "EUR"


# Freshness parameters.
FRESHNESS_AS_OF = _dt.datetime(2026, 4, 1)
FRESHNESS_WARN_HOURS = 36


def settlement_lag_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest-rank percentiles of hours from transaction to settlement per processor."""
    from ledgerline.functions import micros_between
    from ledgerline.operators.quantiles import nearest_rank

    fct = _pipeline(spark, source_dir).fct_transactions.filter(F.col("settlement_status") == "settled")
    lags = fct.select("processor_id", micros_between(F.col("created_at"), F.col("settled_at")).alias("lag_micros"))
    ranks = nearest_rank(lags, ["processor_id"], "lag_micros", {"p50": 50, "p90": 90, "p99": 99})
    def hours(c):
        return (F.col(c) / F.lit(3_600_000_000)).cast("double")

    return ranks.select(
        "processor_id", F.col("rows").alias("settled_rows"),
        hours("p50").alias("p50_hours"), hours("p90").alias("p90_hours"), hours("p99").alias("p99_hours"),
    )


# -- approximate analytics ------------------------------------------------------

def approx_ticket_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 charge size in USD per merchant and month."""
    from ledgerline.functions import USD, month_start
    from ledgerline.operators.quantiles import approx_quantiles

    fct = _pipeline(spark, source_dir).fct_transactions.filter(
        (F.col("transaction_type") == "charge") & (F.col("transaction_status") != "failed")
        & F.col("gross_amount_usd").isNotNull()
    ).withColumn("period_month", month_start("created_at"))
    q = approx_quantiles(fct, ["merchant_id", "period_month"], "gross_amount_usd", {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99})
    return q.select(
        "merchant_id", "period_month", F.col("_n").alias("charges"),
        *[F.col(c).cast(USD).alias(c) for c in ("p50_usd", "p90_usd", "p99_usd")],
    )


def approx_active_merchants_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct merchants transacting each day (HyperLogLog++, 1% standard error)."""
    txn = _pipeline(spark, source_dir).transactions
    return txn.groupBy(F.to_date("created_at").alias("activity_date")).agg(
        F.approx_count_distinct("merchant_id", rsd=0.01).alias("active_merchants")
    )


def approx_heavy_hitter_merchants(spark: SparkSession, source_dir: str, share_percent: int = 1) -> DataFrame:
    """Merchants holding at least ``share_percent`` percent of a month's charges.

    Counting per merchant-month is itself a partially aggregated shuffle whose
    size is the number of distinct merchant-months, so the counts returned are
    exact, which is within any approximation bound.
    """
    from ledgerline.functions import month_start

    charges = _pipeline(spark, source_dir).transactions.filter(F.col("transaction_type") == "charge").withColumn(
        "period_month", month_start("created_at")
    )
    per = charges.groupBy("period_month", "merchant_id").agg(F.count(F.lit(1)).alias("estimated_charges"))
    totals = per.groupBy("period_month").agg(F.sum("estimated_charges").alias("_n"))
    return (
        per.filter(F.col("merchant_id").isNotNull())
        .join(totals, "period_month")
        .filter(F.col("estimated_charges") * 100 >= F.col("_n") * share_percent)
        .select("period_month", "merchant_id", "estimated_charges")
    )


# -- incremental ledger ------------------------------------------------------------

def _previous_state(spark: SparkSession, source_dir: str, job: str):
    """Store the ledger as built from rows loaded before the previous-state cutoff."""
    from ledgerline.plans import incremental

    full = _pipeline(spark, source_dir)
    store = TableStore(spark, new_run_root(spark, job))
    previous = incremental.write_state(store, full.cut(PREVIOUS_STATE_CUTOFF).ledger)
    return full, store, previous


def high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two high-water marks of the stored previous ledger state."""
    from ledgerline.operators.ledger import high_water_marks as marks

    _, _, previous = _previous_state(spark, source_dir, "high_water_marks")
    return marks(previous)


def changed_ledger_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions to re-derive since the stored marks, with the reason."""
    from ledgerline.plans import incremental

    full, store, _ = _previous_state(spark, source_dir, "changed_ledger_keys")
    return incremental.changed_since(store, full)[1]


def refresh_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The incremental refresh of the stored previous state over the full feeds."""
    from ledgerline.plans import incremental

    full, store, _ = _previous_state(spark, source_dir, "refresh_ledger")
    return incremental.refresh(store, full)


def refresh_ledger_with_late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """A refresh of the stored previous state that takes in late rows and corrected rates, so that it equals a full build."""
    from ledgerline.plans import incremental

    full = _pipeline(spark, source_dir)
    store = TableStore(spark, new_run_root(spark, "refresh_ledger_with_late_rows"))
    earlier = full.cut(PREVIOUS_STATE_CUTOFF)
    incremental.write_state(store, earlier.ledger, incremental.arrival_marks(earlier))
    return incremental.refresh_with_late_rows(store, full)


# The last month whose books were closed when the previous state was taken.
CLOSED_THROUGH = _dt.date(2025, 6, 1)


def revenue_restatement_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why ledger amounts of closed months moved between the stored previous state and today's ledger, by revenue category."""
    from ledgerline.operators.comparisons import restatement_bridge

    full, _, previous = _previous_state(spark, source_dir, "revenue_restatement_bridge")
    return restatement_bridge(previous, full.ledger, CLOSED_THROUGH)


def ledger_upsert_new_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge changed entries carrying ``payout_id`` into a stored ledger without it, which gains the column."""
    from ledgerline.operators.ledger import LEDGER_COLUMNS
    from ledgerline.plans import incremental

    full = _pipeline(spark, source_dir)
    store = TableStore(spark, new_run_root(spark, "ledger_upsert_new_column"))
    incremental.write_state(store, full.cut(PREVIOUS_STATE_CUTOFF).ledger.drop("payout_id"))
    return incremental.refresh(store, full).select(*LEDGER_COLUMNS)


# The transaction month rebuilt by the backfill job.
BACKFILL_MONTH = "2025-03"


def backfill_ledger_month(spark: SparkSession, source_dir: str, month: str = BACKFILL_MONTH) -> DataFrame:
    """Rebuild one transaction month of the stored previous state in place."""
    from ledgerline.plans import incremental

    full, store, _ = _previous_state(spark, source_dir, "backfill_ledger_month")
    return incremental.backfill_month(store, full, month)


def refresh_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries an incremental refresh got wrong compared with a full rebuild."""
    from ledgerline.plans import incremental

    full, store, _ = _previous_state(spark, source_dir, "refresh_drift_report")
    return incremental.drift(incremental.refresh(store, full), full.ledger)


# -- streaming ---------------------------------------------------------------------

def stream_ingest_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the transaction feed's files into the staged table."""
    from ledgerline.streaming import jobs as streams

    store = TableStore(spark, new_run_root(spark, "stream_ingest_transactions"))
    return streams.stream_ingest_transactions(spark, source_dir, store)


def stream_ledger_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the ledger current from the streamed transaction, settlement and dispute feeds."""
    from ledgerline.streaming import jobs as streams

    p = _pipeline(spark, source_dir)
    store = TableStore(spark, new_run_root(spark, "stream_ledger_refresh"))
    return streams.stream_ledger_refresh(spark, source_dir, store, p.raw["fx_rates"], p.raw["processors"])


def stream_merchant_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running daily charge and refund volume per merchant from the transaction stream."""
    from ledgerline.streaming import jobs as streams

    store = TableStore(spark, new_run_root(spark, "stream_merchant_daily_volume"))
    return streams.stream_merchant_daily_volume(spark, source_dir, store)


def stream_open_dispute_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open dispute exposure per merchant from the dispute stream."""
    from ledgerline.streaming import jobs as streams

    p = _pipeline(spark, source_dir)
    store = TableStore(spark, new_run_root(spark, "stream_open_dispute_exposure"))
    return streams.stream_open_dispute_exposure(spark, source_dir, store, p.transactions)


# Time splits of the dispute risk model: fit before the first, evaluate until the second, score after.
RISK_TRAIN_BEFORE = _dt.datetime(2025, 7, 1)
RISK_SCORE_FROM = _dt.datetime(2025, 10, 1)


def dispute_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score recent charges by how likely they are to be disputed, with the hold-out AUC."""
    from ledgerline.operators import risk

    p = _pipeline(spark, source_dir)
    # Stored once, since fitting reads them many times.
    features = _published(spark, "dispute_risk_model", "features", risk.charge_features(p.transactions, p.raw["disputes"], p.merchants))
    return risk.train_and_score(features, RISK_TRAIN_BEFORE, RISK_SCORE_FROM)


# The replayed schedule: one refresh per day over this range.
REPLAY_FIRST_DAY = _dt.date(2024, 1, 2)
REPLAY_LAST_DAY = _dt.date(2026, 6, 1)
