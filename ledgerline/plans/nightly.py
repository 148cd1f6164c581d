"""The daily build: stage, snapshot, ledger, facts, dimensions, marts, then checks.

Every table is written to a new location and published through the
versioned store, so a stopped run leaves the previous state readable and a
rerun publishes a complete state. The ledger is kept by month: after the first
run, only changed transactions are derived again and only their months are
rewritten. The merchant history is extended. Checks run over
what was written and never undo a write.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import ledger as led
from ledgerline.plans import incremental
from ledgerline.plans.checks import SUITE_TABLES, run_standard_suite
from ledgerline.plans.history import HISTORY_TABLE, snapshot_merchants
from ledgerline.plans.pipeline import Pipeline
from ledgerline.sources.store import TableStore


class ChecksFailed(RuntimeError):
    """The build finished and was written, but some checks have failures."""


# Tables that later steps join, group or check by transaction.
_BY_TRANSACTION = {"stage_transactions", "settle_transactions", "fct_transactions"}


def _publish(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    if name in _BY_TRANSACTION:
        return store.write_clustered(name, df, "transaction_id", "created_at", publish=True)
    store.write(name, df)
    return store.read(name).select(*df.columns)


def _together(jobs: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent jobs concurrently; Spark schedules them side by side."""
    with ThreadPoolExecutor(max_workers=min(8, len(jobs))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def _publish_all(store: TableStore, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return _together({name: partial(_publish, store, name, df) for name, df in tables.items()})


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _write_ledger(p: Pipeline, store: TableStore, columns: list[str]) -> DataFrame:
    """Build the ledger on the first run; afterwards refresh the stored one."""
    if incremental.read_state(store) is None:
        return incremental.write_state(store, p.ledger.select(*columns), incremental.arrival_marks(p))
    return incremental.refresh(store, p, staged=True)


def write_tables(p: Pipeline, store: TableStore, with_history: bool = True, run_at: _dt.datetime | None = None,
                 ledger_columns: list[str] = led.LEDGER_COLUMNS) -> dict[str, DataFrame]:
    """Build and publish every table of the daily run; return them as read back.

    ``ledger_columns`` are the columns of a new ledger. One that is stored
    already gains the columns it lacks.

    Tables are written level by level of their dependencies, the tables of
    one level concurrently. Later levels read the published copies, so each
    table is computed once and downstream plans start from stored Parquet
    rather than from the whole lineage.
    """
    from ledgerline.operators import facts, reports, settlement

    out: dict[str, DataFrame] = {}
    # Landed once for both the valid rows and the quarantine.
    landed = _together({
        name: partial(store.write_clustered, name, getattr(p, name), key, at)
        for name, key, at in (("landed_transactions", "transaction_id", "created_at"), ("landed_disputes", "dispute_id", "opened_at"))
    })
    p.landed_transactions, p.landed_disputes = landed["landed_transactions"], landed["landed_disputes"]
    out.update(_publish_all(store, {
        "stage_transactions": p.transactions,
        "stage_settlements": p.settlements,
        "stage_disputes": p.disputes,
        "stage_fx_rates": p.fx_rates,
        "stage_merchants": p.merchants,
        "staging_quarantine": p.quarantine,
        "processors": p.processors,
    }))
    if with_history:
        out[HISTORY_TABLE] = snapshot_merchants(store, p.raw["merchant_extracts"], p.raw["merchants"], run_at or _now())
    spine = facts.spine_for(out["stage_transactions"])
    out.update(_publish_all(store, {
        "settle_transactions": settlement.settle_transactions(
            out["stage_transactions"], out["stage_settlements"], out["processors"], out["stage_fx_rates"],
        ),
        "dim_merchant": facts.dim_merchant(out["stage_merchants"]),
        "dim_processor": facts.dim_processor(out["processors"]),
        "dim_date": facts.dim_date(spine),
        "time_spine": facts.time_spine(spine),
    }))
    settled = out["settle_transactions"]
    out.update(_publish_all(store, {
        "enrich_disputes": settlement.enrich_disputes(out["stage_disputes"], settled),
        "fct_transactions": facts.fct_transactions(settled),
    }))
    enriched = out["enrich_disputes"]
    # The ledger starts from what is stored by now.
    p.settled, p.disputes, p.enriched_disputes = settled, out["stage_disputes"], enriched
    out.update(_together({
        "build_ledger": partial(_write_ledger, p, store, ledger_columns),
        "fct_disputes": partial(_publish, store, "fct_disputes", facts.fct_disputes(enriched)),
    }))
    revenue = reports.revenue_by_merchant_month(
        reports.monthly_transactions(out["fct_transactions"]),
        reports.monthly_ledger(out["build_ledger"]),
        reports.monthly_disputes(out["fct_disputes"]),
    )
    out["revenue_by_merchant_month"] = _publish(store, "revenue_by_merchant_month", revenue)
    activity = reports.merchant_activity(out["stage_merchants"], out["revenue_by_merchant_month"])
    out["merchant_metrics"] = _publish(store, "merchant_metrics", reports.merchant_metrics(out["stage_merchants"], activity))
    return out


def run_checks_on(tables: dict[str, DataFrame], store: TableStore | None = None) -> DataFrame:
    """Run the standard suite on published tables; store its result when a store is given."""
    result = run_standard_suite({k: tables[k] for k in SUITE_TABLES})
    if store is None:
        return result
    return _publish(store, "check_results", result)


def stored_table(store: TableStore, name: str) -> DataFrame | None:
    """A table of the daily run as the store holds it."""
    return incremental.read_state(store) if name == "build_ledger" else store.read(name)


def nightly_build(spark: SparkSession, feeds: dict[str, DataFrame], store: TableStore, raise_on_failure: bool = False,
                  run_at: _dt.datetime | None = None, ledger_columns: list[str] = led.LEDGER_COLUMNS) -> DataFrame:
    """One daily run over ``feeds`` into ``store``; returns the check results.

    ``run_at`` is when the merchant register was taken, in UTC; by default now.
    With ``raise_on_failure`` the run ends with :class:`ChecksFailed` after
    everything is written when any check reports failures; otherwise the run
    status is recorded in the published check results' metadata.
    """
    tables = write_tables(Pipeline(spark, feeds), store, run_at=run_at, ledger_columns=ledger_columns)
    results = run_checks_on(tables, store)
    failed = results.filter("failures > 0").select("check_name").collect()
    store.publish("run_status", {"check_results": store.location("check_results")},
                  meta={"failed": [r[0] for r in failed]})
    if failed and raise_on_failure:
        raise ChecksFailed(f"{len(failed)} checks have failures: " + ", ".join(r[0] for r in failed))
    return results
