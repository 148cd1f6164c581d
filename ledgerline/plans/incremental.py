"""Incremental ledger jobs on the versioned store.

The ledger is stored by transaction month. A refresh finds the transactions
that can have moved from the event times in the raw feeds, stages and derives
only those, and rewrites only the months they live in. A month backfill
derives only that month's transactions. Both publish the next state when it
is complete, so a stopped run leaves the previous state readable and a rerun
gives the same result.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import normalize_currency
from ledgerline.functions.dates import ntz
from ledgerline.operators import ledger as led
from ledgerline.plans.pipeline import ARRIVAL_COLUMNS, Pipeline
from ledgerline.sources.store import TableStore, month_of

LEDGER_TABLE = "ledger"
# Where the table's metadata keep the latest arrival in each feed that the ledger was built from.
ARRIVED = "arrived"


def write_state(store: TableStore, ledger: DataFrame, marks: dict[str, str] | None = None) -> DataFrame:
    """Write a whole ledger state, publish it with the arrival marks of its feeds, and return it as read back."""
    store.write_months(LEDGER_TABLE, ledger, "transaction_at", meta={ARRIVED: marks or {}})
    return read_state(store)


def read_state(store: TableStore) -> DataFrame | None:
    """The published ledger state."""
    return store.read_months(LEDGER_TABLE)


def _of_same_disputes(disputes: DataFrame, rows: DataFrame) -> DataFrame:
    """All deliveries of the disputes in ``rows``; a later delivery can name another transaction."""
    return disputes.join(rows.select("dispute_id").distinct(), "dispute_id", "left_semi")


def _restricted(store: TableStore, full: Pipeline, ids: DataFrame) -> Pipeline:
    """The pipeline over the raw rows of some transactions; registers and rates stay whole."""
    ids = store.write_clustered("candidates", ids.distinct(), "transaction_id")
    raw = dict(full.raw)
    for feed in ("payment_transactions", "settlements", "disputes"):
        raw[feed] = raw[feed].join(ids, "transaction_id", "left_semi")
    raw["disputes"] = _of_same_disputes(full.raw["disputes"], raw["disputes"])
    return Pipeline(full.spark, raw)


def arrival_marks(full: Pipeline) -> dict[str, str]:
    """The latest arrival in each feed, to be stored with a ledger built from them."""
    tops = [full.raw[feed].select(F.lit(feed).alias("feed"), F.col(at).alias("at")) for feed, at in ARRIVAL_COLUMNS.items()]
    marks = reduce(DataFrame.unionByName, tops).groupBy("feed").agg(F.max("at").alias("at")).collect()
    return {r["feed"]: r["at"].isoformat() for r in marks if r["at"] is not None}


def arrived_since(full: Pipeline, marks: dict[str, str]) -> DataFrame:
    """The transactions whose entries rows that arrived after ``marks`` can change, whatever their event time.

    These are the transactions that the new rows name, those that earlier
    deliveries of the same disputes name, and those with an amount in the
    currency and on the day of a new or corrected rate. A feed without a mark
    is new as a whole.
    """
    def new(feed: str) -> DataFrame:
        rows = full.raw[feed]
        return rows.filter(F.col(ARRIVAL_COLUMNS[feed]) > ntz(_dt.datetime.fromisoformat(marks[feed]))) if feed in marks else rows

    disputes = _of_same_disputes(full.raw["disputes"], new("disputes"))
    named = [rows.select("transaction_id") for rows in (new("payment_transactions"), new("settlements"), disputes)]
    rates = new("fx_rates").select(normalize_currency(F.col("currency")).alias("currency"), F.col("rate_date").alias("day")).distinct()
    first, last = rates.agg(F.min("day"), F.max("day")).first()
    if first is not None:
        for feed, currency, at in (("payment_transactions", "currency", "created_at"), ("settlements", "settlement_currency", "settled_at")):
            # The plain range of times reaches the scan.
            near = full.raw[feed].filter((F.col(at) >= F.lit(first)) & (F.col(at) < F.lit(last + _dt.timedelta(days=1))))
            priced = near.select("transaction_id", normalize_currency(F.col(currency)).alias("currency"), F.to_date(at).alias("day"))
            named.append(priced.join(rates, ["currency", "day"], "left_semi").select("transaction_id"))
    return reduce(DataFrame.unionByName, named).distinct()


def _candidates(store: TableStore, full: Pipeline, moved: DataFrame) -> Pipeline:
    """The pipeline over the transactions in ``moved``, with what is read more than once stored."""
    local = _restricted(store, full, moved)
    # Both are read to find the changed keys and again to derive their entries.
    local.settled = store.write_clustered("candidate_settled", local.settled, "transaction_id", "created_at")
    local.disputes = store.spark.read.parquet(store.write_unpublished("candidate_disputes", local.disputes))
    return local


def changed_since(store: TableStore, full: Pipeline, extra: DataFrame | None = None, staged: bool = False) -> tuple[Pipeline, DataFrame]:
    """The transactions changed since the stored marks, with the reason, and a pipeline over what can have changed.

    A transaction can only change when one of its raw rows has an event time
    after a mark. Those rows are found by filters that reach the scans; the
    exact rule then runs over their transactions alone, which gives the same
    keys because every derivation stays within one transaction. ``extra``
    names further transactions to derive again, such as late rows or those
    of a corrected rate, which the marks can't show. With ``staged``, the
    settled transactions and disputes of ``full`` are stored already, and the
    rule runs over those instead of staging the feeds again.
    """
    marks = led.high_water_marks(read_state(store)).first()
    activity, dispute = ntz(marks.activity_mark), ntz(marks.dispute_mark)
    raw = full.raw
    moved = (
        raw["payment_transactions"].filter(F.col("created_at") > activity).select("transaction_id")
        .unionByName(raw["settlements"].filter(F.col("settled_at") > activity).select("transaction_id"))
        .unionByName(raw["disputes"].filter(
            (F.col("resolved_at") > dispute) | (F.col("opened_at") > dispute)).select("transaction_id"))
    )
    if extra is not None:
        # Read back twice below. Spark can't union it with the changed keys while both are still shuffled by the same key.
        extra = store.spark.read.parquet(store.write_unpublished("named", extra.select("transaction_id").distinct()))
        moved = moved.unionByName(extra)
    local = full if staged else _candidates(store, full, moved)
    stored_marks = full.spark.range(1).select(activity.alias("activity_mark"), dispute.alias("dispute_mark"))
    keys = led.changed_keys(local.settled, local.enriched_disputes, stored_marks)
    if extra is not None:
        # The least reason in alphabetical order stays: 'activity', then 'dispute', then 'named'.
        keys = keys.unionByName(extra.withColumn("reason", F.lit("named"))).groupBy("transaction_id").agg(F.min("reason").alias("reason"))
    return local, keys


def refresh(store: TableStore, full: Pipeline, extra: DataFrame | None = None, marks: dict[str, str] | None = None,
            staged: bool = False) -> DataFrame:
    """Merge the entries changed since the stored marks into the stored ledger; publish and return it.

    Only months that hold a changed transaction, before or after, are read
    whole and rewritten. Columns that the stored ledger lacks are added to it.
    A changed transaction that no longer yields entries loses its old ones.
    ``marks`` replaces the stored arrival marks. ``staged`` is as in
    :func:`changed_since`.
    """
    local, keys = changed_since(store, full, extra, staged)
    ids = store.write_clustered("changed_keys", keys.select("transaction_id"), "transaction_id")
    fresh = led.build_ledger(
        local.settled.join(ids, "transaction_id", "left_semi"), local.disputes.join(ids, "transaction_id", "left_semi"))
    fresh = store.spark.read.parquet(store.write_unpublished("changed_entries", fresh))
    months = store.months_of_keys(LEDGER_TABLE, fresh, "transaction_id", "transaction_at", ids)
    merged = led.upsert(store.read_months(LEDGER_TABLE, months), fresh, "transaction_id", ids)
    store.write_months(LEDGER_TABLE, merged, "transaction_at", replaced=months, meta=None if marks is None else {ARRIVED: marks})
    return read_state(store)


def refresh_with_late_rows(store: TableStore, full: Pipeline) -> DataFrame:
    """A refresh that equals a full build: it also takes in what arrived late.

    The marks of :func:`refresh` are event times, so a row that arrives late
    with an earlier time stays unseen. This one also compares arrival times
    with those stored with the ledger, which :func:`write_state` sets.
    """
    known = store.meta(LEDGER_TABLE).get(ARRIVED, {})
    return refresh(store, full, arrived_since(full, known), arrival_marks(full))


def backfill_month(store: TableStore, full: Pipeline, month: str) -> DataFrame:
    """Replace the stored entries of transaction month ``month`` ('YYYY-MM') by a fresh build.

    Only transactions with a delivery created in that month are staged and
    derived. Other months' files are neither read nor written.
    """
    first = _dt.datetime.strptime(month, "%Y-%m")
    after = (first + _dt.timedelta(days=32)).replace(day=1)
    created = full.raw["payment_transactions"].filter((F.col("created_at") >= ntz(first)) & (F.col("created_at") < ntz(after)))
    entries = _restricted(store, full, created.select("transaction_id")).ledger
    store.write_months(LEDGER_TABLE, entries.filter(month_of("transaction_at") == month), "transaction_at", replaced=[month])
    return read_state(store)


def drift(refreshed: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Transactions whose multiset of entries differs between a refresh and a full rebuild.

    Entries of both sides are tagged and grouped by a 128-bit digest of all
    their columns, so equal entries cancel without a row-by-row join and only
    the digests travel, once, to their transaction.
    """
    cols = led.LEDGER_COLUMNS
    both = refreshed.select(*cols, F.lit(1).alias("_r"), F.lit(0).alias("_f")).unionByName(
        rebuilt.select(*cols, F.lit(0).alias("_r"), F.lit(1).alias("_f"))
    )
    # A missing value differs from every text, so that it can't change places with its neighbour.
    values = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in cols]
    digest = F.unhex(F.md5(F.concat_ws("\u001f", *values))).alias("_entry")
    per_entry = (
        both.select("transaction_id", "revenue_category", digest, "_r", "_f").repartition("transaction_id")
        .groupBy("transaction_id", "revenue_category", "_entry").agg(F.sum("_r").alias("_r"), F.sum("_f").alias("_f"))
    )
    return (
        per_entry.groupBy("transaction_id")
        .agg(
            F.sum("_r").cast("bigint").alias("in_refresh"),
            F.sum("_f").cast("bigint").alias("in_full"),
            F.max(F.when(F.col("_r") > 0, F.col("revenue_category"))).alias("refresh_category"),
            F.max(F.when(F.col("_f") > 0, F.col("revenue_category"))).alias("full_category"),
            F.max(F.col("_r") != F.col("_f")).alias("_differs"),
        )
        .filter("_differs")
        .drop("_differs")
    )
