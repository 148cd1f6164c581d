"""Streaming jobs: staged-transaction ingest, ledger refresh, daily volume, dispute exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import normalize_code
from ledgerline.operators import staging
from ledgerline.operators.common import latest_per_key
from ledgerline.operators.ledger import LEDGER_COLUMNS
from ledgerline.plans.pipeline import Pipeline
from ledgerline.sources.store import TableStore, month_of
from ledgerline.streaming.runner import feed_stream, last_batch, run_available


def _replace_keys(current: DataFrame | None, fresh: DataFrame, touched: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose key was not touched, plus ``fresh`` (NULL keys match each other)."""
    if current is None:
        return fresh
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(touched[k])
        cond = c if cond is None else cond & c
    kept = current.join(touched, cond, "left_anti")
    return kept.unionByName(fresh.select(*current.columns))


# -- ingest -------------------------------------------------------------------

LANDED = "landed_transactions"


def ingest_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Upsert one batch of deliveries: a delivery wins only with a greater ``loaded_at``.

    The landed table is kept per month of creation. Only months where the
    batch's transactions live now or will live are read and rewritten; the
    others are carried into the new version by reference.
    """
    if batch_id <= last_batch(store, LANDED):
        return
    landed = staging.land_transactions(batch).persist()
    months = store.months_of_keys(LANDED, landed, "transaction_id", "created_at")
    previous = store.read_months(LANDED, months)
    merged = landed if previous is None else latest_per_key(previous.unionByName(landed), ["transaction_id"], ["loaded_at"])
    store.write_months(LANDED, merged, "created_at", replaced=months, meta={"batch_id": batch_id})
    landed.unpersist()


def stream_ingest_transactions(spark: SparkSession, landing_dir: str, store: TableStore,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest new transaction files into the staged table; returns the valid staged rows.

    Rejected records stay in the landed table with their reason (the
    quarantine). The result equals batch staging over the same files.
    """
    stream = feed_stream(spark, landing_dir, "payment_transactions", max_files_per_trigger)
    run_available(stream, lambda df, bid: ingest_batch(store, df, bid), f"{store.root}/_checkpoints/ingest")
    return staged_from(store)


def landed_from(store: TableStore) -> DataFrame:
    """All landed records (valid and rejected) across months."""
    return store.read_months(LANDED)


def staged_from(store: TableStore) -> DataFrame:
    return landed_from(store).filter(F.col("reject_reason").isNull()).select(*staging.STAGED_TRANSACTION_COLUMNS)


# -- ledger refresh -------------------------------------------------------------

LEDGER = "stream_ledger"
_FEEDS = {"t": "payment_transactions", "s": "settlements", "d": "disputes"}


def _tagged(spark: SparkSession, landing_dir: str, max_files: int | None) -> DataFrame:
    from ledgerline.sources.schemas import FEED_SCHEMAS

    parts = []
    for tag, feed in _FEEDS.items():
        s = feed_stream(spark, landing_dir, feed, max_files)
        cols = {t: F.lit(None).cast(FEED_SCHEMAS[f]) for t, f in _FEEDS.items()}
        cols[tag] = F.struct(*[F.col(c) for c in s.columns])
        parts.append(s.select(F.lit(tag).alias("_feed"), *[cols[t].alias(t) for t in _FEEDS]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_stream_ledger(store: TableStore) -> DataFrame | None:
    """The streamed ledger, or None before its first batch."""
    return store.read_months(LEDGER)


def ledger_batch(spark: SparkSession, store: TableStore, batch: DataFrame, batch_id: int,
                 fx: DataFrame, processors: DataFrame) -> None:
    """Store the batch's raw rows, re-derive every transaction it names, replace their entries.

    The ledger is kept as one dataset per transaction month. Only months that
    can hold entries of the touched transactions are rewritten: the months of
    every received delivery's creation time for those transactions. Other
    months are carried into the new version by reference, so a batch costs
    the months it touches, not the whole ledger.
    """
    if batch_id <= last_batch(store, LEDGER):
        return
    manifest = store.manifest(LEDGER) or {"paths": {}, "meta": {}}
    meta = manifest.get("meta", {})
    raw_parts = {t: list(meta.get("raw", {}).get(t, [])) for t in _FEEDS}
    batch = batch.persist()
    for tag in _FEEDS:
        rows = batch.filter(F.col("_feed") == tag).select(f"{tag}.*")
        if not rows.isEmpty():
            raw_parts[tag].append(store.write_unpublished(f"raw_{_FEEDS[tag]}", rows))
    touched = batch.select(F.coalesce("t.transaction_id", "s.transaction_id", "d.transaction_id").alias("transaction_id")).distinct()
    touched = store.write_unpublished("touched", touched)
    touched_df = spark.read.parquet(touched)
    batch.unpersist()

    def received(tag: str) -> DataFrame:
        from ledgerline.sources.schemas import FEED_SCHEMAS

        paths = raw_parts[tag]
        if not paths:
            return spark.createDataFrame([], FEED_SCHEMAS[_FEEDS[tag]])
        return spark.read.schema(FEED_SCHEMAS[_FEEDS[tag]]).parquet(*paths).join(touched_df, "transaction_id", "left_semi")

    feeds = {_FEEDS[t]: received(t) for t in _FEEDS}
    feeds.update({"fx_rates": fx, "processors": processors})
    fresh = Pipeline(spark, feeds).ledger.select(*LEDGER_COLUMNS)
    months = [r[0] for r in feeds["payment_transactions"].select(month_of("created_at")).distinct().collect()]
    previous = store.read_months(LEDGER, months)
    rewritten = fresh if previous is None else previous.join(touched_df, "transaction_id", "left_anti").unionByName(fresh)
    store.write_months(LEDGER, rewritten, "transaction_at", replaced=months, meta={"batch_id": batch_id, "raw": raw_parts})


def stream_ledger_refresh(spark: SparkSession, landing_dir: str, store: TableStore, fx: DataFrame,
                          processors: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the ledger current from the three feeds' streams; returns the stored ledger."""
    fx_stored = store.spark.read.parquet(store.write("fx_rates", fx))
    proc_stored = store.spark.read.parquet(store.write("processors", processors))
    stream = _tagged(spark, landing_dir, max_files_per_trigger)
    run_available(
        stream, lambda df, bid: ledger_batch(spark, store, df, bid, fx_stored, proc_stored),
        f"{store.root}/_checkpoints/ledger",
    )
    return read_stream_ledger(store)


# -- daily volume -------------------------------------------------------------

FIRST = "first_deliveries"
VOLUME = "daily_volume"
_VOLUME_KEYS = ["merchant_id", "activity_date"]


def _first_rows(df: DataFrame) -> DataFrame:
    slim = df.select(
        "transaction_id", "loaded_at", "merchant_id", normalize_code(F.col("transaction_type")).alias("transaction_type"),
        "gross_amount_cents", F.to_date("created_at").alias("activity_date"),
    )
    first = F.min(F.struct("loaded_at", "merchant_id", "transaction_type", "gross_amount_cents", "activity_date")).alias("_f")
    return slim.groupBy("transaction_id").agg(first).select("transaction_id", "_f.*")


def _volume(rows: DataFrame) -> DataFrame:
    charge = F.col("transaction_type") == "charge"
    refund = F.col("transaction_type") == "refund"
    return rows.filter(charge | refund).groupBy(*_VOLUME_KEYS).agg(
        F.count_if(charge).alias("charges"),
        F.count_if(refund).alias("refunds"),
        F.coalesce(F.sum(F.when(charge, F.col("gross_amount_cents"))), F.lit(0)).cast("bigint").alias("charge_amount_cents"),
        F.coalesce(F.sum(F.when(refund, F.col("gross_amount_cents"))), F.lit(0)).cast("bigint").alias("refund_amount_cents"),
    )


def volume_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Fold a batch into the first deliveries and recompute only the merchant-days it touches.

    Both states are kept per month of activity; only months holding the
    batch's transactions (before or after the batch) or its merchant-days
    are read and rewritten, the others are carried by reference. The first
    deliveries are published together with the days to recompute, so a batch
    stopped before its volumes are published finishes them when it runs again.
    """
    if batch_id <= last_batch(store, VOLUME):
        return
    spark = batch.sparkSession
    if last_batch(store, FIRST) < batch_id:
        incoming = _first_rows(batch).persist()
        months = store.months_of_keys(FIRST, incoming, "transaction_id", "activity_date")
        previous = store.read_months(FIRST, months)
        merged, days = incoming, incoming.select(*_VOLUME_KEYS)
        if previous is not None:
            merged = _first_rows_from_firsts(previous.unionByName(incoming))
            days = days.unionByName(previous.join(incoming.select("transaction_id"), "transaction_id", "left_semi").select(*_VOLUME_KEYS))
        changed = store.write_unpublished("touched_days", days.distinct())
        store.write_months(FIRST, merged, "activity_date", replaced=months, meta={"batch_id": batch_id, "days": changed})
        incoming.unpersist()
    touched_days = spark.read.parquet(store.meta(FIRST)["days"])
    months = [r[0] for r in touched_days.select(month_of("activity_date")).distinct().collect()]
    first = store.read_months(FIRST, months)
    same_day = first["merchant_id"].eqNullSafe(touched_days["merchant_id"]) & first["activity_date"].eqNullSafe(touched_days["activity_date"])
    fresh = _volume(first.join(touched_days, same_day, "left_semi"))
    volumes = _replace_keys(store.read_months(VOLUME, months), fresh, touched_days, _VOLUME_KEYS)
    store.write_months(VOLUME, volumes, "activity_date", replaced=months, meta={"batch_id": batch_id})


def _first_rows_from_firsts(rows: DataFrame) -> DataFrame:
    first = F.min(F.struct("loaded_at", "merchant_id", "transaction_type", "gross_amount_cents", "activity_date")).alias("_f")
    return rows.groupBy("transaction_id").agg(first).select("transaction_id", "_f.*")


def stream_merchant_daily_volume(spark: SparkSession, landing_dir: str, store: TableStore,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily charge and refund volume per merchant, each transaction counted once by its first delivery."""
    stream = feed_stream(spark, landing_dir, "payment_transactions", max_files_per_trigger)
    run_available(stream, lambda df, bid: volume_batch(store, df, bid), f"{store.root}/_checkpoints/volume")
    return store.read_months(VOLUME).select(*_VOLUME_KEYS, "charges", "refunds", "charge_amount_cents", "refund_amount_cents")


# -- open dispute exposure ---------------------------------------------------------

EXPOSURE = "dispute_exposure"


DISPUTE_STATES = "dispute_states"


def exposure_batch(store: TableStore, batch: DataFrame, batch_id: int, merchants_of: DataFrame) -> None:
    """Fold a batch of dispute deliveries into dispute states and recompute touched merchants.

    Dispute states are kept per month of opening; only months holding the
    batch's disputes are read and rewritten. The exposure table holds one row
    per merchant and is replaced for the touched merchants.
    """
    if batch_id <= last_batch(store, EXPOSURE):
        return
    spark = batch.sparkSession
    landed = staging.land_disputes(batch).persist()
    months = store.months_of_keys(DISPUTE_STATES, landed, "dispute_id", "opened_at")
    previous = store.read_months(DISPUTE_STATES, months)
    merged = landed if previous is None else latest_per_key(previous.unionByName(landed), ["dispute_id"], ["loaded_at"])
    store.write_months(DISPUTE_STATES, merged, "opened_at", replaced=months, meta={"batch_id": batch_id})
    states = store.read_months(DISPUTE_STATES)
    touched_txn = landed.select("transaction_id").distinct()
    touched = spark.read.parquet(
        store.write_unpublished("touched_merchants", merchants_of.join(touched_txn, "transaction_id", "left_semi").select("merchant_id").distinct())
    )
    open_now = states.filter(F.col("reject_reason").isNull() & (F.col("status") == "open")).join(merchants_of, "transaction_id")
    fresh = (
        open_now.join(touched, open_now["merchant_id"].eqNullSafe(touched["merchant_id"]), "left_semi")
        .groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("open_disputes"), F.sum("amount_cents").cast("bigint").alias("open_amount_cents"))
    )
    current = store.read(EXPOSURE, part="exposure")
    nxt = _replace_keys(current, fresh, touched, ["merchant_id"])
    store.publish(EXPOSURE, {"exposure": store.write_unpublished(EXPOSURE, nxt)}, meta={"batch_id": batch_id})
    landed.unpersist()


def stream_open_dispute_exposure(spark: SparkSession, landing_dir: str, store: TableStore, staged_transactions: DataFrame,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Open dispute count and amount per merchant from the dispute lifecycle stream."""
    merchants_of = spark.read.parquet(store.write("transaction_merchants", staged_transactions.select("transaction_id", "merchant_id")))
    stream = feed_stream(spark, landing_dir, "disputes", max_files_per_trigger)
    run_available(stream, lambda df, bid: exposure_batch(store, df, bid, merchants_of), f"{store.root}/_checkpoints/exposure")
    return store.read(EXPOSURE, part="exposure")
