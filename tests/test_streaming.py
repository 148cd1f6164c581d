"""Streaming jobs give the batch result whatever the batch boundaries, and resume after a stop."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.pipeline import Pipeline
from ledgerline.sources.readers import read_feed
from ledgerline.sources.store import TableStore, shared_root
from ledgerline.streaming import jobs


def _landing(spark, folder, feeds, pieces):
    """Split each feed into ``pieces`` files, later loads first in some files, in a fresh landing folder."""
    root = shared_root(spark, f"test-landing-{uuid.uuid4().hex[:8]}")
    for feed in feeds:
        df = read_feed(spark, folder, feed)
        part = F.pmod(F.xxhash64("loaded_at", *df.columns[:1]), F.lit(pieces))
        for i in range(pieces):
            df.filter(part == i).coalesce(1).write.parquet(f"{root}/{feed}-{i:03d}.parquet")
    return root


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def _store(spark, name):
    return TableStore(spark, shared_root(spark, f"test-{name}-{uuid.uuid4().hex[:8]}"))


@pytest.fixture(scope="module")
def landing(spark, odd_dir):
    return _landing(spark, odd_dir, ["payment_transactions", "settlements", "disputes"], 4)


def test_ingest_equals_batch_staging_across_batches_and_restart(spark, odd_dir, landing):
    store = _store(spark, "ingest")
    got = jobs.stream_ingest_transactions(spark, landing, store, max_files_per_trigger=1)
    assert _sorted(got) == _sorted(Pipeline.from_folder(spark, odd_dir).transactions)
    versions = store.versions(jobs.LANDED)
    again = jobs.stream_ingest_transactions(spark, landing, store, max_files_per_trigger=1)
    assert store.versions(jobs.LANDED) == versions
    assert _sorted(again) == _sorted(got)


def test_replayed_batch_is_skipped(spark, odd_dir):
    store = _store(spark, "replay")
    batch = read_feed(spark, odd_dir, "payment_transactions")
    jobs.ingest_batch(store, batch, 0)
    jobs.ingest_batch(store, batch.limit(0), 0)
    assert store.versions(jobs.LANDED) == [1]


def test_ledger_stream_equals_full_build(spark, odd_dir, landing):
    p = Pipeline.from_folder(spark, odd_dir)
    store = _store(spark, "ledger")
    got = jobs.stream_ledger_refresh(spark, landing, store, p.raw["fx_rates"], p.raw["processors"], max_files_per_trigger=2)
    assert _sorted(got) == _sorted(p.ledger)


def test_daily_volume_counts_first_delivery_once(spark, odd_dir, landing):
    store = _store(spark, "volume")
    got = jobs.stream_merchant_daily_volume(spark, landing, store, max_files_per_trigger=1)
    raw = read_feed(spark, odd_dir, "payment_transactions")
    first = raw.groupBy("transaction_id").agg(F.min(F.struct("loaded_at", "merchant_id", "transaction_type", "gross_amount_cents", "created_at")).alias("f")).select("f.*")
    typ = F.lower(F.trim("transaction_type"))
    expected = first.filter(typ.isin("charge", "refund")).groupBy("merchant_id", F.to_date("created_at").alias("activity_date")).agg(
        F.count_if(typ == "charge").alias("charges"), F.count_if(typ == "refund").alias("refunds"),
        F.coalesce(F.sum(F.when(typ == "charge", F.col("gross_amount_cents"))), F.lit(0)).cast("bigint").alias("charge_amount_cents"),
        F.coalesce(F.sum(F.when(typ == "refund", F.col("gross_amount_cents"))), F.lit(0)).cast("bigint").alias("refund_amount_cents"),
    )
    assert _sorted(got) == _sorted(expected)


def test_open_dispute_exposure(spark, odd_dir, landing):
    p = Pipeline.from_folder(spark, odd_dir)
    store = _store(spark, "exposure")
    got = jobs.stream_open_dispute_exposure(spark, landing, store, p.transactions, max_files_per_trigger=1)
    expected = (
        p.disputes.filter(F.col("status") == "open").join(p.transactions.select("transaction_id", "merchant_id"), "transaction_id")
        .groupBy("merchant_id").agg(F.count(F.lit(1)).alias("open_disputes"), F.sum("amount_cents").cast("bigint").alias("open_amount_cents"))
    )
    assert _sorted(got) == _sorted(expected)


def test_late_delivery_with_greater_load_time_wins(spark):
    store = _store(spark, "late")
    schema = read_feed.__globals__["FEED_SCHEMAS"]["payment_transactions"]
    # Made-up deliveries of one transaction, arriving out of load order.
    later = (("t1", "m1", "P01", "charge", 100, "USD", 3, "disputed", dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)),)
    earlier = (("t1", "m1", "P01", "charge", 100, "USD", 3, "captured", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)),)
    jobs.ingest_batch(store, spark.createDataFrame(later, schema), 0)
    jobs.ingest_batch(store, spark.createDataFrame(earlier, schema), 1)
    assert jobs.staged_from(store).select("status").first()[0] == "disputed"


def test_a_stopped_volume_batch_finishes_when_it_runs_again(spark, monkeypatch):
    store = _store(spark, "volume-stop")
    schema = read_feed.__globals__["FEED_SCHEMAS"]["payment_transactions"]
    # Made-up deliveries: the one loaded first arrives last and names another merchant.
    rows = [("t1", m, "P01", "charge", 100, "USD", 3, "captured", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, d)) for m, d in (("m1", 9), ("m2", 2))]
    first, second = (spark.createDataFrame([r], schema) for r in rows)
    jobs.volume_batch(store, first, 0)
    write = TableStore.write_months

    def stop(self, table, *args, **kwargs):
        if table == jobs.VOLUME:
            raise RuntimeError("stopped")
        write(self, table, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(TableStore, "write_months", stop)
        jobs.volume_batch(store, second, 1)
    assert [r.merchant_id for r in store.read_months(jobs.VOLUME).collect()] == ["m1"]
    jobs.volume_batch(store, second, 1)
    assert [r.merchant_id for r in store.read_months(jobs.VOLUME).collect()] == ["m2"]
