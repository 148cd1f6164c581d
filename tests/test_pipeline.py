"""The daily build, CSV landing, date spine, retention and the risk model."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import facts
from ledgerline.operators.ledger import LEDGER_COLUMNS
from ledgerline.plans import nightly, queries
from ledgerline.plans.pipeline import Pipeline
from ledgerline.sources import load_csv
from ledgerline.sources.readers import SchemaMismatch, read_feed
from ledgerline.sources.schemas import DISPUTES
from ledgerline.sources.store import TableStore, shared_root
from ledgerline.functions.dates import ntz

PUBLISHED = ["stage_transactions", "settle_transactions", "build_ledger", "revenue_by_merchant_month", "merchant_metrics", "dim_date"]


def test_second_nightly_run_changes_no_table(spark, odd_dir):
    store = TableStore(spark, shared_root(spark, f"test-nightly-{uuid.uuid4().hex[:8]}"))
    feeds = Pipeline.from_folder(spark, odd_dir).raw
    first = {r.check_name: r.failures for r in nightly.nightly_build(spark, feeds, store).collect()}
    snapshot = {t: Counter(tuple(r) for r in nightly.stored_table(store, t).collect()) for t in PUBLISHED}
    history = Counter(tuple(r) for r in store.read("merchant_history").collect())
    with pytest.raises(nightly.ChecksFailed):
        nightly.nightly_build(spark, feeds, store, raise_on_failure=True)
    assert len(first) == 42
    for t in PUBLISHED:
        assert Counter(tuple(r) for r in nightly.stored_table(store, t).collect()) == snapshot[t], t
    assert Counter(tuple(r) for r in store.read("merchant_history").collect()) == history
    assert store.meta("run_status")["failed"]


def test_load_csv_reads_declared_types_and_fails_on_bad_values(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    # A made-up dispute feed for the test.
    (folder / "good.csv").write_text(
        "dispute_id,transaction_id,reason,status,amount_cents,opened_at,resolved_at,loaded_at\n"
        "D1,T1,fraudulent,open,4990,2026-07-06 10:00:00,,2026-07-07 01:00:00\n"
    )
    (folder / "bad.csv").write_text(
        "dispute_id,transaction_id,reason,status,amount_cents,opened_at,resolved_at,loaded_at\n"
        "D1,T1,fraudulent,open,lots,2026-07-06 10:00:00,,2026-07-07 01:00:00\n"
    )
    row = load_csv(spark, str(folder / "good.csv"), DISPUTES).first()
    assert row.amount_cents == 4990 and row.resolved_at is None and row.opened_at == dt.datetime(2026, 7, 6, 10)
    with pytest.raises(Exception):
        load_csv(spark, str(folder / "bad.csv"), DISPUTES).collect()


def test_feed_with_wrong_type_is_rejected(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("typed")
    spark.createDataFrame([("D1", "7")], "dispute_id string, amount_cents string").write.parquet(str(folder / "disputes.parquet"))
    with pytest.raises(SchemaMismatch):
        read_feed(spark, str(folder), "disputes")


def test_date_spine_end_is_exclusive(spark):
    spine = facts.date_spine(spark, "2026-01-01", "2026-12-31")
    days = facts.dim_date(spine)
    assert days.count() == 364
    first = days.orderBy("date_day").first()
    assert (first.year_month, first.day_of_week_number, first.is_weekend) == ("2026-01", 4, False)
    assert facts.date_spine(spark, "2026-01-02", "2026-01-01").count() == 0


def test_cohort_retention_is_a_share_of_cohort_size(spark, small_dir):
    rows = queries.cohort_retention(spark, small_dir).collect()
    assert rows and all(0 < r.retention <= 1 and r.active_merchants <= r.cohort_size for r in rows)


def test_risk_model_scores_recent_charges_better_than_chance(spark, data_root):
    scored = queries.dispute_risk_model(spark, str(data_root / "sf0.01"))
    stats = scored.agg(F.min("dispute_score"), F.max("dispute_score"), F.first("holdout_auc"), F.count(F.lit(1))).first()
    assert 0 <= stats[0] <= stats[1] <= 1
    assert stats[2] > 0.5
    recent = Pipeline.from_folder(spark, str(data_root / "sf0.01")).transactions.filter(
        (F.col("transaction_type") == "charge") & (F.col("created_at") >= ntz(queries.RISK_SCORE_FROM))
    )
    assert stats[3] == recent.count()


def test_tagged_columns_are_masked_and_views_published(spark):
    from ledgerline.sources.views import mask_tagged, publish_view, tag_pii

    # Made-up contact rows for the test.
    df = tag_pii(spark.createDataFrame([("m1", "billing@x.example", "Alpha")], "id string, email string, name string"), "email")
    masked = mask_tagged(df)
    assert masked.first().email == "bi*****@x.example" and masked.first().name == "Alpha"
    assert masked.schema["email"].metadata == {"pii": True}
    publish_view(masked, "masked_contacts")
    assert spark.sql("select email from masked_contacts").first()[0] == "bi*****@x.example"


def test_cac_from_spend(spark, small_dir):
    from decimal import Decimal

    from ledgerline.operators import reports

    p = Pipeline.from_folder(spark, small_dir)
    months = [r[0] for r in p.merchants.select(F.trunc("signup_date", "month")).distinct().limit(3).collect()]
    spend = spark.createDataFrame([(m, Decimal("300.00")) for m in months], "cohort_month date, spend_usd decimal(24,2)")
    cac = reports.cac_from_spend(p.merchants, spend)
    out = reports.merchant_metrics_with_cac(p.merchants, p.merchant_activity, cac)
    assert out.count() == p.merchants.count()
    with_cac = out.filter(F.col("cac_usd").isNotNull()).collect()
    assert with_cac and all(r.cac_usd > 0 for r in with_cac)


def test_daily_run_lands_each_feed_once(spark, small_dir):
    store = TableStore(spark, shared_root(spark, f"test-landing-{uuid.uuid4().hex[:8]}"))
    p = Pipeline.from_folder(spark, small_dir)
    tables = nightly.write_tables(p, store, with_history=False)
    assert all(store.root in file for file in p.transactions.inputFiles() + p.quarantine.inputFiles())
    assert tables["staging_quarantine"].count() == Pipeline.from_folder(spark, small_dir).quarantine.count() > 0
    # What is stored by transaction is counted by transaction without another shuffle.
    for name in ("stage_transactions", "settle_transactions", "fct_transactions"):
        assert "Exchange" not in tables[name].groupBy("transaction_id").count()._jdf.queryExecution().executedPlan().toString()
    # The next run refreshes the ledger from the stored tables and stages no candidates from the feeds.
    before = sorted(map(str, tables["build_ledger"].collect()))
    after = nightly._write_ledger(p, store, LEDGER_COLUMNS)
    assert sorted(map(str, after.collect())) == before
    assert not store._fs.exists(store._Path(f"{store.root}/candidates"))
