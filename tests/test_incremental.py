"""Ledger refresh, upsert and backfill: semantics and idempotence."""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.operators import ledger as led
from ledgerline.plans import incremental
from ledgerline.plans.pipeline import Pipeline
from ledgerline.sources.store import TableStore, shared_root


def _bag(df):
    return Counter(tuple(r) for r in df.select(*led.LEDGER_COLUMNS).collect())


def _store(spark):
    return TableStore(spark, shared_root(spark, f"test-incr-{uuid.uuid4().hex[:8]}"))


def test_refresh_of_a_full_build_changes_nothing(spark, odd_dir):
    full = Pipeline.from_folder(spark, odd_dir)
    store = _store(spark)
    built = incremental.write_state(store, full.ledger)
    assert led.changed_keys(full.settled, full.enriched_disputes, led.high_water_marks(built)).count() == 0
    assert _bag(incremental.refresh(store, full)) == _bag(built)
    assert len(store.versions(incremental.LEDGER_TABLE)) == 2


def test_marks_of_an_empty_ledger_are_the_floor(spark, small_dir):
    empty = Pipeline.from_folder(spark, small_dir).ledger.limit(0)
    row = led.high_water_marks(empty).first()
    assert row.dispute_mark == led.MARK_FLOOR and row.activity_mark == led.MARK_FLOOR


def test_upsert_adds_new_columns_and_never_deletes(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    changes = spark.createDataFrame([("b", 20, "x"), ("c", 30, "y")], "k string, v int, extra string")
    got = sorted(tuple(r) for r in led.upsert(target, changes, "k").collect())
    assert got == [("a", 1, None), ("b", 20, "x"), ("c", 30, "y")]
    dropped = spark.createDataFrame([("b", 21)], "k string, v int")
    wide = spark.createDataFrame([("a", 1, "keep")], "k string, v int, old string")
    assert sorted(tuple(r) for r in led.upsert(wide, dropped, "k").collect()) == [("a", 1, "keep"), ("b", 21, None)]


def test_refresh_equals_one_over_all_transactions(spark, small_dir, odd_dir):
    import datetime as dt

    for folder in (small_dir, odd_dir):
        full, store = Pipeline.from_folder(spark, folder), _store(spark)
        previous = incremental.write_state(store, full.cut(dt.datetime(2025, 7, 1)).ledger)
        expected = _bag(led.refresh_ledger(previous, full.settled, full.disputes, full.enriched_disputes))
        before = store.months(incremental.LEDGER_TABLE)
        assert _bag(incremental.refresh(store, full)) == expected
        carried = [m for m, path in store.months(incremental.LEDGER_TABLE).items() if before.get(m) == path]
        assert folder == odd_dir or carried  # months without changes keep their files


def test_refresh_adds_columns_and_derives_named_transactions_again(spark, small_dir):
    full, store = Pipeline.from_folder(spark, small_dir), _store(spark)
    stored = full.ledger.drop("payout_id").withColumn("note", F.lit("kept"))
    incremental.write_state(store, stored)
    one = full.settled.filter("payout_id is not null").select("transaction_id").limit(1).collect()[0][0]
    state = incremental.refresh(store, full, extra=spark.createDataFrame([(one,)], "transaction_id string"))
    assert set(state.columns) == {*led.LEDGER_COLUMNS, "note"}
    named = F.col("transaction_id") == one
    assert state.filter(named & F.col("payout_id").isNotNull() & F.col("note").isNull()).count() > 0
    assert state.filter(~named & (F.col("payout_id").isNotNull() | F.col("note").isNull())).count() == 0
    assert state.count() == full.ledger.count()


def test_backfill_twice_is_stable_and_touches_one_month(spark, odd_dir):
    full = Pipeline.from_folder(spark, odd_dir)
    store = _store(spark)
    incremental.write_state(store, full.cut(__import__("datetime").datetime(2025, 7, 1)).ledger)
    before = store.months(incremental.LEDGER_TABLE)
    once = _bag(incremental.backfill_month(store, full, "2025-03"))
    twice = _bag(incremental.backfill_month(store, full, "2025-03"))
    assert once == twice
    after = store.months(incremental.LEDGER_TABLE)
    assert {m for m in before | after if before.get(m) != after.get(m)} == {"2025-03"}
    march = full.ledger.filter(F.date_format("transaction_at", "yyyy-MM") == "2025-03")
    assert sum(v for k, v in once.items() if k[5].strftime("%Y-%m") == "2025-03") == march.count()


def _bag_rows(rows):
    from decimal import Decimal

    return Counter(tuple(v.normalize() if isinstance(v, Decimal) else v for v in r) for r in rows)


def test_backfill_of_a_month_that_became_empty_hides_its_old_entries(spark, odd_dir):
    import datetime as dt

    full = Pipeline.from_folder(spark, odd_dir)
    store = _store(spark)
    incremental.write_state(store, full.cut(dt.datetime(2025, 7, 1)).ledger)
    # Feeds without the month's transactions, as if they had been withdrawn at the source.
    without = full.raw["payment_transactions"].filter(F.date_format("created_at", "yyyy-MM") != "2025-03")
    emptied = Pipeline(spark, {**{k: full.raw[k] for k in full.raw}, "payment_transactions": without})
    state = incremental.backfill_month(store, emptied, "2025-03")
    assert state.filter(F.date_format("transaction_at", "yyyy-MM") == "2025-03").count() == 0
    restored = incremental.backfill_month(store, full, "2025-03")
    march = full.ledger.filter(F.date_format("transaction_at", "yyyy-MM") == "2025-03").count()
    assert restored.filter(F.date_format("transaction_at", "yyyy-MM") == "2025-03").count() == march


def test_refresh_with_late_rows_equals_a_full_build(spark, small_dir, odd_dir):
    import datetime as dt

    for folder in (small_dir, odd_dir):
        full, store = Pipeline.from_folder(spark, folder), _store(spark)
        earlier = full.cut(dt.datetime(2025, 7, 1))
        incremental.write_state(store, earlier.ledger, incremental.arrival_marks(earlier))
        built = _bag(full.ledger)
        assert _bag(incremental.refresh_with_late_rows(store, full)) == built
        marks = store.meta(incremental.LEDGER_TABLE)[incremental.ARRIVED]
        assert incremental.arrived_since(full, marks).count() == 0
        months = store.months(incremental.LEDGER_TABLE)
        assert _bag(incremental.refresh_with_late_rows(store, full)) == built
        assert store.months(incremental.LEDGER_TABLE) == months  # not a file is written again


def test_late_rows_of_every_kind_are_taken_in(spark):
    """Rows made for the test; each later delivery has an event time before the marks."""
    import datetime as dt
    from decimal import Decimal

    from ledgerline.sources.schemas import FEED_SCHEMAS

    early, late, end = dt.datetime(2025, 1, 2), dt.datetime(2025, 3, 1), dt.datetime(2025, 2, 1)

    def transaction(name, loaded=early, status="captured", currency="USD", at=early):
        return name, "M1", "P1", "charge", 10_000, currency, 100, status, at, loaded

    def dispute(name, transaction_id, loaded, status="open"):
        return name, transaction_id, "fraud", status, 10_000, early, None, loaded

    rows = {
        "payment_transactions": [
            *[transaction(n) for n in ("kept", "settled late", "withdrawn", "disputed late", "dispute moves away", "dispute moves here")],
            transaction("last", at=end), transaction("priced again", currency="EUR"), transaction("arrives late", late), transaction("withdrawn", late, "unknown")],
        "settlements": [("S1", "settled late", 9_900, "USD", None, early, "PO1", late)],
        "disputes": [dispute("D1", "disputed late", late), dispute("D2", "dispute moves away", early), dispute("D2", "dispute moves here", late)],
        "fx_rates": [("EUR", early.date(), Decimal("1.1"), early), ("EUR", early.date(), Decimal("1.2"), late)],
        "processors": [("P1", "One", "USD", 2)],
    }
    full = Pipeline(spark, {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in FEED_SCHEMAS.items()})
    store, earlier = _store(spark), full.cut(dt.datetime(2025, 2, 15))
    before = _bag(incremental.write_state(store, earlier.ledger, incremental.arrival_marks(earlier)))
    after = _bag(incremental.refresh_with_late_rows(store, full))
    assert after == _bag(full.ledger)
    assert {r[0] for r in before if r in after} == {"kept", "last"}
    assert {r[0] for r in before} - {r[0] for r in after} == {"withdrawn"}


def test_late_rows_are_taken_in_when_only_small_sides_are_broadcast(spark, small_dir):
    import datetime as dt

    full, store = Pipeline.from_folder(spark, small_dir), _store(spark)
    earlier = full.cut(dt.datetime(2025, 7, 1))
    incremental.write_state(store, earlier.ledger, incremental.arrival_marks(earlier))
    expected = _bag(full.ledger)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "10k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        assert _bag(incremental.refresh_with_late_rows(store, full)) == expected
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_candidates_are_derived_once_and_drift_sees_every_column(spark, small_dir):
    import datetime as dt

    full, store = Pipeline.from_folder(spark, small_dir), _store(spark)
    incremental.write_state(store, full.cut(dt.datetime(2025, 7, 1)).ledger)
    local, _ = incremental.changed_since(store, full)
    assert all(store.root in file for file in local.settled.inputFiles() + local.disputes.inputFiles())

    entry = {c: None for c in led.LEDGER_COLUMNS} | {"revenue_category": "revenue"}
    schema = ", ".join(f"{c} string" for c in led.LEDGER_COLUMNS)
    one = spark.createDataFrame([tuple((entry | {"transaction_id": t, "merchant_id": "x"}).values()) for t in "ab"], schema)
    other = spark.createDataFrame([tuple((entry | {"transaction_id": t, c: "x"}).values()) for t, c in (("a", "merchant_id"), ("b", "processor_id"))], schema)
    assert [tuple(r) for r in incremental.drift(one, other).collect()] == [("b", 1, 1, "revenue", "revenue")]


def test_refresh_from_stored_tables_equals_one_from_the_feeds(spark, small_dir, odd_dir):
    import datetime as dt

    for folder in (small_dir, odd_dir):
        states = []
        for staged in (False, True):
            full, store = Pipeline.from_folder(spark, folder), _store(spark)
            incremental.write_state(store, full.cut(dt.datetime(2025, 7, 1)).ledger)
            if staged:
                full.settled = store.write_clustered("settled", full.settled, "transaction_id", "created_at")
            states.append(_bag(incremental.refresh(store, full, staged=staged)))
        assert states[0] == states[1]


def test_clustered_tables_join_and_group_without_a_shuffle(spark):
    store = _store(spark)
    rows = spark.range(200).selectExpr("cast(id % 50 as string) as k", "id as v")
    one, other = (store.write_clustered(n, rows, "k", "v", publish=True) for n in ("one", "other"))
    joined = one.join(other.hint("merge").withColumnRenamed("v", "w"), "k").groupBy("k").count()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert {r["count"] for r in joined.collect()} == {16} and joined.count() == 50
    assert sorted(store.read("one").collect()) == sorted(rows.collect())
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("ledgerline_")]
