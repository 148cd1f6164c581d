"""Merchant history jobs: apply register extracts in order to the stored history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import history as hist
from ledgerline.sources.store import TableStore
from ledgerline.functions.dates import ntz

HISTORY_TABLE = "merchant_history"

# The current register is a full extract taken at this time.
REGISTER_EXTRACTED_AT = _dt.datetime(2026, 1, 1, 1, 0)


def extract_times(extracts: DataFrame) -> list[_dt.datetime]:
    """The distinct extract times, oldest first (one per extract run, a short list)."""
    return [r[0] for r in extracts.select("extracted_at").distinct().orderBy("extracted_at").collect()]


def apply_extract(store: TableStore, extract: DataFrame, extracted_at: _dt.datetime) -> bool:
    """Apply one staged extract to the stored history and publish the new state.

    An extract older than the last one applied is skipped, and re-applying
    the last one changes nothing. Returns whether a new state was published.
    """
    meta = store.meta(HISTORY_TABLE)
    last = meta.get("applied_through")
    if last is not None and extracted_at < _dt.datetime.fromisoformat(last):
        return False
    previous = store.read(HISTORY_TABLE)
    if previous is None:
        previous = extract.sparkSession.createDataFrame([], hist.history_schema(extract.schema))
    nxt = hist.scd2_apply(previous.select(*hist.HISTORY_COLUMNS), extract, extracted_at)
    try:
        store.write(HISTORY_TABLE, nxt, meta={"applied_through": extracted_at.isoformat()})
    except Exception as err:
        if hist.DUPLICATE_MESSAGE in str(err):
            raise hist.DuplicateSourceRows(str(err).split(hist.DUPLICATE_MESSAGE)[-1].split()[0]) from err
        raise
    return True


def snapshot_merchants(store: TableStore, extracts: DataFrame, register: DataFrame | None,
                       register_at: _dt.datetime = REGISTER_EXTRACTED_AT) -> DataFrame:
    """Apply every periodic extract in time order, then the current register; return the history."""
    for at in extract_times(extracts):
        one = extracts.filter(F.col("extracted_at") == ntz(at))
        apply_extract(store, hist.staged_extract(one), at)
    if register is not None:
        apply_extract(store, hist.staged_extract(register), register_at)
    return store.read(HISTORY_TABLE).select(*hist.HISTORY_COLUMNS)


def snapshot_from_feeds(spark: SparkSession, store: TableStore, raw: dict[str, DataFrame]) -> DataFrame:
    return snapshot_merchants(store, raw["merchant_extracts"], raw["merchants"])
