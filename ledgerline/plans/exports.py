"""Building the marts from CSV exports instead of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.pipeline import Pipeline
from ledgerline.sources.readers import read_feed
from ledgerline.sources.store import TableStore
from ledgerline.sources.views import publish_view

EXPORTED_FEEDS = ("merchants", "payment_transactions", "settlements", "disputes", "fx_rates", "processors")


def merchant_metrics_from_csv(spark: SparkSession, folder: str, store: TableStore, view: str = "merchant_metrics") -> DataFrame:
    """Load ``<folder>/<feed>.csv`` for every feed, build up to merchant metrics and publish them as ``view``.

    Each feed is first read whole into a table of ``store``: a file that doesn't
    fit its declared columns ends the run there, before anything is built or
    published, and later steps read columns instead of parsing text again.
    """
    feeds = {}
    for name in EXPORTED_FEEDS:
        store.write(name, read_feed(spark, folder, name, fmt="csv"))
        feeds[name] = store.read(name)
    metrics = Pipeline(spark, feeds).merchant_metrics
    store.write("merchant_metrics", metrics)
    return publish_view(store.read("merchant_metrics"), view)
