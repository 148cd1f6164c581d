"""Reading feeds as file streams and applying micro-batches exactly once.

Each job keeps its state in a :class:`~ledgerline.sources.store.TableStore`.
A micro-batch writes its new state to fresh locations and publishes them in
one manifest that also records the batch id. Spark replays a batch after a
failure with the same id; a batch id at or below the published one is
skipped, so restarts neither lose nor repeat work, and readers only ever see
states that include whole batches.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.schemas import FEED_SCHEMAS
from ledgerline.sources.store import TableStore


def feed_stream(spark: SparkSession, landing_dir: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files ``<landing_dir>/<feed>*.parquet`` as a stream with the feed's declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option("basePath", landing_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{feed}*.parquet")


def last_batch(store: TableStore, table: str) -> int:
    return int(store.meta(table).get("batch_id", -1))


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Process everything available now, batch by batch, then stop.

    Progress is recorded in ``checkpoint_dir`` so a later run resumes after
    the last committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
