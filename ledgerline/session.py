"""Session settings suited to running the pipeline at scale.

The pipeline relies on adaptive execution: partitions coalesced after each
shuffle, skewed join partitions split (one merchant may hold a large share of
the transactions), and small join sides broadcast at run time. These values
are a starting point for a large cluster; tune the partition sizes to the
executors' memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply :data:`SCALE_CONF` (and ``overrides``) to a session builder."""
    for key, value in {**SCALE_CONF, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder
