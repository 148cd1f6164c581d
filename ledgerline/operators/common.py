"""Small building blocks shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Keep, per key, the row that is greatest in ``order_by`` (then in all other columns).

    Expressed as one aggregation of a struct whose leading fields are the
    ordering columns, so partial aggregation runs before the shuffle and the
    result is deterministic when ties are exact copies.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in order_by + rest]).select(*df.columns)
