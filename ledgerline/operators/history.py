"""Type-2 history of merchant records and point-in-time lookups against it.

A version opens when a merchant first appears, when it appears with a later
``source_last_modified`` than its open version, or when it returns after being
absent; an absent merchant's open version closes at the extract time. The
apply step is one full outer join of the open versions with the current
extract on ``merchant_id`` (one row per merchant on each side, so no skew),
and it is idempotent: applying the same extract twice changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from ledgerline.operators.staging import STAGED_MERCHANT_COLUMNS, stage_merchants
from ledgerline.functions.dates import ntz

HISTORY_COLUMNS = STAGED_MERCHANT_COLUMNS + ["valid_from", "valid_to"]


class DuplicateSourceRows(ValueError):
    """An extract holds two different rows for one merchant."""


# Message of the error raised inside the apply job for a merchant with several rows.
DUPLICATE_MESSAGE = "extract has several different rows for merchant "


def history_schema(staged_schema: StructType) -> StructType:
    return StructType(
        list(staged_schema.fields)
        + [StructField("valid_from", TimestampNTZType(), True), StructField("valid_to", TimestampNTZType(), True)]
    )


def staged_extract(raw_extract: DataFrame) -> DataFrame:
    """Stage one full extract of the register; exact repeats count once.

    Repeats are found before e-mails are masked, so two rows that differ only
    in the hidden part stay two rows.
    """
    cols = [c for c in raw_extract.columns if c != "extracted_at"]
    return stage_merchants(raw_extract.select(*cols).distinct())


def scd2_apply(history: DataFrame, current: DataFrame, extracted_at: _dt.datetime) -> DataFrame:
    """Apply one full extract ``current`` (staged, exact repeats removed) taken at ``extracted_at``.

    A merchant with two different rows fails the job that evaluates the
    result, inside the same pass that applies the extract.
    """
    cols = STAGED_MERCHANT_COLUMNS
    at = ntz(extracted_at)
    open_v = history.filter(F.col("valid_to").isNull())
    closed = history.filter(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS)
    last_close = closed.groupBy("merchant_id").agg(F.max("valid_to").alias("_last_close"))

    o = open_v.select("merchant_id", F.struct(*[F.col(c) for c in cols + ["valid_from"]]).alias("_o"))
    one = current.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.struct(*[F.col(x) for x in cols])).alias("_c")
    )
    c = one.select(
        "merchant_id",
        F.when(F.col("_rows") > 1, F.raise_error(F.concat(F.lit(DUPLICATE_MESSAGE), F.col("merchant_id"))))
        .otherwise(F.col("_c")).alias("_c"),
    )
    j = o.join(c, "merchant_id", "full").join(last_close, "merchant_id", "left")

    def version(src: str, valid_from, valid_to):
        return F.struct(*[F.col(f"{src}.{x}").alias(x) for x in cols], valid_from.alias("valid_from"), valid_to.alias("valid_to"))

    null_ts = F.lit(None).cast("timestamp_ntz")
    has_o, has_c = F.col("_o").isNotNull(), F.col("_c").isNotNull()
    newer = has_o & has_c & (F.col("_c.source_last_modified") > F.col("_o.source_last_modified"))
    first = (
        F.when(newer, version("_o", F.col("_o.valid_from"), F.col("_c.source_last_modified")))
        .when(has_o & has_c, version("_o", F.col("_o.valid_from"), null_ts))
        .when(has_o, version("_o", F.col("_o.valid_from"), at))
        .otherwise(
            version("_c", F.greatest(F.col("_c.source_last_modified"), F.coalesce(F.col("_last_close"), F.col("_c.source_last_modified"))), null_ts)
        )
    )
    second = F.when(newer, version("_c", F.col("_c.source_last_modified"), null_ts))
    emitted = j.select(F.explode(F.array_compact(F.array(first, second))).alias("_v")).select("_v.*")
    return closed.unionByName(emitted.select(*HISTORY_COLUMNS))


def status_as_of(events: DataFrame, history: DataFrame, at: str = "created_at") -> DataFrame:
    """Add ``merchant_status_at_txn``: the status of the version covering each event's time.

    An equi-join on ``merchant_id`` with the interval as a join condition.
    Versions never overlap, so at most one matches. Adaptive
    execution splits a merchant holding many events across tasks.
    """
    versions = (
        history.select(
            F.col("merchant_id").alias("_m"), F.col("valid_from").alias("_from"),
            F.col("valid_to").alias("_to"), F.col("status").alias("merchant_status_at_txn"),
        )
    )
    t = F.col(at)
    cond = (F.col("merchant_id") == F.col("_m")) & (F.col("_from") <= t) & (F.col("_to").isNull() | (t < F.col("_to")))
    return events.join(versions, cond, "left").drop("_m", "_from", "_to")


def status_transitions(history: DataFrame) -> DataFrame:
    """Versions per month by predecessor status and own status (first versions excluded)."""
    w = Window.partitionBy("merchant_id").orderBy("valid_from")
    with_prev = history.select(
        "merchant_id", "valid_from", "status", F.lag("status").over(w).alias("from_status"),
        F.row_number().over(w).alias("_n"),
    )
    return (
        with_prev.filter(F.col("_n") > 1)
        .groupBy(F.trunc(F.to_date("valid_from"), "month").alias("change_month"), "from_status", F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("versions"))
    )
