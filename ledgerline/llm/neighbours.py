"""The next row of a large table in the order of its ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_of(rows: DataFrame, buckets: int) -> Column:
    """The bucket of a ``doc_id``; cut at quantiles, so that buckets are about equally full however ids are spread."""
    shares = [i / buckets for i in range(1, buckets)] or [0.0]
    cuts = sorted(set(rows.agg(F.percentile_approx(F.col("doc_id").cast("long"), shares, 20 * buckets)).first()[0] or [0]))
    values = F.array(*[F.lit(c).cast("long") for c in cuts])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))])
    # Counts the cuts up to the id by binary search; there is no value beyond the last cut.
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(values, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))


def with_next(rows: DataFrame, columns: list[str], buckets: int, ties: list[str] | None = None) -> DataFrame:
    """Adds ``next_<column>`` from the row with the next greater ``doc_id``, for the last row from the first.

    Rows with equal ids follow each other in the order of ``ties``, by default ``columns``.
    Rows are dealt to buckets of neighbouring ids. Each bucket's first row also
    visits the bucket before it, where it is the last row's next one. The
    result stays dealt by ``bucket``; with it, ``place`` tells equal rows apart.
    """
    bucket = bucket_of(rows, buckets)
    firsts = sorted(map(tuple, rows.groupBy(bucket.alias("b")).agg(F.min("doc_id")).collect()))  # at most one row a bucket
    guests = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    guests = F.broadcast(rows.sparkSession.createDataFrame(guests, "doc_id long, guest int"))
    places = F.array(F.struct(bucket.alias("b"), F.lit(False).alias("visits")), F.struct(F.col("guest").alias("b"), F.lit(True).alias("visits")))
    dealt = rows.join(guests, "doc_id", "left").withColumn("at", F.explode(F.filter(places, lambda p: p["b"].isNotNull())))
    dealt = dealt.select(*rows.columns, F.col("at.b").alias("bucket"), F.col("at.visits").alias("visits"))
    order = Window.partitionBy("bucket").orderBy("visits", "doc_id", *(columns if ties is None else ties))
    dealt = dealt.withColumns({"place": F.row_number().over(order)} | {f"next_{c}": F.lead(c).over(order) for c in columns})
    return dealt.where("not visits").drop("visits")
