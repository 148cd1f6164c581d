"""Exact and approximate quantiles that never gather a group into one task.

Exact nearest-rank percentiles use a distributed radix select. For each
group and percentile the target rank is known from the group's count; each
pass splits the value range still holding that rank into ``BUCKETS`` equal
buckets, counts rows per bucket with an ordinary aggregation (partial
aggregation first, so a huge group costs no more than a small one), and keeps
the one bucket where the cumulative count reaches the rank. The only windowed
data is the per-target bucket histogram, at most ``BUCKETS`` rows. Integer
values converge in at most ceil(64 / log2(BUCKETS)) passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


BUCKETS = 65536


def nearest_rank(df: DataFrame, group_cols: list[str], value_col: str, percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles of an integer column per group.

    For percent p the result is the smallest value such that at least p
    percent of the group's rows are at or below it, i.e. the value at rank
    ceil(p * n / 100). Returns the group columns, ``rows`` (n) and one column
    per entry of ``percents``. NULL values are ignored.
    """
    data = df.select(*group_cols, F.col(value_col).cast("bigint").alias("_v")).filter(F.col("_v").isNotNull()).checkpoint(eager=True)
    stats = data.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    wanted = F.array(*[
        F.struct(F.lit(name).alias("_q"), F.greatest(F.lit(1).cast("bigint"), ((F.col("rows") * p + 99) / 100).cast("bigint")).alias("_r"))
        for name, p in percents.items()
    ])
    targets = stats.select(*group_cols, "rows", "_lo", "_hi", F.explode(wanted).alias("_t")).select(
        *group_cols, "rows", F.col("_t._q").alias("_q"), F.col("_t._r").alias("_r"), "_lo", "_hi"
    ).checkpoint(eager=True)
    while targets.filter(F.col("_lo") != F.col("_hi")).limit(1).count():
        targets = _narrow(data, targets, group_cols).checkpoint(eager=True)
    return targets.groupBy(*group_cols, "rows").pivot("_q", list(percents)).agg(F.first("_lo"))


def _narrow(data: DataFrame, targets: DataFrame, group_cols: list[str]) -> DataFrame:
    width = ((F.col("_hi") - F.col("_lo")) / BUCKETS).cast("bigint") + 1
    rows = data.join(targets, group_cols).filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    counts = rows.groupBy(*group_cols, "rows", "_q", "_r", "_lo", "_hi", ((F.col("_v") - F.col("_lo")) / width).cast("bigint").alias("_b")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    w = Window.partitionBy(*group_cols, "_q").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_c").over(w))
    hit = cum.filter((F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_c") < F.col("_r")))
    lo = F.col("_lo") + F.col("_b") * width
    return hit.select(
        *group_cols, "rows", "_q", (F.col("_r") - (F.col("_cum") - F.col("_c"))).alias("_r"),
        lo.alias("_lo"), F.least(F.col("_hi"), lo + width - 1).alias("_hi"),
    )


def approx_quantiles(df: DataFrame, group_cols: list[str], value_col: str, quantiles: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group with a bounded-memory sketch.

    Each returned value is a value present in the group whose rank is within
    ``n / accuracy`` of the requested rank.
    """
    qs = list(quantiles.values())
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(value_col, qs, accuracy).alias("_p")
    )
    return agg.select(*group_cols, "_n", *[F.col("_p")[i].alias(name) for i, name in enumerate(quantiles)])
