"""Mixes sources to target weights under one token budget.

The budget flows down a tree, for example domain, language, source. Every
node passes its share on to its children by weight. A child that can't use
its share, because its documents are too few even when repeated, leaves the
rest to its siblings; only what a whole branch can't use goes to the branch's
own siblings.

Every leaf then takes its documents epoch by epoch. Each epoch has a seeded
order of its own, and the last one is cut where the leaf's tokens are
reached. The cut is found from sums over ranges of that order, so the
documents of a large source are never sorted in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import kept, stored

_RANGE_BITS = 16


def estimated_tokens(text: Column) -> Column:
    """A quarter of the UTF-8 length, at least 1: what byte-level vocabularies need for prose."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4), F.lit(1)).cast("long")


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: Column) -> DataFrame:
    """The tokens each leaf gets, as ``quota``.

    ``leaves`` has ``levels`` and ``capacity``. ``weights`` gives, by level,
    the weights of values; others weigh 1. Among siblings sorted by capacity
    per weight, those under the common level are filled up and the rest
    share what remains in proportion to their weights.
    """
    shares = leaves.withColumn("_all", leaves.agg(F.sum("capacity")).scalar())
    shares = shares.withColumn("quota", F.least(budget, F.col("_all")).cast("double")).drop("_all")
    for depth, level in enumerate(levels, 1):
        path, parent = levels[:depth], levels[:depth - 1] or [F.lit(0)]
        weight = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, float(w)).otherwise(weight)
        nodes = shares.groupBy(*path).agg(F.sum("capacity").alias("_room"), F.first("quota").alias("_budget")).withColumn("_weight", weight)
        siblings = Window.partitionBy(*parent)
        order = siblings.orderBy(F.col("_room") / F.col("_weight"), level)
        full = F.coalesce(F.sum("_room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        open_weight = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("_level", (F.col("_budget") - full) / open_weight)
        nodes = nodes.withColumn("_open", F.col("_room") / F.col("_weight") > F.col("_level"))
        common = F.max(F.when(F.col("_open"), F.col("_level"))).over(siblings)  # the first open one has the highest
        nodes = nodes.select(*path, F.when(F.col("_open"), common * F.col("_weight")).otherwise(F.col("_room")).alias("_share"))
        shares = shares.join(nodes, path).withColumn("quota", F.col("_share")).drop("_share")
    return shares


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], budget: int | None = None,
        max_epochs: int = 4, seed: int = 1, tokens: Column | None = None) -> DataFrame:
    """The chosen documents with all their columns, and ``epoch`` (0 for a document's first use; replaces a column of that name).

    ``levels`` names the tree's levels from the top and says how a document's
    value follows from its columns; NULL is a value of its own. Without a
    ``budget``, as many tokens as the documents have are used. Documents may
    be used ``max_epochs`` times. Every quota is met to within one document.
    """
    names = [f"_{name}" for name in levels]
    size = tokens if tokens is not None else estimated_tokens(F.col("text").cast("string"))
    placed = [F.coalesce(value.cast("string"), F.lit("(none)")).alias(name) for name, value in zip(names, levels.values())]
    rows = kept(docs.where("doc_id is not null").select("doc_id", *placed, size.alias("_tokens")))
    leaves = rows.groupBy(*names).agg(F.sum("_tokens").alias("_own")).withColumn("capacity", F.col("_own") * max_epochs)
    wanted = F.lit(budget) if budget is not None else F.col("_all") / max_epochs
    leaves = budgets(leaves, names, {f"_{k}": v for k, v in weights.items()}, wanted)
    # Rounded down after adding a little, so that a quota of exactly some epochs stays that.
    leaves = leaves.withColumn("_whole", F.floor(F.col("quota") / F.col("_own") + 1e-9)).withColumn(
        "_rest", F.greatest(F.col("quota") - F.col("_whole") * F.col("_own"), F.lit(0.0)))
    # What a leaf or a range needs is one small row, stored so that its size is known: the documents then stay where they are.
    leaves = stored(leaves.select(*names, "_whole", "_rest"), "leaves")

    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_whole", "doc_id"), 1)
    ordered = rows.join(leaves, names).where("_rest > 0").withColumn("_place", place)
    ordered = ordered.withColumn("_range", F.shiftright("_place", 63 - _RANGE_BITS))
    ranges = ordered.groupBy(*names, "_range").agg(F.sum("_tokens").alias("_sum"), F.first("_rest").alias("_rest"))
    until = Window.partitionBy(*names).orderBy("_range")
    ranges = ranges.withColumn("_before", F.sum("_sum").over(until) - F.col("_sum"))
    last = stored(ranges.where("_before <= _rest and _before + _sum > _rest").select(*names, "_range", "_before"), "last-ranges")
    # Only documents of the range that holds the cut are put in order.
    inside = Window.partitionBy(*names).orderBy("_place", "doc_id")
    cut = ordered.join(last, [*names, "_range"]).withColumn("_until", F.col("_before") + F.sum("_tokens").over(inside))
    cut = cut.where("_until > _rest").groupBy(*names).agg(F.min(F.struct("_place", "doc_id")).alias("_cut"))
    cut = cut.select(*names, F.col("_cut._place").alias("_cut_place"), F.col("_cut.doc_id").alias("_cut_doc"))
    plan = stored(leaves.join(cut, names, "left"), "leaf-plan")

    # In a column of their own, a document's columns can't clash with those used here.
    chosen = docs.where("doc_id is not null").select(F.struct("*").alias("_doc"), F.col("doc_id").alias("doc_id"), *placed).join(plan, names)
    earlier = (F.col("_rest") > 0) & F.coalesce(
        (place < F.col("_cut_place")) | ((place == F.col("_cut_place")) & (F.col("doc_id") < F.col("_cut_doc"))), F.lit(False))
    uses = (F.col("_whole") + earlier.cast("long")).cast("int")
    chosen = chosen.withColumn("_uses", uses).where("_uses > 0")
    return chosen.select(*[F.col("_doc")[c].alias(c) for c in docs.columns if c != "epoch"], F.explode(F.sequence(F.lit(0), F.col("_uses") - 1)).alias("epoch"))
