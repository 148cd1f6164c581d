"""What quality filters remove, in every order in which they could run.

Filters overlap, so what each one removes depends on those before it. Spark
judges every document once and counts documents by part of the corpus and by
the filters that they fail. For ``n`` filters these counts form a tensor with
``n`` axes of length two, pass and fail. Each figure of each step is then a
contraction: along every axis it takes the documents that pass, those that
fail, or all.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, written

FILTERS = "ABCDE"
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)


def conditions(text: Column) -> dict[str, Column]:
    """The filters that need one text alone; each is true where it fails."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 100,  # too short
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),  # repetitive
        "C": 100 * capitals > 10 * F.length(text),  # shouting
        "D": text.rlike(r"[#$%&*|]"),  # markup
    }


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its ``part``, a column for each filter that is true where it fails, ``good`` and ``toxic``.

    Filter E fails where a smaller ``doc_id`` has the same text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    part = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    own = docs.select("doc_id", part.alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), *[c.alias(k) for k, c in conditions(text).items()])
    own = written(own, "judged")
    # Written, so that Spark knows its size and can split the copies of one text between tasks.
    copied = stored(own.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "copied")
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = own.join(copied, "digest", "left").join(known, "doc_id", "left")
    flags = {"E": F.col("doc_id") > F.col("first"), "good": F.col("good"), "toxic": F.col("toxic")}
    return rows.select("part", *FILTERS[:-1], *[F.coalesce(c, F.lit(False)).alias(k) for k, c in flags.items()])


def contractions(counts: np.ndarray) -> pd.DataFrame:
    """All figures for each order and step, from counts of all, good and toxic documents with an axis for each filter."""
    filters = range(counts.ndim - 1)
    steps = [(order, step) for order in permutations(filters) for step in filters]

    def over(choose) -> np.ndarray:
        """Counts by kind, order and step; ``choose`` says what to take along a filter's axis, given its place and the step."""
        taken = np.array([[choose(order.index(f), step) for f in filters] for order, step in steps], np.int64)
        axes = "abcdefgh"[:len(filters)]
        return np.einsum(f"k{axes},{','.join('s' + a for a in axes)}->ks", counts, *taken.transpose(1, 0, 2))

    removed = over(lambda place, step: _PASS if place < step else _FAIL if place == step else _ALL)
    failing = over(lambda place, step: _FAIL if place == step else _ALL)
    table = pd.DataFrame({
        "filter_order": ["".join(FILTERS[f] for f in order) for order, _ in steps],
        "step": [step + 1 for _, step in steps],
        "kept": over(lambda place, step: _PASS if place <= step else _ALL)[0],
        "removed": removed[0],
        "redundant": failing[0] - removed[0],
        "unique_fails": over(lambda place, step: _FAIL if place == step else _PASS)[0],
        "good_lost": removed[1],
        "toxic_lost": removed[2],
    })
    own = pd.Series([order[step] for order, step in steps])
    return table.assign(shapley=table["removed"].groupby(own).transform("sum"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part (``lang``, NULL as an empty string), order of the filters and step: what the step keeps and removes.

    ``redundant`` documents fail the step's filter but were removed before;
    ``unique_fails`` fail no other filter; ``shapley`` sums what the filter
    removes over all orders. NULL texts are empty. A document counts as good
    or toxic if any of its labels says so. Repeated rows count each, and as
    copies of a smaller id only. An empty table has no parts.
    """
    counts = judged(docs, labels).groupBy("part", *FILTERS).agg(
        F.count("*").alias("n"), F.sum(F.col("good").cast("long")).alias("good"), F.sum(F.col("toxic").cast("long")).alias("toxic"))

    def contract(rows: pd.DataFrame) -> pd.DataFrame:
        tensor = np.zeros((3,) + (2,) * len(FILTERS), np.int64)
        tensor[(slice(None), *(rows[f].astype(int) for f in FILTERS))] = rows[["n", "good", "toxic"]].to_numpy().T
        return contractions(tensor).assign(part=rows["part"].iloc[0])

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in FIGURES)
    return counts.groupBy("part").applyInPandas(lambda rows: contract(rows)[["part", "filter_order", "step", *FIGURES]], schema)  # at most 32 rows a part
