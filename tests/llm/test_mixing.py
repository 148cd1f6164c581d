from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import mixing, queries


def plain_budget(node: dict, budget: float) -> dict:
    """Fills children step by step: whoever is full leaves the rest to the others."""
    if "capacity" in node:
        return {node["name"]: min(budget, node["capacity"])}
    room = {k: total(c) for k, c in node["children"].items()}
    given, left = dict.fromkeys(room, 0.0), min(budget, sum(room.values()))
    while left > 1e-6:
        weights = {k: node["weights"].get(k, 1.0) for k in room if room[k] - given[k] > 1e-9}
        step, left = {k: left * w / sum(weights.values()) for k, w in weights.items()}, 0.0
        for k, more in step.items():
            used = min(more, room[k] - given[k])
            given[k] += used
            left += more - used
    return {k: v for name, child in node["children"].items() for k, v in plain_budget(child, given[name]).items()}


def total(node: dict) -> float:
    return node["capacity"] if "capacity" in node else sum(map(total, node["children"].values()))


def test_budgets_equal_a_step_by_step_filling(spark):
    random.seed(5)
    weights = {"top": {"a": 3.0, "b": 1.0}, "low": {"x": 5.0, "y": 0.5}}
    tree = {"weights": weights["top"], "children": {t: {"weights": weights["low"], "children": {
        low: {"name": (t, low), "capacity": random.choice((10, 200, 5000))} for low in "xyzw"}} for t in "abc"}}
    leaves = spark.createDataFrame([(t, low, c["capacity"]) for t, n in tree["children"].items() for low, c in n["children"].items()], "top string, low string, capacity long")
    for budget in (50, 900, 7000, 10**6):
        found = {(r.top, r.low): r.quota for r in mixing.budgets(leaves, ["top", "low"], weights, F.lit(budget)).collect()}
        assert found == pytest.approx(plain_budget(tree, budget), abs=1e-3)


def test_every_leaf_meets_its_quota_from_whole_epochs(spark):
    random.seed(6)
    rows = [(i, random.choice(("big",) * 8 + ("small", None)), random.randint(1, 9), "kept") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, tokens long, epoch string")
    mixed = mixing.mix(docs, {"source": F.col("source")}, {}, budget=6000, max_epochs=3, tokens=F.col("tokens")).collect()
    sums, uses = defaultdict(int), defaultdict(set)
    for r in mixed:
        sums[r.source] += r.tokens
        uses[r.doc_id].add(r.epoch)
    own = defaultdict(int)
    for _, source, tokens, _ in rows:
        own[source] += tokens
    quota = {s: min(2000, 3 * own[s]) for s in ("small", None)}
    quota["big"] = 6000 - sum(quota.values())
    assert all(quota[s] - 9 <= sums[s] <= quota[s] + 1e-6 for s in quota), (sums, quota)
    assert len(mixed) == sum(map(len, uses.values())) and all(e == set(range(len(e))) for e in uses.values())
    for source in own:  # no document is used twice more often than another of its source
        counts = [len(uses[i]) for i, s, *_ in rows if s == source]
        assert max(counts) - min(counts) <= 1


def test_columns_may_have_any_name(spark):
    names = ["_source", "_lang", "_tokens", "_whole", "_rest", "_uses", "_doc", "quota", "capacity"]
    docs = spark.createDataFrame([(i, "a text", "ab"[i % 2], *names) for i in range(20)], ["doc_id", "text", "source", *names])
    mixed = mixing.mix(docs, {"source": F.col("source"), "lang": F.lit("x")}, {})
    assert mixed.columns == [*docs.columns, "epoch"]
    assert sorted(map(tuple, mixed.drop("epoch").collect())) == sorted(map(tuple, docs.collect()))


def test_an_empty_table_gives_an_empty_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(docs, {"source": F.col("source")}, {}).count() == 0


def test_mixed_sources_are_whole_documents(spark, small_dir):
    docs, mixed = queries.documents(spark, small_dir), queries.mixed_sources(spark, small_dir)
    assert mixed.columns == [*docs.columns, "epoch"]
    assert mixed.count() > 0 and mixed.select(docs.columns).exceptAll(docs.crossJoin(spark.range(4)).select(docs.columns)).isEmpty()
