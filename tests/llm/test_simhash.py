from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from ledgerline.llm import common, simhash


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], max_bits: int) -> list[int]:
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_are_those_of_a_comparison_of_all_pairs(spark):
    random.seed(1)
    words = [f"w{i}" for i in range(300)] + ["É", "Ünï"]
    texts = ["", None, "  \n", "one", "ONE", "one two three"]
    for _ in range(25):
        base = [random.choice(words) for _ in range(random.choice((5, 60, 400)))]
        for _ in range(random.randint(1, 6)):
            base[random.randrange(len(base))] = random.choice(words)
            texts.append(" ".join(base))
    docs = spark.createDataFrame([(7 * i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    prints = [plain_fingerprint(t or "") for t in texts]
    expected = {(7 * i, f"{p:016x}", 7 * g) for (i, p), g in zip(enumerate(prints), plain_groups(prints, 4))}
    assert {tuple(r) for r in simhash.near_duplicates(docs).collect()} == expected
    kept = {r.doc_id for r in simhash.one_of_each_group(docs).collect()}
    assert kept == {g for _, _, g in expected}


def test_repeated_rows_leave_one_document_of_each_group(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(50)) for name in "abc")
    rows = [(1, one, "x"), (1, one, "x"), (1, two, "x"), (2, two, "y"), (3, three, "z"), (3, three, "z"), (3, one, "z"), (4, three, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    assert sorted(map(tuple, simhash.one_of_each_group(docs).collect())) == [(1, one, "x"), (1, two, "x"), (3, three, "z")]


@pytest.mark.parametrize("list_size", [3, 20, 4_096])
def test_split_lists_lose_no_link(spark, list_size):
    random.seed(2)
    start = random.getrandbits(64)
    prints = [start]
    for _ in range(250):
        prints.append(random.choice(prints) ^ sum(1 << b for b in random.sample(range(64), random.choice((1, 3, 4, 5)))))
    prints = sorted(set(prints))
    signed = [(simhash._signed(p),) for p in prints]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), 4, list_size)
        root = {r.node: r.root for r in common.linked_groups(links).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = [root.get(p, p) for (p,) in signed]
    expected = plain_groups(prints, 4)
    assert len(set(found)) == len(set(expected)) == len(set(zip(found, expected)))


def test_a_long_chain_ends_at_its_smallest_node(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 501), (502, 501)], "a long, b long")
    roots = {r.node: r.root for r in common.linked_groups(chain).collect()}
    assert roots == {i: 0 for i in range(1, 101)} | {501: 500, 502: 500}


def test_an_empty_table_gives_an_empty_result(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_pair_with_enough_equal_bytes_meets_in_a_list():
    for shared in range(1, 9):
        for start in range(1, shared + 1):
            lists = {simhash._mask(p) for p in simhash._positions(shared, start)}
            for places in combinations(range(8), shared):
                assert simhash._mask(places[:start]) in lists
