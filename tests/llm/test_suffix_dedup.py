from __future__ import annotations

import hashlib
import random

import pandas as pd

from ledgerline.llm import queries, suffix_dedup


def brute_force(texts: dict[int, bytes], length: int = 100) -> set[tuple]:
    seen, out = set(), set()
    for doc_id, text in sorted(texts.items()):
        gone = [False] * len(text)
        for start in range(len(text) - length + 1):
            string = text[start:start + length]
            if string in seen:
                gone[start:start + length] = [True] * length
            seen.add(string)
        starts = [i for i, g in enumerate(gone) if g and not (i and gone[i - 1])]
        spans = tuple((i, (gone + [False]).index(False, i) - i) for i in starts)
        out.add((doc_id, bytes(b for b, g in zip(text, gone) if not g), spans))
    return out


def found(result) -> set[tuple]:
    return {(r.doc_id, bytes(r.text), tuple(map(tuple, r.removed))) for r in result.collect()}


def test_removes_what_a_search_of_all_strings_removes(spark):
    random.seed(4)
    words = ["alpha", "beta", "gämma", "delta", "x", "omega point"]
    shared = [" ".join(random.choice(words) for _ in range(n)) for n in (19, 20, 25, 60, 300)]
    texts = {}
    for doc_id in range(0, 180, 3):
        parts = [random.choice(shared) if random.random() < 0.5 else " ".join(random.choice(words) for _ in range(random.randint(0, 40))) for _ in range(4)]
        texts[doc_id] = "\n".join(parts)
    texts[500], texts[501], texts[502], texts[503] = texts[3], "a" * 350, "", "ab" * 200
    texts[504] = texts[9][:120] + "!" + texts[9][121:]
    rows = [(i, t, "extra") for i, t in texts.items()] + [(600, None, None), (None, "no id", None)]
    result = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    expected = brute_force({i: t.encode() for i, t in texts.items()} | {600: b""})
    assert found(result) == expected
    assert sum(length for _, _, spans in expected for _, length in spans) > 1000


def test_an_empty_table_gives_an_empty_result(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_the_job_gives_sizes_and_digests_of_the_texts_left(spark, small_dir):
    texts = {r.doc_id: (r.text or "").encode() for r in queries.documents(spark, small_dir).collect()}
    expected = {(i, len(texts[i]), sum(n for _, n in spans), len(spans), hashlib.sha256(rest).hexdigest()) for i, rest, spans in brute_force(texts)}
    assert {tuple(r) for r in queries.repeated_passages(spark, small_dir).collect()} == expected


def test_a_repeated_row_is_kept_once(spark):
    random.seed(6)
    text, other = ("".join(random.choices("abcdefgh ", k=300)) for _ in range(2))
    one, two = sorted([text, text[:150] + other])
    rows = [(1, one), (1, two), (1, one), (2, other), (2, other), (3, "short"), (3, "short")]
    result = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = brute_force(dict(enumerate(t.encode() for t in (one, one, two, other, other, "short", "short"))))
    ids = [1, 1, 1, 2, 2, 3, 3]
    assert sorted((r.doc_id, bytes(r.text)) for r in result.collect()) == sorted((ids[i], rest) for i, rest, _ in expected)


def test_common_passages_and_runs_send_few_rows_to_one_bucket():
    line = "a line of more than sixty bytes that stands in every document, here or there"
    texts = [f"{i * 7919} {line} {i * 104729} {'a' * 500}".encode() for i in range(400)]
    docs = pd.DataFrame({"doc_id": range(400), "copy": 0, "text": texts})
    rows = pd.concat(suffix_dedup._sampled(iter([docs])))
    assert len(rows) > 100_000 and rows.groupby("bucket").size().max() <= 2
