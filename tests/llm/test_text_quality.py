"""Texts in these tests are made up from random words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerline.llm import compression, passage_quality, toxicity


def plain_repeated(words: list[bytes]) -> int:
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)})


def test_repeated_words_equal_a_plain_count():
    random.seed(1)
    for size in (0, 5, 8, 9, 16, 40, 300):
        for _ in range(10):
            words = [random.choice((b"a", b"b", b"c")) for _ in range(size)]
            words += words[3:15] if random.random() < 0.5 else []
            assert compression.repeated_words(words) == plain_repeated(words)


def test_verdicts_of_typical_texts(spark):
    random.seed(2)
    letters = "etaoinshrdlu"
    prose = " ".join("".join(random.choice(letters[:8]) + random.choice(letters) for _ in range(random.randint(1, 4))) for _ in range(600))
    noise = " ".join("".join(chr(random.randint(0x4E00, 0x9FFF)) for _ in range(4)) for _ in range(400))
    block = " ".join(f"{random.choice(letters)}{i}" for i in range(7))
    texts = {"prose": prose, "repeated": (block + "\n") * 60, "noise": noise, "hidden": prose * 3 + ("spam " * 1000), "short": "one two", "empty": "", "null": None}
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts.values())], "doc_id long, text string, kept boolean")
    rows = dict(zip(texts, compression.quality_rules(docs).orderBy("doc_id").collect()))
    assert {k for k, r in rows.items() if r.kept} == {"prose"}
    assert {k for k, r in rows.items() if r.base_failed} >= {"repeated", "short", "empty", "null"}
    assert rows["repeated"].n_dup_lines == 59 and rows["null"].n_words == 0 and not rows["noise"].base_failed


@pytest.mark.parametrize("model", ["toxicity", "quality"])
def test_models_find_what_they_learned_in_new_texts(spark, data_root, model):
    docs = spark.read.parquet(str(data_root / "sf0.1" / "documents.parquet"))
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    if model == "toxicity":
        name, fitted, score = "toxic", toxicity.fit(toxicity.labelled_sample(docs, labels.where("doc_id % 3 > 0"), "toxic")), toxicity.score_toxicity
    else:
        name, fitted, score = "quality", passage_quality.fit_on(docs, labels.where("doc_id % 3 > 0")), passage_quality.score_quality
    tested = score(docs, fitted).join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    good, bad = ([r.score for r in tested if r[name] == y] for y in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad) > 0.9
    odd = spark.createDataFrame([(1, ""), (2, None), (3, "x " * 100_000), (4, "\x00")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score(odd, fitted).collect())
