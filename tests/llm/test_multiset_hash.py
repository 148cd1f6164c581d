from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerline.llm import multiset_hash as mh


def prints(spark, texts: list[str | None]):
    return mh.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"])


def test_order_of_paragraphs_does_not_matter_but_their_content_does(spark):
    found = {r.doc_id: r.p for r in prints(spark, ["a b c d\ne f\ng", "g\na b c d\ne f", "a b c e\nd f\ng", "a b c d\ne f\ng\ng", "", None]).select("doc_id", mh.as_text(F.col("counters")).alias("p")).collect()}
    assert found[0] == found[1] and found[4] == found[5]
    assert len(set(found.values())) == 4


def test_paragraphs_are_inserted_and_deleted_by_their_own_vector(spark):
    texts = ["one two three four\nfive six", "seven eight\nnine", "one two three four\nfive six\nseven eight\nnine"]
    a, b, both = (prints(spark, [t]).withColumnRenamed("counters", n) for t, n in zip(texts, "abc"))
    row = a.join(b, "doc_id").join(both, "doc_id").select(mh.insert(F.col("a"), F.col("b")), "c", mh.delete(F.col("c"), F.col("b")), "a").first()
    assert row[0] == row[1] and row[2] == row[3]


def test_likeness_follows_the_shared_part(spark):
    random.seed(8)
    words = [f"w{i}" for i in range(5000)]
    base = [random.choice(words) for _ in range(4000)]
    texts = [" ".join(base), " ".join(base[:3000] + random.choices(words, k=1000)), " ".join(random.choices(words, k=4000))]
    own, other = prints(spark, [texts[0]] * 3), prints(spark, texts).withColumnRenamed("counters", "other")
    near = [r.n for r in own.join(other, "doc_id").orderBy("doc_id").select(mh.likeness(F.col("counters"), F.col("other")).alias("n")).collect()]
    assert near[0] == 1 and 0.55 < near[1] < 0.95 and near[2] < 0.4


def test_likeness_of_long_texts_follows_the_shared_part(spark):
    random.seed(9)
    words = [f"w{random.getrandbits(40)}" for _ in range(70_000)]
    long, cut = (prints(spark, [" ".join(w)]) for w in (words, words[:52_500]))
    near = long.join(cut.withColumnRenamed("counters", "other"), "doc_id").select(mh.likeness(F.col("counters"), F.col("other"))).first()[0]
    assert 0.75 < near < 0.95
