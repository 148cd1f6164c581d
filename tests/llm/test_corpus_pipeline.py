from __future__ import annotations

import random

import corpus_pipeline
from ledgerline.llm import simhash

# Words of made-up clean and toxic texts.
CLEAN, TOXIC = [f"word{i}" for i in range(400)], ["gribble", "snarfing", "blorts"]


def corpus(spark, folder, copies: int = 3):
    """Clean texts, toxic ones, near copies of one text, and a clean text that shares its id with a toxic one."""
    chance = random.Random(2)

    def text(toxic: bool) -> str:
        words = chance.choices(CLEAN, k=60)
        return " ".join(words[:30] + TOXIC * toxic + words[30:])

    docs = [(i, text(i % 4 == 0), "en", f"src{i % 7}", 0) for i in range(240)]
    docs += [(1_000 + i, docs[1][1] + " end" * (i > 0), "en", "src1", 0) for i in range(copies)]
    docs += [(8, text(False), "en", "src1", 0), (2_000, None, None, None, None), (2_001, "", "en", "src2", 0), docs[5]]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    docs, folder = corpus(spark, tmp_path), str(tmp_path)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near duplicates", "personal data", "source mix", "token ids"]
    table = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, table, folder)
    kept = sorted((r.doc_id, r.text or "") for r in clean.collect())
    assert clean.columns == table.columns
    assert kept == sorted((d[0], d[1] or "") for d in docs if not any(w in (d[1] or "") for w in TOXIC))
    assert [i for i, _ in kept].count(8) == 1  # the clean text stays although its id has a toxic one too
    single = corpus_pipeline.drop_near_duplicates(spark, clean, folder)
    prints = [simhash.fingerprint((r.text or "").encode()) for r in single.collect()]
    assert len(prints) == len(set(prints)) < len(kept) and single.columns == table.columns


def test_the_whole_run_and_an_empty_corpus(spark, tmp_path):
    corpus(spark, tmp_path)
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({r.doc_id for r in result}) > 100 and all(len(r.ids) == r.n_tokens for r in result)
    labels = spark.read.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    labels.limit(0).write.parquet(f"{tmp_path}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
