from __future__ import annotations

import random

import numpy as np

from ledgerline.llm import language_id

# Invented words of two made-up languages.
SOUNDS = {"aa": ["kala", "tamo", "nika", "lomata", "aki"], "bb": ["struß", "grend", "pflom", "schtek", "urz"]}


def sentence(lang: str, words: int, chance: random.Random) -> str:
    return " ".join(chance.choice(SOUNDS[lang]) for _ in range(words))


def test_languages_are_told_apart_and_odd_rows_are_defined(spark):
    chance = random.Random(3)
    rows = [(i, sentence(lang, 1 + i % 30, chance), lang, "x") for i in range(200) for lang in SOUNDS]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string"))
    odd = [(1, None, None), (2, "", "aa"), (3, " 12 - 7! ", "aa"), (4, "KALA, tamo?", None), (4, "KALA, tamo?", None), (5, "strußgrend " * 60_000, "aa"), (6, "a\0b", None)]
    found = language_id.identify(spark.createDataFrame(odd, "doc_id long, text string, lang string"), model).collect()
    names = [(r.doc_id, r.lang_pred) for r in found if r.doc_id < 6]
    assert sorted(names) == [(1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "aa"), (5, "bb")]
    assert all(0 <= r.score <= 1 for r in found) and {r.score for r in found if r.lang_pred == "und"} == {0.0}


def test_a_score_does_not_depend_on_the_texts_scored_with_it(spark):
    chance = random.Random(4)
    rows = [(i, sentence(lang, 9, chance), lang) for i in range(50) for lang in SOUNDS]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [sentence(chance.choice("ab") * 2, chance.randint(1, 4), chance).encode() for _ in range(40)] + [b"", b"?"]
    alone = [model.predict([text]) for text in texts]
    names, scores = model.predict(texts)
    assert names == [a[0][0] for a in alone]
    assert np.allclose(scores, [a[1][0] for a in alone])


def test_ngrams_equal_a_plain_count():
    found, starts = language_id.ngrams(["Ab  c", "b"])
    assert len(starts) == 2
    plain = {n: len(" ab c ") - n for n in range(1, language_id.LONGEST)}
    for n, count in plain.items():
        assert (found[n][starts[0]:starts[1]] > 0).sum() == count
    assert (found[0][starts[0]:starts[1]] > 0).sum() == 3  # letters alone
    assert found[0][starts[0] + 3] == found[0][starts[1] + 2]  # the same letter in both


def test_a_table_without_labels_gives_a_model_without_languages(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.fit(empty)
    assert language_id.identify(empty, model).count() == 0
    one = spark.createDataFrame([(1, "word", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language_id.identify(one, model).collect()] == [(1, "und", 0.0)]


def test_held_out_documents_are_recognised(spark, data_root):
    from ledgerline.llm import queries

    folder = str(data_root / "sf0.01")
    docs = {r.doc_id: r.lang for r in queries.documents(spark, folder).select("doc_id", "lang").collect()}
    found = queries.predicted_languages(spark, folder).where("held_out").collect()
    assert len(found) > 200
    assert np.mean([docs[r.doc_id] == r.lang_pred for r in found]) > 0.97
