from __future__ import annotations

import random
import re
from itertools import permutations

from ledgerline.llm import filter_audit


def failures(rows):
    """The filters that each text fails, from the text itself."""
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": doc_id > first[text]}
        yield doc_id, lang or "", {k for k, v in failed.items() if v}


def plain(rows, labels):
    """Runs the filters one after the other, in every order."""
    judged, found = list(failures(rows)), {}
    for part in {p for _, p, _ in judged}:
        own = [(i, f) for i, p, f in judged if p == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                failing = sum(name in f for _, f in own)
                lost = [sum(labels.get(i, (None, None))[k] == 1 for i, _ in removed) for k in (0, 1)]
                found[part, "".join(order), step] = [
                    len(left), len(removed), failing - len(removed), sum(f == {name} for _, f in own), *lost]
        for name in "ABCDE":
            keys = [(part, "".join(o), o.index(name) + 1) for o in permutations("ABCDE")]
            total = sum(found[k][1] for k in keys)
            for k in keys:
                found[k].append(total)
    return found


def test_figures_are_those_of_running_the_filters(spark):
    chance = random.Random(8)
    texts = [None, "", "Ein Wort", "one\x0btwo\tthree four"]
    for _ in range(60):
        pool = [chance.choice(["w", "É", "W", "x#", "LOUD"]) + str(i) for i in range(chance.choice((60, 120, 200)))]
        texts.append(chance.choice([" ", "\n", " \r\n "]).join(chance.choice([pool, [w.lower().strip("#") for w in pool]])))
    rows = [(i, t, chance.choice(["en", "de", None, ""])) for i, t in enumerate(texts + chance.choices(texts, k=30))]
    rows += rows[10:13]  # repeated rows
    labels = {i: (chance.choice([0, 1, None]), chance.choice([0, 1])) for i in range(0, len(rows), 2)}
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], "doc_id long, text string, lang string, part string, A int")
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(docs, known).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == plain(rows, labels)
    assert len(found) == 600 * 3


def test_an_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
