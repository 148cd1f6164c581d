from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives


def plain(rows, positives=5, negatives=5):
    """Every anchor against every row."""
    found = []
    by_id = {}
    for vec_id, label, vector in sorted(rows, key=lambda r: r[:2]):
        by_id.setdefault(vec_id, (vec_id, label, [int(np.floor(x * 256)) for x in vector]))
    items = list(by_id.values())
    for anchor, label, vector in items:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in items if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(s, i) for s, i, other in scored if other != label and 80 * -score <= 100 * -s <= 100 * -score]
            found += [(anchor, positive, k, i, -score, -s) for k, (s, i) in enumerate(near[:negatives], 1)]
    return sorted(found)


def mined(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("score", F.lit("extra"))
    return sorted(map(tuple, hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()))


@pytest.mark.parametrize("part_numbers", [1 << 23, 400])
def test_triples_are_those_of_a_search_over_all_pairs(spark, monkeypatch, part_numbers):
    monkeypatch.setattr(hard_negatives, "PART_NUMBERS", part_numbers)
    random = np.random.default_rng(5)
    centres = random.normal(size=(4, 20))
    vectors = centres[random.integers(0, 4, 150)] + random.normal(scale=0.6, size=(150, 20))
    vectors[40:50] = vectors[20]  # ties
    vectors[60] *= 40  # one long vector
    vectors[70] = 0
    vectors[80:85] *= -1
    rows = [(i, int(label), [float(np.float32(x)) for x in v]) for i, (label, v) in enumerate(zip(random.integers(0, 3, 150), vectors))]
    rows[30] = (30, 9, rows[30][2])  # the only row of its label
    assert len(plain(rows)) > 100
    assert mined(spark, rows) == plain(rows)


def test_rows_that_take_no_part_and_repeated_rows(spark):
    near = [(i, i % 2, [1.0, i / 100]) for i in range(12)]
    odd = [(20, None, [1.0, 0.0]), (21, 1, None), (22, 1, [1.0, None]), (23, 1, [float("nan"), 1.0]), (24, 1, [float("inf"), 0.0])]
    assert mined(spark, near + odd + near[:4]) == plain(near)
    assert mined(spark, near + [(30, 1, [1.0])]) == plain(near + [(30, 1, [1.0, 0.0])])


def test_an_empty_table_gives_an_empty_result(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(10, 1, [])]) == []


def test_vectors_beyond_exact_scores_fail(spark):
    with pytest.raises(Exception, match="too large for exact scores"):
        mined(spark, [(10, 1, [1e9, 1.0]), (11, 1, [1e9, 0.0])])
