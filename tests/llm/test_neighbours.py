from __future__ import annotations

import pytest

from ledgerline.llm import neighbours


@pytest.mark.parametrize("ids", [[*range(400), 10**15], [*range(200), *range(10**12, 10**12 + 200)], [-5, 3], [7], []])
def test_buckets_are_even_and_each_row_finds_the_next(spark, ids):
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    sizes = [r["count"] for r in rows.groupBy(neighbours.bucket_of(rows, 8).alias("b")).count().collect()]
    assert max(sizes, default=0) <= len(ids) // 8 + 4
    found = neighbours.with_next(rows, ["text"], 8).collect()
    assert {r.doc_id: r.next_text for r in found} == {i: str(n) for i, n in zip(ids, ids[1:] + ids[:1])}
    assert len({(r.bucket, r.place) for r in found}) == len(ids)


def test_repeated_rows_keep_places_of_their_own(spark):
    rows = [(1, "a"), (2, "b"), (2, "b"), (2, "a"), (3, "c")]
    found = neighbours.with_next(spark.createDataFrame(rows, "doc_id long, text string"), ["text"], 3).orderBy("bucket", "place").collect()
    assert [(r.doc_id, r.text, r.next_text) for r in found] == [(1, "a", "a"), (2, "a", "b"), (2, "b", "b"), (2, "b", "c"), (3, "c", "a")]
    assert len({(r.bucket, r.place) for r in found}) == 5
