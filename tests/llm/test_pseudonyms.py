"""Personal data in these tests is made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ledgerline.llm import pseudonyms


def replaced(spark, texts: list[str | None], key: str = "k") -> list[str | None]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in pseudonyms.pseudonymise(docs, key).orderBy("doc_id").collect()]


def test_small_domains_are_permuted(spark):
    numbers = spark.range(17 * 9).select(pseudonyms.permute(F.col("id"), 17, 9, "k", "t").alias("p"), "id").collect()
    assert sorted(r.p for r in numbers) == list(range(17 * 9))
    assert sum(r.p == r.id for r in numbers) < 10


def test_values_keep_their_format_and_their_check(spark):
    values = ["4111 1111 1111 1111", "5500005555555559", "+1 (663) 555-6869", "192.168.255.1", "2024-02-29", "123-45-6789",
              "jane.doe.12@mail.example.org", 'token = "0123456789abcdef0123456789abcdef01234567"']
    shapes = [r"\d{4} \d{4} \d{4} \d{4}", r"\d{16}", r"\+1 \(6\d\d\) \d{3}-\d{4}", r"(\d{1,3}\.){3}\d{1,3}", r"(19|20)\d\d-\d\d-\d\d", r"\d{3}-\d\d-\d{4}",
              r"user-[0-9a-f]{16}@example\.com", r'token = "[0-9a-f]{40}"']
    for value, shape, new in zip(values, shapes, replaced(spark, [f"ab {v}, é" for v in values])):
        assert re.fullmatch(f"ab {shape}, é", new) and value not in new, (value, new)
    cards = replaced(spark, values[:2])
    for card in cards:
        digits = [int(d) for d in re.sub(r"\D", "", card)][::-1]
        assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_every_security_number_becomes_another_valid_one(spark):
    areas = (1, 2, 665, 667, 899)
    values = [f"{a:03d}-{g:02d}-{s:04d}" for a in areas for g in (1, 50, 99) for s in (1, 2, 777, 5000, 9999)] + [f"{a:03d}-12-3456" for a in range(1, 900) if a != 666]
    new = replaced(spark, values)
    assert all(re.fullmatch(pseudonyms.PATTERNS["ssn"], v) for v in new)
    assert len(set(new)) == len(set(values)) and sum(a == b for a, b in zip(new, values)) < 5


def test_phone_numbers_keep_what_makes_them_valid(spark):
    values = [f"({area}) {exchange}-{line:04d}" for area in (212, 989) for exchange in (234, 999) for line in range(0, 10_000, 97)]
    new = replaced(spark, values)
    assert all(re.fullmatch(r"\([2-9]\d\d\) [2-9]\d\d-\d{4}", v) for v in new) and len(set(new)) == len(values)


def test_secrets_are_found_in_any_case(spark):
    secret = "0123456789ABCDEF0123456789ABCDEF01234567"  # made up for this test
    texts = [f'TOKEN = "{secret}"', f"Api_Key: {secret}", f"THE PASSWORD={secret}."]
    for text, new in zip(texts, replaced(spark, texts)):
        assert re.fullmatch(re.escape(text).replace(secret, "[0-9a-f]{40}"), new), new


def test_equal_values_stay_linked_and_others_stay(spark):
    one, two, other, same = replaced(spark, ["x 5500005555555559", "5500005555555559 5500005555555559.", "5500005555555558 1.2.3 999.1.1.1 2024-13-01", None])
    assert two == f"{one[2:]} {one[2:]}."
    assert other == "5500005555555558 1.2.3 999.1.1.1 2024-13-01" and same is None
    assert replaced(spark, ["x 5500005555555559"], "another key") != [one]


def test_all_columns_and_long_texts_stay(spark):
    long = "word " * 50_000 + "a" * 200_000
    docs = spark.createDataFrame([(1, long, "v", "w")], "doc_id long, text string, value string, found string")
    assert tuple(pseudonyms.pseudonymise(docs, "k").first()) == (1, long, "v", "w")
    assert pseudonyms.pseudonymise(docs.limit(0), "k").count() == 0
