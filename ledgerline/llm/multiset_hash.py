"""Document fingerprints that add up.

A paragraph is hashed to a vector of 96 counters: the sum of the vectors of
its overlapping word triples and of the paragraph as a whole. The fingerprint
of a text is the sum of its paragraphs' vectors, modulo a power of two. So it
doesn't depend on the order of paragraphs, and a paragraph can be inserted or
deleted by adding or subtracting its vector alone.

Equal texts have equal fingerprints; texts that differ get different ones
but for hash collisions. The values in a vector have heavy tails: half of them
are 1 or -1, a quarter 2 or -2, and so on. The sum of ``n`` such vectors is
then about as large as ``n``, whether its parts are alike or not. So the median
of the differences between two fingerprints tells how many parts differ, and
a line that is repeated often weighs no more than its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTERS = 96
# Median of a sum of n vectors, divided by n.
SPREAD = 1.15
# Each hash gives the values of three counters, from 21 bits each.
_BITS = 21
# Up to three words of one line, from every word on.
_TRIPLES = r"(?<!\S)(?=(\S+(?:[^\S\n]+\S+){0,2}))"


def _wrapped(number: Column) -> Column:
    """A long as a 32-bit integer, modulo 2**32."""
    return F.shiftright(F.shiftleft(number, 32), 32).cast("int")


def _unsigned(number: Column) -> Column:
    return number.cast("long").bitwiseAND(F.lit((1 << 32) - 1))


def _value(word: Column, place: int) -> Column:
    """One of the three values in a hash: its lowest set bit, with the sign of the highest."""
    top = F.lit(1 << (_BITS - 1))
    bits = F.shiftrightunsigned(word, _BITS * place).bitwiseOR(top)
    lowest = bits.bitwiseAND(-bits)
    return F.when(F.shiftrightunsigned(word, _BITS * place).bitwiseAND(top) == 0, lowest).otherwise(-lowest)


def fingerprints(docs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``counters``, an array of the number of parts and the 96 sums; rows with equal keys add up.

    NULL texts count as empty; an empty text has one empty paragraph.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parts = F.concat(F.regexp_extract_all(text, F.lit(_TRIPLES), F.lit(1)), F.split(text, "\n", -1))
    hashes = docs.select(*keys, F.explode(parts).alias("_part")).select(*keys, F.xxhash64("_part").alias("_hash"))
    words = hashes.select(*keys, *[F.xxhash64("_hash", F.lit(i)).alias(f"_{i}") for i in range(COUNTERS // 3)])
    sums = [F.sum(_value(F.col(f"_{i}"), place)).alias(f"_{i}_{place}") for i in range(COUNTERS // 3) for place in range(3)]
    counted = words.groupBy(*keys).agg(F.count("*").alias("_n"), *sums)
    names = ["_n", *[f"_{i}_{place}" for i in range(COUNTERS // 3) for place in range(3)]]
    return counted.select(*keys, F.array(*[_wrapped(F.col(name)) for name in names]).alias("counters"))


def insert(counters: Column, more: Column) -> Column:
    """The fingerprint after adding the paragraphs counted in ``more``."""
    return F.zip_with(counters, more, lambda a, b: _wrapped(a.cast("long") + b))


def delete(counters: Column, less: Column) -> Column:
    """The fingerprint after removing the paragraphs counted in ``less``."""
    return F.zip_with(counters, less, lambda a, b: _wrapped(a.cast("long") - b))


def as_text(counters: Column) -> Column:
    """The fingerprint as a string of hexadecimal digits, eight for each number."""
    return F.lower(F.array_join(F.transform(counters, lambda x: F.lpad(F.hex(_unsigned(x)), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common parts between 0 and 1; 1 for equal fingerprints."""
    apart = F.array_sort(F.transform(F.slice(delete(a, b), 2, COUNTERS), lambda x: F.abs(x.cast("long"))))
    median = (F.element_at(apart, COUNTERS // 2) + F.element_at(apart, COUNTERS // 2 + 1)) / 2
    common = 1 - median / (SPREAD * (_unsigned(F.element_at(a, 1)) + _unsigned(F.element_at(b, 1))))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), common))
