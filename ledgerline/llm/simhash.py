"""Near-duplicate documents by 64-bit fingerprints of their word shingles.

Fingerprints within a few bits of each other agree in most of their eight
bytes: with at most four differing bits, at least four bytes are equal in
value and position. An inverted index lists fingerprints by positional bytes,
and two that agree often enough meet in a list of the first two bytes that
they share. Their equal bytes are tallied there; pairs that reach the
guaranteed minimum are verified bit by bit.

Equal fingerprints are one entry. A list beyond ``LIST_SIZE`` is split by the
next byte shared, as often as needed, and at last by half bytes. Within a list
only the links that connect its members are returned, never all pairs, so a
group of thousands of near copies costs thousands of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import each_text, kept, linked_groups, repeated_ids, unused

# Entries of one list that a task compares; larger lists are split further.
LIST_SIZE = 4_096
# Lists up to this size are compared pair by pair, all of them at once.
SHORT = 8


def fingerprint(text: bytes, words_per_shingle: int = 4) -> int:
    """A bit is set when more than half of the shingles' XXH64 hashes (seed 42) have it set.

    A-Z are lower-cased and words end at ASCII white space. A text shorter
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def _positions(shared: int, chosen: int) -> list[tuple[int, ...]]:
    """Places that the first ``chosen`` equal bytes of two fingerprints can have, if ``shared`` bytes are equal."""
    return [p for p in combinations(range(8), chosen) if p[-1] < 8 - (shared - chosen)]


def _mask(positions: tuple[int, ...], bits: int = 8) -> int:
    return sum(((1 << bits) - 1) << (i * bits) for i in positions)


def _finer(positions: tuple[int, ...], max_bits: int) -> list[int]:
    """A list's mask joined with every choice of half bytes that fingerprints within ``max_bits`` share among the rest."""
    open_halves = [i for i in range(16) if i // 2 not in positions]
    return [_mask(positions) | _mask(c, 4) for c in combinations(open_halves, len(open_halves) - max_bits)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Tallies the equal bytes of each pair, and verifies the bits of those with enough of them."""
    differing = np.asarray(a ^ b)
    tally = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    enough = np.flatnonzero(tally >= 8 - max_bits)
    return enough[np.bitwise_count(differing[enough]) <= max_bits]


def _connect(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints reachable from each other in steps of at most ``max_bits``."""
    rest, frontier = prints, []
    while len(rest):
        if not frontier:
            frontier, rest = [rest[0]], rest[1:]
        at = frontier.pop()
        near = _near(rest, at, max_bits)
        if len(near):
            found = rest[near]
            yield np.full(len(found), at), found
            frontier.extend(found)
            rest = np.delete(rest, near)


def _compare_lists(max_bits: int, list_size: int | None):
    """Reads entries sorted by list; returns links, and with ``b`` NULL the entries of lists that are too large."""

    def links(mask: np.ndarray, key: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        new = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
        starts = np.concatenate([[0], new]).astype(np.int64)
        sizes = np.diff(np.concatenate([starts, [len(key)]]))
        a, b = [prints[:0]], [prints[:0]]
        short = np.repeat(np.where(sizes <= SHORT, starts + sizes, 0), sizes)  # where the list of each entry ends
        for step in range(1, SHORT):
            left = np.flatnonzero(np.arange(len(key)) + step < short)
            left = left[_near(prints[left], prints[left + step], max_bits)]
            a.append(prints[left])
            b.append(prints[left + step])
        for start, size in zip(starts[sizes > SHORT], sizes[sizes > SHORT]):
            for left, right in _connect(prints[start:start + size], max_bits):
                a.append(left)
                b.append(right)
        a, b = np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)
        return pd.DataFrame({"mask": np.zeros(len(a), np.int64), "a": a, "b": pd.array(b, dtype="Int64")})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = tuple(np.empty(0, t) for t in (np.int64, np.int64, np.uint64))
        too_large = None
        for batch in batches:
            now = (batch["mask"].to_numpy(np.int64), batch["key"].to_numpy(np.int64), batch["fingerprint"].to_numpy(np.int64).view(np.uint64))
            mask, key, prints = (np.concatenate(x) for x in zip(held, now))
            if not len(key):
                continue
            if too_large is not None:
                ends = np.flatnonzero((mask != too_large[0]) | (key != too_large[1]))
                cut = ends[0] if len(ends) else len(key)
                yield _open_list(mask[:cut], prints[:cut])
                mask, key, prints = mask[cut:], key[cut:], prints[cut:]
                held = (mask, key, prints)
                if not len(key):
                    continue
                too_large = None
            last = np.flatnonzero((mask != mask[-1]) | (key != key[-1]))
            last = last[-1] + 1 if len(last) else 0
            if last:
                yield links(mask[:last], key[:last], prints[:last])
            held = (mask[last:], key[last:], prints[last:])
            if list_size and len(held[0]) > list_size:
                too_large = (held[0][0], held[1][0])
                yield _open_list(held[0], held[2])
                held = tuple(x[:0] for x in held)
        if len(held[0]):
            yield links(*held)

    return run


def _open_list(mask: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"mask": mask, "a": prints.view(np.int64), "b": pd.array([None] * len(mask), dtype="Int64")})


def near_links(prints: DataFrame, max_bits: int = 4, list_size: int = LIST_SIZE) -> DataFrame:
    """Links ``a``–``b`` that connect all fingerprints within ``max_bits`` (at most 7) bits of each other."""
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be between 0 and 7: two fingerprints must share at least one byte")
    spark, shared = prints.sparkSession, 8 - max_bits

    def compare(entries: DataFrame, size: int | None) -> DataFrame:
        lists = entries.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")
        lists = lists.repartition("mask", "key").sortWithinPartitions("mask", "key", "fingerprint")
        return kept(lists.mapInPandas(_compare_lists(max_bits, size), "mask long, a long, b long"))

    def split(found: DataFrame, steps: list[tuple[int, int]]) -> DataFrame:
        """The entries of lists that were too large, in the lists that follow them."""
        steps = F.broadcast(spark.createDataFrame([(_signed(m), _signed(n)) for m, n in steps], "mask long, next long"))  # never over 28,000 rows
        return found.where("b is null").join(steps, "mask").select(F.col("next").alias("mask"), F.col("a").alias("fingerprint"))

    start = min(2, shared)
    masks = F.array(*[F.lit(_signed(_mask(p))) for p in _positions(shared, start)])
    # A fixed number of partitions, so that the copies aren't made by a few tasks.
    single = prints.select("fingerprint").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "fingerprint").distinct()
    found = compare(single.withColumn("mask", F.explode(masks)), list_size)
    links = found
    for chosen in range(start + 1, shared + 2):
        if found.where("b is null").isEmpty():
            break
        if chosen <= shared:
            steps = [(_mask(p[:-1]), _mask(p)) for p in _positions(shared, chosen)]
        else:
            steps = [(_mask(p), finer) for p in _positions(shared, shared) for finer in _finer(p, max_bits)]
        found = compare(split(found, steps).distinct(), list_size if chosen <= shared else None)
        links = links.union(found)
    return links.where("b is not null").select("a", "b").distinct()


def _signed_fingerprint(text: bytes, words_per_shingle: int) -> int:
    return int(np.uint64(fingerprint(text, words_per_shingle)).view(np.int64))


def _rooted(docs: DataFrame, words_per_shingle: int, max_bits: int, list_size: int) -> tuple[DataFrame, DataFrame]:
    """Each row's fingerprint; and each fingerprint's smallest ``doc_id`` and ``root``, which is the same throughout a group."""
    prints = kept(each_text(docs, lambda: lambda t: (_signed_fingerprint(t, words_per_shingle),), "fingerprint long"))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = linked_groups(near_links(prints, max_bits, list_size)).withColumnRenamed("node", "fingerprint")
    return prints, first.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4, list_size: int = LIST_SIZE) -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits, and ``component_id`` is the smallest ``doc_id``
    reachable over links. Texts without words share fingerprint zero and so
    are linked to each other. Repeated rows give repeated results; an empty
    table gives an empty one.
    """
    prints, rooted = _rooted(docs, words_per_shingle, max_bits, list_size)
    lowest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group of near duplicates, that of the smallest ``doc_id``, with all its columns.

    Of rows that repeat an id, one is kept for each group that the id is the
    smallest of: exact repeats go, different texts under one id stay.
    """
    _, rooted = _rooted(docs, words_per_shingle, max_bits, LIST_SIZE)
    own, nth = unused(docs, "print"), unused(docs, "nth")
    first = rooted.groupBy("root").agg(F.min(F.struct("doc_id", "fingerprint")).alias("first"))
    first = first.select("first.doc_id", F.col("first.fingerprint").alias(own))
    repeated = repeated_ids(docs)
    single = docs.join(repeated, "doc_id", "left_anti").join(first, "doc_id", "left_semi")
    # An id alone doesn't tell repeated rows apart, so their fingerprints are taken again.
    print_of = F.pandas_udf(lambda texts: texts.map(lambda t: _signed_fingerprint(t, words_per_shingle)), "long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    several = docs.join(repeated, "doc_id", "left_semi").withColumn(own, print_of(text.cast("binary"))).join(first, ["doc_id", own], "left_semi")
    several = several.withColumn(nth, F.row_number().over(Window.partitionBy("doc_id", own).orderBy(text))).where(F.col(nth) == 1)
    return single.select(docs.columns).union(several.select(docs.columns))
