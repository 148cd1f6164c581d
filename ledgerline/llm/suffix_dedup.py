"""Removes passages that occur earlier in the corpus, to the byte.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
earlier, in a document of smaller id or further up in the same one. That
could be read off a suffix array of the corpus, in which equal strings stand
side by side. An array of every suffix would be many times the size of the
corpus, so suffixes are sorted through a sample that covers them.

Every string of ``LENGTH`` bytes holds one sampled position: the one where
the hash of the next ``GRAM`` bytes is lowest. Equal strings hold it at the
same place. Sampled positions are sorted bucket by bucket, by their next bytes
and then by the rank of everything around them that their strings reach. Where
that is equal too, all strings of the later position are repeats. Only where
surroundings differ, which is at the ends of repeats, are the strings
themselves sorted.

Strings are compared by 128 bits of hashes. Every task first settles what it
can among its own rows and sends only a few rows of each bucket to be sorted.
So a passage in a third of all documents, or a long run of one byte, doesn't
gather in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import repeated_ids, texts, written

LENGTH = 100
GRAM = 60
# Bytes of a text that are hashed at a time; positions within such a block take 24 bits.
BLOCK = 1 << 22

_PLACE = np.uint64((1 << 24) - 1)
_SEEDS = np.random.default_rng(17).integers(0, 1 << 63, (2, 256), np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so that they have inverses modulo 2**64


class RollingHash:
    """Hashes of any stretch of a text, from sums over its beginnings."""

    _powers: dict[tuple[int, bool], np.ndarray] = {}

    def __init__(self, data: np.ndarray, which: int):
        self.back = self._power(which, True, len(data) + 1)
        values = _SEEDS[which][data] * self._power(which, False, len(data) + 1)[:len(data)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    @classmethod
    def _power(cls, which: int, inverse: bool, size: int) -> np.ndarray:
        found = cls._powers.get((which, inverse))
        if found is None or len(found) < size:
            base = pow(_BASES[which], -1, 1 << 64) if inverse else _BASES[which]
            factors = np.full(1 << size.bit_length(), base, np.uint64)
            factors[0] = 1
            found = cls._powers[which, inverse] = np.cumprod(factors, dtype=np.uint64)
        return found

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.back[start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(29))


def sample(text: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """The sampled positions of a text, each as ``bucket``, ``rank``, ``start`` and ``strings``.

    ``bucket`` is the hash of the next ``gram`` bytes. ``start`` is where the
    first string that holds this sample begins, ``strings`` how many there
    are, and ``rank`` the hash of all bytes they cover.
    """
    found = []
    for at in range(0, max(1, len(text) - length + 1), BLOCK):
        data = np.frombuffer(text, np.uint8)[at:at + BLOCK + length - 1]
        count = len(data) - length + 1
        if count <= 0:
            break
        rolling = RollingHash(data, 0)
        grams = rolling.of(slice(0, len(data) - gram + 1), slice(gram, len(data) + 1))
        lowest = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        width, reach = 1, length - gram + 1
        while width < reach:
            step = min(width, reach - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        place = (lowest & _PLACE).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
        strings = np.diff(np.concatenate([first, [count]]))
        found.append((grams[place[first]].view(np.int64), rolling.of(first, first + strings + length - 1).view(np.int64), first + at, strings))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


_SORTED = "bucket long, rank long, doc_id long, copy long, start long, strings long"
_NAMES = [c.split(" ")[0] for c in _SORTED.split(", ")]


_SETTLED = f"{_SORTED}, state int"
_COMPARE, _REPEATED, _OPEN = range(3)
# Strings that are settled together.
_CHUNK = 1 << 20


def _settled(columns: tuple[np.ndarray, ...], most: int | None = None) -> pd.DataFrame:
    """Rows with their ``state``: all but the first of each rank are repeats, whatever other tasks hold.

    Of each bucket, the first rows of ``most`` ranks remain to be compared
    with those of other tasks. Two are enough to show there that the bucket
    has several ranks, so the rest are open already. Settled rows get a bucket
    of their own, which spreads them.
    """
    order = np.lexsort(columns[::-1])
    bucket, rank, doc_id, copy, start, strings = (c[order] for c in columns)
    new_bucket = np.concatenate([[True], bucket[1:] != bucket[:-1]])[:len(bucket)]
    new_rank = new_bucket | np.concatenate([[True], rank[1:] != rank[:-1]])[:len(bucket)]
    state = np.where(new_rank, _COMPARE, _REPEATED)
    if most is not None:
        ranks = np.cumsum(new_rank)
        nth = ranks - ranks[new_bucket][np.cumsum(new_bucket) - 1]
        state[new_rank & (nth >= most)] = _OPEN
    spread = (doc_id.view(np.uint64) * np.uint64(_BASES[0]) + start.view(np.uint64) * np.uint64(_BASES[1])).view(np.int64)
    bucket = np.where(state == _COMPARE, bucket, spread)
    return pd.DataFrame(dict(zip(_NAMES, (bucket, rank, doc_id, copy, start, strings)))).assign(state=state.astype(np.int32))


def _sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at:at + 500]
            found = [sample(t) for t in part["text"]]
            bucket, rank, start, strings = (np.concatenate(x) for x in zip(*found))
            ids, copies = (np.repeat(part[c].to_numpy(np.int64), [len(f[0]) for f in found]) for c in ("doc_id", "copy"))
            yield _settled((bucket, rank, ids, copies, start, strings), 2)


def _repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reads sorted rows; returns all but the first of each rank, and as ``open`` the first ones of buckets with several ranks."""
    held, several = np.zeros((0, len(_NAMES)), np.int64), False  # the last row seen, and whether its bucket had several ranks before
    waiting = held  # the first row of the last bucket, while that has one rank
    for batch in batches:
        settled = batch["state"] != _COMPARE
        yield batch.loc[settled, _NAMES].assign(open=batch["state"] == _OPEN)
        batch = batch[~settled]
        if not len(batch):
            continue
        rows = np.concatenate([held, batch[_NAMES].to_numpy(np.int64)])
        bucket = np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]])
        rank = bucket | np.concatenate([[True], rows[1:, 1] != rows[:-1, 1]])
        old = len(held)
        later = ~rank
        group = np.cumsum(bucket) - 1
        ranks = np.bincount(group, rank)
        if several:
            ranks[0] += 1
        is_open = rank & (ranks[group] > 1)
        is_open[:old] = False
        out = [rows[later], rows[is_open]]
        if len(waiting) and ranks[0] > 1:
            out.append(waiting)
            waiting = waiting[:0]
        kinds = np.repeat([False, True], [len(out[0]), sum(map(len, out[1:]))])
        several = bool(ranks[-1] > 1)
        if group[-1] > 0 or not old:
            first = np.flatnonzero(bucket)[-1]
            waiting = rows[:0] if several else rows[first:first + 1]
        held = rows[-1:]
        yield pd.DataFrame(np.concatenate(out), columns=_NAMES).assign(open=kinds)


def _sort(rows: DataFrame) -> DataFrame:
    ordered = rows.repartition("bucket").sortWithinPartitions("bucket", "rank", "doc_id", "copy", "start")
    return ordered.mapInPandas(_repeats, f"{_SORTED}, open boolean")


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each single string of the open samples, named by its two hashes."""
    found, size = [], 0
    for batch in batches:
        for doc_id, copy, text, runs in zip(batch["doc_id"], batch["copy"], batch["text"], batch["runs"]):
            begin, count = (np.array([r[k] for r in runs], np.int64) for k in ("start", "strings"))
            start = np.repeat(begin - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            data = np.frombuffer(text, np.uint8)
            names = [RollingHash(data, which).of(start, start + LENGTH).view(np.int64) for which in (0, 1)]
            found.append((*names, np.full(len(start), doc_id), np.full(len(start), copy), start, np.ones(len(start), np.int64)))
            size += len(start)
            if size >= _CHUNK:
                yield _settled(tuple(np.concatenate(x) for x in zip(*found)))
                found, size = [], 0
    if found:
        yield _settled(tuple(np.concatenate(x) for x in zip(*found)))


def without(text: bytes, starts: np.ndarray, strings: np.ndarray, length: int = LENGTH) -> tuple[bytes, np.ndarray]:
    """``text`` without the bytes that the runs of strings cover, and the start and length of each stretch removed."""
    if not len(starts):
        return text, np.zeros((0, 2), np.int64)
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + strings + length - 1, -1)
    gone = np.cumsum(edges) > 0  # never at the end, where all runs are over
    turns = np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2)
    return np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes(), np.stack([turns[:, 0], turns[:, 1] - turns[:, 0]], 1)


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part, rows = batch.iloc[at:at + 500], []
            for doc_id, text, runs in zip(part["doc_id"], part["text"], part["runs"]):
                runs = runs if runs is not None else []
                rest, spans = without(text, *(np.array([r[k] for r in runs], np.int64) for k in ("start", "strings")))
                rows.append((doc_id, rest, [{"start": a, "length": n} for a, n in spans.tolist()]))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "removed"])


def _with_runs(docs: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Joins each document's runs of strings to its text; a document has at most one run for each of its bytes."""
    return docs.join(runs.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("start", "strings")).alias("runs")), ["doc_id", "copy"], how)


def _numbered(docs: DataFrame) -> DataFrame:
    """Adds ``copy``, which numbers the rows of one ``doc_id`` in the order of their texts; only texts of repeated ids are moved for it."""
    repeated = repeated_ids(docs)
    order = F.row_number().over(Window.partitionBy("doc_id").orderBy("text")) - 1
    single = docs.join(repeated, "doc_id", "left_anti").withColumn("copy", F.lit(0).cast("long"))
    return single.union(docs.join(repeated, "doc_id", "left_semi").withColumn("copy", order.cast("long")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: the ``text`` that is left, and the ``start`` and ``length`` in bytes of each stretch ``removed`` from it.

    The text is binary, since a repeat may begin or end within a character.
    Repeats are judged on the texts as given, not on what is left. Texts
    under ``LENGTH`` bytes stay whole. Rows with equal ``doc_id`` are documents
    of their own, the one with the smaller text first.
    """
    docs = _numbered(texts(docs))
    found = written(_sort(docs.mapInPandas(_sampled, _SETTLED)).select("doc_id", "copy", "start", "strings", "open"), "repeats")
    ends = _sort(_with_runs(docs, found.where("open"), "inner").mapInPandas(_strings, _SETTLED)).where("not open")
    repeated = found.where("not open").select("doc_id", "copy", "start", "strings").union(ends.select("doc_id", "copy", "start", "strings"))
    return _with_runs(docs, repeated, "left").mapInPandas(_remove, "doc_id long, text binary, removed array<struct<start: long, length: long>>")
