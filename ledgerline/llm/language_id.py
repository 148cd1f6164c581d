"""Language identification by naive Bayes over character n-grams.

A text is read as its letters in lower case, with one space for everything
between words. Each run of one to ``LONGEST`` of these characters is hashed
to a bucket, and a language is a distribution over buckets. A text gets the
language under which its n-grams are likeliest.

Spark counts the n-grams of labelled texts. The resulting matrix of log
probabilities is broadcast, and each task scores its texts in batches, as a
sparse matrix of documents by buckets times that matrix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import texts

BUCKETS = 1 << 15
LONGEST = 4
# About this many labelled texts of each language are counted, picked by a hash of their ids.
FIT_TEXTS = 2_000
# Languages in the model, the most frequent ones; this bounds the broadcast matrix to 26 MB.
LANGUAGES = 200
# Texts are scored together up to this many characters; longer ones are read in pieces.
BLOCK = 1 << 18
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngrams(pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, one row for each length, and the column at which each piece starts.

    Bucket 0 marks n-grams that would reach into the next piece. They and
    the n-grams of a piece without letters count for nothing.
    """
    joined = "".join(f"\0 {piece.replace(chr(0), ' ')} " for piece in pieces) + "\0"
    codes = np.frombuffer(joined.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes] | (codes == 0), codes, 32)
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))].astype(np.uint64)
    starts = np.flatnonzero(codes == 0)[:-1]
    found = np.zeros((LONGEST, len(codes)), np.int32)
    rolling, whole = np.zeros(len(codes), np.uint64), np.ones(len(codes), bool)
    for n in range(LONGEST):
        ahead = np.append(codes[n:], np.zeros(n, np.uint64))
        whole &= ahead != 0
        rolling = (rolling + ahead + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        bucket = ((rolling ^ (rolling >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(49)
        found[n] = np.where(whole, bucket.astype(np.int32) + 1, 0)
    found[0, codes == 32] = 0
    return found, starts


def _blocks(values: Sequence[bytes]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts cut to pieces of at most ``BLOCK`` characters, gathered to blocks of about that size; with the texts' positions."""
    owners, pieces, size = [], [], 0
    for i, value in enumerate(values):
        text = value.decode("utf-8", "replace")
        for at in range(0, len(text), BLOCK):
            owners.append(i)
            pieces.append(text[at:at + BLOCK])
            size += len(pieces[-1])
            if size >= BLOCK:
                yield owners, pieces
                owners, pieces, size = [], [], 0
    if pieces:
        yield owners, pieces


@dataclass
class LanguageModel:
    """Languages, their log share of the labelled texts, and the log probability of each bucket; row 0 is zero."""

    languages: list[str]
    shares: np.ndarray
    buckets: np.ndarray

    def predict(self, values: Sequence[bytes]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``UNDETERMINED`` and 0 for texts without letters."""
        if not self.languages:
            return [UNDETERMINED] * len(values), np.zeros(len(values))
        sums, letters = np.zeros((len(values), len(self.languages))), np.zeros(len(values), np.int64)
        for owners, pieces in _blocks(values):
            found, starts = ngrams(pieces)
            for row in found:
                np.add.at(sums, owners, np.add.reduceat(self.buckets[row], starts, axis=0, dtype=np.float64))
            np.add.at(letters, owners, np.add.reduceat(found[0] > 0, starts, dtype=np.int64))
        logits = sums / LONGEST + self.shares  # every character counts once
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        best = odds.argmax(axis=1)
        names = [self.languages[k] if n else UNDETERMINED for k, n in zip(best, letters)]
        return names, np.where(letters > 0, 1 / odds.sum(axis=1), 0.0)


def fit(docs: DataFrame, fit_texts: int = FIT_TEXTS, most: int = LANGUAGES) -> LanguageModel:
    """Learns the languages in ``lang`` from ``text``; rows where either is NULL are left out."""
    docs = docs.where("lang is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    sizes = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most).collect()
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS + 1, 0), np.float32))
    languages = [r["lang"] for r in sizes]
    rates = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], fit_texts / r["count"])])
    point = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) / (1 << 30)
    sample = docs.where("text is not null").where(point < F.try_element_at(rates, F.col("lang")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = defaultdict(lambda: np.zeros(BUCKETS + 1, np.int64))
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                for _, pieces in _blocks(part["text"].tolist()):
                    totals[lang] += np.bincount(ngrams(pieces)[0].ravel(), minlength=BUCKETS + 1)
        for lang, total in totals.items():
            seen = np.flatnonzero(total[1:]) + 1
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    counted = sample.select("lang", F.col("text").cast("binary").alias("text")).mapInPandas(count, "lang string, bucket int, n long")
    counted = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()  # at most LANGUAGES * BUCKETS rows
    counts = np.full((BUCKETS + 1, len(languages)), 0.5)
    counts[counted["bucket"], counted["lang"].map({name: i for i, name in enumerate(languages)})] += counted["n"]
    logs = np.log(counts / counts[1:].sum(axis=0)).astype(np.float32)
    logs[0] = 0
    shares = np.array([r["count"] for r in sizes], float)
    return LanguageModel(languages, np.log(shares / shares.sum()), logs)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the probability of that language, for every document.

    NULL and empty texts and those without a letter get ``UNDETERMINED`` and
    0. Repeated rows are scored each. Rows without an id are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = shared.value.predict(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    return texts(docs).mapInPandas(run, "doc_id long, lang_pred string, score double")
