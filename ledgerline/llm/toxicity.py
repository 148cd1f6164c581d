"""Toxicity scores from a small convolutional text classifier.

Every word of a text gets a vector: the sum of hashed embeddings of the word
and of its beginnings, so that inflected forms share what was learned.
Filters of several widths slide over the whole text, and each keeps its
highest response, since one insult is enough. The network is fitted in numpy
on a bounded sample of labelled texts; scoring runs wherever the texts are.

The best cut-off differs between languages. It is found for each one and
moved to ``THRESHOLD``, so that one limit serves all. The language is told
from the function words of the text itself.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import each_text, unused

THRESHOLD = 0.3
# At most this many labelled texts of either label are used to fit, none longer than FIT_BYTES.
FIT_TEXTS = 1_200
FIT_BYTES = 50_000
BUCKETS = 1 << 16
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
BEGINNINGS = (4, 5, 6, 7, 8)

# Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": ("the", "of", "and", "to", "is", "that", "with", "for", "this", "was"),
    "fr": ("le", "les", "et", "des", "est", "une", "dans", "pour", "qui", "du"),
    "de": ("der", "die", "und", "das", "ist", "nicht", "mit", "den", "ein", "dem"),
    "es": ("el", "los", "y", "que", "del", "las", "por", "con", "se", "para"),
}

_BASE = np.uint64(0x9E3779B97F4A7C15)  # any odd number: it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WORD_BYTE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grow(n: int) -> None:
    if len(_powers[0]) <= n:
        size = 1 << n.bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            _powers[i] = np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, base, np.uint64), dtype=np.uint64)])


def word_features(text: bytes) -> np.ndarray:
    """One row per word: buckets of the word and of its proper beginnings; bucket 0 stands for none."""
    data = np.frombuffer(text.decode("utf-8", "replace").lower().encode(), np.uint8)
    inside = np.concatenate([[False], _WORD_BYTE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    _grow(len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * _powers[0][:len(data)], dtype=np.uint64)])
    out = np.zeros((len(start), 1 + len(BEGINNINGS)), np.int32)
    for column, length in enumerate((None, *BEGINNINGS)):
        stop = end if length is None else np.minimum(start + length, end)
        mixed = (sums[stop] - sums[start]) * _powers[1][start] + np.uint64(column)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _BASE
        bucket = (mixed >> np.uint64(48)).astype(np.int32) % (BUCKETS - 1) + 1
        out[:, column] = bucket if length is None else np.where(end - start > length, bucket, 0)
    return out


_LANGUAGE = np.zeros(BUCKETS, np.int8)
for _number, _words in enumerate(FUNCTION_WORDS.values(), 1):
    _LANGUAGE[word_features(" ".join(_words).encode())[:, 0]] = _number


def language(features: np.ndarray) -> int:
    """Position of the likeliest language in ``FUNCTION_WORDS``, from 1; 0 where no function word occurs."""
    counts = np.bincount(_LANGUAGE[features[:, 0]], minlength=len(FUNCTION_WORDS) + 1)
    return int(np.argmax(counts[1:])) + 1 if counts[1:].any() else 0


@dataclass
class TextConvolution:
    """The network: word vectors, filters by width, output weights, and a shift of the logit per language."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    shifts: np.ndarray

    def _words(self, features: np.ndarray) -> np.ndarray:
        """Vectors of all words, with empty ones around them so that every filter fits."""
        x = np.zeros((len(features) + 2 * (max(WIDTHS) - 1), DIMENSIONS), np.float32)
        x[max(WIDTHS) - 1:len(x) - max(WIDTHS) + 1] = self.vectors[features].sum(axis=1)
        return x

    def responses(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest response and its position."""
        best, at = [], []
        for kernel in self.filters:
            n = len(x) - len(kernel) + 1
            out = sum(x[j:j + n] @ kernel[j] for j in range(len(kernel)))
            position = out.argmax(axis=0)
            at.append(position)
            best.append(out[position, np.arange(FILTERS)])
        return np.concatenate(best), np.concatenate(at)

    def logit(self, features: np.ndarray) -> float:
        """The score before the shift; long texts are read in overlapping pieces to bound memory."""
        step, best = 20_000, None
        for at in range(0, max(1, len(features)), step):
            found = self.responses(self._words(features[at:at + step + max(WIDTHS) - 1]))[0]
            best = found if best is None else np.maximum(best, found)
        return float(np.maximum(best, 0) @ self.weights + self.bias)

    def score(self, text: bytes) -> float:
        features = word_features(text)
        return float(1 / (1 + np.exp(-np.clip(self.logit(features) + self.shifts[language(features)], -30, 30))))


def _evidence(texts: list[np.ndarray], labels: np.ndarray, least: int = 3) -> np.ndarray:
    """Log-odds of the label for each bucket, 0 for those in fewer than ``least`` texts."""
    seen = np.zeros((2, BUCKETS))
    for features, label in zip(texts, labels):
        seen[int(label), np.unique(features)] += 1
    totals = np.maximum(1, np.bincount(labels.astype(int), minlength=2))[:, None]
    rate = (seen + 0.5) / (totals + 1)
    odds = np.where(seen.sum(axis=0) >= least, np.log(rate[1] / rate[0]), 0)
    odds[0] = 0
    return odds


def fit(samples: list[tuple[bytes, int]], epochs: int | None = None, rate: float = 0.05, seed: int = 7) -> TextConvolution:
    """Fits the network to (text, label) pairs with per-parameter step sizes.

    Word vectors start from the log-odds of the label and change only for
    words seen in several texts, so single texts aren't learned by heart. A
    quarter of the texts is kept back to find the cut-offs. Small samples are
    read more often, three times at least.
    """
    epochs = epochs or min(8, max(3, 4_000 // max(1, len(samples))))
    random = np.random.default_rng(seed)
    texts, labels = [word_features(t) for t, _ in samples], np.array([y for _, y in samples], float)
    held_back = np.arange(len(texts)) % 4 == 3
    train = np.flatnonzero(~held_back)
    odds = _evidence([texts[i] for i in train], labels[train])
    known = odds != 0
    vectors = random.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    vectors[:, 0] = odds / 4
    vectors[~known] = 0
    filters = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in filters:
        kernel[0, 0] += 0.5
    model = TextConvolution(vectors, filters, np.full(len(WIDTHS) * FILTERS, 0.2), -1.0, np.zeros(len(FUNCTION_WORDS) + 1))
    moved = {"vectors": np.full(BUCKETS, 1e-2), "filters": [np.full_like(f, 1e-2) for f in filters],
             "weights": np.full(len(model.weights), 1e-2), "bias": 1e-2}
    pad = max(WIDTHS) - 1
    for _ in range(epochs):
        for i in random.permutation(train):
            x = model._words(texts[i])
            best, at = model.responses(x)
            active = np.maximum(best, 0)
            error = 1 / (1 + np.exp(-np.clip(active @ model.weights + model.bias, -30, 30))) - labels[i]
            if abs(error) < 1e-3:
                continue
            back = error * model.weights * (best > 0)
            step = error * active + 1e-4 * model.weights
            moved["weights"] += step ** 2
            model.weights -= rate * step / np.sqrt(moved["weights"])
            moved["bias"] += error ** 2
            model.bias -= rate * error / np.sqrt(moved["bias"])
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                rows = at[own][:, None] + np.arange(width)
                kernel_step = np.einsum("fwd,f->wdf", x[rows], back[own])
                word_step = np.einsum("wdf,f->fwd", model.filters[k], back[own])
                moved["filters"][k] += kernel_step ** 2
                model.filters[k] -= (rate * kernel_step / np.sqrt(moved["filters"][k])).astype(np.float32)
                for word, change in zip(rows.ravel() - pad, word_step.reshape(-1, DIMENSIONS)):
                    if 0 <= word < len(texts[i]) and change.any():
                        buckets = texts[i][word]
                        buckets = buckets[known[buckets]]
                        moved["vectors"][buckets] += (change ** 2).mean()
                        model.vectors[buckets] -= (rate * change / np.sqrt(moved["vectors"][buckets])[:, None]).astype(np.float32)
    tests = np.flatnonzero(held_back)
    logits = np.array([model.logit(texts[i]) for i in tests])
    spoken = np.array([language(texts[i]) for i in tests])
    target = np.log(THRESHOLD / (1 - THRESHOLD))
    overall = _cut_off(logits, labels[tests], 0.0)
    model.shifts[:] = target - overall
    for number in range(1, len(FUNCTION_WORDS) + 1):
        own = spoken == number
        if labels[tests][own].sum() >= 10:
            model.shifts[number] = target - _cut_off(logits[own], labels[tests][own], overall)
    return model


def _cut_off(logits: np.ndarray, labels: np.ndarray, otherwise: float) -> float:
    """The middle of the gap between two texts that gives the best F1 score."""
    if not labels.any() or labels.all():
        return otherwise
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    best = int(np.argmax(f1[:-1]))
    return float(logits[order[best]] + logits[order[best + 1]]) / 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = FIT_TEXTS, longest: int = FIT_BYTES) -> list[tuple[bytes, int]]:
    """At most ``most`` texts for each value of ``label``, picked by a hash of their ids; NULL labels are left out.

    Only the picked labels are joined to the documents.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id", F.lit(11))
    picked = [known.where(F.col("label") == value).orderBy(order, "doc_id").limit(most) for value in (0, 1)]
    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    texts = texts.where(F.length("text") <= longest)
    found = texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("doc_id", "text", "label").toPandas()
    found = found.sort_values(["doc_id", "text"], kind="stable").sample(frac=1, random_state=3)
    return [(bytes(text), int(value)) for text, value in zip(found["text"], found["label"])]


def score_toxicity(docs: DataFrame, model: TextConvolution) -> DataFrame:
    """Each document's ``score`` between 0 and 1; ``THRESHOLD`` or more means toxic. Empty texts get a low, defined score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by BUCKETS
    return each_text(docs, lambda: lambda text: (shared.value.score(text),), "score double")


def without_toxic(docs: DataFrame, model: TextConvolution) -> DataFrame:
    """The documents that aren't toxic, with all their columns; of rows with equal ids, each is judged by its own text."""
    shared, digest = docs.sparkSession.sparkContext.broadcast(model), unused(docs, "digest")
    judged = each_text(docs, lambda: lambda text: (shared.value.score(text), hashlib.md5(text).hexdigest()), f"score double, {digest} string")
    rejected = judged.where(F.col("score") >= THRESHOLD).select("doc_id", digest).distinct()
    own = F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"))
    return docs.withColumn(digest, own).join(rejected, ["doc_id", digest], "left_anti").select(docs.columns)
