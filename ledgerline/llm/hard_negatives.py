"""Hard negatives for contrastive training, by threshold joins over vectors.

An anchor's positives are the rows of its own label that score highest with
it. A positive's hard negatives are rows of other labels that score almost as
high, but not higher. Both are searches of one kind: the first rows of a
window of scores.

All rows are dealt to parts that fit into memory, and every part meets all
anchors as a stream. A part keeps an inverted index: for each dimension, the
values of its rows. At a given threshold, the last dimensions of a row need
no entry, as long as the norm of that suffix shows that they can't reach the
threshold by themselves. Partial scores are added up from the index, and the
norms of what is missing tell which rows can still reach the threshold; only
those are scored in full. The threshold starts high and is lowered until all
windows are full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import written

# Components are multiplied by this and rounded down, so that scores are exact integers.
SCALE = 256
# Thresholds as shares of the highest possible score; after the last one, every row is scored.
THRESHOLDS = (0.5, 0.25, 0.125)
# Dimensions whose partial scores are added in one step.
STEP = 8
# Vector components in a part, and partial scores held at a time.
PART_NUMBERS = 1 << 23
SCORES = 1 << 22
# Integers up to this are exact in floating point.
EXACT = 1 << 53

_MATCHES = "anchor_id long, window_id long, high long, vec_id long, score long"


class Part:
    """The rows of one part and their inverted index; rows that repeat an id count once."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.drop_duplicates("vec_id")
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        self.order = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")  # heavy dimensions first leave small suffixes
        self.values = np.ascontiguousarray(vectors[:, self.order].T)  # one posting list for each dimension
        self.rest = self.suffix_norms(self.values.T)
        self.longest = float(self.rest[:, 0].max())
        self.indexed: dict[float, list[np.ndarray]] = {}

    @staticmethod
    def suffix_norms(vectors: np.ndarray) -> np.ndarray:
        """Norms of what remains of each vector after 0, 1, 2 ... steps."""
        squares = np.add.reduceat(vectors ** 2, np.arange(0, vectors.shape[1], STEP), axis=1) if vectors.shape[1] else np.zeros((len(vectors), 0))
        return np.sqrt(np.append(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(vectors), 1)), axis=1))

    def postings(self, threshold: float) -> list[np.ndarray]:
        """For each step, the rows that need entries for its dimensions, as their suffixes could reach the threshold."""
        if threshold not in self.indexed:
            self.indexed[threshold] = [np.flatnonzero(self.rest[:, i] >= threshold * self.longest) for i in range(self.rest.shape[1] - 1)]
        return self.indexed[threshold]

    def partial_scores(self, vectors: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """What the index says of each pair of query and row: the score so far, and the most that can be missing."""
        scores, depth = np.zeros((len(vectors), len(self.ids))), np.zeros(len(self.ids), int)
        for i, rows in enumerate(self.postings(threshold)):
            own = slice(i * STEP, (i + 1) * STEP)
            if len(rows) == len(self.ids):
                scores += vectors[:, own] @ self.values[own]
            elif len(rows):
                scores[:, rows] += vectors[:, own] @ self.values[own][:, rows]
            depth[rows] += 1
        return scores, self.suffix_norms(vectors)[:, depth] * self.rest[np.arange(len(depth)), depth]

    def search(self, queries: pd.DataFrame, same: bool, first: int) -> Iterator[tuple]:
        """For each window of each query, its ``first`` rows of the same label, or of others, by score and id."""
        vectors = np.stack(queries["vector"].to_numpy()).astype(np.float64)[:, self.order]
        norms = np.sqrt((vectors ** 2).sum(axis=1))
        if norms.max() * self.longest >= EXACT:
            raise ValueError("vector components are too large for exact scores")
        anchors, labels = queries["vec_id"].to_numpy(), queries["label"].to_numpy()
        open_windows = [[tuple(w) for w in zip(*windows)] for windows in zip(queries["window_id"], queries["low"], queries["high"])]
        for threshold in (*THRESHOLDS, 0.0):
            waiting = np.array([i for i, windows in enumerate(open_windows) if windows], int)
            at_once = max(1, SCORES // len(self.ids))
            for block in (waiting[at:at + at_once] for at in range(0, len(waiting), at_once)):
                scores, missing = self.partial_scores(vectors[block], threshold)
                for i, known, more in zip(block, scores, missing):
                    # Everything is found from here upwards.
                    least = max(threshold * norms[i] * self.longest, min(low for _, low, _ in open_windows[i])) if threshold else -np.inf
                    near = np.flatnonzero((known + more * (1 + 1e-9) + 1e-6 >= least) & ((self.labels == labels[i]) == same) & (self.ids != anchors[i]))
                    exact = known[near] if threshold == 0 else vectors[i] @ self.values[:, near]
                    near, exact = near[exact >= least], exact[exact >= least]
                    order = np.lexsort((self.ids[near], -exact))
                    near, exact = self.ids[near[order]], exact[order]
                    unfilled = []
                    for window in open_windows[i]:
                        window_id, low, high = window
                        start = np.searchsorted(-exact, -high)
                        stop = min(start + first, np.searchsorted(-exact, -low, side="right"))
                        if stop - start < first and least > low:
                            unfilled.append(window)
                            continue
                        for k in range(start, stop):
                            yield anchors[i], window_id, high, near[k], int(exact[k])
                    open_windows[i] = unfilled


def _first_in_windows(rows: DataFrame, queries: DataFrame, parts: int, same: bool, first: int) -> DataFrame:
    """The ``first`` rows of each window of each query over all parts, with their ``rank`` from 1."""
    none = F.lit(None).cast("array<long>")
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    dealt = rows.select(part.alias("part"), F.lit(False).alias("asks"), "vec_id", "label", "vector", *[none.alias(c) for c in ("window_id", "low", "high")])
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("asks"), "vec_id", "label", "vector", "window_id", "low", "high")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, gathered, index = None, [], None
        for batch in batches:
            for (part, asks), group in batch.groupby(["part", "asks"]):
                if part != number:
                    number, gathered, index = part, [], None
                if not asks:
                    gathered.append(group[["vec_id", "label", "vector"]])
                    continue
                if gathered:
                    index, gathered = Part(pd.concat(gathered)), []
                if index is not None:
                    found = list(index.search(group, same, first))
                    yield pd.DataFrame(found, columns=["anchor_id", "window_id", "high", "vec_id", "score"])

    sorted_parts = dealt.union(asked).repartition(parts, "part").sortWithinPartitions("part", "asks", "vec_id", "label", "vector")
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
    return sorted_parts.mapInPandas(run, _MATCHES).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and positive, the hardest negatives, ranked from 1.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor``
    selects the anchors among them. A negative scores at most as high as the
    positive and at least ``least_percent`` of that. Ties go to the smaller
    id. Rows with a NULL in one of the columns, or with a component that is
    NULL or not finite, take no part. Shorter vectors are filled up with
    zeros. Of rows with equal ids, the one with the least label counts.
    Positives without a negative in their window are absent from the result.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    size = rows.agg(F.count("*").alias("rows"), F.coalesce(F.max(F.size("embedding")), F.lit(0)).alias("width")).first()
    most = -(-size["rows"] * max(1, size["width"]) // PART_NUMBERS)
    parts = max(1, most, min(2 * rows.sparkSession.sparkContext.defaultParallelism, size["rows"] // 4096))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    filled = F.concat(vector, F.array_repeat(F.lit(0).cast("long"), F.greatest(F.lit(1), F.lit(size["width"])) - F.size("embedding")))
    items = rows.select(F.col("vec_id").cast("long").alias("vec_id"), is_anchor.alias("is_anchor"), F.col("label").cast("string").alias("label"), filled.alias("vector"))
    anchors = items.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.*")

    limit = F.lit(EXACT).cast("long")
    every = {"window_id": F.col("vec_id"), "low": -limit, "high": limit}
    best = _first_in_windows(items, anchors.select("*", *[F.array(v).alias(k) for k, v in every.items()]), parts, True, positives)
    best = written(best.select("anchor_id", "vec_id", "score"), "positives")

    windows = best.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("w"))  # at most `positives` in each
    low = F.transform("w.score", lambda s: F.ceil(s * least_percent / 100).cast("long"))
    queries = anchors.join(windows, anchors["vec_id"] == windows["anchor_id"]).select(
        "vec_id", "label", "vector", F.col("w.vec_id").alias("window_id"), low.alias("low"), F.col("w.score").alias("high"))
    found = _first_in_windows(items, queries, parts, False, negatives)
    return found.select(
        "anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
