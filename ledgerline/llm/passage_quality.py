"""Document quality by attention over passages.

Only whole documents carry labels, but a document is often poor because of
some of its passages. Each passage is encoded by how its kinds of characters
follow each other and by how much it repeats itself. A gated attention layer
learns from the document labels which passages matter, and the score is taken
from the weighted mean of the passages' representations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ledgerline.llm.common import each_text
from ledgerline.llm.toxicity import labelled_sample

THRESHOLD = 0.3
PASSAGE_BYTES = 1_024
# At most this many labelled texts of either label are used to fit.
FIT_TEXTS = 1_500
HIDDEN = 24
ATTENTION = 12

_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:?'\"-()", "!", "#*$%&|<>=+_@/\\^~[]{}`")
_KIND = np.zeros(256, np.int64)  # 0 for letters beyond ASCII and control characters
for _number, _characters in enumerate(_KINDS, 1):
    _KIND[list(_characters.encode())] = _number
_PAIRS = (len(_KINDS) + 1) ** 2
_GRAMS = 1_024
FEATURES = _PAIRS + 2


def encode_passages(text: bytes, size: int = PASSAGE_BYTES) -> np.ndarray:
    """One row per passage of ``size`` bytes: shares of pairs of character kinds, variety of 4-byte sequences, length."""
    data = np.frombuffer(text + b"\n" * 4, np.uint8).astype(np.int64)
    passage = np.arange(len(text)) // size if text else np.zeros(0, np.int64)
    count = max(1, -(-len(text) // size))
    kinds = _KIND[data]
    n = len(text)
    pairs = np.bincount(passage * _PAIRS + kinds[:n] * (len(_KINDS) + 1) + kinds[1:n + 1], minlength=count * _PAIRS).reshape(count, _PAIRS)
    grams = (data[:n] * 31 ** 3 + data[1:n + 1] * 31 ** 2 + data[2:n + 2] * 31 + data[3:n + 3]) * 2_654_435_761 >> 12 & _GRAMS - 1
    different = np.zeros(count * _GRAMS, bool)
    different[passage * _GRAMS + grams] = True
    lengths = np.maximum(1, np.bincount(passage, minlength=count))
    expected = _GRAMS * (1 - np.exp(-lengths / _GRAMS))
    variety = different.reshape(count, _GRAMS).sum(axis=1) / expected
    return np.column_stack([np.sqrt(pairs / lengths[:, None]), variety, np.log1p(lengths) / 7])


class PassageAttention:
    """Passage encoder, gated attention and output weights, fitted by gradient steps of per-parameter size."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int):
        random = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "content": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
                  "attend": (ATTENTION,), "out": (HIDDEN,), "out_bias": ()}
        self.parts = {k: random.normal(0, 1 / np.sqrt(s[0] if s else 1), s) if "bias" not in k else np.zeros(s) for k, s in shapes.items()}

    def forward(self, passages: np.ndarray) -> tuple:
        p = self.parts
        x = (passages - self.mean) / self.scale
        hidden = np.tanh(x @ p["encode"] + p["encode_bias"])
        content = np.tanh(hidden @ p["content"])
        gate = 1 / (1 + np.exp(-(hidden @ p["gate"])))
        energy = (content * gate) @ p["attend"]
        weight = np.exp(energy - energy.max())
        weight /= weight.sum()
        document = weight @ hidden
        return x, hidden, content, gate, weight, document, 1 / (1 + np.exp(-np.clip(document @ p["out"] + p["out_bias"], -30, 30)))

    def gradients(self, passages: np.ndarray, label: float, importance: float) -> dict[str, np.ndarray]:
        p = self.parts
        x, hidden, content, gate, weight, document, score = self.forward(passages)
        error = (score - label) * importance
        to_document = error * p["out"]
        to_weight = hidden @ to_document
        to_energy = weight * (to_weight - weight @ to_weight)
        to_content = to_energy[:, None] * p["attend"] * gate * (1 - content ** 2)
        to_gate = to_energy[:, None] * p["attend"] * content * gate * (1 - gate)
        to_hidden = weight[:, None] * to_document + to_content @ p["content"].T + to_gate @ p["gate"].T
        to_input = to_hidden * (1 - hidden ** 2)
        return {"encode": x.T @ to_input, "encode_bias": to_input.sum(axis=0), "content": hidden.T @ to_content, "gate": hidden.T @ to_gate,
                "attend": (content * gate).T @ to_energy, "out": error * document, "out_bias": np.asarray(error)}

    def score(self, text: bytes) -> float:
        return float(self.forward(encode_passages(text))[-1])


def fit(samples: list[tuple[bytes, int]], epochs: int = 8, rate: float = 0.05, seed: int = 5) -> PassageAttention:
    """Fits the model to (text, label) pairs; both labels weigh the same in total."""
    bags = [encode_passages(text) for text, _ in samples]
    labels = np.array([label for _, label in samples], float)
    together = np.concatenate(bags) if bags else np.zeros((1, FEATURES))
    model = PassageAttention(together.mean(axis=0), together.std(axis=0) + 0.02, seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.05, 0.95)
    moved = {k: np.full(v.shape, 1e-3) for k, v in model.parts.items()}
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(bags)):
            for name, step in model.gradients(bags[i], labels[i], 0.5 / (share if labels[i] else 1 - share)).items():
                step = step + 1e-4 * model.parts[name]
                moved[name] = moved[name] + step ** 2
                model.parts[name] = model.parts[name] - rate * step / np.sqrt(moved[name])
    return model


def fit_on(docs: DataFrame, labels: DataFrame) -> PassageAttention:
    """Fits the model on a bounded sample of the labelled documents."""
    return fit(labelled_sample(docs, labels, "quality", FIT_TEXTS))


def score_quality(docs: DataFrame, model: PassageAttention) -> DataFrame:
    """Each document's ``score`` between 0 and 1, higher for better text; an empty text counts as one empty passage."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand numbers
    return each_text(docs, lambda: lambda text: (shared.value.score(text),), "score double")
