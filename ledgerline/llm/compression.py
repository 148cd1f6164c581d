"""Document quality rules with compression bands.

Repetitive text compresses far better than prose of the same length, and
encoded or random text far worse. Zstandard ratios are taken over the whole
document and over fixed chunks, since a long repeat inside a long document
hardly moves the ratio of the whole.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from ledgerline.llm.common import each_text

# Smallest UTF-8 length in bytes, then the accepted range of length / compressed length.
# Longer text compresses better because matches reach further back.
BANDS = (
    (0, 0.00, 1.70),
    (100, 0.80, 1.85),
    (300, 1.20, 1.90),
    (600, 1.40, 2.05),
    (1_000, 1.50, 2.20),
    (2_000, 1.65, 2.35),
    (4_000, 1.80, 2.50),
    (8_000, 1.90, 2.65),
    (16_000, 2.00, 2.85),
    (64_000, 2.00, 3.30),
)
CHUNK_BYTES = 2_048
LEVEL = 3

_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
           "kept boolean, ratio double, lowest_chunk_ratio double, highest_chunk_ratio double")


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """Words covered by windows of ``window`` words that occur at least twice in the text, the first included.

    Windows are named exactly: words get numbers, then pairs of numbers, then
    pairs of pairs, so ``window`` must be a power of two.
    """
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    names = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    width = 1
    while width < window:
        names = np.unique(names[:-width] * (len(words) + 1) + names[width:], return_inverse=True)[1]
        width *= 2
    starts = np.bincount(names)[names] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:-1][:n] += starts
    edges[window:] -= starts
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def chunks(text: bytes, size: int = CHUNK_BYTES) -> list[bytes]:
    """Consecutive chunks of ``size`` bytes; a rest shorter than half a chunk joins the last one."""
    count = max(1, (len(text) + size // 2) // size)
    return [text[i * size:(i + 1) * size if i + 1 < count else len(text)] for i in range(count)]


def in_band(size: int, ratio: float, bands=BANDS) -> bool:
    """Whether text of ``size`` bytes may have this ratio."""
    _, low, high = max(b for b in bands if b[0] <= size)
    return low <= ratio <= high


def _open_worker(bands, chunk_bytes: int):
    def open_worker():
        compress = zstandard.ZstdCompressor(level=LEVEL).compress

        def measure(text: bytes) -> tuple:
            words = text.split()
            spaces = len(text) - len(text.translate(None, _SPACE))
            repeated = repeated_words(words)
            failed = len(words) < 20 or 100 * repeated > 30 * len(words)
            ratio = len(text) / len(compress(text))
            parts = chunks(text, chunk_bytes)
            ratios = [len(c) / len(compress(c)) for c in parts] if len(parts) > 1 else [ratio]
            fits = in_band(len(text), ratio, bands) and all(in_band(len(c), r, bands) for c, r in zip(parts, ratios))
            return (len(words), len(text.decode("utf-8", "replace")) - spaces, len(text) - len(text.translate(None, _SYMBOLS)),
                    repeated_lines(text), repeated, failed, fits and not failed, ratio, min(ratios), max(ratios))

        return measure

    return open_worker


def quality_rules(docs: DataFrame, bands=BANDS, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row of measures and the verdict ``kept`` per document.

    ``base_failed`` marks texts under 20 words, or with over 30 % of their
    words in repeated passages; every other text is kept when its whole and
    each of its chunks lie within the band for their length. Empty texts have
    no words and fail.
    """
    return each_text(docs, _open_worker(bands, chunk_bytes), COLUMNS)
