"""Token ids in flat binary files that training jobs map into memory.

A written corpus is one folder. Each part holds documents in ascending
``doc_id`` order, and parts follow each other in that order:

- ``part-00000.ids``: unsigned little-endian token ids, two bytes each where
  the vocabulary allows, else four
- ``part-00000.offsets``: one signed 64-bit number per document and a last
  one, the position in the part at which its ids start
- ``part-00000.docs``: the 64-bit ``doc_id`` of each document

The position of a part in the whole corpus is the number of ids in the parts
before it, a prefix sum over one row per part.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.common import texts

# Words whose ids a worker remembers; the frequent ones come early.
MAX_WORDS = 1_000_000
# How such tokenizers split text before BPE, and the characters that stand for bytes in their vocabulary:
# printable ones for themselves, the others from U+0100 on.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_find_pieces = regex.compile(_PIECES).findall
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_NAMES = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}
PART_COLUMNS = "part int, documents long, ids long"


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, remembering the ids of words.

    No token of such a vocabulary crosses a space or line end, so the ids of
    a text are those of its words in order. Words in Latin letters skip the
    library's slower steps before its BPE model when ``_PIECES`` is how the
    tokenizer splits them.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, list[int]] = {}
        self.splits_alike = json.loads(self.tokenizer.to_str())["pre_tokenizer"].get("pretokenizers", [{}])[0].get("pattern") == {"Regex": _PIECES}

    def _latin(self, word: str) -> bytes:
        """The ids of a word in composed Latin characters, from those of its letters, digits and symbols."""
        ids = []
        for piece in _find_pieces(word.lower()):
            found = self.pieces.get(piece)
            if found is None:
                found = [t.id for t in self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(_BYTE_NAMES))]
                if len(self.pieces) < MAX_WORDS // 2:
                    self.pieces[piece] = found
            ids += found
        return np.array(ids, self.width).tobytes()

    def _words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word."""
        latin = {w for w in words if self.splits_alike and w.isprintable() and (w.isascii() or max(w) < "\u0250")}
        other = [w for w in words if w not in latin]
        found = {w: self._latin(w) for w in latin}
        for word, encoded in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            found[word] = np.array(encoded.ids, self.width).tobytes()
        return found

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        """The ids of each text and ``end_id`` after them."""
        out = []
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            new = [w for w in set(words) if w not in self.known]
            found = self._words(new) if new else {}
            if len(self.known) < MAX_WORDS:
                self.known |= found
                found = self.known
            elif new:
                found |= {w: self.known[w] for w in words if w not in found}
            else:
                found = self.known
            ids = b"".join([found[w] for w in words])
            out.append(np.frombuffer(ids + np.array([end_id], self.width).tobytes(), self.width))
        return out


_ENCODERS: dict[str, WordEncoder] = {}


def open_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a tokenizer file; each Python worker builds it once."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def _write(path: str, data: bytes) -> None:
    """Writes under a name of its own first, so that a repeated task never leaves half a file."""
    with open(temporary := f"{path}.{os.getpid()}-{TaskContext.get().taskAttemptId()}", "wb") as file:
        file.write(data)
    os.replace(temporary, path)


class _Part:
    """The three files of one part while they are written."""

    def __init__(self, folder: str, part: int):
        self.part, self.name = part, os.path.join(folder, f"part-{part:05d}")
        self.temporary = f"{self.name}.{TaskContext.get().taskAttemptId()}.tmp"
        self.file = open(self.temporary, "wb")
        self.docs: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []

    def add(self, docs: np.ndarray, ids: list[np.ndarray]) -> None:
        self.docs.append(docs.astype("<i8"))
        self.sizes.append(np.array([len(x) for x in ids], np.int64))
        self.file.writelines(x.tobytes() for x in ids)

    def close(self) -> tuple[int, int, int]:
        self.file.close()
        os.replace(self.temporary, f"{self.name}.ids")
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(self.sizes))]).astype("<i8")
        _write(f"{self.name}.offsets", offsets.tobytes())
        _write(f"{self.name}.docs", np.concatenate(self.docs).tobytes())
        return self.part, len(offsets) - 1, int(offsets[-1])


def local_path(folder: str) -> str:
    """The mounted path behind a ``file:`` address; files to be mapped into memory need one."""
    path = folder.removeprefix("file://") if folder.startswith("file://") else folder.removeprefix("file:")
    if "://" in path:
        raise ValueError(f"token files need a mounted folder that all executors share, not {folder}")
    return path


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1) -> DataFrame:
    """Writes the corpus to ``folder``, a new one, and returns one row per part with its ``start`` among all ids.

    Documents are dealt to parts by ranges of ``doc_id``; no task holds more
    than one batch of texts. A NULL or empty text has the end id only.
    Repeated rows are written as often as they occur. An empty table writes
    no parts.
    """
    path = local_path(folder)
    os.makedirs(path)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = open_encoder(tokenizer_file), None
        for batch in batches:
            if len(batch):
                part = part or _Part(path, TaskContext.get().partitionId())
                part.add(batch["doc_id"].to_numpy(), encoder.encode([t.decode("utf-8", "replace") for t in batch["text"]], end_id))
        if part:
            yield pd.DataFrame([part.close()], columns=["part", "documents", "ids"])

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = ordered.mapInPandas(write, PART_COLUMNS).toPandas()  # one row per part
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return docs.sparkSession.createDataFrame(parts, PART_COLUMNS).withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """Each document in the files: ``doc_id``, ``start`` among all ids, ``n_tokens`` and ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    path = local_path(folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, start in zip(batch["part"], batch["start"]):
                name = os.path.join(path, f"part-{part:05d}")
                offsets, docs = (np.memmap(f"{name}.{kind}", "<i8", "r") for kind in ("offsets", "docs"))
                width = os.path.getsize(f"{name}.ids") // offsets[-1]  # two or four bytes an id, by size of the vocabulary
                ids = np.memmap(f"{name}.ids", f"<u{width}", "r")
                for at in range(0, len(docs), 10_000):
                    cut = offsets[at:at + 10_001]
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(cut, cut[1:])]
                    yield pd.DataFrame({"doc_id": docs[at:at + 10_000], "start": start + cut[:-1], "n_tokens": np.diff(cut), "ids_crc32": sums})

    return parts.repartition("part").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
