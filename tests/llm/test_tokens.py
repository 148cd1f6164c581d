from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from ledgerline.llm import byte_bpe, common, queries, token_files

random.seed(3)
TEXTS = ["", None, "Hello there,  world's\n\n end", "naïve 漢字かな 😀 \t12345", "aaaaaaaaaaaaaaaa" * 40, "<|endoftext|> x", "é ́x\x85y\x1cz",
         *["".join(random.choice("aabc thé\n漢1'!#\x00") for _ in range(random.randint(1, 90))) for _ in range(150)]]


def corpus(spark):
    return spark.createDataFrame([(5 * i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int").repartition(3)


def test_tokens_equal_those_of_the_library(spark):
    path = queries.vocabulary_file(queries.RANK_FILE)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    for row in byte_bpe.round_trip(corpus(spark), path, with_ids=True).collect():
        text = TEXTS[row.doc_id // 5] or ""
        ids = library.encode_ordinary(text)
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_a_limit_on_states_changes_no_tokens():
    ranks = byte_bpe.read_ranks(queries.vocabulary_file(queries.RANK_FILE))
    words = byte_bpe.Vocabulary(ranks)
    small, large = byte_bpe.Transducer(words, max_states=20), byte_bpe.Transducer(words)
    for text in ("unbelievable", "internationalisation", "aaaaab", "漢字かな"):
        expected = [ranks[t] for t in words.merge(text.encode())]
        assert small.encode(text.encode()) == large.encode(text.encode()) == expected


def test_characters_split_between_steps_are_decoded_whole():
    encoder = byte_bpe.open_encoder(queries.vocabulary_file(queries.RANK_FILE))
    text = "漢字 😀 é"
    assert "".join(encoder.decode(encoder.encode(text), tokens_per_step=1)) == text


def test_token_files_hold_the_corpus_in_order(spark):
    path, folder = queries.vocabulary_file(queries.WORD_TOKENIZER), common.new_folder(spark, "tokens")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected, start = [], 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((5 * i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    parts = token_files.write_token_files(corpus(spark), path, folder)
    assert sorted(map(tuple, token_files.read_token_files(parts, folder).collect())) == expected
    files = sorted(f for f in os.listdir(token_files.local_path(folder)) if f.endswith(".ids"))
    assert sum(os.path.getsize(os.path.join(token_files.local_path(folder), f)) for f in files) == 2 * start


def test_an_empty_table_writes_no_parts(spark):
    folder = common.new_folder(spark, "tokens")
    parts = token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), queries.vocabulary_file(queries.WORD_TOKENIZER), folder)
    assert token_files.read_token_files(parts, folder).count() == 0


def test_ids_of_four_bytes_are_read_as_such(spark, tmp_path):
    ids = np.array([70_000, 1, 2, 3, 1], "<u4")
    ids.tofile(tmp_path / "part-00000.ids")
    np.array([0, 2, 5], "<i8").tofile(tmp_path / "part-00000.offsets")
    np.array([7, 9], "<i8").tofile(tmp_path / "part-00000.docs")
    parts = spark.createDataFrame([(0, 2, 5, 0)], "part int, documents long, ids long, start long")
    found = sorted(map(tuple, token_files.read_token_files(parts, str(tmp_path)).collect()))
    assert found == [(7, 0, 2, zlib.crc32(ids[:2].tobytes())), (9, 2, 3, zlib.crc32(ids[2:].tobytes()))]
