"""Runnable jobs over a folder of corpus tables, one for each operator of this package.

Each takes the session and the folder with ``documents`` (and ``labels`` where
a model is fitted), reads whole tables and returns a result per document.
Vocabulary files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    byte_bpe, common, compression, filter_audit, language_id, mixing, passage_quality, pseudonyms, simhash, suffix_dedup, token_files, toxicity)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"

# Shares of the token budget; values that aren't listed weigh 1 among their siblings.
MIX_WEIGHTS = {"domain": {"curated": 2.0, "crawl": 3.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
CURATED_SOURCES = ("src1", "src2", "src3", "src4", "src5")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's fold, from its id; a model never sees the labels of the fold it is tested on."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict of the compression bands for every document."""
    return compression.quality_rules(documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and digest of what remains of every document without passages of 100 bytes or more that occur earlier in the corpus."""
    rest = suffix_dedup.remove_repeats(documents(spark, folder))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return rest.select(
        "doc_id", (F.octet_length("text") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))


def fit_toxicity(spark: SparkSession, folder: str) -> toxicity.TextConvolution:
    """The toxicity model, fitted without the labels of fold 2 of 4."""
    known = labels(spark, folder).where(fold(4) != 2)
    return toxicity.fit(toxicity.labelled_sample(documents(spark, folder), known, "toxic"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and verdict, and whether its label was held out."""
    scores = toxicity.score_toxicity(documents(spark, folder), fit_toxicity(spark, folder))
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that ``spark.ledgerline.pseudonymKey`` names; without it, a new one for each run, so that no one can reverse the pseudonyms."""
    return spark.conf.get("spark.ledgerline.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(documents(spark, folder), pseudonym_key(spark))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE tokens and of the text decoded from them."""
    return byte_bpe.round_trip(documents(spark, folder), vocabulary_file(RANK_FILE))


def passage_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and verdict, and whether its label was held out."""
    docs = documents(spark, folder)
    model = passage_quality.fit_on(docs, labels(spark, folder).where(fold(5) != 0))
    scores = passage_quality.score_quality(docs, model)
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= passage_quality.THRESHOLD).cast("int").alias("predicted"))


def mix_sources(docs: DataFrame, curated: Sequence[str] = CURATED_SOURCES) -> DataFrame:
    """``docs`` mixed by domain, language and source, with as many tokens as they have; ``curated`` names the sources of that domain."""
    domain = F.when(F.col("source").isin(*curated), "curated").otherwise("crawl")
    return mixing.mix(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, MIX_WEIGHTS)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of one training run mixed to target weights, one row for each use of a document."""
    return mix_sources(documents(spark, folder))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all token ids to flat files in the shared folder and returns what the files hold of every document."""
    target = common.new_folder(spark, "tokens")
    parts = token_files.write_token_files(documents(spark, folder), vocabulary_file(WORD_TOKENIZER), target)
    return token_files.read_token_files(parts, target)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language as told from its text, and whether its own label was held out."""
    docs = documents(spark, folder)
    model = language_id.fit(docs.where(fold(4) != 2))
    return language_id.identify(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove of each language, for every order in which they could run."""
    return filter_audit.audit(documents(spark, folder), labels(spark, folder))
