"""What several text operators share: texts as bytes, Python passes over them, shared folders, linked groups."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` (long) and ``text`` as UTF-8 bytes; NULL texts are empty, rows without an id are left out."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
    )


def each_text(docs: DataFrame, open_worker: Callable[[], Callable[[bytes], tuple]], columns: str) -> DataFrame:
    """One row per document with what a function returns for its whole text.

    ``open_worker`` runs once per task and returns that function, so that it
    can load a model or a vocabulary first. ``columns`` names and types the
    returned values.
    """
    names = ["doc_id", *[c.strip().split(" ")[0] for c in columns.split(",")]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        measure = open_worker()
        for batch in batches:
            for at in range(0, len(batch), 1_000):  # results can be as large as the texts
                part = batch.iloc[at:at + 1_000]
                yield pd.DataFrame([(i, *measure(t)) for i, t in zip(part["doc_id"], part["text"])], columns=names)

    return texts(docs).mapInPandas(run, f"doc_id long, {columns}")


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as the session names it; on a single machine, a temporary one where none is set."""
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="ledgerline-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own below the shared folder, for files of one run."""
    return f"{checkpoint_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder as a table of known size, so that Spark can broadcast it if it is small."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def kept(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder, so that later steps neither recompute it nor depend on one executor."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def linked_groups(links: DataFrame) -> DataFrame:
    """For links ``a``–``b`` between nodes: ``node`` and ``root``, the smallest node it is connected to.

    Every round points each node's larger neighbours at its smallest one, then
    each node's smaller neighbours too, until nothing moves. Chains shorten
    geometrically, and a node with very many neighbours only takes part in
    joins, which Spark can split.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")

    links = kept(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        upper = smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct()
        lower = smallest(upper).select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("s"))
        links = kept(lower.select("s.a", F.col("s.low").alias("b")).where("a != b").distinct())


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def repeated_ids(docs: DataFrame) -> DataFrame:
    """Each ``doc_id`` that several rows have; usually a table small enough to be broadcast."""
    return stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")


def written(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`kept`, as compressed Parquet files: for large tables."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
