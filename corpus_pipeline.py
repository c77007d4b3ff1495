"""Preparing a corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before it has kept, as written to the shared
folder, and calls one operator of ``dealscope.llm``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealscope.llm import decontamination, exact_dedup, near_dedup, packing, toxicity
from dealscope.llm.jobs import TOKENIZER_FILE, training_labels
from dealscope.session import new_run_dir


def _text_key() -> Column:
    """A name for each pair of id and text that is never null."""
    text = F.coalesce("text", F.lit(""))
    return F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")),
                       F.xxhash64(text).cast("string"), F.octet_length(text).cast("string"))


def _named(docs: DataFrame, null_first: bool) -> DataFrame:
    """Texts under ids that order as the documents' own do, but are never null or shared."""
    known = F.col("doc_id").isNotNull() if null_first else F.col("doc_id").isNull()
    return docs.select(F.struct(known.alias("known"), "doc_id", _text_key().alias("key"))
                       .alias("doc_id"), "text")


def _one_of_each(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names by their key, one row for each key."""
    rows = docs.select(F.struct("*").alias("document"), _text_key().alias("key"))
    return (rows.join(kept.select("doc_id.key"), "key", "left_semi")
            .withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key")))
            .filter("copy = 1").select("document.*"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not call toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.train(docs, training_labels(labels))
    scored = toxicity.score(docs.select(F.struct("*").alias("document"), "text"), model)
    return scored.filter(F.col("toxicity") < toxicity.TOXIC_SCORE).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: the one with the largest id."""
    found = exact_dedup.resolve_copies(_named(docs, null_first=True))
    return _one_of_each(docs, found.filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    found = near_dedup.near_duplicates(_named(docs, null_first=False))
    return _one_of_each(docs, found.filter("doc_id = component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_contamination(
        docs.select(F.struct("*").alias("document"), "text"), benchmark)
    return found.filter("n_hit = 0").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document, or piece of a long one, in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.place_pieces(packing.token_pieces(docs, tokenizer).drop("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns what the last one does."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
