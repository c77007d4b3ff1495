"""Corpus jobs over a folder of tables: one function for each result, (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm import (
    classifier,
    decontamination,
    exact_dedup,
    extraction,
    hard_negatives,
    language_id,
    language_model,
    near_dedup,
    packing,
    personal_data,
    quality,
    sharding,
    source_divergence,
    toxicity,
)

#: The file in the folder ``$TOKENIZER_DIR`` that ``pack_documents`` uses.
TOKENIZER_FILE = "word_bpe_49k.json"
#: The file there whose pieces spell the words that ``identify_language`` looks at.
PIECES_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens, with a checksum of each piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer)
    return packing.place_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    found = exact_dedup.resolve_copies(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked."""
    found = near_dedup.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontamination.find_contamination(
        _table(spark, folder, "documents").select("doc_id", "text"),
        _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind and all places."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    basic = tuple(k.name for k in personal_data.KINDS if k.basic)
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in basic],
        F.sha2(personal_data.spans_text(F.col("findings"), basic), 256).alias("base_sha256"),
        personal_data.spans_text(F.col("findings")).alias("spans"), "findings")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 16 contiguous shards of near equal bytes."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


#: Documents whose id falls into this fold of three are held out from training classifiers.
HELD_OUT_FOLD, FOLDS = 1, 3


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that classifiers may learn from."""
    return labels.filter(classifier.fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a classifier trained on two thirds of the labels."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(documents, training_labels(_table(spark, folder, "labels")))
    # Only the id goes with the text, and it takes no part in the score.
    return toxicity.score(documents, model).select(
        "doc_id", (classifier.fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extraction.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by its text, its source and its language's part of the source."""
    documents = _table(spark, folder, "documents")
    model = quality.train(documents, training_labels(_table(spark, folder, "labels")))
    found = quality.score(documents, model, F.col("source"), F.col("lang"))
    return found.select(
        "doc_id", (classifier.fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score", (F.col("score") >= quality.GOOD_SCORE).cast("int").alias("predicted"),
        "text_score", "site_rate")


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each text by a language model of six sevenths of the documents."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = classifier.fold(F.col("doc_id"), 7) == 2
    return language_model.score(documents, documents.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Near vectors of other labels for every hundredth vector and its best of its own label.

    Every seventh vector carries the next label instead of its own, as a noisy label set does.
    """
    vectors = _table(spark, folder, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each two sources of a language differ, and each source's own words."""
    return source_divergence.audit_sources(_table(spark, folder, "documents"))


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = classifier.fold(F.col("doc_id"), 4) == 2
    model = language_id.train(documents.filter(~held_out),
                              os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    return language_id.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"))
