"""A quality classifier that also weighs which site a document comes from.

The shape of a text gives evidence about the document itself. A site's rate of good
documents is estimated by hierarchical empirical Bayes: sections shrink toward their
host and hosts toward the whole corpus, the more so the fewer documents they have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.llm.classifier import fit, labelled, logistic
from dealscope.llm.words import (
    ALPHANUMERIC,
    LOWER,
    owners,
    slices,
    split,
    translated,
    with_fields,
)
from dealscope.session import work_dir

#: Labelled documents that the document classifier is trained on at most.
TRAINING_DOCUMENTS = 20_000
#: Equal shares of the training documents into which each measure is cut.
BINS = 16
#: Documents that score this or more are kept.
GOOD_SCORE = 0.5

_CLASSES = (
    [chr(c).isupper() and c < 0x80 for c in range(256)],
    [chr(c).isdigit() and c < 0x80 for c in range(256)],
    [0x20 < c < 0x7F and not chr(c).isalnum() for c in range(256)],
    [c == 0x0A for c in range(256)],
)


def measures(texts: pa.Array) -> np.ndarray:
    """A row of measures per text: size, word variety and the kinds of its characters."""
    plain = translated(texts, bytes(range(256)))
    _, offsets, data = plain.buffers()
    bounds = np.frombuffer(offsets, np.int64)[:len(plain) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    size = np.maximum(np.diff(bounds), 1)
    shares = []
    for kind in _CLASSES:
        before = np.concatenate([[0], np.cumsum(np.array(kind)[data])])
        shares.append(np.diff(before[bounds]) / size)
    words, at = split(texts, LOWER)
    bare, bare_at = split(texts, ALPHANUMERIC)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    text = owners(at)
    count = np.diff(at)
    some = np.maximum(count, 1)
    different = np.bincount(np.unique(text * (len(codes) + 1) + codes) // (len(codes) + 1),
                            minlength=len(texts))
    again = np.bincount(text[1:][(codes[1:] == codes[:-1]) & (text[1:] == text[:-1])],
                        minlength=len(texts))
    return np.column_stack([
        np.log1p(count), different / np.sqrt(some), different / some, again / some, size / some,
        np.diff(bare_at) / some, *shares])


@dataclass(frozen=True)
class ShapeModel:
    """Cut points of each measure, and a weight for each bin between them."""

    cuts: np.ndarray
    weights: np.ndarray
    intercept: float

    def columns(self, measured: np.ndarray) -> np.ndarray:
        """The bin of each measure, numbered over all measures."""
        found = [np.searchsorted(c, m, side="right") for c, m in zip(self.cuts, measured.T)]
        return np.column_stack(found) + np.arange(len(found)) * BINS

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        return self.weights[self.columns(measures(texts))].sum(axis=1) + self.intercept


def train(documents: DataFrame, labels: DataFrame, label: str = "quality",
          bound: int = TRAINING_DOCUMENTS) -> ShapeModel:
    """Train on at most ``bound`` labelled documents; only their measures reach the driver.

    Without any, all texts have even odds.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            yield pa.record_batch({"label": rows["label"],
                                   "measures": pa.array(list(measures(rows["text"])))})

    table = labelled(documents, labels, label, bound).mapInArrow(
        describe, "label int, measures array<double>").toArrow()
    target = table["label"].to_numpy().astype(float)
    count = measures(pa.array([""])).shape[1]
    if not len(target):
        return ShapeModel(np.zeros((count, BINS - 1)), np.zeros(count * BINS), 0.0)
    measured = np.array(table["measures"].to_pylist())
    cuts = np.quantile(measured, np.arange(1, BINS) / BINS, axis=0).T
    model = ShapeModel(cuts, np.zeros(count * BINS), 0.0)
    columns = model.columns(measured)
    weights, intercept = fit(np.repeat(np.arange(len(target)), count), columns.ravel(), target,
                             count * BINS)
    return ShapeModel(cuts, weights, intercept)


def _strength(sites: DataFrame) -> float:
    """The number of documents that the prior of these sites is worth.

    ``sites`` has ``documents, good, prior``: the less the sites' rates differ beyond chance,
    the more documents it takes to move a site away from its prior.
    """
    expected = F.col("documents") * F.col("prior") * (1 - F.col("prior"))
    row = sites.agg(
        F.sum(expected).alias("chance"),
        F.sum((F.col("good") - F.col("documents") * F.col("prior")) ** 2).alias("seen"),
        F.sum(expected * (F.col("documents") - 1)).alias("pairs")).first()
    if not row["pairs"]:
        return 1.0
    alike = (row["seen"] - row["chance"]) / row["pairs"]  # correlation within a site
    return min(max(1 / alike - 1 if alike > 0 else 1e6, 1.0), 1e6)


def _odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def score(documents: DataFrame, model: ShapeModel, host: Column, section: Column) -> DataFrame:
    """``doc_id, host, section, text_score, site_rate, score`` for each row of ``documents``.

    ``text_score`` is the chance that the document is good by its text alone. Summed over all
    documents it gives the number of good ones per section and host, and from those each
    section's rate, shrunk toward its host's, which is shrunk toward that of the corpus.
    ``score`` moves the document's odds by the odds of its section against the corpus. Null
    hosts or sections form a site of their own.
    """
    work_dir(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", "host", "section"]
    rows = documents.select("doc_id", F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                            F.coalesce(section.cast("string"), F.lit("")).alias("section"), "text")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            chance = logistic(shared.value.log_odds(batch["text"]))
            yield pa.record_batch([batch[c] for c in names] + [pa.array(np.clip(chance, 1e-6, 1 - 1e-6))],
                                  [*names, "text_score"])

    scored = rows.mapInArrow(compute, with_fields(
        rows.select(names).schema, "text_score double")).checkpoint()
    corpus = scored.agg(F.avg("text_score")).first()[0] or 0.5
    sections = scored.groupBy("host", "section").agg(
        F.count("*").alias("documents"), F.sum("text_score").alias("good")).checkpoint()

    def shrunk(sites: DataFrame) -> Column:
        strength = _strength(sites)
        return (F.col("good") + strength * F.col("prior")) / (F.col("documents") + strength)

    hosts = sections.groupBy("host").agg(
        F.sum("documents").alias("documents"), F.sum("good").alias("good")
    ).withColumn("prior", F.lit(corpus))
    hosts = hosts.select("host", shrunk(hosts).alias("prior"))
    sections = sections.join(hosts, "host")
    sections = sections.select("host", "section", shrunk(sections).alias("site_rate"))
    odds = _odds(F.col("text_score")) + _odds(F.col("site_rate")) - _odds(F.lit(corpus))
    return scored.join(sections, ["host", "section"]).select(
        *names, "text_score", "site_rate", (1 / (1 + F.exp(-odds))).alias("score"))
