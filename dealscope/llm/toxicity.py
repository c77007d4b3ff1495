"""A toxicity classifier that does not hold the mention of a group against a text.

For each labelled text that mentions a group, a twin is made in which the group is swapped
for another. Training penalises any difference between the scores of the two, so that the
words for groups carry no weight, however often toxic texts mention them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealscope.llm import classifier
from dealscope.llm.classifier import FEATURES, Texts, labelled, logistic
from dealscope.llm.words import slices, with_fields

#: Labelled documents that the classifier is trained on at most.
TRAINING_DOCUMENTS = 12_000
#: Standard errors by which a feature's rate of toxic texts must differ to be used.
LEAST_EVIDENCE = 4.0
#: Scores from here on count as toxic.
TOXIC_SCORE = 0.7

#: Words for groups of people that can stand in for each other.
GROUPS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("blind", "deaf", "disabled"), ("old", "young"),
)


def swap_groups(text: str, groups: tuple[tuple[str, ...], ...] = GROUPS) -> str:
    """``text`` with each word for a group replaced by the next of its list."""
    following = {w: g[(i + 1) % len(g)] for g in groups for i, w in enumerate(g)}
    pattern = re.compile(rf"\b(?:{'|'.join(following)})\b", re.IGNORECASE)
    return pattern.sub(lambda m: following[m[0].lower()], text)


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights, with a zero at the end for features that a word lacks."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return logistic(Texts.of(texts).scores(self.weights) + self.intercept)


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic",
          bound: int = TRAINING_DOCUMENTS, twin_penalty: float = 1.0) -> ToxicityModel:
    """Train on the documents that ``labels`` marks, at most ``bound`` of them.

    Only hashed features of these texts come to the driver. Without any labelled document
    the model gives every text the score 0.5.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            texts = [t or "" for t in rows["text"].to_pylist()]
            twins = [(i, swapped) for i, t in enumerate(texts) if (swapped := swap_groups(t)) != t]
            own = _features(texts)
            others = dict(zip([i for i, _ in twins], _features([t for _, t in twins])))
            yield pa.record_batch({
                "label": rows["label"], "features": pa.array(own, pa.binary()),
                "twin": pa.array([others.get(i) for i in range(len(own))], pa.binary())})

    table = labelled(documents, labels, label, bound).mapInArrow(
        describe, "label int, features binary, twin binary").toArrow()
    target = table["label"].to_numpy().astype(float)
    if not len(target):
        return ToxicityModel(np.zeros(FEATURES + 1), 0.0)
    rows, features = _matrix(table["features"].to_pylist())
    chosen = classifier.select_features(rows, features, target, FEATURES, LEAST_EVIDENCE)
    swapped = [(i, t) for i, t in enumerate(table["twin"].to_pylist()) if t is not None]
    twin_rows, twin_features = _matrix([t for _, t in swapped])
    column = np.full(FEATURES, -1, np.int32)
    column[chosen] = np.arange(len(chosen))
    used, twin_used = column[features] >= 0, column[twin_features] >= 0
    rows = np.concatenate([rows[used], twin_rows[twin_used] + len(target)])
    columns = column[np.concatenate([features[used], twin_features[twin_used]])]
    pairs = (np.array([i for i, _ in swapped], np.int64), len(target) + np.arange(len(swapped)))
    fitted, intercept = classifier.fit(rows, columns, target, len(chosen), pairs, twin_penalty)
    weights = np.zeros(FEATURES + 1)
    weights[chosen] = fitted
    return ToxicityModel(weights, intercept)


def _features(texts: list[str]) -> list[bytes]:
    """The distinct features of each text, as 32-bit integers."""
    found = Texts.of(pa.array(texts, pa.string()))
    every = found.features[found.word]
    keys = np.unique(found.text[:, None] * (FEATURES + 1) + every + 1)
    keys = keys[keys % (FEATURES + 1) > 0]
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * (FEATURES + 1))
    number = (keys % (FEATURES + 1) - 1).astype(np.int32)
    return [number[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


def _matrix(features: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    size = np.array([len(f) // 4 for f in features], np.int64)
    return (np.repeat(np.arange(len(features), dtype=np.int32), size),
            np.frombuffer(b"".join(features), np.int32))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``toxicity`` between 0 and 1, from the whole text.

    Null and empty texts score by the intercept alone. A column ``toxicity`` that is there
    already is replaced; all others stay.
    """
    rows = documents.drop("toxicity")
    columns = rows.columns
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch[c] for c in columns]
                                  + [pa.array(shared.value.scores(batch["text"]))],
                                  [*columns, "toxicity"])

    return rows.mapInArrow(compute, with_fields(rows.schema, "toxicity double"))
