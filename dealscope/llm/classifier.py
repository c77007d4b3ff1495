"""A logistic classifier over hashed word features, trained in numpy.

A text is described by its distinct words. Each word counts as itself and by its beginnings,
so that inflected and compound forms of a known word are recognised.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.llm.words import ALPHANUMERIC, owners, split

FEATURES = 1 << 18
#: Lengths of word beginnings in bytes; longer words have all that are shorter than they are.
PREFIXES = (3, 4, 5, 6, 7, 8, 10, 12)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``; null is ''."""
    return (F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds).cast("int")


def _word_features(words: pa.Array) -> np.ndarray:
    """A row of feature numbers for each word; beginnings that a word lacks are -1."""
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer((data or pa.py_buffer(b"")).to_pybytes() + bytes(16), np.uint8)
    length = np.diff(bounds)
    place = np.arange(16)
    head = data[bounds[:-1, None] + place] * (place < length[:, None])
    tail = data[np.maximum(bounds[1:, None] - 8, bounds[:-1, None]) + place[:8]]
    low, high = head.astype(np.uint8).view("<u8").T
    found = np.full((len(words), len(PREFIXES) + 1), -1, np.int32)

    def number(a, b, salt):
        mixed = (a ^ (b * np.uint64(0xC2B2AE3D27D4EB4F)) ^ np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed >> np.uint64(64 - 18)).astype(np.int32)

    for i, size in enumerate(PREFIXES):
        a = low & np.uint64((1 << 8 * min(size, 8)) - 1)
        b = high & np.uint64((1 << 8 * max(size - 8, 0)) - 1)
        found[:, i] = np.where(length > size, number(a, b, size), -1)
    last = np.ascontiguousarray(tail).view("<u8").ravel()
    found[:, -1] = number(low ^ (last << np.uint64(1)), high, 64)
    return found


@dataclass
class Texts:
    """Distinct words of texts: ``pairs`` of text and word, ``features`` of each word."""

    count: int
    text: np.ndarray
    word: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        words, bounds = split(texts, ALPHANUMERIC)
        coded = words.dictionary_encode()
        size = max(1, len(coded.dictionary))
        pairs = np.unique(owners(bounds) * size + coded.indices.to_numpy())
        return cls(len(texts), pairs // size, pairs % size, _word_features(coded.dictionary))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The sum of all feature weights of each text; ``weights`` ends with a zero."""
        by_word = weights[self.features].sum(axis=1)
        return np.bincount(self.text, by_word[self.word], minlength=self.count)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def labelled(documents: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """``documents`` with the 0/1 column ``label``, for at most ``bound`` labelled ids.

    Which ids these are depends only on the ids. Rows without an id or a label are left out.
    """
    chosen = (labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).alias("label"))
              .dropna().orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(bound))
    return (documents.select("doc_id", "text")
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
            .select("doc_id", "text", F.col("label").cast("int").alias("label")))


def select_features(rows: np.ndarray, features: np.ndarray, label: np.ndarray, size: int,
                    least: float) -> np.ndarray:
    """Features whose rate of label 1 is ``least`` standard errors from that of all rows."""
    rate = label.mean()
    seen = np.bincount(features, minlength=size)
    ones = np.bincount(features[(label == 1)[rows]], minlength=size)
    error = np.sqrt(np.maximum(seen * rate * (1 - rate), 1e-9))
    return np.flatnonzero((seen >= 3) & (np.abs(ones - seen * rate) > least * error))


def fit(rows: np.ndarray, features: np.ndarray, label: np.ndarray, size: int,
        twins: tuple[np.ndarray, np.ndarray] | None = None, twin_penalty: float = 1.0,
        steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression over sparse 0/1 features.

    ``rows`` and ``features`` name the ones of the matrix; the rows past the labels are twins,
    without a loss of their own. ``twins`` pairs each with the row that it should score like:
    ``twin_penalty`` times the squares of their differences are added to the loss.
    """
    count = len(label) + (len(twins[0]) if twins is not None else 0)
    rate = (label.sum() + 0.5) / (len(label) + 1)
    weights, intercept = np.zeros(size), float(np.log(rate / (1 - rate)))
    squares, intercept_squares = np.full(size, 1e-2), 1e-2
    for _ in range(steps):
        score = np.bincount(rows, weights[features], minlength=count) + intercept
        error = np.zeros(count)
        error[:len(label)] = logistic(score[:len(label)]) - label
        shift = error.sum()
        if twins is not None:
            apart = twin_penalty * 2 * (score[twins[0]] - score[twins[1]])
            np.add.at(error, twins[0], apart)
            np.add.at(error, twins[1], -apart)
        slope = np.bincount(features, error[rows], minlength=size) + weights
        squares += slope ** 2
        intercept_squares += shift ** 2
        weights -= 0.3 * slope / np.sqrt(squares)
        intercept -= 0.3 * shift / np.sqrt(intercept_squares)
    return weights, intercept
