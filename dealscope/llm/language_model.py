"""A log-bilinear neural language model, trained on a whole corpus and applied to it.

The model predicts a word's class from the two words before it. Frequent words are classes
of their own; all others share a class with the words that end alike, within which a word has
the probability that its count gives it. The score of a class is the product of its vector
with the sum of the context words' vectors. Training by noise-contrastive estimation needs no
normalised probabilities; scoring does, and gets them for every pair of context words from
products of whole matrices.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from dealscope.llm.words import LOWER, owners, slices, split, with_fields
from dealscope.session import work_dir

#: Classes in all, and those of them for words with the same ending.
CLASSES, ENDINGS = 2048, 128
#: Most frequent words whose counts every task holds; the others' counts come by a join.
LEXICON_WORDS = 1 << 18
DIMENSIONS = 32
NOISE = 128
#: Different combinations of context and word in one training step.
STEP = 2048
RATE = 0.05
#: Documents, about, from which the driver learns the model that all tasks start from, and
#: the different combinations of context and word in them that it takes at most.
FIRST_DOCUMENTS, FIRST_EXAMPLES = 2000, 1 << 21
#: The end of a text counts as a token; no word is empty.
END = ""
#: Text that is counted or trained on at once: repeated words and contexts count only once.
_SLICE_BYTES = 16 << 20


def _distinct(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, the number of each token's word, and text bounds.

    Each text's tokens are its words and an end, which is the last of the distinct words.
    """
    words, bounds = split(texts, LOWER)
    coded = words.dictionary_encode()
    tokens = np.insert(coded.indices.to_numpy(), bounds[1:], len(coded.dictionary))
    return (pa.concat_arrays([coded.dictionary, pa.array([END], coded.dictionary.type)]),
            tokens, bounds + np.arange(len(bounds)))


def count_words(documents: DataFrame) -> DataFrame:
    """``word, count`` over all texts, the ends of texts included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, limit=_SLICE_BYTES):
            words, tokens, _ = _distinct(rows["text"])
            yield pa.record_batch({"word": words.cast(pa.string()),
                                   "count": pa.array(np.bincount(tokens, minlength=len(words)))})

    return (documents.select("text").mapInArrow(count, "word string, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def _ending_sql():
    """The class of a word's last two characters, among the ``ENDINGS``."""
    return F.crc32(F.right("word", F.lit(2)).cast("binary")) % ENDINGS


@dataclass
class Lexicon:
    """Counts of the most frequent words, and sums over all words.

    ``ending_counts`` has, for each ending, the counts plus one of the words that are no class
    of their own.
    """

    words: pa.Array
    counts: np.ndarray
    tokens: int
    distinct: int
    ending_counts: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Lexicon:
        top = (counts.orderBy(F.desc("count"), "word").limit(LEXICON_WORDS)).toArrow()
        total = counts.agg(F.sum("count"), F.count("*")).first()
        endings = np.zeros(ENDINGS)
        for row in counts.groupBy(_ending_sql().alias("ending")).agg(
                F.sum(F.col("count") + 1).alias("n")).collect():
            endings[row["ending"]] = row["n"]
        words = pa.concat_arrays([pa.array([END]), *top["word"].chunks])
        number = np.concatenate([[0], top["count"].to_numpy()]).astype(np.int64)
        if (at := pc.index(words[1:], pa.scalar(END)).as_py()) >= 0:  # the end comes first
            number[0], number[at + 1] = number[at + 1], 0
            keep = np.arange(len(words)) != at + 1
            words, number = words.filter(pa.array(keep)), number[keep]
        lexicon = cls(words, number, total[0] or 0, total[1], endings)
        own = lexicon.words[:CLASSES - ENDINGS]
        present = lexicon.counts[:len(own)] > 0
        np.subtract.at(lexicon.ending_counts, _endings(own)[present],
                       lexicon.counts[:len(own)][present] + 1.0)
        return lexicon

    def places(self, words: pa.Array) -> np.ndarray:
        """The place of each word in the lexicon, or -1."""
        return pc.fill_null(pc.index_in(words, self.words.cast(words.type)), -1).to_numpy()

    def classes(self, words: pa.Array, places: np.ndarray) -> np.ndarray:
        """The class of each word: its place, or that of its ending after those."""
        own = CLASSES - ENDINGS
        return np.where((places >= 0) & (places < own), places, own + _endings(words))

    def class_counts(self) -> np.ndarray:
        own = np.zeros(CLASSES - ENDINGS)
        own[:len(self.counts[:len(own)])] = self.counts[:len(own)]
        return np.concatenate([own, self.ending_counts])


def _endings(words: pa.Array) -> np.ndarray:
    coded = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
    ending = [zlib.crc32(e.encode()) % ENDINGS for e in coded.dictionary.to_pylist()]
    return np.array(ending, np.int64)[coded.indices.to_numpy()]


def _contexts(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes of the last token and the one before it; ends stand before a text."""
    last = np.concatenate([[0], classes[:-1]])
    before = np.concatenate([[0], last[:-1]])
    before[bounds[:-1]] = 0
    return last, before


def _examples(texts: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """The different combinations of context and word in some texts, and their counts."""
    words, tokens, bounds = _distinct(texts)
    classes = lexicon.classes(words, lexicon.places(words))[tokens]
    last, before = _contexts(classes, bounds)
    return np.unique((last * CLASSES + before) * CLASSES + classes, return_counts=True)


def first_examples(documents: DataFrame, lexicon: Lexicon, count: int = FIRST_DOCUMENTS,
                   limit: int = FIRST_EXAMPLES) -> tuple[np.ndarray, np.ndarray]:
    """Combinations of context and word, with their counts, in about ``count`` documents.

    A hash chooses the documents, so they come from all parts of the table, and ``limit`` of
    their combinations if there are more. ``lexicon`` is that of ``documents``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, limit=_SLICE_BYTES):
            found, weight = _examples(rows["text"], shared.value)
            yield pa.record_batch({"example": pa.array(found), "n": pa.array(weight)})

    every = max(1, int(lexicon.counts[0]) // count)  # each text has one end
    found = (documents.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(every)) == 0).select("text")
             .mapInArrow(examples, "example long, n long").groupBy("example").agg(F.sum("n").alias("n"))
             .orderBy(F.xxhash64("example"), "example").limit(limit).toArrow())
    return found["example"].to_numpy(), found["n"].to_numpy()


@dataclass
class LogBilinear:
    """Vectors of the classes as words and as contexts at distance one and two, and biases."""

    word: np.ndarray
    last: np.ndarray
    before: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, class_counts: np.ndarray) -> LogBilinear:
        draw = np.random.default_rng(0)
        vectors = [draw.normal(0, 0.1, (CLASSES, DIMENSIONS)).astype(np.float32) for _ in range(3)]
        share = (class_counts + 0.5) / (class_counts + 0.5).sum()
        return cls(*vectors, np.log(share).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.word.ravel(), self.last.ravel(), self.before.ravel(), self.bias])

    @classmethod
    def from_flat(cls, values: np.ndarray) -> LogBilinear:
        *vectors, bias = np.split(values.astype(np.float32),
                                  np.arange(1, 4) * CLASSES * DIMENSIONS)
        return cls(*[v.reshape(CLASSES, DIMENSIONS) for v in vectors], bias)

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores by each context word, and the log normaliser of each pair of them."""
        last = self.last @ self.word.T + self.bias
        before = self.before @ self.word.T
        high = last.max(axis=1), before.max(axis=1)
        total = np.exp(last - high[0][:, None]) @ np.exp(before - high[1][:, None]).T
        return last, before, np.log(total) + high[0][:, None] + high[1]

    def log_probabilities(self, classes: np.ndarray, last: np.ndarray,
                          before: np.ndarray) -> np.ndarray:
        """The natural log of each class's probability after its context."""
        by_last, by_before, normaliser = self._tables
        return by_last[last, classes] + by_before[before, classes] - normaliser[last, before]


class Trainer:
    """Noise-contrastive estimation of one task's copy of the model."""

    def __init__(self, model: LogBilinear, class_counts: np.ndarray):
        self.values = [model.word.copy(), model.last.copy(), model.before.copy(), model.bias.copy()]
        self.squares = [np.ones(v.shape, np.float32) for v in self.values]
        share = (class_counts + 0.5) / (class_counts + 0.5).sum()
        self.cumulated = np.cumsum(share)
        self.noise_score = np.log(NOISE * share).astype(np.float32)
        self.draw = np.random.default_rng(1)

    def learn(self, examples: np.ndarray, weight: np.ndarray) -> None:
        """One pass over different combinations of context and word, each with its count."""
        order = self.draw.permutation(len(examples))
        for at in range(0, len(order), STEP):
            chosen = examples[order[at:at + STEP]]
            self._step(chosen % CLASSES, chosen // CLASSES ** 2, chosen // CLASSES % CLASSES,
                       weight[order[at:at + STEP]].astype(np.float32))

    def read(self, texts: pa.Array, lexicon: Lexicon) -> int:
        """Learn from some texts and return the number of their tokens."""
        examples, weight = _examples(texts, lexicon)
        self.learn(examples, weight)
        return int(weight.sum())

    def model(self) -> LogBilinear:
        return LogBilinear(*self.values)

    def _step(self, classes, last, before, weight) -> None:
        word, by_last, by_before, bias = self.values
        noise = np.searchsorted(self.cumulated, self.draw.random(NOISE)).clip(0, CLASSES - 1)
        context = by_last[last] + by_before[before]
        own = np.einsum("ij,ij->i", context, word[classes]) + bias[classes] - self.noise_score[classes]
        other = context @ word[noise].T + bias[noise] - self.noise_score[noise]
        # How far the model is from telling the corpus's words from the noise.
        own = (1 / (1 + np.exp(-own)) - 1) * weight
        other = weight[:, None] / (1 + np.exp(-other))
        to_context = own[:, None] * word[classes] + other @ word[noise]
        to_word = _sum_rows(classes, own[:, None] * context)
        np.add.at(to_word, noise, other.T @ context)
        to_bias = np.bincount(classes, own, CLASSES)
        np.add.at(to_bias, noise, other.sum(axis=0))
        slopes = to_word, _sum_rows(last, to_context), _sum_rows(before, to_context), to_bias
        for value, square, slope in zip(self.values, self.squares, slopes):
            square += slope ** 2
            value -= RATE * slope / np.sqrt(square)


def _sum_rows(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    cells = (rows[:, None] * DIMENSIONS + np.arange(DIMENSIONS)).ravel()
    return np.bincount(cells, values.ravel(), CLASSES * DIMENSIONS).reshape(CLASSES, DIMENSIONS)


def train(documents: DataFrame, lexicon: Lexicon) -> LogBilinear:
    """Train on all ``documents``: each task on its share, then the mean of their models.

    The mean is weighted by the tasks' tokens. It is of use only if the tasks start from the
    same trained model; the driver learns that first, from the counts of ``first_examples``.
    Without any documents the model predicts each class by its share.
    """
    class_counts = lexicon.class_counts()
    trainer = Trainer(LogBilinear.start(class_counts), class_counts)
    if not lexicon.tokens:
        return trainer.model()
    examples = first_examples(documents, lexicon)
    for _ in range(2):
        trainer.learn(*examples)
    shared = documents.sparkSession.sparkContext.broadcast((lexicon, trainer.model()))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, model = shared.value
        trainer, seen = Trainer(model, lexicon.class_counts()), 0
        for rows in slices(batches, limit=_SLICE_BYTES):
            seen += trainer.read(rows["text"], lexicon)
        if seen:
            values = trainer.model().flat().astype(float)
            yield pa.record_batch({"place": pa.array(np.arange(len(values), dtype=np.int32)),
                                   "value": pa.array(values * seen),
                                   "seen": pa.array(np.full(len(values), float(seen)))})

    found = (documents.select("text").mapInArrow(learn, "place int, value double, seen double")
             .groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).toArrow())
    values = np.empty(found.num_rows)
    values[found["place"].to_numpy()] = found["value"].to_numpy()
    return LogBilinear.from_flat(values)


def score(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts in ``documents`` by a model of those in ``training``.

    Returns a row for each row, repeated ones too: ``doc_id, n_tokens, n_known, train_tokens,
    base_score, score``. Tokens are words in lower case (A-Z) and the text's end; known ones
    occur in ``training``. ``base_score`` is that of single words with add-one smoothing,
    ``score`` that of the neural model. Null texts count as empty.

    A document's words outside the lexicon get their counts by a join. These are rare words,
    so no key of it is frequent.
    """
    spark = documents.sparkSession
    work_dir(spark)
    counts = count_words(training).checkpoint()
    lexicon = Lexicon.of(counts)
    model = train(training, lexicon)
    shared = spark.sparkContext.broadcast((lexicon, model))
    names = ["doc_id", "row", "word", "n", "n_tokens", "n_known", "base", "score"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, model = shared.value
        row = TaskContext.get().partitionId() << 40
        for rows in slices(batches):
            count = rows.num_rows
            words, tokens, bounds = _distinct(rows["text"])
            place = lexicon.places(words)
            kind = lexicon.classes(words, place)
            known = np.where(place >= 0, lexicon.counts[place], 0)
            by_count = np.log10(known + 1.0)  # of a rare word: nothing yet
            ending = np.maximum(kind - (CLASSES - ENDINGS), 0)
            within = np.where(kind >= CLASSES - ENDINGS,
                              by_count - np.log10(lexicon.ending_counts[ending] + 1), 0)
            classes = kind[tokens]
            chance = model.log_probabilities(classes, *_contexts(classes, bounds)) / np.log(10)
            text = owners(bounds)
            total = lambda values: pa.array(np.bincount(text, values, count))
            ids = row + np.arange(count)
            # The text itself stands under a name that no word has.
            yield pa.record_batch([
                rows["doc_id"], pa.array(ids), pa.array([f" {i}" for i in ids.tolist()]),
                pa.array(np.zeros(count, np.int64)), pa.array(np.diff(bounds)),
                total((known > 0)[tokens]).cast(pa.int64()), total(by_count[tokens]),
                total(chance + within[tokens])], names)
            rare = place[tokens] < 0
            pairs, n = np.unique(text[rare] * len(words) + tokens[rare], return_counts=True)
            empty = pa.nulls(len(pairs), pa.int64())
            yield pa.record_batch([
                pa.nulls(len(pairs), rows["doc_id"].type), pa.array(row + pairs // len(words)),
                words.take(pa.array(pairs % len(words))).cast(pa.string()), pa.array(n), empty, empty,
                empty.cast(pa.float64()), empty.cast(pa.float64())], names)
            row += count

    parts = documents.select("doc_id", "text").mapInArrow(compute, with_fields(
        StructField("doc_id", documents.schema["doc_id"].dataType),
        "row long, word string, n long, n_tokens long, n_known long, base double, score double"))
    known = F.coalesce("count", F.lit(0))
    rare = F.sum(F.col("n") * F.log10(known + 1))
    return (parts.join(counts, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.sum(F.when(known > 0, F.col("n")).otherwise(0))).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.sum("base") + rare - F.sum("n_tokens") * float(
            np.log10(lexicon.tokens + lexicon.distinct + 1))).alias("base_score"),
        (F.sum("score") + rare).alias("score")).drop("row"))
