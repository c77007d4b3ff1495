"""Which language a text is in, by how likely each language is to spell its words.

Each language has a probability for every piece of a fixed public vocabulary. A word can be
put together from pieces in many ways; its probability is the sum over all of them, which a
forward pass along the word adds up. The piece probabilities are learned by expectation
maximisation on the distinct words of the training texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.words import LOWER, owners, slices, split, with_fields
from dealscope.session import new_run_dir

#: Words are read in parts of this many bytes, so that their probability can be held.
WORD_BYTES = 32
#: Rounds of learning.
ROUNDS = 3
#: Share of the probability that all pieces have alike.
EVEN_SHARE = 1e-3
#: Language of texts without any letter.
UNDETERMINED = "und"
#: Bytes of text whose distinct words are looked at together.
SLICE_BYTES = 16 << 20

# All ASCII characters but letters become spaces.
_LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256)).translate(LOWER)
_ALPHABET = bytes(sorted(set(_LETTERS)))


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file that can stand in a word, and every single byte of a word.

    Each line of the file has a piece in base64 and its rank.
    """
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    letters = _ALPHABET.replace(b" ", b"")
    in_word = {p for p in pieces if len(p) <= WORD_BYTES and not p.removeprefix(b" ").translate(None, letters)}
    return sorted((in_word | {bytes([b]) for b in _ALPHABET}) - {b""})


def _word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of bytes that begin with a space, and their lengths; longer ones are cut."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer((data or pa.py_buffer(b"")).to_pybytes() + bytes(WORD_BYTES), np.uint8)
    length = np.minimum(np.diff(bounds), WORD_BYTES - 1)
    width = int(length.max(initial=0))
    place = np.arange(width)
    found = np.full((len(words), width + 1), 0x20, np.uint8)
    found[:, 1:] = data[np.minimum(bounds[:-1, None] + place, len(data) - 1)]
    return found, length + 1


class Vocabulary:
    """Finds all places of all pieces in many words at once.

    The beginnings of pieces are the states of an automaton that reads a word byte by byte. A
    state stands for the longest beginning that ends there; ``shorter`` leads to the next
    shorter piece that ends there too.
    """

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.column = np.zeros(256, np.int64)
        self.column[list(_ALPHABET)] = np.arange(len(_ALPHABET))
        begins = sorted({p[:i] for p in pieces for i in range(len(p) + 1)}, key=lambda b: (len(b), b))
        state = {begin: i for i, begin in enumerate(begins)}
        self.size = np.array([len(b) for b in begins])
        parent = np.array([state[b[:-1]] for b in begins])
        column = self.column[[b[-1] if b else 0x20 for b in begins]]
        self.next = np.zeros((len(begins), len(_ALPHABET)), np.int32)
        self.next[0, column[self.size == 1]] = np.flatnonzero(self.size == 1)
        fallback = np.zeros(len(begins), np.int64)
        for size in range(1, int(self.size.max()) + 1):
            now, after = np.flatnonzero(self.size == size), np.flatnonzero(self.size == size + 1)
            self.next[now] = self.next[fallback[now]]
            fallback[after] = self.next[parent[after], column[after]]
            self.next[parent[after], column[after]] = after
        number = {p: i for i, p in enumerate(pieces)}
        self.piece = np.array([number.get(b, -1) for b in begins])
        longest = np.arange(len(begins))  # the longest piece that ends in each state
        self.shorter = np.zeros(len(begins), np.int64)
        for size in range(1, int(self.size.max()) + 1):
            now = np.flatnonzero(self.size == size)
            self.shorter[now] = longest[fallback[now]]
            longest[now] = np.where(self.piece[now] >= 0, now, self.shorter[now])
        self.longest = longest

    def __reduce__(self) -> tuple:
        return _vocabulary, (tuple(self.pieces),)  # the table is made anew, once in each process

    def spans(self, letters: np.ndarray, length: np.ndarray) -> Iterator[tuple]:
        """``end, words, states``: the pieces that end at each place of the words, in order.

        The words must be sorted by length, longest first. No word is named twice at a time.
        """
        state = np.zeros(len(length), np.int64)
        for end in range(1, letters.shape[1] + 1):
            count = int(np.searchsorted(-length, -end, side="right"))  # words of this length or more
            state = self.next[state[:count], self.column[letters[:count, end - 1]]]
            words, found = np.arange(count), self.longest[state]
            while len(words):
                yield end, words, found
                found = self.shorter[found]
                words, found = words[found > 0], found[found > 0]


@lru_cache(maxsize=1)
def _vocabulary(pieces: tuple[bytes, ...]) -> Vocabulary:
    return Vocabulary(list(pieces))


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities with a column per language, and the languages' shares of all words."""

    languages: list[str]
    vocabulary: Vocabulary
    chances: np.ndarray
    shares: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """The log probability of each word in each language."""
        letters, length = _word_bytes(words)
        order = np.argsort(-length, kind="stable")
        letters, length = letters[order], length[order]
        ways = np.zeros((letters.shape[1] + 1, len(order), len(self.languages)))
        ways[0] = 1
        size, chances = self.vocabulary.size, self.chances[self.vocabulary.piece]
        for end, rows, states in self.vocabulary.spans(letters, length):
            ways[end, rows] += ways[end - size[states], rows] * chances[states]
        found = np.empty((len(order), len(self.languages)))
        found[order] = np.log(ways[length, np.arange(len(order))])
        return found

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """The chance of each language for each text."""
        words, bounds = _words(texts)
        coded = words.dictionary_encode()
        by_word = self.word_scores(coded.dictionary)
        text, word = owners(bounds), coded.indices.to_numpy()
        score = np.column_stack([np.bincount(text, one[word], minlength=len(texts))
                                 for one in by_word.T]) + np.log(self.shares)
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Runs of letters in lower case, in parts that fit the model, and each text's bounds."""
    words, bounds = split(pc.utf8_lower(texts.cast(pa.large_string())), _LETTERS)
    size = pc.binary_length(words).to_numpy()
    parts = np.maximum(-(-size // (WORD_BYTES - 1)), 1)
    if len(parts) == parts.sum():
        return words.cast(pa.large_binary()), bounds
    word = np.repeat(np.arange(len(words)), parts)
    first = np.concatenate([[0], np.cumsum(parts)])
    start = (np.arange(len(word)) - first[word]) * (WORD_BYTES - 1)
    _, offsets, data = words.buffers()
    at = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    # The parts follow one another in the same bytes.
    ends = np.append(at[word] + start, at[-1])
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(word), [None, pa.py_buffer(ends), data]), first[bounds]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches, limit=SLICE_BYTES):
        words, bounds = _words(rows["text"])
        coded, langs = words.dictionary_encode(), rows["lang"].dictionary_encode()
        size = max(len(coded.dictionary), 1)
        pairs, times = np.unique(langs.indices.to_numpy()[owners(bounds)].astype(np.int64) * size
                                 + coded.indices.to_numpy(), return_counts=True)
        yield pa.record_batch({
            "lang": langs.dictionary.take(pa.array(pairs // size)),
            "word": coded.dictionary.take(pa.array(pairs % size)).cast(pa.binary()),
            "count": pa.array(times, pa.int64())})


def _expected(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    """How often each language is expected to use each piece in these words."""
    langs = len(model.languages)
    total = np.zeros(model.chances.size)
    for batch in batches:
        letters, length = _word_bytes(batch["word"])
        order = np.argsort(-length, kind="stable")
        letters, length = letters[order], length[order]
        lang = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()[order].astype(np.int64)
        times = batch["count"].to_numpy()[order]
        vocabulary, chances, word = model.vocabulary, model.chances.ravel(), np.arange(len(order))
        spans = [(end - vocabulary.size[states], end, rows, vocabulary.piece[states] * langs + lang[rows])
                 for end, rows, states in vocabulary.spans(letters, length)]
        ahead, back = np.zeros((2, letters.shape[1] + 1, len(order)))
        ahead[0] = 1
        for start, end, rows, pieces in spans:
            ahead[end, rows] += ahead[start, rows] * chances[pieces]
        back[length, word] = times / ahead[length, word]
        for start, end, rows, pieces in reversed(spans):
            through = back[end, rows] * chances[pieces]
            back[start, rows] += through
            total += np.bincount(pieces, ahead[start, rows] * through, minlength=total.size)
    used = np.flatnonzero(total)
    yield pa.record_batch({"entry": used, "expected": total[used]})


def train(documents: DataFrame, vocabulary_path: str, rounds: int = ROUNDS) -> LanguageModel:
    """Learn from all rows of ``documents`` (``text, lang``) that have both.

    Only sums for each piece and language reach the driver. Without any word there are no
    languages.
    """
    spark = documents.sparkSession
    vocabulary = Vocabulary(read_pieces(vocabulary_path))
    folder = new_run_dir(spark, "language-words")
    (documents.select(F.col("lang").cast("string"), "text").dropna()
     .mapInArrow(_count_words, "lang string, word binary, count long")
     .groupBy("lang", "word").agg(F.sum("count").alias("count")).write.parquet(folder))
    words = spark.read.parquet(folder)
    known = words.groupBy("lang").agg(F.sum("count").alias("count")).orderBy("lang").toArrow()
    languages, size = known["lang"].to_pylist(), len(vocabulary.pieces)
    chances = np.full((size, len(languages)), 1 / size)
    shares = known["count"].to_numpy() / max(sum(known["count"].to_pylist()), 1)
    for _ in range(rounds if languages else 0):
        shared = spark.sparkContext.broadcast(LanguageModel(languages, vocabulary, chances, shares))
        sums = words.mapInArrow(lambda b: _expected(b, shared.value), "entry long, expected double"
                                ).groupBy("entry").agg(F.sum("expected").alias("expected")).toArrow()
        shared.destroy()
        used = np.zeros(chances.size)
        used[sums["entry"].to_numpy()] = sums["expected"].to_numpy()
        used = used.reshape(chances.shape)
        chances = (1 - EVEN_SHARE) * used / used.sum(axis=0) + EVEN_SHARE / size
    return LanguageModel(languages, vocabulary, chances, shares)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` without ``text``, with ``language`` and its chance, ``language_score``.

    A text that is null or has no letter, or any text if the model knows no language, is
    ``UNDETERMINED`` with a chance of 0. The whole text counts, and equal texts get the same.
    Columns of ``documents`` that have the new names are replaced.
    """
    others = [c for c in documents.columns if c not in ("text", "language", "language_score")]
    rows = documents.select(
        *others, F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = pa.array([*shared.value.languages, UNDETERMINED])
        for batch in slices(batches, limit=SLICE_BYTES):
            given = pc.is_valid(batch["text"]).to_numpy(zero_copy_only=False)
            if len(languages) > 1:
                chances = shared.value.posteriors(batch["text"])
            else:
                chances, given = np.zeros((len(batch), 1)), np.zeros(len(batch), bool)
            best = np.where(given, chances.argmax(axis=1), len(languages) - 1)
            yield pa.record_batch(
                [batch[c] for c in others]
                + [languages.take(pa.array(best)), pa.array(np.where(given, chances.max(axis=1), 0.0))],
                [*others, "language", "language_score"])

    return rows.mapInArrow(compute, with_fields(
        rows.select(others).schema, "language string, language_score double"))
