"""Finding passages of benchmark items in documents by a multi-pattern word search.

The search is Wu and Manber's over words instead of characters. Tables over blocks of two
words say how far the search can move before a passage could end; where it cannot move, the
passages that end in this block are looked up and compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.words import ALPHANUMERIC, slices, split, with_fields

WINDOW_WORDS = 10
#: Benchmark words searched in one pass over a batch of documents; larger sets take more passes.
PASS_WORDS = 1 << 21

_CELLS = 1 << 16
#: Words of a document that one lane of the search covers; lanes move on side by side.
_LANE = 512


class _Passages:
    """Search tables for passages that have ``length`` words each."""

    def __init__(self, passages: np.ndarray):
        self.passages = passages
        self.length = passages.shape[1]
        self.block = min(2, self.length)
        self.shift = np.full(_CELLS, self.length - self.block + 1)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self._cell(passages, end), self.length - 1 - end)
        cell = self._cell(passages, self.length - 1)
        self.by_suffix = np.argsort(cell, kind="stable")
        self.first = np.searchsorted(cell[self.by_suffix], np.arange(_CELLS + 1))

    def _cell(self, passages: np.ndarray, end: int) -> np.ndarray:
        return self._hash(passages[:, end], passages[:, end - 1])

    def _hash(self, last: np.ndarray, previous: np.ndarray) -> np.ndarray:
        mixed = last.astype(np.uint32) * np.uint32(0x9E3779B1)
        if self.block == 2:
            mixed = (mixed ^ previous.astype(np.uint32)) * np.uint32(0x85EBCA6B)
        return (mixed >> np.uint32(16)).astype(np.int64)

    def search(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the passage number of every occurrence."""
        start, stop = bounds[:-1] + self.length - 1, bounds[1:]  # where passages may end
        lanes = np.maximum(-((start - stop) // _LANE), 0)
        nth = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(start, lanes) + nth * _LANE
        stop = np.minimum(at + _LANE, np.repeat(stop, lanes))
        starts, numbers = [], []
        while len(at):
            cell = self._hash(codes[at], codes[at - 1])
            move = self.shift[cell]
            ends, cell = at[move == 0], cell[move == 0]
            count = self.first[cell + 1] - self.first[cell]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            number = self.by_suffix[np.repeat(self.first[cell], count) + nth]
            begin = np.repeat(ends, count) - self.length + 1
            same = np.ones(len(number), bool)
            for word in range(self.length):
                same[same] = codes[begin[same] + word] == self.passages[number[same], word]
            starts.append(begin[same])
            numbers.append(number[same])
            at = at + np.maximum(move, 1)
            at, stop = at[at < stop], stop[at < stop]
        return np.concatenate([[], *starts]).astype(np.int64), np.concatenate(
            [[], *numbers]).astype(np.int64)


class PassageIndex:
    """All passages of some benchmark items: every run of ``window`` words, or short items whole."""

    def __init__(self, items: list[tuple[str, list[str]]], window: int):
        self.vocabulary = pa.array(sorted({w for _, words in items for w in words}),
                                   pa.large_string())
        code = {w: i for i, w in enumerate(self.vocabulary.to_pylist(), 1)}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, words in items:
            coded = [code[w] for w in words]
            for i in range(max(1, len(coded) - window + 1)):
                owners[tuple(coded[i:i + window])].add(item)
        by_length = defaultdict(list)
        for passage in owners:
            by_length[len(passage)].append(passage)
        self.tables = [(_Passages(np.array(passages)), [sorted(owners[p]) for p in passages])
                       for passages in by_length.values()]

    def find(self, words: pa.Array, bounds: np.ndarray) -> Iterator[tuple[int, int, list[str]]]:
        """First word, end and item ids of each occurrence."""
        codes = pc.fill_null(pc.index_in(words, self.vocabulary), -1).to_numpy() + 1
        for table, items in self.tables:
            starts, numbers = table.search(codes, bounds)
            for start, number in zip(starts.tolist(), numbers.tolist()):
                yield start, start + table.length, items[number]


def _passes(benchmark: DataFrame, window: int, pass_words: int) -> Iterator[PassageIndex]:
    """Indexes over the benchmark, each over a bounded number of its words."""
    part, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = split(pa.array([row["text"]], pa.string()), ALPHANUMERIC)[0].to_pylist()
        if words:
            part.append((row["item_id"] or "", words))
            size += len(words)
        if size >= pass_words:
            yield PassageIndex(part, window)
            part, size = [], 0
    if part:
        yield PassageIndex(part, window)


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       pass_words: int = PASS_WORDS) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit`` and ``items``: what they share with a benchmark.

    Words are runs of letters and digits, in lower case for A-Z. A document's word is hit if
    it lies in an occurrence of ``window`` consecutive words of an item, or of all words of a
    shorter item. ``items`` lists the ids of the items found, as sorted strings; null ids
    appear as an empty string. Null texts have no words, and items without words are never
    found. All columns of ``documents`` but ``n_words, n_hit, items`` are kept.

    The benchmark is sent to the executors in parts of ``pass_words`` words; each part is
    searched in the same batches of documents, which do not move.
    """
    spark = documents.sparkSession
    indexes = [spark.sparkContext.broadcast(i) for i in _passes(benchmark, window, pass_words)]
    rows = documents.drop("n_words", "n_hit", "items")
    columns = rows.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, bounds = split(batch["text"], ALPHANUMERIC)
            change = np.zeros(len(words) + 1, np.int64)
            items = [set() for _ in range(batch.num_rows)]
            for index in indexes:
                for start, end, found in index.value.find(words, bounds):
                    change[start] += 1
                    change[end] -= 1
                    items[int(np.searchsorted(bounds, start, side="right")) - 1].update(found)
            hits = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
            yield pa.record_batch(
                [batch[c] for c in columns] + [
                    pa.array(np.diff(bounds)), pa.array(np.diff(hits[bounds])),
                    pa.array([sorted(i) for i in items], pa.list_(pa.string()))],
                [*columns, "n_words", "n_hit", "items"])

    return rows.mapInArrow(search, with_fields(
        rows.schema, "n_words long, n_hit long, items array<string>"))
