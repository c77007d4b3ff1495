"""Packing tokenized documents into training sequences of a fixed length.

``token_pieces`` tokenizes documents and cuts those longer than a sequence;
``place_pieces`` gives each piece a sequence and an offset by online best fit over a
bounded number of open sequences; ``assemble`` joins both into filled sequences.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.words import LOWER, slices, translated, with_fields
from dealscope.session import work_dir

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Sequences that stay open for later pieces in one packing task.
OPEN_SEQUENCES = 1024
#: Tokens that one packing task places; only lengths and ids of pieces move there.
TASK_TOKENS = 1 << 27

#: Encodings that a Python worker keeps between batches, twice: the recent and the older.
CACHED_WORDS = 250_000


class WordEncoder:
    """Token ids of texts, each distinct word encoded once.

    For tokenizers like ``word_bpe_49k``, whose tokens never span white space: a text's ids
    are those of its words in order. Words of plain letters skip the normalising and
    splitting that would not change them.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        self.letters = Tokenizer(self.whole.model)
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode_new(self, keys: list[str], tokenizer) -> None:
        coded = [e.ids for e in tokenizer.encode_batch_fast(keys, add_special_tokens=False)]
        data = np.fromiter(chain.from_iterable(coded), "<u4").tobytes()
        ends = list(accumulate((4 * len(ids) for ids in coded), initial=0))
        self.recent.update((k, data[a:b]) for k, a, b in zip(keys, ends, ends[1:]))

    def word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each of some distinct words, as little-endian 32-bit integers."""
        if len(self.recent) > CACHED_WORDS:
            self.older, self.recent = self.recent, {}
        recent, older = self.recent, self.older
        new = [w for w in words if w not in recent]
        recent.update((w, older[w]) for w in new if w in older)
        new = [w for w in new if w not in older]
        plain = [w for w in new if w.isalpha() and _PLAIN.fullmatch(w)]
        self._encode_new(plain, self.letters)
        self._encode_new([w for w in new if w not in recent], self.whole)
        return [recent[w] for w in words]

    @staticmethod
    def _parted(texts: pa.Array) -> pa.Array:
        """The texts in lower case, with a space between a letter or digit and a sign.

        The tokenizer lowers case and splits there itself; doing it first leaves fewer
        distinct words. Texts that may name special tokens stay as they are.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if pc.any(pc.match_substring(texts, "<|")).as_py():
            return texts
        lowered = translated(texts, LOWER)
        _, offsets, data = lowered.buffers()
        data = np.frombuffer(data or b"", np.uint8)
        at = np.flatnonzero(_ALNUM[data[:-1]] & _SIGN[data[1:]]) + 1
        bounds = np.frombuffer(offsets, np.int64)[:len(texts) + 1]
        return pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(bounds + np.searchsorted(at, bounds)),
            pa.py_buffer(np.insert(data, at, 0x20)))

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, ``end`` after each, and the bounds of each text's ids."""
        parts = pc.ascii_split_whitespace(self._parted(texts))
        first = parts.offsets.to_numpy().astype(np.int64)
        coded = parts.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()  # "" before and after outer white space
        ids = self.word_ids(words)
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        start = np.cumsum(length) - length
        codes = coded.indices.to_numpy()
        sizes = length[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        tokens = flat[np.repeat(start[codes] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[first - first[0]]
        return np.insert(tokens, bounds[1:], end), bounds + np.arange(len(bounds))


# Lower-case letters without combining marks, which normalising leaves as they are.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")
_ALNUM = np.array([chr(c).isalnum() and c < 0x80 for c in range(256)])
_SIGN = np.array([0x20 < c < 0x7F and not chr(c).isalnum() for c in range(256)])

_ENCODERS: dict[str, WordEncoder] = {}


def token_pieces(documents: DataFrame, tokenizer_path: str,
                 length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The token ids of each document, cut where a document exceeds ``length`` tokens.

    ``tokenizer_path`` names a tokenizer file readable on every executor whose tokens do
    not span white space. Every text is followed by ``end_id``; null counts as empty, so
    each row gives one piece at least. Repeated rows and null ids are kept as they are.
    Returns ``doc_id, piece, start, length, ids``: ids as little-endian 32-bit integers.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _ENCODERS:
            _ENCODERS[tokenizer_path] = WordEncoder(tokenizer_path)
        encoder = _ENCODERS[tokenizer_path]
        for rows in slices(batches):
            tokens, bounds = encoder.encode(rows["text"], end_id)
            sizes = np.diff(bounds)
            count = -(-sizes // length)
            owner = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * length
            size = np.minimum(length, sizes[owner] - start)
            at = bounds[owner] + start
            data = tokens.astype("<u4")
            yield pa.record_batch({
                "doc_id": rows["doc_id"].take(pa.array(owner)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(size, pa.int64()),
                "ids": pa.array([data[a:a + n].tobytes() for a, n in zip(at, size)], pa.binary()),
            })

    return documents.select("doc_id", "text").mapInArrow(pieces, with_fields(
        documents.schema["doc_id"], "piece int, start long, length long, ids binary"))


class OpenSequences:
    """Best fit over a bounded number of open sequences.

    Bit ``f`` of ``free`` is set while a sequence with ``f`` free tokens is open, so the
    tightest one that takes a piece is the lowest set bit at or above the piece's length.
    """

    def __init__(self, length: int, limit: int):
        self.length, self.limit, self.free = length, limit, 0
        self.open: list[list[int]] = [[] for _ in range(length + 1)]
        self.count = self.made = 0

    def _take(self, bits: int, above: int) -> int:
        free = above + (bits & -bits).bit_length() - 1
        sequence = self.open[free].pop()
        if not self.open[free]:
            self.free ^= 1 << free
        self.count -= 1
        self.found = free
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and offset of the next piece, of ``size`` tokens."""
        if fitting := self.free >> size:
            sequence = self._take(fitting, size)
            free = self.found
        else:
            if self.count >= self.limit:
                self._take(self.free, 0)  # the fullest closes
            sequence, free = self.made, self.length
            self.made += 1
        left = free - size
        if left:
            self.open[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, free and self.length - free


def place_pieces(pieces: DataFrame, length: int = SEQUENCE_TOKENS,
                 open_sequences: int = OPEN_SEQUENCES, task_tokens: int = TASK_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece stands.

    ``pieces`` needs a column ``length`` between 1 and the sequence length; all its columns
    are kept, so leave out large ones. Sequences are filled without gaps. Pieces are dealt
    over as many tasks as their tokens need, each packing its share on its own; at most
    ``open_sequences`` of a task's sequences stay partly filled for lack of later pieces.
    The pieces are written to the checkpoint folder once, so that texts are not tokenized
    again for the total. An empty table gives an empty result.
    """
    work_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    total = pieces.agg(F.sum("length")).first()[0] or 0
    columns = pieces.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = OpenSequences(length, open_sequences)
        base = TaskContext.get().partitionId() << 40
        for rows in batches:
            placed = [packer.place(n) for n in rows["length"].to_pylist()]
            yield pa.record_batch(
                [rows[c] for c in columns]
                + [pa.array([base + s for s, _ in placed], pa.int64()),
                   pa.array([o for _, o in placed], pa.int64())],
                [*columns, "sequence_id", "offset"])

    return (pieces.repartition(max(1, round(total / task_tokens)))
            .mapInArrow(pack, with_fields(pieces.schema, "sequence_id long, offset long")))


def assemble(placed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id``, its ``ids`` and the ``doc_ids`` in it.

    ``placed`` are placed pieces that carry their ``ids``. A group is one sequence, so its
    size is bounded by the sequence length.
    """
    part = F.struct("offset", "doc_id", "ids")
    return (placed.groupBy("sequence_id")
            .agg(F.array_sort(F.collect_list(part)).alias("parts"))
            .select("sequence_id",
                    F.expr("aggregate(parts.ids, X'', (a, b) -> concat(a, b))").alias("ids"),
                    F.col("parts.doc_id").alias("doc_ids")))
