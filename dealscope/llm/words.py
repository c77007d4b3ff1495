"""Splitting Arrow columns of text into words, for operators that run inside Spark tasks.

Texts are handled in slices of a few megabytes, so a task needs the same memory whatever
the partition's size; one document longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import DataType, StructField, StructType

SLICE_BYTES = 4 << 20

_UPPER, _LOWER = bytes(range(0x41, 0x5B)), bytes(range(0x61, 0x7B))
# A-Z in lower case; words are what stands between the ASCII white space characters.
LOWER = bytes.maketrans(_UPPER, _LOWER)
# The same, and every ASCII character but letters and digits becomes a space.
ALPHANUMERIC = bytes(
    c if chr(c).isalnum() or c >= 0x80 else 0x20 for c in range(0x80)
).translate(LOWER) + bytes(range(0x80, 0x100))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of about ``limit`` bytes of text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        start = 0
        while start < len(size):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """Each text with its UTF-8 bytes mapped by ``table``; null becomes empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[0] == bounds[-1]:
        return pa.array([""] * len(texts), pa.large_string())
    mapped = data.slice(int(bounds[0]), int(bounds[-1] - bounds[0])).to_pybytes().translate(table)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(mapped))


def split(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and the bounds of each text's words in it.

    Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``; null texts have none.
    """
    parts = pc.ascii_split_whitespace(translated(texts, table))
    words, bounds = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return words.filter(filled), before[bounds - bounds[0]].astype(np.int64)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each word, the index of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def with_fields(own: StructField | StructType, others: str) -> StructType:
    """The schema of a column or table as it is, followed by the columns of a DDL string."""
    kept = own if isinstance(own, StructType) else [own]
    return StructType([*kept, *DataType.fromDDL(others)])
