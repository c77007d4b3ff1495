"""Near-duplicate documents by SimHash fingerprints and tables of pivot distances.

Two fingerprints at a distance of d bits have distances to any third that differ by d at most.
So each fingerprint's distances to some reference fingerprints, the pivots, are computed
once, and a pair whose distances to any pivot differ by more than the limit is discarded
before its own bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dealscope.llm.components import connect
from dealscope.llm.words import LOWER, slices, split, with_fields
from dealscope.session import work_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Seed of the shingle hash.
SEED = 42
#: Reference fingerprints: bit patterns of periods that differ, so that distances to them do too.
PIVOTS = np.random.default_rng(SEED).integers(0, 1 << 63, 16).astype(np.uint64) * np.uint64(2)
#: A block of fingerprints that share some bits is split by further bits above this size.
BLOCK_ROWS = 1 << 15


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, bounds = split(texts, LOWER)
    n_words = np.diff(bounds)
    # All words with one space after each: a shingle is a stretch of these bytes.
    spaced = pc.binary_join_element_wise(
        words, pa.scalar("", words.type), pa.scalar(" ", words.type))
    _, offsets, data = spaced.buffers()
    ends = np.frombuffer(offsets, np.int64)[:len(spaced) + 1]
    data = (data or pa.py_buffer(b"")).to_pybytes()
    count = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    before = np.cumsum(count) - count
    first = np.repeat(bounds[:-1] - before, count) + np.arange(count.sum())
    last = np.minimum(first + shingle_words, np.repeat(bounds[1:], count))
    hashes = np.fromiter(
        (xxh64_intdigest(data[a:b], SEED)
         for a, b in zip(ends[first].tolist(), (ends[last] - 1).tolist())),
        np.uint64, len(first))
    result = np.zeros(len(n_words), np.uint64)
    if filled := np.flatnonzero(count).tolist():
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, before[filled], axis=0, dtype=np.int32)
        major = np.packbits(2 * ones > count[filled, None], axis=1)
        result[filled] = major.view(">u8").ravel()
    return result


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` for each row, the 64 bits as a long.

    Shingles are runs of words in lower case (A-Z), repeats included; a shorter text is one
    shingle. A bit is set if it is set in more than half of the shingles' hashes. Texts
    without words, null ones too, have fingerprint zero.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found = _fingerprints(rows["text"], shingle_words).view(np.int64)
            yield pa.record_batch({"doc_id": rows["doc_id"], "fingerprint": pa.array(found)})

    return documents.select("doc_id", "text").mapInArrow(
        compute, with_fields(documents.schema["doc_id"], "fingerprint long"))


def _parts(mask: int, count: int) -> list[int]:
    """``mask`` widened by each of ``count`` equal parts of the bits that it lacks."""
    free = [1 << b for b in range(64) if not mask >> b & 1]
    cuts = [len(free) * i // count for i in range(count + 1)]
    return [mask | sum(free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def blocks(distinct: DataFrame, max_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Fingerprints in blocks, so that any two within ``max_bits`` share a block.

    The bits are cut into one part more than may differ: two close fingerprints agree in all
    bits of some part. Members of a block above ``block_rows`` are cut again in the same way
    by the bits that the block leaves open, which again loses no pair. A block with few open
    bits is small whatever the input. Returns ``fingerprint, mask, shared``.
    """
    done, rows, masks = None, distinct, _parts(0, max_bits + 1)
    parents = {0: masks}
    rows = rows.withColumn("mask", F.lit(0).cast("long"))
    while True:
        cut = F.create_map(*[x for m, parts in parents.items() for x in (
            F.lit(_signed(m)), F.array(*[F.lit(_signed(p)) for p in parts]))])
        rows = (rows.select("fingerprint", F.explode(cut[F.col("mask")]).alias("mask"))
                .withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        sizes = rows.groupBy("mask", "shared").count().filter(F.col("count") > block_rows)
        masks = [p for parts in parents.values() for p in parts]
        open_bits = 64 - min(m.bit_count() for m in masks)
        large = sizes.select("mask", "shared") if 1 << open_bits > block_rows else None
        if large is None or large.isEmpty():
            return rows if done is None else done.unionByName(rows)
        large = large.checkpoint()
        small = rows.join(large, ["mask", "shared"], "left_anti").select(rows.columns)
        done = small if done is None else done.unionByName(small)
        rows = rows.join(large, ["mask", "shared"], "left_semi").select("fingerprint", "mask")
        wanted = {r["mask"] for r in large.select("mask").distinct().collect()}
        parents = {m: _parts(m, max_bits + 1) for m in masks if _signed(m) in wanted}


def _sweep(prints: np.ndarray, block: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the first row of its linked group among these blocks.

    Rows come sorted by block and then by distance to the first pivot: each is compared with
    the next, the second next and so on while the block lasts and that distance is near.
    """
    distances = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    group = np.arange(len(prints))
    left, step = group, 0
    while True:
        step += 1
        left = left[left + step < len(prints)]
        right = left + step
        near = (block[left] == block[right]) & (
            distances[right, 0] - distances[left, 0] <= max_bits)
        left = left[near]
        if not len(left):
            return group
        pair = left[group[left] != group[left + step]]
        for pivot in range(1, len(PIVOTS)):
            pair = pair[np.abs(distances[pair, pivot] - distances[pair + step, pivot]) <= max_bits]
        pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + step]) <= max_bits]
        a, b = group[pair], group[pair + step]
        while (apart := a != b).any():  # join the groups at their smallest row
            a, b = a[apart], b[apart]
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while (group[group] != group).any():
                group = group[group]
            a, b = group[a], group[b]


def link(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``node, other`` that connect all fingerprints within ``max_bits`` of each other.

    Within a block only links that join two groups are returned, never all its pairs.
    """

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = np.stack([batch[c].to_numpy() for c in ("fingerprint", "mask", "shared")])
            rows = rows if kept is None else np.concatenate([kept, rows], axis=1)
            changes = np.flatnonzero((rows[1:, 1:] != rows[1:, :-1]).any(axis=0)) + 1
            end = changes[-1] if len(changes) else 0  # the last block may go on
            yield found(rows[:, :end])
            kept = rows[:, end:]
        if kept is not None:
            yield found(kept)

    def found(rows: np.ndarray) -> pa.RecordBatch:
        new = (rows[1:, 1:] != rows[1:, :-1]).any(axis=0)
        block = np.concatenate([[0], np.cumsum(new)])[:rows.shape[1]]
        group = _sweep(rows[0].view(np.uint64), block, max_bits)
        linked = np.flatnonzero(group != np.arange(len(group)))
        return pa.record_batch({"node": pa.array(rows[0][linked]),
                                "other": pa.array(rows[0][group[linked]])})

    first = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(int(PIVOTS[:1].view(np.int64)[0]))))
    return (blocks(distinct, max_bits).repartition("mask", "shared")
            .sortWithinPartitions("mask", "shared", first)
            .select("fingerprint", "mask", "shared")
            .mapInArrow(sweep, "node long, other long"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``documents``.

    ``component_id`` is the smallest id that can be reached over fingerprints that differ in
    ``max_bits`` bits or fewer; rows without an id take part in the links, and a group with
    no id at all has a null component. Copies share a fingerprint and are linked once.
    """
    work_dir(documents.sparkSession)
    marked = fingerprints(documents, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")).checkpoint()
    roots = connect(link(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left",
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    components = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
