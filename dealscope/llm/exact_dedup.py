"""Exact deduplication of texts against an index of digests seen before.

The index is a minimal perfect hash over distinct digests: each digest has a slot of its own,
without gaps, that holds the full digest and the locator of the document that stays. The hash
sends unknown digests to some slot too, so a lookup always compares the stored bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from dealscope.llm.words import with_fields
from dealscope.session import work_dir

#: Digests in one shard of the index, and documents looked up by one task, on average.
SHARD_ROWS = 1 << 15


class DigestHash:
    """A minimal perfect hash of distinct 32-byte digests, built level by level.

    At each level the digests left over are hashed into twice as many cells; those alone in
    their cell take it, and the others go on to the next level. A digest's slot is the
    number of taken cells before its own.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, int]] = []
        left, taken = _lanes(digests), 0
        while len(left):
            cells = 2 * len(left)
            cell = self._cell(left, len(self.levels), cells)
            alone = np.bincount(cell, minlength=cells) == 1
            self.levels.append((alone, taken))
            taken += int(alone.sum())
            left = left[~alone[cell]]
        self.ranks = [np.cumsum(alone) - 1 + taken for alone, taken in self.levels]
        self.size = taken

    @staticmethod
    def _cell(lanes: np.ndarray, level: int, cells: int) -> np.ndarray:
        # Digests are uniform already; each level only needs another mixture of their lanes.
        mixed = lanes[:, level % 4] + np.uint64(2 * level + 1) * lanes[:, (level + 1) % 4]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(16)) % np.uint64(cells)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; some slot or -1 for digests not in the index."""
        lanes = _lanes(digests)
        slot = np.full(len(lanes), -1)
        left = np.arange(len(lanes))
        for level, ((alone, _), rank) in enumerate(zip(self.levels, self.ranks)):
            cell = self._cell(lanes[left], level, len(alone))
            found = alone[cell]
            slot[left[found]] = rank[cell[found]]
            left = left[~found]
        return slot


def _lanes(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests).view(np.uint64).reshape(-1, 4)


def _bytes(column: pa.ChunkedArray) -> np.ndarray:
    """A column of 32-byte digests as rows of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def text_digests(documents: DataFrame) -> DataFrame:
    """``row, doc_id, digest`` of each document; null texts count as empty.

    ``row`` is a number of its own for every row, also for repeated ids. The table is written
    to the checkpoint folder, so that these numbers stay and texts are read once.
    """
    work_dir(documents.sparkSession)
    return documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"),
    ).checkpoint()


def digest_groups(digests: DataFrame) -> DataFrame:
    """Each distinct digest with its group's size and the document that stays.

    That is the one with the largest id; null ids come last, and of repeated ids one row.
    """
    return (digests.groupBy("digest")
            .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
            .select("digest", F.col("keep.doc_id").alias("keep_id"),
                    F.col("keep.row").alias("keep_row"), "group_size"))


def look_up(digests: DataFrame, history: DataFrame) -> DataFrame:
    """``digests`` with ``known`` and, where known, the ``history`` columns of their digest.

    ``history`` has one row per distinct digest, as ``digest_groups`` returns. Both sides are
    split by digest into index shards. The documents of a shard that many copies make large
    are split again over several tasks, each with the shard's index.
    """
    shards = max(1, -(-digests.count() // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")
    rows = digests.select("*", shard)
    blocks = rows.groupBy("shard").agg(F.ceil(F.count("*") / (2 * SHARD_ROWS)).alias("blocks"))
    block = F.pmod("row", "blocks").cast("int").alias("block")
    rows = rows.join(blocks, "shard").select("row", "doc_id", "digest", "shard", block)
    stored = ["digest", "keep_id", "keep_row", "group_size"]
    index = history.select(*stored, shard).join(blocks, "shard").select(
        *[F.col(c).alias(f"stored_{c}") for c in stored], F.col("shard").alias("index_shard"),
        F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("index_block"))

    def resolve(rows: pa.Table, index: pa.Table) -> pa.Table:
        stored = _bytes(index["stored_digest"])
        table = DigestHash(stored)
        own = table.slots(stored)
        by_slot = np.empty(table.size, np.int64)
        by_slot[own] = np.arange(len(own))
        wanted = _bytes(rows["digest"])
        slot = table.slots(wanted)
        known = slot >= 0
        at = by_slot[slot[known]]
        known[known] = (stored[at] == wanted[known]).all(axis=1)
        found = np.zeros(len(wanted), np.int64)
        found[slot >= 0] = at
        found = pa.array(found, mask=~known)
        return pa.table({
            "row": rows["row"], "doc_id": rows["doc_id"], "digest": rows["digest"],
            "known": pa.array(known),
            **{c: index[f"stored_{c}"].take(found) for c in ("keep_id", "keep_row", "group_size")},
        })

    doc_id = digests.schema["doc_id"]
    result = with_fields(doc_id, "row long, digest binary, known boolean, keep_row long, "
                                 "group_size long").add(StructField("keep_id", doc_id.dataType))
    return (rows.groupBy("shard", "block").cogroup(index.groupBy("index_shard", "index_block"))
            .applyInArrow(resolve, result))


def resolve_copies(documents: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Which document stays for each text, and how many share it.

    With ``history``, the digest groups of an earlier corpus, documents whose text is in it
    are repeats: ``keep_id`` names the earlier document and none of them is kept. All other
    documents form groups of their own, of which ``digest_groups`` says which row stays.
    Returns a row for each row of ``documents``: ``doc_id, digest, keep_id, group_size, kept``.
    """
    digests = text_digests(documents)
    columns = ["doc_id", "digest", "keep_id", "group_size"]
    earlier = None
    if history is not None:
        found = look_up(digests, history).checkpoint()
        earlier = found.filter("known").select(*columns, F.lit(False).alias("kept"))
        digests = found.filter("not known").select("row", "doc_id", "digest")
    repeated = digest_groups(digests).filter("group_size > 1")
    own = look_up(digests, repeated).select(
        "doc_id", "digest",
        F.when(F.col("known"), F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (~F.col("known") | (F.col("row") == F.col("keep_row"))).alias("kept"))
    return own if earlier is None else own.unionByName(earlier)
