"""Cutting a corpus into contiguous shards of near equal size in bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.words import with_fields
from dealscope.session import work_dir


def assign_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Each document's shard and place in it, by global prefix sums of byte sizes.

    Documents are ordered by id (null first, repeated ids by text checksum and size). A
    document counts the UTF-8 bytes of its text plus one; null texts count one. The shard
    is the equal share of all bytes in which the document's middle byte falls, so two
    shards differ by about one document at most, and a shard can be empty only where a
    document is larger than a share. Only ids, sizes and checksums are sorted; texts do not
    move. Returns ``doc_id, size, text_crc32, shard, slot``, slots counting from 0.
    """
    work_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    keys = ["doc_id", "text_crc32", "size"]
    sized = (documents
             .select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                     F.crc32(text.cast("binary")).alias("text_crc32"))
             .repartitionByRange(*keys).sortWithinPartitions(*keys)
             .withColumn("part", F.spark_partition_id())
             .checkpoint())
    # One row per partition: the bytes and rows before it.
    before, total, rows = {}, 0, 0
    for part in (sized.groupBy("part").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
                 .orderBy("part").collect()):
        before[part["part"]] = (total, rows)
        total, rows = total + part["size"], rows + part["rows"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            if batch.num_rows:
                at = at or before[batch["part"][0].as_py()]
                size = batch["size"].to_numpy()
                ends = at[0] + np.cumsum(size)
                row = at[1] + np.arange(len(size))
                at = (int(ends[-1]), int(row[-1]) + 1)
                # In floating point, as products of byte counts can exceed 64 bits.
                shard = np.minimum((ends - size / 2) / total * shards, shards - 1).astype(np.int32)
                yield pa.record_batch([batch[c] for c in ("doc_id", "size", "text_crc32")]
                                      + [pa.array(shard), pa.array(row)],
                                      ["doc_id", "size", "text_crc32", "shard", "row"])

    placed = sized.mapInArrow(place, with_fields(
        sized.schema["doc_id"], "size long, text_crc32 long, shard int, row long"))
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))  # one row per shard
    return (placed.join(F.broadcast(first), "shard")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("row") - F.col("first")).alias("slot")))


def write_shards(documents: DataFrame, path: str, shards: int = 16) -> None:
    """Write ``documents`` to ``path`` as Parquet, one folder ``shard=N`` per shard.

    Rows follow their shard by id; ids must be unique and not null.
    """
    placed = assign_shards(documents, shards).select("doc_id", "shard")
    documents.join(placed, "doc_id").write.partitionBy("shard").parquet(path)
