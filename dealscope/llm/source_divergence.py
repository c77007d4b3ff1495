"""How the words of each source of a language differ from those of its other sources.

Texts are cut at white space, and equal pieces are counted before anything else is done with
them. Each distinct piece of the corpus is split into terms once; its terms are then joined
to where it occurs. All figures are whole numbers, so that any order of work gives the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealscope.llm.words import LOWER, owners, slices, split
from dealscope.session import new_run_dir

#: Terms are runs of letters; every character outside ASCII counts as one.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of text whose pieces are counted together.
SLICE_BYTES = 8 << 20
#: Sums that a task holds before it hands them on.
HELD_ROWS = 1 << 21
#: Counts of terms that a task compares together.
COMPARED_COUNTS = 1 << 20
#: Shares are whole numbers of this many parts, and one more.
PARTS = 1_000_000_000

#: Bits of the filter that leaves out pieces without a common term, as a power of two.
FILTER_BITS = 27

class PieceFilter:
    """A bit for each hash of a wanted piece: of fixed size, and without a miss.

    The more pieces are wanted, the more others pass too, which costs time only.
    """

    def __init__(self, pieces: DataFrame):
        place = F.shiftright(F.crc32(F.col("piece").cast("binary")), 32 - FILTER_BITS)
        words = pieces.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits")).toArrow()
        self.words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        self.words[words["word"].to_numpy()] = words["bits"].to_numpy()

    def wants(self, pieces: pa.Array) -> np.ndarray:
        place = np.fromiter(map(crc32, pieces.cast(pa.large_binary()).to_pylist()), np.int64,
                            len(pieces)) >> (32 - FILTER_BITS)
        return (self.words[place >> 6] >> (place & 63) & 1).astype(bool)


def _pieces(rows: pa.RecordBatch, wanted: PieceFilter | None = None) -> tuple:
    """The different pieces of these rows; then a piece and its row for each place in the text."""
    words, bounds = split(rows["text"], LOWER)
    coded = words.dictionary_encode()
    piece, row = coded.indices.to_numpy().astype(np.int64), owners(bounds)
    if wanted:
        kept = wanted.wants(coded.dictionary)[piece]
        piece, row = piece[kept], row[kept]
    return coded.dictionary.cast(pa.string()), piece, row


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """The different ones of these numbers from 0 on, sorted: far faster than with a hash table."""
    numbers = np.sort(numbers)
    return numbers[np.flatnonzero(np.diff(numbers, prepend=-1))]


def _groups(rows: pa.RecordBatch, *columns: str) -> tuple[np.ndarray, np.ndarray]:
    """A group number for each row by these columns, and one row of each group."""
    number = np.zeros(len(rows), np.int64)
    for column in columns:
        coded = rows[column].dictionary_encode()
        number = number * max(len(coded.dictionary), 1) + coded.indices.to_numpy()
    _, first, group = np.unique(number, return_index=True, return_inverse=True)
    return group, first


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with the last column summed over rows that agree in the others.

    At most ``HELD_ROWS`` sums are held; rows may repeat in the result beyond that.
    """
    held, rows = [], 0

    def total() -> list[pa.RecordBatch]:
        *keys, value = held[0].schema.names
        table = pa.Table.from_batches(held).group_by(keys, use_threads=False).aggregate([(value, "sum")])
        return table.select([*keys, f"{value}_sum"]).rename_columns([*keys, value]).to_batches()

    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows > 2 * HELD_ROWS:
            held = total()
            rows = sum(map(len, held))
            if rows > HELD_ROWS:
                yield from held
                held, rows = [], 0
    if held:
        yield from total()


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, piece, documents``: in how many of these documents each piece stands."""
    for rows in slices(batches, limit=SLICE_BYTES):
        pieces, piece, row = _pieces(rows)
        group, first = _groups(rows, "lang")
        piece, row = np.divmod(_distinct(piece * max(len(rows), 1) + row), max(len(rows), 1))
        found, documents = np.unique(group[row] * max(len(pieces), 1) + piece, return_counts=True)
        lang, piece = np.divmod(found, max(len(pieces), 1))
        yield pa.record_batch({"lang": rows["lang"].take(pa.array(first[lang])),
                               "piece": pieces.take(pa.array(piece)), "documents": documents})


def _list_documents(batches: Iterator[pa.RecordBatch], wanted: PieceFilter) -> Iterator[pa.RecordBatch]:
    """``lang, piece, part, row`` for each document in which a wanted piece stands."""
    first = TaskContext.get().partitionId() << 32
    for part, rows in zip(count(first), slices(batches, limit=SLICE_BYTES)):
        pieces, piece, row = _pieces(rows, wanted)
        piece, row = np.divmod(_distinct(piece * max(len(rows), 1) + row), max(len(rows), 1))
        yield pa.record_batch({"lang": rows["lang"].take(pa.array(row)),
                               "piece": pieces.take(pa.array(piece)),
                               "part": np.full(len(row), part), "row": row})


def _count_occurrences(batches: Iterator[pa.RecordBatch], wanted: PieceFilter) -> Iterator[pa.RecordBatch]:
    """``lang, source, piece, count`` for each wanted piece."""
    for rows in slices(batches, limit=SLICE_BYTES):
        pieces, piece, row = _pieces(rows, wanted)
        group, first = _groups(rows, "lang", "source")
        found, times = np.unique(group[row] * max(len(pieces), 1) + piece, return_counts=True)
        group, piece = np.divmod(found, max(len(pieces), 1))
        one = pa.array(first[group])
        yield pa.record_batch({"lang": rows["lang"].take(one), "source": rows["source"].take(one),
                               "piece": pieces.take(pa.array(piece)), "count": times})


def _common_terms(documents: DataFrame, least: int, folder: str) -> DataFrame:
    """``lang, piece, term`` for the terms in ``least`` documents of their language.

    A term that occurs twice in a piece has two rows for it.
    """
    spark = documents.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Each distinct piece is one row when it is split into terms.
    terms = stored(
        documents.mapInArrow(lambda b: _summed(_count_documents(b)), "lang string, piece string, documents long")
        .repartition("piece").groupBy("piece", "lang").agg(F.sum("documents").alias("documents"))
        .groupBy("piece").agg(F.collect_list(F.struct("lang", "documents")).alias("langs"))
        .select("piece", "langs", F.explode(
            F.regexp_extract_all("piece", F.lit(TERM), F.lit(0))).alias("term"))
        .select("piece", "term", F.inline("langs")), "terms")
    # A term stands in at least as many documents as its most frequent piece, and in no more
    # than all its pieces together. Only where that leaves it open are documents told apart.
    bounds = stored(terms.groupBy("lang", "term").agg(
        F.max("documents").alias("least"), F.sum("documents").alias("most")
    ).filter(F.col("most") >= least), "bounds")
    unclear = stored(terms.join(bounds.filter(F.col("least") < least), ["lang", "term"])
                     .select("lang", "piece", "term"), "unclear")
    wanted = spark.sparkContext.broadcast(PieceFilter(unclear))
    enough = (documents.mapInArrow(lambda b: _list_documents(b, wanted.value),
                                   "lang string, piece string, part long, row long")
              .join(unclear, ["lang", "piece"]).select("lang", "term", "part", "row").distinct()
              .groupBy("lang", "term").count().filter(F.col("count") >= least))
    common = bounds.filter(F.col("least") >= least).select("lang", "term").unionByName(
        enough.select("lang", "term"))
    return stored(terms.select("lang", "piece", "term").join(common, ["lang", "term"]), "common")


def count_terms(documents: DataFrame, least_documents: int = 10) -> DataFrame:
    """``lang, source, term, count, lang_count`` for terms in ``least_documents`` of a language.

    ``lang_count`` is the term's count in the whole language.
    ``documents`` has ``lang, source, text`` without nulls. It is read three times and should
    come from stored files, whose rows keep their order when a lost task is repeated.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "source-terms")
    terms = _common_terms(documents, least_documents, folder)
    wanted = spark.sparkContext.broadcast(PieceFilter(terms))
    # Counts are summed by piece before the terms multiply them.
    (documents.mapInArrow(lambda b: _summed(_count_occurrences(b, wanted.value)),
                          "lang string, source string, piece string, count long")
     .repartition("lang", "piece").groupBy("lang", "piece", "source").agg(F.sum("count").alias("count"))
     .join(terms, ["lang", "piece"])
     .groupBy("lang", "term", "source").agg(F.sum("count").alias("count"))
     .withColumn("lang_count", F.sum("count").over(Window.partitionBy("lang", "term")))
     .write.parquet(f"{folder}/counts"))
    return spark.read.parquet(f"{folder}/counts")


def _share(number: Column | str, total: str) -> Column:
    """The share of ``number`` in ``total`` occurrences of ``terms`` different terms."""
    exact = F.col(number) if isinstance(number, str) else number
    return F.call_function(
        "div", (exact + 2).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)"),
        F.greatest(F.col(total) + 2 * F.col("terms"), F.lit(1)).cast("decimal(20,0)")) + 1


def _compare(counted: pa.Table, groups: pa.Table) -> pa.Table:
    """Sums over these terms of the divergence of each two sources.

    ``groups`` holds all sources of one language with the share of an absent term.
    """
    groups = groups.combine_chunks()
    sources, absent = groups["source"], groups["share"].to_numpy()
    row = counted["term"].combine_chunks().dictionary_encode()
    row = (pa.concat_arrays(row.chunks) if isinstance(row, pa.ChunkedArray) else row)
    column = pa.compute.index_in(counted["source"], value_set=sources)
    share = np.tile(absent, (len(row.dictionary), 1))
    share[row.indices.to_numpy(), column.to_numpy()] = counted["share"].to_numpy()
    value = np.array([((share - one[:, None]) ** 2 // (share + one[:, None])).sum(axis=0)
                      for one in share.T], np.int64).reshape(len(absent), len(absent))
    one, other = np.nonzero(~np.eye(len(absent), dtype=bool))
    return pa.table({"lang": groups["lang"].take(pa.array(one)), "source": sources.take(pa.array(one)),
                     "item": sources.take(pa.array(other)), "value": value[one, other]})


def _ranked(found: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return found.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                        F.row_number().over(order).alias("rank"))


def audit_sources(documents: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart.

    ``documents`` has ``lang, source, text``; a null in any of them counts as an empty string,
    and other columns are ignored. Equal rows count one by one. With a term's share p in one
    source and q in another, their divergence is the sum of (p-q)^2/(p+q) over all terms that
    occur in ``least_documents`` documents of the language. Rows of part ``pair`` give it for
    each two sources of a language, also those without terms; a language without common terms
    has divergence 0. Rows of part ``term`` name the ``top_terms`` terms that a source uses
    more than its language does. An empty table gives no rows.

    The report has a row for each two sources of a language, and a task holds as many sums.
    """
    documents = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                                   for c in ("lang", "source", "text")])
    counted = count_terms(documents, least_documents)
    langs = counted.groupBy("lang").agg(F.count_distinct("term").alias("terms"),
                                        F.sum("count").alias("lang_total"))
    totals = counted.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = (documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0))
    shares = counted.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("count", "total").alias("share"),
        _share("lang_count", "lang_total").alias("usual"))

    buckets = 1 + counted.count() // COMPARED_COUNTS
    bucket = F.pmod(F.xxhash64("term"), F.lit(buckets))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long")))
    pairs = (shares.select("lang", bucket.alias("bucket"), "source", "term", "share")
             .groupBy("lang", "bucket").cogroup(
                 groups.select("lang", each.alias("bucket"), "source",
                               _share(F.lit(0), "total").alias("share")).groupBy("lang", "bucket"))
             .applyInArrow(_compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    more = shares.filter("share > usual").select(
        "lang", "source", F.col("term").alias("item"),
        F.expr("(share - usual) * (share - usual) div (share + usual)").alias("value"))
    return _ranked(pairs, "pair").unionByName(_ranked(more, "term").filter(F.col("rank") <= top_terms))
