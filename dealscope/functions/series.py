"""Positions of rows within ordered groups, without one task per group.

``row_number().over(Window.partitionBy(key).orderBy(...))`` sends every row of a key to
one task. Price series are heavily skewed (one game can hold a large share of all
observations), so that window would leave a single task sorting the hot game's whole
history. ``ordered_positions`` gives the same numbering in two levels instead:

1. rows are grouped into buckets, a coarsening of the sort order (for a time series, the
   key plus the day of the observation), and counted per bucket (a small aggregate);
2. a running sum over the bucket counts of each key gives each bucket's offset; this
   window sees one row per bucket, not one per observation;
3. rows are numbered within their bucket and the offset is added.

The only large shuffle is the one on (key, bucket), which spreads a hot key over many
tasks. The result equals the single window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.expr import shop_order
from dealscope.session import work_dir


ROWS_PER_TASK = 250_000


def dealt_by(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` for a step that sorts rows. The number of tasks grows with
    ``rows``, so the memory of one task does not grow with the table."""
    tasks = max(rows // ROWS_PER_TASK, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)


def series_order() -> list[Column]:
    """Series order of price rows: time, then shop id (NULL as -1), then arrival id."""
    return [F.col("ts").asc(), shop_order("shop_id").asc(), F.col("id").asc()]


def day_bucket() -> list[tuple[Column, bool]]:
    """Bucket of the series order: the calendar day of ``ts``, ascending."""
    return [(F.to_date(F.col("ts")), True)]


def bucket_offsets(staged: DataFrame, keys: list[str], bnames: list[str], ascending: list[bool],
                   count_col: str | None = None) -> DataFrame:
    """Per (keys, bucket): rows in earlier buckets of the key (``__offset``) and its size."""
    counts = staged.groupBy(*keys, *bnames).agg(F.count(F.lit(1)).alias("__bucket_rows"))
    order = [F.col(n).asc() if asc else F.col(n).desc() for n, asc in zip(bnames, ascending)]
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("__bucket_rows").over(Window.partitionBy(*keys)).alias(count_col)] if count_col else []
    return counts.select(*keys, *bnames, "__bucket_rows",
                         F.coalesce(F.sum("__bucket_rows").over(before), F.lit(0)).alias("__offset"),
                         *extra)


def ordered_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      buckets: Sequence[tuple[Column, bool]], pos_col: str = "pos",
                      count_col: str | None = None,
                      keep: tuple[int, int] | None = None) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in its ``keys`` group.

    ``order`` is the total order of rows within a group. ``buckets`` are (expression,
    ascending) pairs that coarsen a prefix of that order: rows of an earlier bucket must
    sort before rows of a later one. Bucket expressions must not be NULL. With
    ``count_col`` the group's row count is added. With ``keep = (lo, hi)`` only rows at
    positions lo..hi are returned, and buckets outside that range are never sorted.
    """
    keys = list(keys)
    bnames = [f"__bucket{i}" for i in range(len(buckets))]
    staged = df.select("*", *[expr.alias(name) for name, (expr, _) in zip(bnames, buckets)])
    offsets = bucket_offsets(staged, keys, bnames, [asc for _, asc in buckets], count_col)
    if keep is not None:
        lo, hi = keep
        offsets = offsets.filter((F.col("__offset") <= hi)
                                 & (F.col("__offset") + F.col("__bucket_rows") - 1 >= lo))
    joined = staged.join(offsets.drop("__bucket_rows"), on=[*keys, *bnames], how="inner")
    local = Window.partitionBy(*keys, *bnames).orderBy(*order)
    out = joined.withColumn(
        pos_col, (F.col("__offset") + F.row_number().over(local) - 1).cast("int"))
    if keep is not None:
        out = out.filter(F.col(pos_col).between(keep[0], keep[1]))
    return out.drop(*bnames, "__offset")


def numbered_rows(df: DataFrame, order: Sequence[Column], pos_col: str) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in the whole table, a long.

    The rows are sorted into ranges and written once to the checkpoint folder; only the
    number of rows in each range is summed up on the driver.
    """
    spark = df.sparkSession
    work_dir(spark)
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("__at", F.monotonically_increasing_id()).checkpoint())
    # The id holds the partition's number above the row's place in it, which has 33 bits.
    placed = placed.select("*", F.shiftright("__at", 33).alias("__range"),
                           F.col("__at").bitwiseAND((1 << 33) - 1).alias("__nth")).drop("__at")
    sizes = sorted(placed.groupBy("__range").count().collect())
    before = [0, *accumulate(n for _, n in sizes)]
    offsets = spark.createDataFrame([(r, b) for (r, _), b in zip(sizes, before)],
                                    "__range long, __before long")
    return (placed.join(F.broadcast(offsets), "__range")
            .withColumn(pos_col, F.col("__before") + F.col("__nth"))
            .drop("__range", "__nth", "__before"))
