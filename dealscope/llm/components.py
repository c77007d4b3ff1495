"""Connected components of a graph whose links are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.session import work_dir


def connect(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node, root``.

    ``links`` has two long columns, ``node`` and ``other``. Links are rewired until each node
    hangs on its component's smallest: in turn, a node's larger neighbours and its smaller
    ones move to the smallest neighbour it has. The number of rounds grows with the logarithm
    of the longest path. Each round is written to the checkpoint folder.
    """
    work_dir(links.sparkSession)
    pairs = _ordered(links.toDF("node", "other")).checkpoint()
    state = _state(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"),
                                              F.col("node").alias("other")))
        lowest = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("root"))
        # Larger neighbours move to the smallest one, as does the node between them.
        pairs = _ordered(both.join(lowest, "node").filter("other > node")
                         .select(F.col("other").alias("node"), F.col("root").alias("other"))
                         .unionByName(lowest.select("node", F.col("root").alias("other"))))
        lowest = pairs.groupBy("node").agg(F.min("other").alias("root"))
        # Smaller neighbours do the same.
        pairs = _ordered(pairs.join(lowest, "node")
                         .select(F.col("other").alias("node"), F.col("root").alias("other"))
                         .unionByName(lowest.select("node", F.col("root").alias("other")))
                         ).checkpoint()
        before, state = state, _state(pairs)
        if state == before:
            return pairs.select("node", F.col("other").alias("root"))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.filter("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    ).distinct()


def _state(pairs: DataFrame) -> tuple:
    """A summary that stays the same only when no link has moved."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")))
                 .first())
