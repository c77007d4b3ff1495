"""Hard negatives for contrastive training: near vectors that carry another label.

Vectors are compared by the inner product of their components in steps of 1/256. A row is
first compared by a code of one bit per component: after a random rotation, the signs. How
far a vector lies along its own code is stored with it, so that counted bits give an estimate
of each inner product and the Cauchy-Schwarz inequality gives its largest error. Only pairs
whose interval can still reach the answer are multiplied out in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealscope.session import work_dir

#: Components count in steps of one over this.
STEPS = 256
#: Anchors that are searched for in one pass over the table, and held by each task.
PASS_ANCHORS = 8192
#: Bits of each component of an anchor that are compared with a row's code.
PLANES = 6
#: Pairs of rows and anchors that a task looks at together.
BLOCK_PAIRS = 1 << 18

_FOUND = "anchor int, place int, anchor_id long, positive_id long, positive_score long, id long, score long"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding, label`` of the rows that have them all, with finite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
        F.col("label").cast("long")).dropna().filter(~bad)


def whole_components(lists: pa.Array, size: int) -> np.ndarray:
    """A row of ``size`` whole components per vector; absent ones are 0, further ones left out.

    Components so large that an inner product could leave the range of a long are cut to the
    largest safe value.
    """
    offsets = lists.offsets.to_numpy()
    place = np.arange(size)
    given = place < np.diff(offsets)[:, None]
    found = np.zeros((len(lists), size))
    found[given] = np.floor(
        lists.values.to_numpy(zero_copy_only=False)[(offsets[:-1, None] + place)[given]] * STEPS)
    limit = isqrt((2 ** 63 - 1) // (100 * max(size, 1)))
    return np.clip(found, -limit, limit)


def inner_products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The exact inner product of each row with each of the others."""
    largest = max(np.abs(rows).max(initial=0), 1) * max(np.abs(others).max(initial=0), 1)
    if largest * max(rows.shape[1], 1) < 2 ** 53:  # sums of doubles are exact up to here
        return (rows @ others.T).astype(np.int64)
    return rows.astype(np.int64) @ others.astype(np.int64).T


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same for each size."""
    turned, upper = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return turned * np.sign(np.diag(upper))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of 0 and 1 as rows of 64-bit words."""
    short = -bits.shape[1] % 64
    return np.packbits(np.pad(bits, ((0, 0), (0, short))), axis=1).view(np.uint64)


@dataclass
class Codes:
    """One bit per component of each rotated vector.

    ``along`` is the length of the vector's part along its code and ``apart`` that of the rest.
    """

    bits: np.ndarray
    along: np.ndarray
    apart: np.ndarray

    @classmethod
    def of(cls, turned: np.ndarray) -> Codes:
        along = np.abs(turned).sum(axis=1) / np.sqrt(max(turned.shape[1], 1))
        apart = np.sqrt(np.maximum((turned ** 2).sum(axis=1) - along ** 2, 0))
        return cls(_packed(turned >= 0), along, apart)


@dataclass
class Anchors:
    """The vectors that are searched for, with their rotated components in bit planes.

    ``low, high, positive_id, positive_score`` have a row per anchor and a column per search:
    which scores it takes, and the positive that it belongs to.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    positive_id: np.ndarray
    positive_score: np.ndarray
    turn: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        size = max(self.vectors.shape[1], 1)
        self.turn = rotation(self.vectors.shape[1])
        turned = self.vectors @ self.turn
        self.base = turned.min(axis=1, initial=0)
        self.step = np.maximum(np.ptp(np.pad(turned, ((0, 0), (0, 1))), axis=1), 1e-9) / (2 ** PLANES - 1)
        levels = np.rint((turned - self.base[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [_packed((levels >> p) & 1) for p in range(PLANES)]
        rounded = self.base[:, None] + self.step[:, None] * levels
        self.total = rounded.sum(axis=1)
        self.error = np.sqrt(((turned - rounded) ** 2).sum(axis=1))
        self.length = np.sqrt((turned ** 2).sum(axis=1))
        self.scale = 1 / np.sqrt(size)

    def intervals(self, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest inner product that each row can have with each anchor."""
        ones = np.bitwise_count(codes.bits).sum(axis=1, dtype=np.int64)
        levels = np.zeros((len(ones), len(self.ids)))
        for power, plane in enumerate(self.planes):
            for word in range(plane.shape[1]):
                levels += np.bitwise_count(
                    codes.bits[:, word, None] & plane[:, word]).astype(np.float64) * 2 ** power
        # The rounded anchor times the code, whose components are all 1 or -1 times the scale.
        met = (2 * (ones[:, None] * self.base + levels * self.step) - self.total) * self.scale
        least = np.maximum(np.abs(met) - self.error, 0)
        rest = np.sqrt(np.maximum(self.length ** 2 - least ** 2, 0))
        reach = codes.along[:, None] * self.error + codes.apart[:, None] * rest
        reach += 1e-9 * (codes.along + codes.apart)[:, None] * self.length + 1e-6
        estimate = codes.along[:, None] * met
        return estimate - reach, estimate + reach


def _first(slot: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Which entries are among the first ``count`` of their slot, best score first."""
    order = np.lexsort((ids, -score, slot))
    start = np.searchsorted(slot[order], slot[order])
    return order[np.arange(len(order)) - start < count]


def _search(batches: Iterator[pa.RecordBatch], anchors: Anchors, count: int,
            same_label: bool) -> Iterator[pa.RecordBatch]:
    """The first ``count`` rows of these batches for each search of each anchor."""
    searches = anchors.low.shape[1]
    floor = anchors.low.copy()  # the least score that still gets into each answer
    slot, score, ids = (np.zeros(0, np.int64) for _ in range(3))
    height = max(1, BLOCK_PAIRS // max(len(anchors.ids), 1))
    for batch in batches:
        vectors = whole_components(batch["embedding"], anchors.vectors.shape[1])
        labels, row_ids = batch["label"].to_numpy(), batch["vec_id"].to_numpy()
        for start in range(0, len(row_ids), height):
            part = slice(start, start + height)
            low, high = anchors.intervals(Codes.of(vectors[part] @ anchors.turn))
            open_ = (labels[part, None] == anchors.labels) == same_label
            open_ &= row_ids[part, None] != anchors.ids
            open_ &= (high >= floor.min(axis=1, initial=2 ** 62)) & (
                low <= anchors.high.max(axis=1, initial=-2 ** 62))
            rows, columns = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
            exact = np.zeros(open_.shape, np.int64)
            exact[np.ix_(rows, columns)] = inner_products(
                vectors[part][rows], anchors.vectors[columns])
            row, anchor = np.nonzero(open_)
            value = exact[row, anchor]
            for search in range(searches):
                fits = (value >= floor[anchor, search]) & (value <= anchors.high[anchor, search])
                slot = np.concatenate([slot, anchor[fits] * searches + search])
                score = np.concatenate([score, value[fits]])
                ids = np.concatenate([ids, row_ids[part][row[fits]]])
            kept = _first(slot, score, ids, count)
            slot, score, ids = slot[kept], score[kept], ids[kept]
            full = np.flatnonzero(np.bincount(slot, minlength=floor.size) == count)
            last = np.searchsorted(slot, full, side="right") - 1
            floor.flat[full] = score[last]
    anchor, search = slot // max(searches, 1), slot % max(searches, 1)
    yield pa.record_batch({
        "anchor": pa.array(anchor, pa.int32()), "place": pa.array(search, pa.int32()),
        "anchor_id": anchors.ids[anchor], "positive_id": anchors.positive_id[anchor, search],
        "positive_score": anchors.positive_score[anchor, search], "id": ids, "score": score})


def _best(rows: DataFrame, anchors: Anchors, count: int, same_label: bool) -> DataFrame:
    """The first ``count`` rows of the whole table for each search, with their ``rank``."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)
    found = rows.mapInArrow(lambda b: _search(b, shared.value, count, same_label), _FOUND)
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         low: int = 30, high: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; other columns are ignored. For each row that
    ``is_anchor`` picks, the ``positives`` best rows of its label are found, and for each of
    those the ``negatives`` best rows of other labels that score from ``low`` to ``high``
    percent of the positive. Equal scores are ranked by id.

    Rows without an id, a label or a vector, or with components that are null or not finite,
    take no part. Vectors of different length are compared over the components that both have.
    Rows that repeat an id count one by one, but never for an anchor of that id, and an anchor
    row that is repeated in full counts once. An empty table gives no rows.

    Each pass over the table answers ``PASS_ANCHORS`` anchors and is written to the checkpoint
    folder; a task returns no more than its own best rows.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    # Each task returns its best rows for every anchor, so a few long tasks are better.
    rows = usable(vectors).coalesce(4 * spark.sparkContext.defaultParallelism)
    chosen = usable(vectors.filter(is_anchor)).distinct()
    passes = 1 + chosen.count() // PASS_ANCHORS
    share = F.pmod(F.xxhash64("vec_id", "label", "embedding"), F.lit(passes))
    found = []
    for number in range(passes):
        anchors = chosen.filter(share == number).orderBy("vec_id", "label", "embedding").toArrow()
        ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        lists = pa.concat_arrays(anchors["embedding"].chunks) if len(ids) else pa.array(
            [], pa.list_(pa.float64()))
        held = whole_components(lists, pc.max(pc.list_value_length(lists)).as_py() or 0)
        any_score, none = np.full((len(ids), 1), 2 ** 62), np.zeros((len(ids), 1), np.int64)
        near = _best(rows, Anchors(ids, labels, held, -any_score, any_score, none, none),
                     positives, same_label=True).select("anchor", "rank", "id", "score").toArrow()
        at = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
        score = near["score"].to_numpy()
        shape = len(ids), positives
        least, most = np.full(shape, 2 ** 62), np.full(shape, -2 ** 62)
        positive_id, positive_score = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        least[at], most[at] = -(-low * score // 100), high * score // 100
        positive_id[at], positive_score[at] = near["id"].to_numpy(), score
        found.append(_best(
            rows, Anchors(ids, labels, held, least, most, positive_id, positive_score),
            negatives, same_label=False).select(
                "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                "positive_score", F.col("score").alias("negative_score")).checkpoint())
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
