"""Hard negatives by largest inner product, found with length buckets and sorted coordinate lists.

Vectors are turned into whole numbers, so that every score is exact and ties are real. They are stored
in order of length, and consecutive rows form a bucket. For an anchor and the least score of use:

1. A bucket whose longest vector can't reach that score is skipped (Cauchy-Schwarz).
2. The score also bounds the angle between anchor and vector, and so the range in which each coordinate
   of the vector lies. The bucket keeps every coordinate sorted, and the ranges of the anchor's largest
   coordinates leave the candidates that lie in all of them.
3. Candidates are scored exactly, which raises the least score of use for the buckets to come.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from teamsheet.llm.tables import written

BUCKET_ROWS = 2_048
#: Coordinates of the anchor that narrow down a bucket.
FOCUS = 3
#: Anchors that are held against the vectors at a time.
ANCHOR_ROWS = 32_768
#: Below this squared length all scores, and all sums on the way to them, are exact in double precision.
MOST_SQUARED = 2.0**53

NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector, squared) of the usable ``rows``, with scale * component rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    whole = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return whole.withColumn("squared", squared).where(F.col("squared") < MOST_SQUARED)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


class _Bucket:
    """Vectors of similar length with a sorted list of every coordinate of their unit vectors."""

    def __init__(self, batch: pa.RecordBatch, dimensions: int) -> None:
        self.ids, self.labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
        self.vectors = _matrix(batch.column("vector"), dimensions)
        lengths = np.sqrt(batch.column("squared").to_numpy())
        self.shortest, self.longest = lengths.min(), lengths.max()
        self.unit = self.vectors / np.maximum(lengths, 1e-9)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.lists = np.take_along_axis(self.unit, self.order, axis=0)

    def places(self, focus: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ranges low to high begin and end in the lists of the coordinates ``focus``."""
        begin, end = np.empty(focus.shape, int), np.empty(focus.shape, int)
        for f in np.unique(focus):
            own = focus == f
            begin[own] = np.searchsorted(self.lists[:, f], low[own], "left")
            end[own] = np.searchsorted(self.lists[:, f], high[own], "right")
        return begin, end

    def within(self, focus: np.ndarray, low: np.ndarray, high: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The vectors that lie in all ranges, from the shortest list on."""
        first = np.argmin(end - begin)
        found = self.order[begin[first] : end[first], focus[first]]
        for i in range(len(focus)):
            if i != first and end[i] - begin[i] < len(self.ids):
                x = self.unit[found, focus[i]]
                found = found[(x >= low[i]) & (x <= high[i])]
        return found


def feasible_range(coordinate: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The range of a coordinate in unit vectors that have at least this cosine with a unit vector, given its coordinate."""
    own, reach = np.arccos(np.clip(coordinate, -1, 1)), np.arccos(np.clip(cosine - 1e-9, -1, 1))
    return np.cos(np.minimum(np.pi, own + reach)) - 1e-7, np.cos(np.maximum(0, own - reach)) + 1e-7


class Anchors:
    """Anchors with one or more score windows each, low to high (anchors x windows)."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        self.ids, self.labels, self.vectors, self.low, self.high = ids, labels, vectors, low, high
        self.lengths = np.sqrt((vectors**2).sum(axis=1))
        unit = vectors / np.maximum(self.lengths, 1e-9)[:, None]
        self.focus = np.argsort(-np.abs(unit), axis=1, kind="stable")[:, :FOCUS]
        self.coordinates = np.take_along_axis(unit, self.focus, axis=1)


def best_in_windows(anchors: Anchors, same_label: bool, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over stored vectors: the k best of a task in every window of every anchor."""
    shape = (*anchors.low.shape, k)
    lengths = np.maximum(anchors.lengths, 1e-9)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, ids = np.full(shape, -np.inf), np.zeros(shape, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET_ROWS):
                bucket = _Bucket(batch.slice(at, BUCKET_ROWS), anchors.vectors.shape[1])
                need = np.where(anchors.low <= anchors.high, np.maximum(anchors.low, scores[:, :, -1]), np.inf)
                least = need.min(axis=1)
                reached = np.flatnonzero(least <= lengths * bucket.longest * (1 + 1e-9))
                cosine = least[reached] / lengths[reached] / np.maximum(np.where(least[reached] > 0, bucket.longest, bucket.shortest), 1e-9)
                focus = anchors.focus[reached]
                ranges = feasible_range(anchors.coordinates[reached], cosine[:, None])
                places = bucket.places(focus, *ranges)
                for i, a in enumerate(reached):
                    found = bucket.within(focus[i], *(x[i] for x in (*ranges, *places)))
                    found = found[((bucket.labels[found] == anchors.labels[a]) == same_label) & (bucket.ids[found] != anchors.ids[a])]
                    exact = bucket.vectors[found] @ anchors.vectors[a]
                    for w in range(shape[1]):
                        fits = np.flatnonzero((exact >= need[a, w]) & (exact <= anchors.high[a, w]))
                        if len(fits):
                            both, names = np.append(scores[a, w], exact[fits]), np.append(ids[a, w], bucket.ids[found[fits]])
                            top = np.lexsort((names, -both))[:k]
                            scores[a, w], ids[a, w] = both[top], names[top]
        a, w, place = np.nonzero(scores > -np.inf)
        yield pa.record_batch(
            [pa.array(anchors.ids[a]), pa.array(w.astype(np.int32)), pa.array(ids[a, w, place]), pa.array(scores[a, w, place].astype(np.int64))],
            ["anchor_id", "window", "vec_id", "score"],
        )

    return search


def _found(index: DataFrame, anchors: Anchors, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, window, rank, vec_id, score) of the k best over all tasks."""
    own = index.mapInArrow(best_in_windows(anchors, same_label, k), "anchor_id long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("anchor_id", "window", "rank", "vec_id", "score")


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, scale: int = 256, least_percent: int = 80, most_percent: int = 100
) -> DataFrame:
    """The nearest wrong answers for training pairs, from ``rows`` (vec_id, embedding, label).

    Every row that ``is_anchor`` holds for is paired with the ``positives`` rows of its label that have the
    largest inner product with it. For each pair, the ``negatives`` best rows of other labels follow whose
    score lies between least_percent and most_percent of the positive's: near enough to be hard, and not
    above the positive, where an unmarked positive is likely. Equal scores are ordered by vec_id. All scores
    are those of the whole-number vectors, scale * component rounded down.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score, without rows for
    pairs that have no such negative. Rows take no part if vec_id, label or vector is null, if the vector is
    empty or has a component that is null or not finite, if it has another number of dimensions than most, or
    if its squared length reaches 2**53. Repeated rows are found one by one, but never for an anchor with their
    own vec_id; of anchors that share a vec_id, the one with the smallest label and vector counts. Other columns
    are ignored.
    """
    spark = rows.sparkSession
    empty = spark.createDataFrame([], NEGATIVES)
    whole = whole_vectors(rows, scale)
    common = whole.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if common is None:
        return empty
    dimensions = common.d
    ordered = whole.where(F.size("vector") == dimensions).repartitionByRange(F.desc("squared"), "vec_id")
    index = written(ordered.sortWithinPartitions(F.desc("squared"), "vec_id"), "vectors")
    chosen = index.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.*")
    rounds = -(-chosen.count() // ANCHOR_ROWS)
    found = []
    for turn in range(rounds):
        part = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == turn).toArrow().combine_chunks()
        if not part.num_rows:
            continue
        ids, labels = (part[c].to_numpy() for c in ("vec_id", "label"))
        vectors = _matrix(part["vector"].combine_chunks(), dimensions)
        anything = np.full((len(ids), 1), np.inf)
        pairs = written(_found(index, Anchors(ids, labels, vectors, -anything, anything), True, positives), "positives")
        best = pairs.toArrow()
        low, high = np.full((2, len(ids), positives), np.inf)
        high[:] = -np.inf
        order = np.argsort(ids)
        place = order[np.searchsorted(ids, best["anchor_id"].to_numpy(), sorter=order)], best["rank"].to_numpy() - 1
        score = best["score"].to_numpy()
        low[place], high[place] = -(-score * least_percent // 100), score * most_percent // 100
        hard = _found(index, Anchors(ids, labels, vectors, low, high), False, negatives)
        pairs = pairs.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        found.append(
            written(
                hard.join(pairs, ["anchor_id", "window"]).select(
                    "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
                ),
                "negatives",
            )
        )
    return reduce(DataFrame.union, found, empty)
