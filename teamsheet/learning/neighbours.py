"""Nearest neighbours among minority-class rows, and SMOTE oversampling built on them.

Exact k-nearest-neighbour search without comparing all pairs:

1. Identical feature vectors are merged (each keeps its copies' names), so a
   vector repeated many times is searched once.
2. Space is halved at medians until a block holds about ``BLOCK_ROWS`` vectors.
   Every vector first finds its nearest neighbours within its own block.
3. The k-th distance found there bounds the search: only blocks that lie within
   it can hold a nearer vector, and the vector is sent to those alone.
4. With ``approximation = 2`` blocks farther than half of that bound are left
   out; every neighbour then lies within twice the exact k-th distance.

A block is searched in one task, whatever the number of vectors, and only
vectors, never pairs, are shuffled to it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teamsheet.functions.constants import SELECTION_FEATURES
from teamsheet.functions.hashing import key_hash, uniform
from teamsheet.learning.sampling import class_counts, minority_label, shuffle_rank

#: Vectors per block aimed at, and vectors per block that are drawn to place the cuts. Cuts only balance the work.
BLOCK_ROWS = 4096
DRAWN_ROWS = 32


class TooFewMinorityRows(ValueError):
    """Oversampling needs at least two minority rows."""


def _vec(features: list[str]) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass
class Blocks:
    """Cuts of space into 2 ** depth blocks. The parts of cut ``i`` are cut by ``2 i + 1`` (low) and ``2 i + 2`` (high)."""

    depth: int
    feature: np.ndarray
    threshold: np.ndarray

    @classmethod
    def cut(cls, drawn: np.ndarray, depth: int) -> Blocks:
        """Cuts every part at the median of its most spread feature."""
        feature, threshold = np.zeros(2**depth - 1, int), np.full(2**depth - 1, np.inf)
        parts = [drawn]
        for i in range(len(feature)):
            part = parts[i]
            if len(part) > 1:
                feature[i] = part.var(axis=0).argmax()
                values = np.unique(part[:, feature[i]])
                threshold[i] = min(np.median(part[:, feature[i]]), values[max(0, len(values) - 2)])
            low = part[:, feature[i]] <= threshold[i]
            parts += [part[low], part[~low]]
            parts[i] = None
        return cls(depth, feature, threshold)

    def of(self, x: np.ndarray) -> np.ndarray:
        at = np.zeros(len(x), int)
        for _ in range(self.depth):
            at = 2 * at + 1 + (x[np.arange(len(x)), self.feature[at]] > self.threshold[at])
        return at - len(self.feature)

    def within(self, x: np.ndarray, radius: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each block with the rows of ``x`` that it is near enough to. ``low`` and ``high`` bound every part's vectors."""
        parts = [(0, np.arange(len(x)))]
        while parts:
            i, rows = parts.pop()
            gap = np.maximum(np.maximum(low[i] - x[rows], x[rows] - high[i]), 0)
            rows = rows[np.sqrt((gap**2).sum(axis=1)) <= radius[rows] * (1 + 1e-9)]
            if len(rows) and i >= len(self.feature):
                yield i - len(self.feature), rows
            elif len(rows):
                parts += [(2 * i + 1, rows), (2 * i + 2, rows)]


def nearest(x: np.ndarray, ids: np.ndarray, y: np.ndarray, y_ids: np.ndarray, k: int, radius: np.ndarray | None = None):
    """Up to k nearest rows of ``y`` for each row of ``x``, none with its own id: (row of x, id, distance), nearest first.

    Ties go to the smaller id. With a ``radius``, rows of ``y`` beyond it may be left out. Products of matrices
    choose the candidates, with room for their rounding; the distances themselves are exact differences.
    """
    found = []
    y_squares = (y**2).sum(axis=1)
    for start in range(0, len(x), 256):
        part = x[start : start + 256]
        squares = (part**2).sum(axis=1)
        rough = squares[:, None] + y_squares - 2 * part @ y.T
        last = min(k, len(y) - 1)
        limit = np.partition(rough, last, axis=1)[:, last] if radius is None else radius[start : start + 256] ** 2
        row, other = np.nonzero(rough <= (limit + 1e-9 * (squares + y_squares.max()))[:, None])
        apart = ids[start + row] != y_ids[other]
        row, other = row[apart], other[apart]
        distance = np.zeros(len(row))
        for f in range(x.shape[1]):
            distance += (part[row, f] - y[other, f]) ** 2
        distance = np.sqrt(distance)
        order = np.lexsort((y_ids[other], distance, row))
        row, other, distance = row[order], other[order], distance[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((start + row[kept], y_ids[other[kept]], distance[kept]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _search_own(k: int, width: int) -> Callable[[pa.Table], pa.Table]:
    """For the vectors of one block: those that need neighbours, with the nearest ones of the block."""

    def search(block: pa.Table) -> pa.Table:
        x, ids = _matrix(block["vec"], width), block["vid"].to_numpy()
        asking = np.flatnonzero(block["needed"].to_numpy() > 0)
        if not len(asking):
            return pa.table({"block": pa.array([], pa.int32()), "vid": pa.array([], pa.int64()), "vec": pa.array([], pa.list_(pa.float64())),
                             "needed": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "distances": pa.array([], pa.list_(pa.float64()))})
        row, other, distance = nearest(x[asking], ids[asking], x, ids, k)
        ends = pa.array(np.searchsorted(row, np.arange(len(asking) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (other, distance)]
        return block.select(["block", "vid", "vec", "needed"]).take(asking).append_column("ids", lists[0]).append_column("distances", lists[1])

    return search


def _send(blocks: Blocks, low: np.ndarray, high: np.ndarray, approximation: float):
    """For ``mapInArrow``: every vector once for each other block that may hold nearer ones."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vec"), low.shape[1])
            own, radius = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "radius"))
            for block, rows in blocks.within(x, radius / approximation, low, high):
                rows = rows[own[rows] != block]
                if len(rows):
                    sent = batch.select(["vid", "vec", "radius"]).take(pa.array(rows))
                    yield pa.record_batch([pa.array(np.full(len(rows), block, np.int32)), *sent.columns], ["block", "vid", "vec", "radius"])

    return send


def _search_other(k: int, width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For the vectors sent to a block, and the block's own: the nearest ones within each sent vector's radius."""

    def search(sent: pa.Table, block: pa.Table) -> pa.Table:
        ids, row, other, distance = sent["vid"].to_numpy(), np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        if len(sent) and len(block):
            x, y = (_matrix(t["vec"], width) for t in (sent, block))
            row, other, distance = nearest(x, ids, y, block["vid"].to_numpy(), k, sent["radius"].to_numpy())
        return pa.table({"vid": pa.array(ids[row], pa.int64()), "nb_vid": pa.array(other, pa.int64()), "distance": pa.array(distance)})

    return search


def distinct_vector_neighbours(vectors: DataFrame, k: int, n_features: int, approximation: float = 1.0) -> DataFrame:
    """Top-k other distinct vectors per vector.

    ``vectors``: columns ``vid`` (unique id), ``vec`` (array<double>) and
    ``needed`` (how many other distinct vectors this one must find, <= k).
    Returns (vid, nb_vid, distance, nb_rank) for nb_rank 1..needed.
    """
    spark = vectors.sparkSession
    n = vectors.count()
    depth = max(0, math.ceil(math.log2(max(1, n) / BLOCK_ROWS)))
    drawn = vectors.select("vec").sample(min(1.0, DRAWN_ROWS * 2**depth / n), seed=1).toArrow() if depth else None
    blocks = Blocks.cut(_matrix(drawn["vec"], n_features) if depth else np.zeros((0, n_features)), depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = pa.array(blocks.of(_matrix(batch.column("vec"), n_features)), pa.int32())
            yield pa.record_batch([block, *batch.columns], ["block", *batch.schema.names])

    # The number of tasks is given, as their work is far larger than their data suggests.
    tasks = min(2**depth, max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    placed = vectors.select("vid", "vec", F.col("needed").cast("bigint").alias("needed")).mapInArrow(place, "block int, vid bigint, vec array<double>, needed bigint")
    placed = placed.repartition(tasks, "block").checkpoint(eager=True)
    own = placed.repartition(tasks, "block").groupBy("block").applyInArrow(
        _search_own(k, n_features), "block int, vid bigint, vec array<double>, needed bigint, ids array<bigint>, distances array<double>"
    ).checkpoint(eager=True)
    found = own.select("vid", F.explode(F.arrays_zip("ids", "distances")).alias("_f")).select("vid", F.col("_f.ids").alias("nb_vid"), F.col("_f.distances").alias("distance"))
    if depth:
        ends = [f(F.col("vec")[i]).alias(f"{f.__name__}{i}") for f in (F.min, F.max) for i in range(n_features)]
        inner = len(blocks.feature)
        low, high = np.full((2 * inner + 1, n_features), np.inf), np.full((2 * inner + 1, n_features), -np.inf)
        for r in placed.groupBy("block").agg(*ends).collect():
            low[inner + r[0]], high[inner + r[0]] = r[1 : n_features + 1], r[n_features + 1 :]
        for i in reversed(range(inner)):
            low[i], high[i] = np.minimum(low[2 * i + 1], low[2 * i + 2]), np.maximum(high[2 * i + 1], high[2 * i + 2])
        radius = F.coalesce(F.get("distances", F.col("needed").cast("int") - 1), F.lit(math.inf))
        sent = own.select("block", "vid", "vec", radius.alias("radius")).mapInArrow(_send(blocks, low, high, approximation), "block int, vid bigint, vec array<double>, radius double")
        others = sent.repartition(tasks, "block").groupBy("block").cogroup(placed.repartition(tasks, "block").groupBy("block"))
        found = found.unionByName(others.applyInArrow(_search_other(k, n_features), "vid bigint, nb_vid bigint, distance double"))
    nearest_first = Window.partitionBy("vid").orderBy("distance", "nb_vid")
    ranked = found.withColumn("nb_rank", F.row_number().over(nearest_first).cast("bigint")).where(F.col("nb_rank") <= k)
    return ranked.join(vectors.select("vid", "needed"), "vid").where(F.col("nb_rank") <= F.col("needed")).drop("needed").checkpoint(eager=True)


def minority_neighbours(
    rows: DataFrame, k_max: int = 5, features: list[str] = SELECTION_FEATURES, approximation: float = 1.0
) -> tuple[DataFrame, float, int]:
    """k nearest other minority rows of every minority row (Euclidean, unscaled).

    ``rows`` holds ``name``, the features and ``label``. Returns
    (neighbours, minority label, k) where neighbours has one row per minority
    row id ``rid`` and rank: rid, name, vec, neighbour_rank, neighbour_name,
    neighbour_vec, distance. A repeated row is a distinct neighbour at 0.
    """
    minority, m, _ = minority_label(class_counts(rows))
    k = max(0, min(k_max, m - 1))
    mrows = rows.where(F.col("label") == F.lit(minority)).withColumn("vec", _vec(features))
    # rid: a reproducible unique id per minority row.
    mrows = shuffle_rank(mrows.select("name", "vec"), "minority_rows").withColumnRenamed("shuffle_rank", "rid").drop(
        "copy_no"
    )
    # Members of each distinct vector: only the first k + 1 (by row id) can ever be listed as
    # neighbours, so a group limit picks them without gathering a whole vector group.
    w_members = Window.partitionBy("vec").orderBy("rid")
    first = mrows.withColumn("member_no", F.row_number().over(w_members).cast("bigint")).where(
        F.col("member_no") <= k + 1
    )
    mrows = mrows.join(first.select("rid", "member_no"), "rid", "left").withColumn(
        "member_no", F.coalesce(F.col("member_no"), F.lit(k + 2).cast("bigint"))
    )
    weights = mrows.groupBy("vec").agg(F.count(F.lit(1)).alias("weight"))
    # vid: the smallest row id among a vector's members, unique per distinct vector.
    vectors = (
        first.groupBy("vec")
        .agg(F.sort_array(F.collect_list(F.struct("member_no", "name"))).alias("_m"), F.min("rid").alias("vid"))
        .join(weights, "vec", "inner")
    )
    vectors = vectors.withColumn("needed", F.greatest(F.lit(k) - (F.col("weight") - 1), F.lit(0)).cast("bigint"))
    vectors = vectors.checkpoint(eager=True)
    nb = distinct_vector_neighbours(vectors.select("vid", "vec", "needed"), k, len(features), approximation)
    nb = nb.join(vectors.select(F.col("vid").alias("nb_vid"), F.col("vec").alias("nb_vec"),
                                F.col("_m").alias("nb_members")), "nb_vid", "inner")
    others = nb.groupBy("vid").agg(
        F.sort_array(F.collect_list(F.struct("nb_rank", "distance", "nb_vec", "nb_members"))).alias("_nbs")
    )
    per_vec = vectors.join(others, "vid", "left")
    # Candidate list of one row: its vector's other members at distance 0, then other vectors' members.
    own = F.transform(
        F.filter("_m", lambda x: x["member_no"] != F.col("member_no")),
        lambda x: F.struct(x["name"].alias("neighbour_name"), F.col("vec").alias("neighbour_vec"),
                           F.lit(0.0).alias("distance")),
    )
    rest = F.flatten(
        F.transform(
            F.coalesce(F.col("_nbs"), F.array().cast("array<struct<nb_rank:bigint,distance:double,nb_vec:array<double>,nb_members:array<struct<member_no:bigint,name:string>>>>")),
            lambda n: F.transform(
                n["nb_members"],
                lambda x: F.struct(x["name"].alias("neighbour_name"), n["nb_vec"].alias("neighbour_vec"),
                                   n["distance"].alias("distance")),
            ),
        )
    )
    lists = mrows.join(per_vec.select("vec", "_m", "_nbs"), "vec", "inner").withColumn(
        "_list", F.slice(F.concat(own, rest), 1, max(k, 1))
    )
    out = lists.select("rid", "name", "vec", F.posexplode("_list").alias("_pos", "nb")).where(F.lit(k) > 0)
    out = out.select(
        "rid",
        "name",
        "vec",
        (F.col("_pos") + 1).cast("bigint").alias("neighbour_rank"),
        F.col("nb.neighbour_name").alias("neighbour_name"),
        F.col("nb.neighbour_vec").alias("neighbour_vec"),
        F.col("nb.distance").alias("distance"),
    )
    return out, minority, k


def oversample_minority(
    rows: DataFrame,
    k_max: int = 5,
    features: list[str] = SELECTION_FEATURES,
    approximation: float = 1.0,
    salt: str = "smote",
) -> DataFrame:
    """SMOTE: add synthetic minority rows x + u(y - x) until both classes are the same size.

    The deficit is spread evenly over minority rows (row i of a reproducible
    shuffle gets one extra when the deficit does not divide evenly); each
    synthetic row draws one of its row's k neighbours and ``u`` in [0, 1) by
    hashing (row id, draw number).
    """
    minority, m, majority_n = minority_label(class_counts(rows))
    if m < 2:
        raise TooFewMinorityRows(f"need at least 2 minority rows, found {m}")
    originals = rows.select("name", *[F.col(f).cast("double").alias(f) for f in features], "label",
                            F.lit(False).alias("is_synthetic"))
    deficit = majority_n - m
    if deficit <= 0:
        return originals
    nb, _, k = minority_neighbours(rows, k_max, features, approximation)
    base, extra = divmod(deficit, m)
    per_row = nb.groupBy("rid", "name", "vec").agg(
        F.sort_array(F.collect_list(F.struct("neighbour_rank", "neighbour_vec"))).alias("_nbs")
    ).withColumn("_quota", F.lit(base) + F.when(F.col("rid") <= extra, 1).otherwise(0))
    draws = per_row.where(F.col("_quota") > 0).withColumn("_j", F.explode(F.sequence(F.lit(1), F.col("_quota"))))
    pick = (key_hash(f"{salt}_pick", "rid", "_j") % F.lit(k) + F.lit(1)).cast("int")
    u = uniform(f"{salt}_u", "rid", "_j")
    draws = draws.withColumn("_y", F.element_at("_nbs", pick)["neighbour_vec"]).withColumn("_u", u)
    synth = draws.withColumn(
        "_s", F.zip_with("vec", "_y", lambda a, b: a + F.col("_u") * (b - a))
    ).select(
        "name",
        *[F.element_at("_s", i + 1).alias(f) for i, f in enumerate(features)],
        F.lit(minority).alias("label"),
        F.lit(True).alias("is_synthetic"),
    )
    return originals.unionByName(synth)
