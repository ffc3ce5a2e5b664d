"""Boosted trees in which every tree has its own draw of rows and of features.

MLlib's boosting draws features anew at each split, so a tree can use all of them. Here each round draws the
rows and the features first and then grows one regression tree on what the trees before it leave unexplained.
The rows stay in memory as blocks of binned features. A level of a tree costs one short job, which adds up the
residuals by node, feature and bin. A grown tree becomes a SQL expression, so scoring is a plain projection.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rounds after which the rows' sums so far are stored, so that no job walks more trees than that.
STORED_EVERY = 10
#: Most rows in a block.
BLOCK_ROWS = 50_000
#: Least gain of a split, as a share of the node's squared residuals. Below it lie rounding errors.
LEAST_GAIN = 1e-9


class Block(NamedTuple):
    """Some rows of one partition: the bin of every feature, the label and the log odds so far."""

    number: tuple[int, int]
    bins: np.ndarray
    label: np.ndarray
    margin: np.ndarray


class Nodes(NamedTuple):
    """A tree whose node i has the children 2i+1 and 2i+2. Rows up to the bin ``cut`` go to the first; a leaf has the feature -1."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def reached(self, bins: np.ndarray) -> np.ndarray:
        """The leaf that each row ends in."""
        at, rows = np.zeros(len(bins), int), np.arange(len(bins))
        for _ in range(int(math.log2(len(self.feature)))):
            feature = self.feature[at]
            at = np.where(feature < 0, at, 2 * at + 1 + (bins[rows, feature] > self.cut[at]))
        return at


@dataclass
class DrawnTree:
    """The features a tree was allowed to use, and its value as SQL over the array ``x``."""

    features: list[int]
    value: str


def _value(nodes: Nodes, cuts: list[np.ndarray], at: int = 0) -> str:
    """A node as SQL."""
    feature = int(nodes.feature[at])
    if feature < 0:
        return f"{float(nodes.value[at])!r}D"
    low, high = (_value(nodes, cuts, 2 * at + side) for side in (1, 2))
    return f"CASE WHEN x[{feature}] <= {float(cuts[feature][nodes.cut[at]])!r}D THEN {low} ELSE {high} END"


def _advanced(block: Block, trees: list[Nodes], rate: float) -> Block:
    """The block with the trees added to its log odds."""
    return block._replace(margin=block.margin + rate * sum(tree.value[tree.reached(block.bins)] for tree in trees))


@dataclass
class DrawnTreesModel:
    """Log odds of label 1: ``start`` plus ``rate`` times the sum of all trees."""

    start: float
    rate: float
    trees: list[DrawnTree]

    def log_odds(self) -> Column:
        total = F.lit(0.0)
        for tree in self.trees:
            total = total + F.expr(tree.value)
        return self.start + self.rate * total

    def transform(self, rows: DataFrame) -> DataFrame:
        """Adds ``probability`` (a vector of both classes) and ``prediction`` to rows with a vector ``features``."""
        scored = rows.withColumn("x", vector_to_array("features")).withColumn("x", 1 / (1 + F.exp(-self.log_odds())))
        both = array_to_vector(F.array(1 - F.col("x"), F.col("x")))
        return scored.withColumn("probability", both).withColumn("prediction", (F.col("x") > 0.5).cast("double")).drop("x")

    def save(self, path: str) -> None:
        """Writes the model as one line of JSON."""
        text = json.dumps({"start": self.start, "rate": self.rate, "trees": [[t.features, t.value] for t in self.trees]})
        SparkSession.getActiveSession().createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(path: str) -> DrawnTreesModel:
        found = json.loads(SparkSession.getActiveSession().read.text(path).first()[0])
        return DrawnTreesModel(found["start"], found["rate"], [DrawnTree(*t) for t in found["trees"]])


@dataclass
class DrawnTrees:
    """Settings of a model: ``row_share`` and ``feature_share`` are drawn for every tree."""

    rounds: int = 100
    max_depth: int = 3
    rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    max_bins: int = 32
    seed: int = 42

    def fit(self, design: DataFrame) -> DrawnTreesModel:
        """Fits to rows of ``label`` (0 or 1) and a vector ``features``. Draws repeat as long as the rows' layout does."""
        rows = design.select("label", vector_to_array("features").alias("x"))
        share, width = rows.agg(F.avg("label"), F.first(F.size("x"))).first()
        share = min(max(share, 1e-6), 1 - 1e-6)
        model = DrawnTreesModel(math.log(share / (1 - share)), self.rate, [])
        rows = rows.select(F.col("label").cast("double"), *[F.col("x")[i].alias(f"x{i}") for i in range(width)])
        steps = [i / self.max_bins for i in range(1, self.max_bins)]
        cuts = [np.unique(found) for found in rows.approxQuantile(rows.columns[1:], steps, 0.001)]

        def blocks(partition: int, found: Iterator[tuple]) -> Iterator[Block]:
            for i, part in enumerate(iter(lambda: list(islice(found, BLOCK_ROWS)), [])):
                values = np.array(part, float)
                bins = np.column_stack([np.searchsorted(c, values[:, f + 1]) for f, c in enumerate(cuts)])
                yield Block((partition, i), bins.astype(np.int16), values[:, 0], np.full(len(part), model.start))

        stored = rows.rdd.mapPartitionsWithIndex(blocks).persist(StorageLevel.MEMORY_AND_DISK)
        held, waiting = [stored], []
        rng = np.random.default_rng(self.seed)
        for turn in range(self.rounds):
            features = sorted(rng.permutation(width)[: max(1, math.floor(self.feature_share * width))].tolist())
            waiting.append(self._grown(stored, turn, features, waiting))
            model.trees.append(DrawnTree(features, _value(waiting[-1], cuts)))
            for old in held[:-1]:
                old.unpersist()
            held = held[-1:]
            if len(waiting) == STORED_EVERY:
                stored = stored.map(lambda block, trees=waiting: _advanced(block, trees, self.rate))
                held.append(stored.persist(StorageLevel.MEMORY_AND_DISK))
                waiting = []
        for old in held:
            old.unpersist()
        return model

    def _grown(self, stored: RDD, turn: int, features: list[int], waiting: list[Nodes]) -> Nodes:
        """A tree on this turn's draw of rows, grown level by level; ``waiting`` are the trees not yet in the stored log odds."""
        size = 2 ** (self.max_depth + 1) - 1
        nodes = Nodes(np.full(size, -1), np.zeros(size, int), np.zeros(size))
        for level in range(self.max_depth):
            first, shape = 2**level - 1, (2**level, len(features), self.max_bins)

            def sums(block: Block) -> np.ndarray:
                """Rows, residuals and squared residuals of the block by node of this level, feature and bin."""
                drawn = np.random.default_rng([self.seed, turn, *block.number]).random(len(block.label)) < self.row_share
                part = block._replace(bins=block.bins[drawn], label=block.label[drawn], margin=block.margin[drawn])
                residual = part.label - 1 / (1 + np.exp(-_advanced(part, waiting, self.rate).margin))
                at = nodes.reached(part.bins) - first
                here = at >= 0
                group = (at[here, None] * shape[1] + np.arange(shape[1])) * shape[2] + part.bins[here][:, features]
                residual = np.repeat(residual[here], shape[1])
                weights = (None, residual, residual**2)
                return np.stack([np.bincount(group.ravel(), w, math.prod(shape)).reshape(shape) for w in weights])

            if not self._split(nodes, first, features, stored.map(sums).reduce(np.add)):
                break
        return nodes

    @staticmethod
    def _split(nodes: Nodes, first: int, features: list[int], sums: np.ndarray) -> bool:
        """Splits the nodes of a level where the residuals' variance falls most. False if none can be split.

        A leaf's mean residual is scaled by 4, the least step that Newton's method would take.
        """
        low = sums[:2].cumsum(axis=-1)
        whole = low[..., -1:]
        high = whole - low
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = low[1] ** 2 / low[0] + high[1] ** 2 / high[0] - whole[1] ** 2 / whole[0]
            means = 4 * np.stack([low[1] / low[0], high[1] / high[0]])
            if first == 0:
                nodes.value[0] = np.nan_to_num(4 * whole[1, 0, 0, 0] / whole[0, 0, 0, 0])
        gain = np.where((low[0] > 0) & (high[0] > 0), gain, 0.0)
        split = False
        for node in range(len(gain)):
            feature, cut = np.unravel_index(gain[node].argmax(), gain[node].shape)
            if gain[node, feature, cut] > LEAST_GAIN * sums[2, node, 0].sum():
                at, split = first + node, True
                nodes.feature[at], nodes.cut[at] = features[feature], cut
                nodes.value[2 * at + 1 : 2 * at + 3] = means[:, node, feature, cut]
        return split
