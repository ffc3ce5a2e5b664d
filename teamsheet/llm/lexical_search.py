"""Ranked lexical search: the best documents for each item by term weights, with buckets of equal length.

A document is a vector with one coordinate for each term of the items that it holds: the term's weight
times its impact, which grows with the term's frequency and shrinks with the document's size. A score is
the inner product with the item's term counts. The vectors are put in order of length and searched in
buckets:

1. A bucket is skipped for an item if even its longest vector can't reach the item's tenth-best score so
   far (Cauchy-Schwarz).
2. Inside, the coordinates of the item's heaviest terms are added up. What the other terms can still add
   is bounded by the lengths of what is left of both vectors.
3. Documents whose bound reaches the tenth-best score are scored exactly, in 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from teamsheet.llm.tables import written
from teamsheet.llm.words import PUNCTUATION, hashed_words, slices

#: Text of items that is searched for at a time.
ITEM_BYTES = 4 << 20
BUCKET_ROWS = 4_096
#: Terms of an item that are added up before documents are given up.
FOCUS = 8

COUNTED = "doc_id long, n long, terms array<int>, counts array<int>"


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int32)))


def _counter(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Terms in each text, and how often it has each term of the sorted vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            words, bounds = hashed_words(batch.column("text"), PUNCTUATION)
            place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[place] == words)
            text = np.searchsorted(bounds, known, "right") - 1
            pairs, counts = np.unique(text * len(vocabulary) + place[known], return_counts=True)
            offsets = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(vocabulary))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), _lists(pairs % len(vocabulary), offsets), _lists(counts, offsets)],
                ["doc_id", "n", "terms", "counts"],
            )

    return count


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row starts (one more entry than rows)."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy().astype(np.int64), offsets - offsets[0]


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of the task that hold each term."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        own = np.bincount(_flat(batch.column("terms"))[0], minlength=len(total))
        own[: len(total)] += total
        total = own
    held = np.flatnonzero(total)
    yield pa.record_batch([pa.array(held.astype(np.int32)), pa.array(total[held])], ["term", "documents"])


class Weights(NamedTuple):
    """What scores depend on besides a document: a weight for each term, and the size of the corpus."""

    terms: np.ndarray
    documents: int
    words: int

    def values(self, n: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Weight times impact of terms that stand ``counts`` times in documents of ``n`` terms."""
        size = 25 + 75 * n * self.documents // self.words
        return self.terms[terms] * (1_000_000_000 * counts // (1_000 * counts + 8 * size))


def _weights(counted: DataFrame, terms: int) -> Weights | None:
    documents, words = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    if not documents:
        return None
    holding = np.zeros(terms, np.int64)
    found = counted.select("terms").mapInArrow(_document_frequencies, "term int, documents long").groupBy("term").agg(F.sum("documents").alias("n")).toArrow()
    holding[found["term"].to_numpy()] = found["n"].to_numpy()
    return Weights(np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64), documents, words)


def _measured(weights: Weights) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds each vector's length. Coordinates and item counts share the weight evenly, so that bounds are tight."""
    root = np.sqrt(np.maximum(weights.terms, 1))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, starts = _flat(batch.column("terms"))
            n = np.repeat(batch.column("n").to_numpy(), np.diff(starts))
            squares = (weights.values(n, terms, _flat(batch.column("counts"))[0]) / root[terms]) ** 2
            sums = np.concatenate(([0.0], np.cumsum(squares)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.sqrt(sums[starts[1:]] - sums[starts[:-1]]))], [*batch.schema.names, "length"])

    return measure


class Item(NamedTuple):
    """An item's terms, the heaviest first, with the coordinates of its own vector."""

    terms: np.ndarray
    repeats: np.ndarray
    roots: np.ndarray
    coordinates: np.ndarray
    length: float
    rest: float

    @classmethod
    def of(cls, words: np.ndarray, weights: Weights) -> Item:
        terms, repeats = np.unique(words, return_counts=True)
        order = np.argsort(-weights.terms[terms] * repeats, kind="stable")
        terms, repeats = terms[order], repeats[order]
        roots = np.sqrt(np.maximum(weights.terms[terms], 1))
        x = repeats * roots
        return cls(terms, repeats, roots, x, float(np.sqrt((x**2).sum())), float(np.sqrt((x[FOCUS:] ** 2).sum())))


class _Bucket:
    """Documents of similar length, by row and by term."""

    def __init__(self, batch: pa.RecordBatch, weights: Weights) -> None:
        self.ids, self.lengths = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
        self.terms, self.starts = _flat(batch.column("terms"))
        row = np.repeat(np.arange(len(self.ids)), np.diff(self.starts))
        self.values = weights.values(batch.column("n").to_numpy()[row], self.terms, _flat(batch.column("counts"))[0])
        order = np.argsort(self.terms, kind="stable")
        self.rows, self.by_term = row[order], self.values[order]
        self.lists = np.searchsorted(self.terms[order], np.arange(len(weights.terms) + 1))

    def bounds(self, item: Item) -> tuple[np.ndarray, np.ndarray]:
        """The least and the most that each document can score."""
        least, squares = np.zeros((2, len(self.ids)))
        for term, coordinate, root in zip(*(x[:FOCUS].tolist() for x in (item.terms, item.coordinates, item.roots))):
            own = slice(self.lists[term], self.lists[term + 1])
            x = self.by_term[own] / root
            least[self.rows[own]] += x * coordinate
            squares[self.rows[own]] += x**2
        return least * (1 - 1e-9), least * (1 + 1e-9) + item.rest * np.sqrt(np.maximum(self.lengths**2 * (1 + 1e-9) - squares, 0))

    def scores(self, rows: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """The exact scores of some documents; ``repeats`` has the item's count of every term."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(sizes)
        places = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - ends + sizes, sizes)
        sums = np.concatenate(([0], np.cumsum(repeats[self.terms[places]] * self.values[places])))
        return sums[ends] - sums[ends - sizes]


def _searcher(item_ids: pa.Array, items: list[Item], weights: Weights, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over measured documents: the k best of a task for every item."""
    lengths = np.array([item.length for item in items])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, ids = np.zeros((2, len(items), k), np.int64)
        repeats = np.zeros(len(weights.terms), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET_ROWS):
                bucket = _Bucket(batch.slice(at, BUCKET_ROWS), weights)
                for i in np.flatnonzero(lengths * bucket.lengths.max() * (1 + 1e-9) >= np.maximum(scores[:, -1], 1)):
                    least, most = bucket.bounds(items[i])
                    need = max(scores[i, -1], 1, np.partition(least, -k)[-k] if len(least) >= k else 0)
                    rows = np.flatnonzero(most >= need)
                    repeats[items[i].terms] = items[i].repeats
                    both, names = np.append(scores[i], bucket.scores(rows, repeats)), np.append(ids[i], bucket.ids[rows])
                    repeats[items[i].terms] = 0
                    top = np.lexsort((names, -both))[:k]
                    scores[i], ids[i] = both[top], names[top]
        i, place = np.nonzero(scores)
        yield pa.record_batch([item_ids.take(pa.array(i)), pa.array(ids[i, place]), pa.array(scores[i, place])], ["item_id", "doc_id", "score"])

    return search


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score) of the k best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Terms are runs of letters and digits, with everything outside ASCII taken as a letter and A-Z as lower
    case. A term that stands in d of N documents weighs floor(1000 ln((2N + 2) / (2d + 1))); texts without
    terms don't count. Its impact in a document saturates with the number of times it stands there, and later
    in documents that are longer than the mean. Only scores above 0 are returned, equal ones by doc_id.

    Texts that are null or have no terms find nothing and are never found. Item rows that share an id, null
    included, are one item with the terms of all their different texts. Documents without an id count in the
    statistics but are not returned; rows that repeat a doc_id are found one by one. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    queries = written(items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set(F.col("text").cast("string"))), " ").alias("text")), "items")
    rounds = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    found = StructType([items.schema["item_id"], StructField("doc_id", LongType()), StructField("score", LongType())])
    results = []
    for turn in range(rounds):
        part = queries.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn).toArrow().combine_chunks()
        words, bounds = hashed_words(part["text"].combine_chunks(), PUNCTUATION)
        vocabulary, words = np.unique(words, return_inverse=True)
        if not len(vocabulary):
            continue
        counted = written(texts.mapInArrow(_counter(vocabulary), COUNTED), "term-counts")
        weights = _weights(counted, len(vocabulary))
        if weights is None:
            continue
        search = _searcher(part["item_id"].combine_chunks(), [Item.of(words[a:b], weights) for a, b in zip(bounds, bounds[1:])], weights, k)
        holding = counted.where((F.size("terms") > 0) & F.col("doc_id").isNotNull())
        measured = holding.mapInArrow(_measured(weights), f"{COUNTED}, length double")
        ordered = measured.repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"))
        results.append(ordered.mapInArrow(search, found))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, results, spark.createDataFrame([], found)).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of the folder that fit each benchmark item best."""
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return ranked_documents(docs, items)
