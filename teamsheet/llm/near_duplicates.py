"""Near-duplicate documents by b-bit MinHash.

A document is its set of distinct 5-word shingles; two documents are linked if their sets have a
Jaccard similarity of 0.75 or more. The steps:

1. Every text becomes 512 minima. Bands of five minima give the bucket keys, and the lowest four bits
   of each minimum, packed, give the signature.
2. Documents with equal sets become one class, so copies cost nothing from here on.
3. Pairs come from the buckets. Counting the equal four-bit fields of two signatures, corrected for
   fields that agree by chance, estimates their similarity and drops most pairs.
4. The remaining pairs are confirmed on the full sets of both texts.

A bucket may hold very many near copies, so its pairs are never listed. First each member is held
against one leader per bucket. Then only members that are still in different components meet:
at first the most similar pair for each document, at last all that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamsheet.llm.bloom import bloom_filter, with_possible
from teamsheet.llm.components import connected_components
from teamsheet.llm.tables import written
from teamsheet.llm.words import hashed_words, mixed, slices

SHINGLE_WORDS = 5
PERCENT = 75
MINIMA = 512
BANDS, BAND_ROWS = 40, 5
#: Pairs with an estimate this far below the limit, 3.5 standard errors, are given up.
MARGIN = 0.07
#: Members of a bucket that are compared at a time.
BLOCK = 512

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 32, (MINIMA, 1), np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, (MINIMA, 1), np.uint64).astype(np.uint32)
_PLACES = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_MINIMA = np.stack([_rng.permutation(MINIMA)[:BAND_ROWS] for _ in range(BANDS)])
_BAND_FACTORS = mixed(np.arange(11, 11 + BAND_ROWS, dtype=np.uint64)) | np.uint64(1)

SKETCH = "doc_id long, n_shingles long, set_hash binary, signature binary, bands array<long>"


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    n = min(len(words), SHINGLE_WORDS)
    return np.unique(mixed(sum(words[k : len(words) - n + 1 + k] * _PLACES[k] for k in range(n))))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    x = shingles.astype(np.uint32)
    low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(x), 512):
        low = np.minimum(low, (x[at : at + 512] * _FACTORS + _SHIFTS).min(axis=1))
    return low


def packed(low: np.ndarray) -> np.ndarray:
    """The lowest four bits of every minimum, after mixing, 16 to a 64-bit word."""
    fields = (mixed(low.astype(np.uint64)) & np.uint64(15)).reshape(-1, 16)
    return (fields << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = np.arange(BANDS, dtype=np.uint64)
    for batch in slices(batches, "text"):
        words, bounds = hashed_words(batch.column("text"))
        sizes, hashes, signatures, keys = [], [], [], []
        for start, end in zip(bounds, bounds[1:]):
            shingles = shingle_set(words[start:end])
            sizes.append(len(shingles))
            if not len(shingles):
                hashes.append(None), signatures.append(None), keys.append(None)
                continue
            low = minima(shingles)
            hashes.append(shingles.sum().tobytes() + mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum().tobytes())
            signatures.append(packed(low).tobytes())
            rows = (low[_BAND_MINIMA].astype(np.uint64) * _BAND_FACTORS).sum(axis=1)
            keys.append(mixed(mixed(rows) + bands).view(np.int64))
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()),
             pa.array(signatures, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_hash", "signature", "bands"],
        )


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from packed fields, corrected for the sixteenth that agrees by chance."""
    x = a ^ b
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    unequal = np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(axis=-1, dtype=np.int32)
    return 1 - unequal * (16 / 15 / MINIMA)


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, MINIMA // 16)


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the estimated similarity and drops pairs that are too far apart."""
    for batch in batches:
        found = estimated_similarity(_signatures(batch.column("sa")), _signatures(batch.column("sb")))
        out = pa.record_batch([batch.column("a"), batch.column("b"), pa.array(found)], ["a", "b", "similarity"])
        yield out.filter(pa.array(found >= PERCENT / 100 - MARGIN))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose full shingle sets are similar enough."""
    for batch in slices(batches, "text"):
        sides = [hashed_words(batch.column(c)) for c in ("text", "other_text")]
        keep = []
        for i in range(batch.num_rows):
            x, y = (shingle_set(words[bounds[i] : bounds[i + 1]]) for words, bounds in sides)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(shared > 0 and 100 * shared >= PERCENT * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def confirmed_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that are links. Only texts that a Bloom filter of the pairs' ids lets through are moved."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    wanted = with_possible(texts, "doc_id", bloom_filter(ids, "doc_id"), "_wanted").where("_wanted").drop("_wanted")
    first = pairs.join(wanted.withColumnRenamed("doc_id", "a"), "a")
    both = first.join(wanted.select(F.col("doc_id").alias("b"), F.col("text").alias("other_text")), "b")
    return both.select("a", "b", "text", "other_text").mapInArrow(_confirmed, "a long, b long")


def _leader_pairs(classes: DataFrame, buckets: DataFrame) -> DataFrame:
    """For each class, the most similar of its buckets' leaders."""
    leaders = buckets.groupBy("key").agg(F.min_by("doc_id", F.xxhash64("doc_id", "key")).alias("leader"))
    met = buckets.join(leaders, "key").where("doc_id <> leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
    marks = classes.select("doc_id", "signature")
    compared = met.join(marks.toDF("a", "sa"), "a").join(marks.toDF("b", "sb"), "b").mapInArrow(_promising, "a long, b long, similarity double")
    return compared.groupBy("a").agg(F.max_by("b", "similarity").alias("b"))


class _Block:
    """Up to about BLOCK members of one bucket, as arrays."""

    def __init__(self, members: pa.StructArray) -> None:
        self.ids, self.roots, self.sizes = (members.field(k).to_numpy() for k in ("doc_id", "root", "n_shingles"))
        self.signatures = _signatures(members.field("signature"))
        self.bands = members.field("bands").flatten().to_numpy().reshape(-1, BANDS)


def _across(key: int, x: _Block, y: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in x and y, and similarity, of pairs from different components for which this is the first shared bucket."""
    found = []
    for i in range(len(x.ids)):
        low, high = np.minimum(x.sizes[i], y.sizes), np.maximum(x.sizes[i], y.sizes)
        js = np.flatnonzero((x.roots[i] != y.roots) & (100 * low >= PERCENT * high))
        near = estimated_similarity(x.signatures[i], y.signatures[js])
        close = near >= PERCENT / 100 - MARGIN
        js, near = js[close], near[close]
        shared = x.bands[i] == y.bands[js]
        first = x.bands[i][shared.argmax(axis=1)] == key
        found.append((np.full(first.sum(), i), js[first], near[first]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _meetings(best_only: bool):
    """Compares the two blocks of every row.

    With best_only, each document keeps its most similar partner alone, and documents of the blocks'
    largest component look for none: it is enough that the others look for them.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x, y = (_Block(batch.column(c)[row].values) for c in ("members", "others"))
                i, j, near = _across(batch.column("key")[row].as_py(), x, y)
                if best_only:
                    roots, n = np.unique(np.concatenate([x.roots, y.roots]), return_counts=True)
                    common, order = roots[n.argmax()], np.argsort(-near, kind="stable")
                    i, j, near = i[order], j[order], near[order]
                    firsts = [np.unique(side, return_index=True)[1] for side in (i, j)]
                    keep = np.union1d(firsts[0][x.roots[i[firsts[0]]] != common], firsts[1][y.roots[j[firsts[1]]] != common])
                    i, j, near = i[keep], j[keep], near[keep]
                yield pa.record_batch([pa.array(x.ids[i]), pa.array(y.ids[j]), pa.array(near)], ["a", "b", "similarity"])

    return compare


def _divided_pairs(classes: DataFrame, buckets: DataFrame, roots: DataFrame, best_only: bool) -> DataFrame:
    """Pairs (a, b) that share a bucket, look similar and are in different components.

    Large buckets are cut into blocks, and every two blocks meet in a task of their own.
    """
    placed = buckets.join(roots.toDF("doc_id", "root"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    divided = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).where("low < high")
    block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / BLOCK)).alias("block")
    members = placed.join(divided, "key").select("key", block, "doc_id", "root").join(classes.drop("set_hash"), "doc_id")
    member = F.struct("doc_id", "root", "n_shingles", "signature", "bands")
    blocks = written(members.groupBy("key", "block").agg(F.collect_list(member).alias("members")), "blocks")
    others = blocks.select("key", F.col("block").alias("other_block"), F.col("members").alias("others"))
    met = blocks.join(others, "key").where("block <= other_block").select("key", "members", "others")
    pairs = met.mapInArrow(_meetings(best_only), "a long, b long, similarity double")
    if best_only:
        either = pairs.union(pairs.select("b", "a", "similarity"))
        pairs = either.groupBy("a").agg(F.max_by("b", "similarity").alias("b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links lead to, and kept marks that document. A null,
    empty or blank text has no shingles and is linked with nothing. A null doc_id is its own null
    component and is kept. Rows that repeat a doc_id share its component. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = written(texts.mapInArrow(_sketches, SKETCH), "sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = written(
        usable.groupBy("set_hash").agg(
            F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "signature", "bands"))
        ),
        "classes",
    )
    entries = classes.select("doc_id", F.explode("bands").alias("key"))
    repeated = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    buckets = written(entries.join(repeated, "key"), "buckets")

    copies = usable.join(classes.select("set_hash", F.col("doc_id").alias("b")), "set_hash").select(F.col("doc_id").alias("a"), "b")
    roots = connected_components(confirmed_links(written(_leader_pairs(classes, buckets), "pairs"), texts))
    for best_only in (True, False):
        pairs = written(_divided_pairs(classes, buckets, roots, best_only), "pairs")
        links = confirmed_links(pairs, texts).union(roots.toDF("a", "b"))
        roots = connected_components(links if best_only else links.union(copies))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(roots.toDF("doc_id", "component_id"), "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component and representative of every document of the folder."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
