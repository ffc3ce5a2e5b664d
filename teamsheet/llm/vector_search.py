"""Nearest neighbours by randomly rotated one-bit codes, with exact distances at the end.

Each vector is centred, scaled to length one and rotated at random. Its code is the sign of every
coordinate. The inner product of a query with those signs, divided by a stored correction scalar,
estimates the query's inner product with the vector without bias, and the scalar also bounds the
error. Only vectors whose distance could be among the best, given that bound, are measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from teamsheet.llm.tables import written

#: Standard errors of the estimate that the bound allows for.
ERROR_BOUND = 3.0
#: Rows from which the centre is taken.
MOST_CENTRE_ROWS = 10_000
#: Queries that are held against the index at a time, and codes that are unpacked at a time.
QUERY_ROWS, CODE_ROWS = 2_048, 2_048


def usable(vector: Column) -> Column:
    """True for vectors that are neither null, empty nor zero and have only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(dimensions: int, seed: int = 3) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0]


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def encode(vectors: np.ndarray, centre: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distance to the centre, and the inner product of each unit vector with its own code."""
    offset = vectors - centre
    length = np.linalg.norm(offset, axis=1)
    unit = (offset / np.maximum(length, 1e-300)[:, None]) @ turned
    own = np.abs(unit).sum(axis=1) / np.sqrt(vectors.shape[1])
    return np.packbits(unit > 0, axis=1), length, np.maximum(own, 1e-9)


def distance_bounds(
    queries: np.ndarray, codes: np.ndarray, length: np.ndarray, own: np.ndarray, centre: np.ndarray, turned: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimated squared distances (queries x codes), and how far the true ones may lie below."""
    dimensions = queries.shape[1]
    offset = queries - centre
    reach = np.linalg.norm(offset, axis=1)
    signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    inner = (offset @ turned).astype(np.float32) @ signs.T / np.sqrt(dimensions) / own
    scale = 2 * length * reach[:, None]
    error = ERROR_BOUND * np.sqrt(np.maximum(1 / own**2 - 1, 0) / max(dimensions - 1, 1))
    return length**2 + reach[:, None] ** 2 - 2 * length * inner, scale * error


def index_vectors(rows: DataFrame, dimensions: int, centre: np.ndarray) -> DataFrame:
    """The stored index: (vec_id, embedding, code, length, own) of every row."""
    turned = rotation(dimensions)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, length, own = encode(_matrix(batch.column("embedding"), dimensions), centre, turned)
            packed = pa.array([c.tobytes() for c in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, packed, pa.array(length), pa.array(own)], ["vec_id", "embedding", "code", "length", "own"])

    kind = rows.schema["embedding"].dataType.simpleString()
    return written(rows.mapInArrow(coded, f"vec_id long, embedding {kind}, code binary, length double, own double"), "codes")


def _nearest(ids: np.ndarray, distances: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, distances))[:k]


def _searcher(query_ids: np.ndarray, queries: np.ndarray, centre: np.ndarray, k: int):
    dimensions = queries.shape[1]
    turned = rotation(dimensions)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0)) for _ in query_ids]
        for whole in batches:
            for at in range(0, whole.num_rows, CODE_ROWS):
                batch = whole.slice(at, CODE_ROWS)
                ids, vectors = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"), dimensions)
                codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
                guess, below = distance_bounds(queries, codes, *(batch.column(c).to_numpy() for c in ("length", "own")), centre, turned)
                guess[query_ids[:, None] == ids] = np.inf
                first = np.argpartition(guess, min(k, len(ids)) - 1, axis=1)[:, :k]
                for q, (known, far) in enumerate(best):
                    if len(known) < k:
                        near = np.sqrt(((vectors[first[q]] - queries[q]) ** 2).sum(axis=1))[ids[first[q]] != query_ids[q]]
                        limit = np.sort(np.concatenate([far, near]))[:k]
                        limit = limit[-1] if len(limit) == k else np.inf
                    else:
                        limit = far[-1]
                    hits = np.flatnonzero((guess[q] - below[q] <= limit**2 * (1 + 1e-6)) & (ids != query_ids[q]))
                    if len(hits):
                        exact = np.sqrt(((vectors[hits] - queries[q]) ** 2).sum(axis=1))
                        all_ids, all_far = np.concatenate([known, ids[hits]]), np.concatenate([far, exact])
                        keep = _nearest(all_ids, all_far, k)
                        best[q] = all_ids[keep], all_far[keep]
        sizes = [len(ids) for ids, _ in best]
        yield pa.record_batch(
            [pa.array(np.repeat(query_ids, sizes)), *(pa.array(np.concatenate([b[i] for b in best])) for i in (0, 1))], ["query_id", "vec_id", "score"]
        )

    return search


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest other rows for each query row of ``rows`` (vec_id, embedding).

    ``score`` is the Euclidean distance in double precision, ties go to the smaller vec_id. Rows that
    are not ``usable``, have a null id or another number of dimensions than most take no part. A query
    doesn't find rows with its own id. With no more than k other rows, all are returned.
    """
    good = rows.select(F.col("vec_id").cast("long"), "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    sizes = good.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if sizes is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimensions, n = sizes
    good = good.where(F.size("embedding") == dimensions)
    sample = good.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) < 1_000_003 * min(1.0, MOST_CENTRE_ROWS / n)).select("embedding").toArrow()
    centre = _matrix(sample["embedding"].combine_chunks(), dimensions).mean(axis=0) if sample.num_rows else np.zeros(dimensions)
    index = index_vectors(good, dimensions, centre)
    queries = index.where(is_query)
    blocks = 1 + queries.count() // QUERY_ROWS
    found = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "embedding").dropDuplicates(["vec_id"]).toArrow()
        if part.num_rows:
            search = _searcher(part["vec_id"].to_numpy(), _matrix(part["embedding"].combine_chunks(), dimensions), centre, k)
            own = index.mapInArrow(search, "query_id long, vec_id long, score double")
            found = own if found is None else found.union(own)
    if found is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors for every hundredth vector of the folder."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
