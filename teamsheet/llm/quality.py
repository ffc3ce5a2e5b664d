"""Quality scores by a vote of the most similar labelled documents.

A text is described by its form, not its topic: how often each sequence of three character kinds
occurs, and how repetitive its words are. A truncated singular value decomposition of the labelled
texts gives a small space (latent semantic analysis). The labelled vectors there are few enough to
send to every task, where each document is compared with all of them, a block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamsheet.llm.samples import bounded_sample, held_out
from teamsheet.llm.words import hashed_words, slices, text_bytes

MOST_LABELLED = 6_000
DIMENSIONS = 64
NEIGHBOURS = 15
_KINDS = 16
_REPEATS = 8


def _character_kinds() -> np.ndarray:
    """Lower case, upper case, digit, beyond ASCII, line break, space, and ten groups of punctuation."""
    kinds = np.full(256, 3)
    for b in range(128):
        c = chr(b)
        kinds[b] = 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 4 if c == "\n" else 5 if c.isspace() else 6 + b % 10
    return kinds


_KIND_OF = _character_kinds()


def term_counts(column: pa.Array) -> np.ndarray:
    """One row of counts per text: sequences of three character kinds, then measures of repetition."""
    raw, bounds = text_bytes(column)
    kinds = _KIND_OF[raw].astype(np.int32)
    n, terms = len(bounds) - 1, _KINDS**3
    text = np.repeat(np.arange(n), np.diff(bounds))
    inside = text[2:] == text[:-2]
    codes = (kinds[:-2] * _KINDS + kinds[1:-1]) * _KINDS + kinds[2:]
    counts = np.bincount((text[2:] * terms + codes)[inside], minlength=n * terms).reshape(n, terms)
    words, firsts = hashed_words(column)
    repeats = np.zeros((n, _REPEATS))
    for i in range(n):
        own = words[firsts[i] : firsts[i + 1]]
        if len(own) > 1:
            repeats[i, 0] = (own[1:] == own[:-1]).sum()
            repeats[i, 1] = len(own) - len(np.unique(own))
            repeats[i, 2] = len(own)
    return np.hstack([counts, repeats])


class LatentSpace:
    """Damped term shares, weighted by rarity, on the leading singular vectors of the training texts."""

    def __init__(self, counts: np.ndarray) -> None:
        self.terms = np.flatnonzero((counts > 0).sum(axis=0) >= min(3, len(counts)))
        seen = (counts[:, self.terms] > 0).sum(axis=0)
        self.rarity = np.log((1 + len(counts)) / (1 + seen)) + 0.3
        weighted = self._weighted(counts)
        vectors = np.linalg.eigh(weighted.T @ weighted)[1]
        self.basis = vectors[:, ::-1][:, :DIMENSIONS].astype(np.float32)

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        total = np.maximum(counts[:, :-_REPEATS].sum(axis=1, keepdims=True), 1)
        return (np.sqrt(counts[:, self.terms] / total) * self.rarity).astype(np.float32)

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors, or zero for a text without terms."""
        placed = self._weighted(counts) @ self.basis
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)


def vote(vectors: np.ndarray, labelled: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The share of good labels among the nearest labelled vectors, weighted by cosine similarity.

    Where no neighbour is similar at all, the share among all labelled texts is the score.
    """
    scores = np.empty(len(vectors))
    for at in range(0, len(vectors), 1024):
        near = vectors[at : at + 1024] @ labelled.T
        best = np.argpartition(-near, min(NEIGHBOURS, len(labels)) - 1, axis=1)[:, :NEIGHBOURS]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(float) ** 8
        total = weight.sum(axis=1)
        scores[at : at + 1024] = np.where(total > 0, (weight * labels[best]).sum(axis=1) / np.maximum(total, 1e-300), labels.mean())
    return np.clip(scores, 0, 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 4 << 20, 1_000):
        counts = [row.astype(np.float32).tobytes() for row in term_counts(batch.column("text"))]
        yield pa.record_batch([batch.column("quality"), pa.array(counts, pa.binary())], ["quality", "counts"])


def fit(labelled: DataFrame) -> tuple[LatentSpace, np.ndarray, np.ndarray] | None:
    """The space, the labelled vectors and their labels, from rows (text, quality) that fit the driver."""
    rows = labelled.select("text", F.col("quality").cast("int"))
    table = rows.mapInArrow(_counted, "quality int, counts binary").toArrow()
    if not table.num_rows:
        return None
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.float32).reshape(table.num_rows, -1)
    space = LatentSpace(counts)
    return space, space.vectors(counts), table["quality"].to_numpy().astype(float)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, held_out, score, predicted) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality) marks good documents with 1; held-out documents teach nothing. A null
    or empty text gets the share of good labels, and so does every text if nothing is labelled (then 0.5).
    """
    texts = docs.select("doc_id", F.col("text").cast("string")).withColumn("held_out", held_out(F.col("doc_id")))
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    taught = F.broadcast(bounded_sample(known, MOST_LABELLED))
    model = docs.sparkSession.sparkContext.broadcast(fit(texts.where("not held_out").join(taught, "doc_id")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in slices(batches, "text", 4 << 20, 1_000):
            found = np.full(batch.num_rows, 0.5)
            if known:
                space, vectors, marks = known
                found = vote(space.vectors(term_counts(batch.column("text"))), vectors, marks)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "score"])

    scored = texts.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document of the folder."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return quality_scores(docs, labels).drop("text")
