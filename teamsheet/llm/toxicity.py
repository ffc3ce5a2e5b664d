"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

No document is ever taken as clean: the classifier sees confirmed toxic texts and a plain sample of
all texts, some of which are toxic too. Knowing the share of toxic texts (the class prior), the loss
on clean text follows as the loss on the plain sample less the part that toxic texts have in it. That
difference is kept from falling below zero, which would be overfitting (the non-negative risk).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teamsheet.llm.samples import bounded_sample, held_out
from teamsheet.llm.words import PUNCTUATION, hashed_words, mixed, slices

VOCABULARY = 1024
#: Standard errors by which a word must be more frequent in confirmed texts than in others.
LEAST_EXCESS = 3.0
EPOCHS = 600
STEM_BYTES = 4


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every word and, for inflected and compound forms, its beginning; bounds as in hashed_words."""
    words, bounds = hashed_words(column, PUNCTUATION)
    stems = mixed(hashed_words(column, PUNCTUATION, STEM_BYTES)[0])
    return np.column_stack([words, stems]).ravel(), bounds * 2


def _word_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, confirmed, n): in how many texts of a slice each word occurs."""
    for batch in slices(batches, "text", most_rows=5_000):
        words, bounds = _tokens(batch.column("text"))
        confirmed = np.asarray(batch.column("confirmed").to_pylist(), bool)
        for kind in (False, True):
            own = [np.unique(words[bounds[i] : bounds[i + 1]]) for i in np.flatnonzero(confirmed == kind)]
            found, n = np.unique(np.concatenate(own or [words[:0]]), return_counts=True)
            yield pa.record_batch(
                [pa.array(found.view(np.int64)), pa.array(np.full(len(n), kind)), pa.array(n.astype(np.int64))], ["word", "confirmed", "n"]
            )


def _counts(words: np.ndarray, bounds: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Log of 1 + how often each text has each word of the sorted vocabulary."""
    at = np.searchsorted(vocabulary, words)
    at[at == len(vocabulary)] = 0
    known = np.flatnonzero(vocabulary[at] == words) if len(vocabulary) else np.empty(0, int)
    text = np.searchsorted(bounds, known, "right") - 1
    n = np.bincount(text * len(vocabulary) + at[known], minlength=(len(bounds) - 1) * len(vocabulary))
    return np.log1p(n, dtype=np.float32).astype(np.float16).reshape(len(bounds) - 1, len(vocabulary))


def _inputs(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Damped word counts, and the length of the text so that chance hits in long texts weigh less."""
    return np.column_stack([counts.astype(np.float32), np.log1p(sizes).astype(np.float32) / 10])


def train(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0) -> np.ndarray:
    """Weights and bias that minimise the non-negative positive-unlabelled risk with the logistic loss."""
    p, u = positive, unlabelled
    w = np.zeros(p.shape[1] + 1, np.float32)
    total = lambda shares, x: np.append(shares @ x, shares.sum()) / len(x)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, EPOCHS + 1):
        fp, fu = (1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30))) for x in (p, u))
        clean_risk = -np.log(1 - fu + 1e-9).mean() + prior * np.log(1 - fp + 1e-9).mean()
        toxic_part = -prior * total(1 - fp, p)
        clean_part = total(fu, u) - prior * total(fp, p)
        slope = toxic_part + clean_part if clean_risk >= 0 else -clean_part
        slope[:-1] += 1e-4 * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return w


def fit(confirmed: DataFrame, texts: DataFrame, prior: float, most_unlabelled: int) -> tuple[np.ndarray, np.ndarray]:
    """(vocabulary, weights) from the confirmed and about most_unlabelled other documents (doc_id, text).

    The vocabulary is the words that are most over-represented in confirmed texts. Without
    confirmed documents it is empty and every text scores the prior.
    """
    rows = confirmed.select("text", F.lit(True).alias("confirmed"))
    rows = rows.union(bounded_sample(texts, most_unlabelled).select("text", F.lit(False)))
    n = {r.confirmed: r["count"] for r in rows.groupBy("confirmed").count().collect()}
    if not n.get(True) or not n.get(False):
        return np.empty(0, np.uint64), np.array([0, np.log(prior / (1 - prior))], np.float32)
    seen = rows.mapInArrow(_word_documents, "word long, confirmed boolean, n long").groupBy("word").agg(
        F.sum(F.when(F.col("confirmed"), F.col("n")).otherwise(0)).alias("p"), F.sum(F.when(~F.col("confirmed"), F.col("n")).otherwise(0)).alias("u")
    )
    share = (F.col("p") + F.col("u")) / (n[True] + n[False])
    error = F.sqrt(share * (1 - share) * (1 / n[True] + 1 / n[False])) + 1e-9
    excess = (F.col("p") / n[True] - F.col("u") / n[False]) / error
    top = seen.where(excess >= LEAST_EXCESS).orderBy(excess.desc(), "word").limit(VOCABULARY).collect()
    vocabulary = np.sort(np.array([r.word for r in top], np.int64).view(np.uint64))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", most_rows=5_000):
            words, bounds = _tokens(batch.column("text"))
            counts = [row.tobytes() for row in _counts(words, bounds, vocabulary)]
            yield pa.record_batch([batch.column("confirmed"), pa.array(np.diff(bounds)), pa.array(counts, pa.binary())], ["confirmed", "size", "counts"])

    table = rows.mapInArrow(counted, "confirmed boolean, size long, counts binary").toArrow()
    kind = np.asarray(table["confirmed"].to_pylist(), bool)
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.float16).reshape(len(kind), len(vocabulary))
    sizes = table["size"].to_numpy()
    del table
    return vocabulary, train(*(_inputs(counts[own], sizes[own]) for own in (kind, ~kind)), prior)


def scorer(vocabulary: np.ndarray, weights: np.ndarray) -> Callable[[Column], Column]:
    """The score as a function of the text column. Only the text goes to Python, and only the score comes back."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [np.empty(0)]
        for batch in slices([pa.record_batch([texts], ["text"])], "text", most_rows=5_000):
            words, bounds = _tokens(batch.column("text"))
            inputs = _inputs(_counts(words, bounds, vocabulary), np.diff(bounds))
            found.append(1 / (1 + np.exp(-np.clip(inputs @ weights[:-1] + weights[-1], -30, 30).astype(float))))
        return pa.array(np.concatenate(found))

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, most_confirmed: int = 5_000, most_unlabelled: int = 15_000) -> DataFrame:
    """Adds held_out, score and predicted to every row of ``docs`` (doc_id, text and any others).

    ``labels`` (doc_id, toxic) confirms toxic documents; held-out documents teach nothing. The class
    prior is the share of toxic documents among the labelled ones. The classifier is fitted to samples of
    about ``most_confirmed`` confirmed and ``most_unlabelled`` other documents, or to all if there are fewer. A null or empty text is scored as a
    text without any known word. Rows with a null doc_id are scored too. Columns that already have
    the names of the added ones are replaced.
    """
    taught = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = taught.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic_ids = F.broadcast(bounded_sample(taught.where("toxic = 1").select("doc_id").distinct(), most_confirmed))
    learnable = docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()).select("doc_id", F.col("text").cast("string"))
    model = fit(learnable.join(toxic_ids, "doc_id", "left_semi"), learnable, min(max(prior, 1e-6), 0.9), most_unlabelled)
    scored = docs.withColumn("held_out", held_out(F.col("doc_id"))).withColumn("score", scorer(*model)(F.col("text").cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document of the folder."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return toxicity_scores(docs.select("doc_id", "text"), labels).drop("text")
