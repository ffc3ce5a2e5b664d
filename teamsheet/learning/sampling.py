"""Reproducible sampling: copy numbers, exact shuffle ranks, folds, splits and undersampling.

Draws hash each row's content plus its copy number, never ``rand()``, so the
result does not depend on how rows are partitioned. Ranks are exact but are
computed without ever putting a whole class (or a large group of identical
rows) into one task:

* copies of a row are numbered 1..c from per-task counts and offsets;
* the shuffled order is cut into hash-range buckets that are ranked
  separately and shifted by the sizes of the earlier buckets.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teamsheet.functions.constants import SELECTION_FEATURES
from teamsheet.functions.hashing import key_hash

# Rows per ordered hash-range bucket aimed at when ranking (each bucket is sorted in one task).
BUCKET_ROWS = 1_000_000


# Copies of one row are regenerated in chunks of this size, each chunk in its own task.
COPY_CHUNK = 4096


def with_copy_numbers(df: DataFrame) -> DataFrame:
    """Number identical rows 1..c in a new ``copy_no`` column.

    Rows are reduced to (content, count) with map-side combining and then
    regenerated with their numbers, since copies are indistinguishable. A row
    repeated very many times is regenerated in chunks spread over tasks, so no
    task holds a whole group of copies.
    """
    cols = df.columns
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    chunks = counts.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_c") - 1) / F.lit(COPY_CHUNK)).cast("bigint")))
    )
    chunks = chunks.repartition(*[F.col(c) for c in cols], F.col("_chunk"))
    first = (F.col("_chunk") * F.lit(COPY_CHUNK) + F.lit(1)).cast("bigint")
    last = F.least(F.col("_c"), (F.col("_chunk") + F.lit(1)) * F.lit(COPY_CHUNK)).cast("bigint")
    return chunks.withColumn("copy_no", F.explode(F.sequence(first, last))).drop("_c", "_chunk")


def shuffle_rank(df: DataFrame, salt: str, by: list[str] | None = None, content: list[str] | None = None) -> DataFrame:
    """Add ``shuffle_rank`` (1..n within each ``by`` group) in a reproducible random order.

    The order key hashes the row content and its copy number. Rows are ranked
    within ordered hash-range buckets and shifted by the sizes of earlier
    buckets, which gives the same result as one ``row_number`` per group
    without a single-task window.
    """
    by = by or []
    content = content or [c for c in df.columns if c not in by]
    numbered = with_copy_numbers(df.select(*dict.fromkeys([*by, *content]))).checkpoint(eager=True)
    bits = min(24, max(6, math.ceil(math.log2(max(1, numbered.count()) / BUCKET_ROWS + 1))))
    key = key_hash(salt, *[F.col(c) for c in content], F.col("copy_no"))
    numbered = numbered.withColumn("_key", key).withColumn("_bucket", F.shiftright(F.col("_key"), 32 - bits))
    sizes = numbered.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    w_before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(w_before), F.lit(0))).drop("_size")
    order = [F.col("_key"), *[F.col(c).asc_nulls_first() for c in content], F.col("copy_no")]
    w_in = Window.partitionBy(*by, "_bucket").orderBy(*order)
    ranked = numbered.withColumn("_rn", F.row_number().over(w_in)).join(starts, [*by, "_bucket"], "inner")
    return ranked.withColumn("shuffle_rank", (F.col("_start") + F.col("_rn")).cast("bigint")).drop(
        "_key", "_bucket", "_rn", "_start"
    )


def feature_rows(training: DataFrame, features: list[str] = SELECTION_FEATURES) -> DataFrame:
    """Training rows with every stored model feature present; label = selected as a double."""
    present = " AND ".join(f"{c} IS NOT NULL" for c in features)
    return training.where(present).where(F.col("selected").isNotNull()).select(
        "name", *features, F.col("selected").cast("double").alias("label")
    )


def class_counts(rows: DataFrame, label: str = "label") -> dict[float, int]:
    """Row count per class (a tiny aggregate brought to the driver)."""
    return {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def minority_label(counts: dict[float, int]) -> tuple[float, int, int]:
    """(minority label, minority count, majority count); label 1 wins a tie."""
    n0, n1 = counts.get(0.0, 0), counts.get(1.0, 0)
    if n1 <= n0:
        return 1.0, n1, n0
    return 0.0, n0, n1


def stratified_folds(rows: DataFrame, k: int = 5, salt: str = "stratified_folds") -> DataFrame:
    """Add ``fold`` 0..k-1: a shuffled deal within each class, so shares are kept."""
    ranked = shuffle_rank(rows, salt, by=["label"])
    return ranked.withColumn("fold", ((F.col("shuffle_rank") - 1) % k).cast("bigint")).drop("shuffle_rank")


def shuffled_folds(rows: DataFrame, k: int = 3, salt: str = "shuffled_folds") -> DataFrame:
    """Add ``fold`` 0..k-1 over all rows regardless of class."""
    ranked = shuffle_rank(rows, salt)
    return ranked.withColumn("fold", ((F.col("shuffle_rank") - 1) % k).cast("bigint")).drop("shuffle_rank")


def holdout_split(rows: DataFrame, test_share: float = 0.2, salt: str = "holdout_split") -> DataFrame:
    """Add ``is_test``: exactly ceil(test_share * n) rows in a reproducible shuffle."""
    n = rows.count()
    n_test = math.ceil(Fraction(str(test_share)) * n)
    ranked = shuffle_rank(rows, salt)
    return ranked.withColumn("is_test", F.col("shuffle_rank") <= n_test).drop("shuffle_rank")


def random_undersample(rows: DataFrame, salt: str = "undersample") -> DataFrame:
    """Every minority row plus as many majority rows, drawn without replacement."""
    minority, m, _ = minority_label(class_counts(rows))
    ranked = shuffle_rank(rows, salt, by=["label"])
    keep = (F.col("label") == F.lit(minority)) | (F.col("shuffle_rank") <= m)
    return ranked.where(keep).drop("shuffle_rank", "copy_no")
