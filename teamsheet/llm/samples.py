"""Bounded, repeatable samples of labelled documents for models that are trained on the Spark driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels no model may see. A null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def bounded_sample(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows at most, drawn by a hash of doc_id, or all rows if there are fewer."""
    share = most / max(most, rows.count())
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_003)) < share * 1_000_003)
