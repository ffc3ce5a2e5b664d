"""Turns raw documents into a training mix: clean, without repeats, benchmark text or secrets.

``run(spark, folder)`` applies the stages in order to ``<folder>/documents.parquet``. Every stage reads
what the one before it wrote to the shared checkpoint folder, so a lost executor costs little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teamsheet.llm.bloom import without
from teamsheet.llm.decontamination import benchmark_hits
from teamsheet.llm.mixing import mixed_sources, mixed_texts
from teamsheet.llm.near_duplicates import near_duplicates
from teamsheet.llm.secrets import found_secrets, redacted
from teamsheet.llm.tables import packed, settled, whole_row, written
from teamsheet.llm.toxicity import toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that the classifier calls toxic."""
    scored = toxicity_scores(docs.select(whole_row(docs), "doc_id", "text"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.where("predicted = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near copies: that with the smallest doc_id, null last."""
    rows = packed(docs)

    def copies() -> DataFrame:
        found = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("key"), "component_id")
        groups = written(found.join(rows.select("key", "row.doc_id"), "key"), "groups")
        first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
        return groups.select("key").join(first.select("first.key"), "key", "left_anti")

    return without(rows, "key", settled(spark, copies, "copies")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that contain a passage of a benchmark item."""
    rows = packed(docs)

    def contaminated() -> DataFrame:
        hits = benchmark_hits(rows.select(F.col("key").alias("doc_id"), "row.text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
        return hits.where("n_hit > 0").select("doc_id")

    return without(rows, "key", settled(spark, contaminated, "contaminated")).select("row.*")


def _with_text(row: Column, columns: list[str], text: Column) -> Column:
    """The packed row with another text, and its length in ``n_chars`` if there is such a column."""
    changed = row.withField("text", text)
    return changed.withField("n_chars", F.char_length(text).cast("long")) if "n_chars" in columns else changed


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces every secret by a mark. All documents stay."""
    found = found_secrets(docs.select(whole_row(docs), "text")).withColumn("text", redacted(F.col("text"), F.col("spans")))
    row = F.when(F.size("spans") > 0, _with_text(F.col("row"), docs.columns, F.col("text"))).otherwise(F.col("row"))
    return found.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The texts of the mix, with their number of words in ``taken``.

    A document is repeated for every epoch of its source, and the copy at the end of the source's budget is
    cut there, so that the words of each source add up to its target. If the documents have a column ``taken``
    of their own, it stays and the number stands in ``taken_``.
    """
    rows = packed(docs)
    plan = mixed_sources(rows.select("key", "row.doc_id", "row.source", "row.text"), others=("key",))
    mix = mixed_texts(rows.select("key", "row", "row.text", F.lit(None).cast("long").alias("n_chars")), plan, "key")
    count = "taken"
    while count in docs.columns:
        count += "_"
    row = F.when(F.col("n_chars").isNotNull(), _with_text(F.col("row"), docs.columns, F.col("text"))).otherwise(F.col("row"))
    return mix.select(row.alias("row"), F.col("taken").alias(count)).select("row.*", count)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
