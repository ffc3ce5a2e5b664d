"""Mixes sources to target weights, cutting each source at its exact word budget.

Every document gets a hash-random place in its source. The place is a number, so a source of any size
is cut into ranges of places, and a prefix sum over the ranges' word counts gives every range its
offset. Only then are the documents within a range put in order. No source is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from teamsheet.functions.ranking import distributed_rank
from teamsheet.session import ensure_checkpoint_dir

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2
#: Documents in a range of places.
RANGE_ROWS = 5_000
#: Most sources whose sizes and targets are sent to every task.
MOST_BROADCAST = 100_000
SALTS = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word and the white space after it."""
    words = F.regexp_extract_all(text, F.lit(r"(?:^[\x20\x09-\x0D]++)?[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), n.cast("int")), "")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most_epochs: float) -> DataFrame:
    """Adds ``target``, the words to take from a source, to every row of ``sources`` (source, source_size).

    Sources in order of code point, null last, have the weights in turn. A source gives at most
    most_epochs times its size; what it can't give is shared by weight among those that still can.
    """
    ranked = distributed_rank(sources, [], [F.col("source").asc_nulls_last()], "turn")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("turn") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = ranked.withColumns({"weight": weight, "most": F.lit(float(most_epochs)) * F.col("source_size")}).drop("turn").checkpoint()
    unit, known = 0.0, -1
    while True:
        # Words for a weight of one, from what the sources that are used up leave to the others.
        full = F.col("most") <= F.lit(unit) * F.col("weight")
        sums = weighed.agg(
            F.sum("source_size").alias("size"), F.sum(F.when(full, F.col("most")).otherwise(0.0)).alias("given"),
            F.sum(F.when(~full, F.col("weight"))).alias("free"), F.count_if(full).alias("full"),
        ).first()
        if sums.full == known or not sums.free:
            return weighed.withColumn("target", F.when(full, F.col("most")).otherwise(F.lit(unit) * F.col("weight"))).drop("weight", "most")
        unit, known = (share * sums.size - sums.given) / sums.free, sums.full


def _with_source_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Joins every row to its source's row in ``plan``. With too many sources to broadcast, each source is spread over SALTS keys."""
    same = F.col("source").eqNullSafe(F.col("_source"))
    if plan.count() <= MOST_BROADCAST:
        return rows.join(F.broadcast(plan), same).drop("_source")
    spread = plan.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(spread, same & (F.pmod("place", F.lit(SALTS)) == F.col("_salt"))).drop("_source", "_salt")


def mixed_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_epochs: float = MOST_EPOCHS, seed: int = 0,
    others: tuple[str, ...] = (),
) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for every row of ``docs`` (doc_id, source, text).

    ``taken`` is the number of the document's words in the mix: whole epochs of its source, then the
    part that lies before the cut in the last one. It adds up to each source's target, rounded down. A
    null or blank text has no words and is never taken. Rows that repeat a doc_id, or have none, are taken
    one by one. Columns named in ``others`` are kept too.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # The text is part of the place, so that rows without an id don't all meet in one range.
    place = F.xxhash64("doc_id", "text", F.lit(seed)).alias("place")
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"), place, *others).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), (1 + F.floor(F.count("*") / RANGE_ROWS)).alias("ranges"))
    plan = source_targets(sources, weights, share, most_epochs).withColumnRenamed("source", "_source")
    width = F.lit(2.0**64) / F.col("ranges")
    ranged = _with_source_plan(sized, plan).withColumn(
        "range", F.floor((F.col("place").cast("double") + F.lit(2.0**63)) / width)
    )
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
    offsets = sums.select(
        F.col("source").alias("_s"), F.col("range").alias("_r"),
        (F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")).alias("offset"),
    )
    within = Window.partitionBy("source", "range").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("range") == F.col("_r")))
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("offset") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), *others)


def mixed_texts(docs: DataFrame, plan: DataFrame, key: str) -> DataFrame:
    """The texts of the mix: every row of ``docs`` once for each epoch that takes it, with its words in ``taken``.

    ``plan`` (key, size, taken) has the words to take of each row. What is left after whole copies becomes
    a copy that is cut after so many words. ``key`` must be unique and not null in both tables.
    """
    copies = F.transform(
        F.sequence(F.lit(0).cast("long"), F.floor((F.col("_taken") - 1) / F.col("_size"))), lambda i: F.least("_size", F.col("_taken") - i * F.col("_size"))
    )
    wanted = plan.where("taken > 0").select(key, F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    rows = docs.join(wanted, key).withColumn("taken", F.explode(copies))
    cut = F.col("taken") < F.col("_size")
    rows = rows.withColumn("text", F.when(cut, first_words(F.col("text"), F.col("taken"))).otherwise(F.col("text")))
    return rows.withColumn("n_chars", F.when(cut, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).drop("_size", "_taken")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document of the folder the mix takes."""
    return mixed_sources(spark.read.parquet(f"{folder}/documents.parquet")).drop("source")
