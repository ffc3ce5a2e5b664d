"""Judges text quality by rules that vote, without labels.

Each rule calls a text good, calls it poor, or abstains. No rule is right everywhere, so a text isn't
rejected for failing one of them. Instead, expectation-maximisation looks at which votes go together over
all documents and estimates how often each rule is right on good and on poor texts. Together with the share
of good texts this gives the probability that a text with certain votes is good.

Everything runs as SQL expressions. Only the number of documents with each combination of votes, at most
3 to the power of the number of rules, reaches the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teamsheet.llm.tables import written

LEAST_WORDS = 50
#: Percentage of a text's words in repeated windows from which it fails whatever the rules say.
MOST_REPEATED = 50
WINDOW_WORDS = 3

#: For each rule, a measure and two limits on it. Below the first the text looks good, from the second on it looks
#: poor, and in between the rule abstains. A measure is null, and the rule abstains, where it says nothing.
RULES: dict[str, tuple[str, float, float]] = {
    "symbols": ("n_symbols / n_words", 0.05, 0.2),
    "capitals": ("n_capitals / n_words", 0.6, 2.0),
    "exclamations": ("n_exclamations / n_words", 0.05, 0.2),
    "repeated words": ("n_repeat_words / n_words", 0.2, 0.4),
    "repeated lines": ("CASE WHEN n_lines > 1 THEN n_dup_lines / n_lines END", 0.1, 0.3),
    "long words": ("word_chars / n_words", 9.0, 14.0),
    "many marks": ("n_marked / n_words", 0.3, 0.45),
    "few marks": ("n_words / (1 + n_marked)", 50.0, 120.0),
}
GOOD, ABSTAIN, POOR = 0, 1, 2

#: What is expected of a rule beforehand: how often it is right on good and on poor texts. This weighs as much as
#: votes on the given share of all documents.
EXPECTED_RIGHT = {GOOD: 0.98, POOR: 0.5}
EXPECTED_WEIGHT = 0.05
EXPECTED_GOOD = 0.8
ROUNDS = 100


def _pairs(values: str, combine: Callable[[Column, Column], Column]) -> Column:
    """Every two neighbours of an array, combined."""
    n = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(values, F.lit(2), n), combine)


def with_measures(docs: DataFrame) -> DataFrame:
    """Adds the counts that the rules need, all over the whole text. A null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counts = {
        "n_symbols": r"[#*$%&|<>]", "n_capitals": r"\p{Lu}", "n_exclamations": "[!?]",
        "n_marked": r"[^\p{L}\p{N}\x20\x09-\x0D](?![^\x20\x09-\x0D])",
    }
    counted = docs.withColumns({name: F.regexp_count(text, F.lit(pattern)).cast("long") for name, pattern in counts.items()})
    split = counted.withColumns(
        {"_words": F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))}
    )
    size = F.greatest(F.size("_words") - WINDOW_WORDS + 1, F.lit(0))
    shifted = [F.slice("_words", F.lit(1 + k), size).alias(str(k)) for k in range(WINDOW_WORDS)]
    sized = split.withColumns(
        {
            "n_words": F.size("_words").cast("long"), "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"), "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.transform(F.arrays_zip(*shifted), lambda window: F.xxhash64(window)),
        }
    )
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = sized.withColumn("_placed", F.when(repeats, placed))
    equal = _pairs("_placed", lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    starts = ordered.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda x: x.isNotNull())))))
    covered = F.aggregate(_pairs("_starts", lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS))), F.lit(WINDOW_WORDS), lambda total, x: total + x)
    return starts.withColumn("n_repeat_words", F.coalesce(F.when(F.size("_starts") > 0, covered), F.lit(0)).cast("long")).drop(
        "_words", "_lines", "_windows", "_placed", "_starts"
    )


def with_votes(measured: DataFrame) -> DataFrame:
    """Adds ``votes``, a text with one digit for each rule: GOOD, ABSTAIN or POOR. A text without words gets no vote."""

    def vote(measure: str, good: float, poor: float) -> Column:
        x = F.when(F.col("n_words") > 0, F.expr(measure))
        return F.when(x < good, F.lit(str(GOOD))).when(x >= poor, F.lit(str(POOR))).otherwise(F.lit(str(ABSTAIN)))

    return measured.withColumn("votes", F.concat(*(vote(*rule) for rule in RULES.values())))


class Model(NamedTuple):
    """The share of good texts, and how often each rule is right when it votes on a good and on a poor text."""

    good: float
    right: list[dict[int, float]]

    def log_odds(self, votes: str) -> float:
        """Log of the odds that a text with these votes is good."""
        return math.log(self.good / (1 - self.good)) + sum(self.weight(rule, int(vote)) for rule, vote in enumerate(votes))

    def weight(self, rule: int, vote: int) -> float:
        """What a rule's vote adds to the log odds."""
        good, poor = self.right[rule][GOOD], self.right[rule][POOR]
        return {GOOD: math.log(good / (1 - poor)), ABSTAIN: 0.0, POOR: math.log((1 - good) / poor)}[vote]


def estimated(counts: dict[str, int], rules: int = len(RULES)) -> Model:
    """Fits the model to the number of documents with each combination of votes, by expectation-maximisation.

    Every round first takes the model's word for how many documents of each combination are good, and then
    counts how often the rules were right. Without documents, what is expected beforehand stays.
    """
    total = sum(counts.values())
    model = Model(EXPECTED_GOOD, [dict(EXPECTED_RIGHT) for _ in range(rules)])
    for _ in range(ROUNDS if total else 0):
        chances = {votes: 1 / (1 + math.exp(-model.log_odds(votes))) for votes in counts}
        good = sum(n * chances[votes] for votes, n in counts.items()) / total
        right = []
        for rule in range(rules):
            cast, hits = dict.fromkeys((GOOD, POOR), EXPECTED_WEIGHT), {kind: EXPECTED_WEIGHT * x for kind, x in EXPECTED_RIGHT.items()}
            for votes, n in counts.items():
                if int(votes[rule]) != ABSTAIN:
                    for kind, share in ((GOOD, chances[votes]), (POOR, 1 - chances[votes])):
                        cast[kind] += share * n / total
                        hits[kind] += share * n / total * (int(votes[rule]) == kind)
            right.append({kind: min(max(hits[kind] / cast[kind], 1e-6), 1 - 1e-6) for kind in cast})
        model = Model((good + EXPECTED_WEIGHT * EXPECTED_GOOD) / (1 + EXPECTED_WEIGHT), right)
    return model


def judged_texts(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text).

    Adds n_words, word_chars, n_symbols, n_dup_lines (lines that repeat an earlier one), n_repeat_words (words in
    3-word windows that the text holds more than once), the ``votes`` of RULES and ``probability``, that the text
    is good. base_failed marks texts with fewer than LEAST_WORDS words, or with more than MOST_REPEATED percent of
    their words in repeated windows; ``kept`` is true for the others if their probability is at least ``least``.

    Null, empty and blank texts have no words, fail and get the share of good texts as probability. Repeated rows
    are judged, and counted for the estimate, one by one. A null doc_id is kept as it is. Other columns are ignored.
    """
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    voted = written(with_votes(with_measures(docs.select("doc_id", "text"))).select("doc_id", *measures, "votes"), "votes")
    model = estimated({r.votes: r["count"] for r in voted.groupBy("votes").count().collect()})
    odds = F.lit(math.log(model.good / (1 - model.good)))
    for rule in range(len(RULES)):
        vote = F.substring("votes", rule + 1, 1)
        odds = odds + F.when(vote == str(GOOD), model.weight(rule, GOOD)).when(vote == str(POOR), model.weight(rule, POOR)).otherwise(0.0)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = voted.withColumn("probability", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~failed & (F.col("probability") >= least))


def document_quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document of the folder."""
    return judged_texts(spark.read.parquet(f"{folder}/documents.parquet")).drop("votes")
