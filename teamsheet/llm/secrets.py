"""Finds credentials in text by patterns and by how random a string looks.

Three patterns find assigned passwords and tokens, access key ids and long hexadecimal strings. Other
long strings are judged by two Markov models of neighbouring characters, one of random strings and
one of ordinary identifiers. A string is reported if the first explains it much better. Both models
are tables of counts, learned from what the patterns find and from the words around it.

Everything runs as SQL expressions. Positions are code points, with the end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
RANDOM = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
LEAST_ASSIGNED = 6

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Log-likelihood ratio, in nats, from which a string counts as random.
LEAST_RATIO = 15.0
PRIOR_PAIRS = 20
#: Least share of the prior in what follows a character, so that a rare pair weighs the same in a corpus of any size.
PRIOR_SHARE = 0.005

SPAN = "struct<start:int,kind:int,end:int>"


def _spans(text: Column, matches: Column, pattern: str, kind: int) -> Column:
    """The place of every match: the lengths of the matches and of the pieces between them add up to it."""
    pieces = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(seen: Column, pair: Column) -> Column:
        begin = seen["at"] + F.char_length(pair["piece"])
        end = begin + F.char_length(pair["match"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(pieces, 1, F.size(matches)), matches, lambda p, m: F.struct(p.alias("piece"), m.alias("match")))
    found = F.aggregate(pairs, start, add, lambda seen: seen["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def with_base_spans(docs: DataFrame) -> DataFrame:
    """Adds ``base``, the spans of the three patterns by start and kind. A null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.withColumn("_text", text)
    for kind, pattern in enumerate((ASSIGN, ACCESS, HEX)):
        found = found.withColumn(f"_m{kind}", _matches(F.col("_text"), pattern))
    assigned = F.col("_m0")
    spans = [_spans(F.col("_text"), F.col(f"_m{kind}"), p, kind) for kind, p in enumerate((ASSIGN, ACCESS, HEX))]
    long_enough = F.transform(assigned, lambda m: F.char_length(F.regexp_extract(m, ASSIGN, 2)) >= LEAST_ASSIGNED)
    kept = F.filter(F.arrays_zip(spans[0].alias("span"), long_enough.alias("keep")), lambda x: x["keep"])
    spans[0] = F.transform(kept, lambda x: x["span"])
    return found.withColumn("base", F.array_sort(F.concat(*spans))).drop("_m0", "_m1", "_m2", "_text")


def _neighbours(string: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Every two neighbouring characters of a string, combined. The string is taken apart once, however long it is."""
    shifted = [F.split(part, "") for part in (string, F.substring(string, F.lit(2), F.char_length(string)))]
    return F.zip_with(F.slice(shifted[0], F.lit(1), F.char_length(string) - 1), F.slice(shifted[1], F.lit(1), F.char_length(string) - 1), combine)


def _pair_counts(strings: DataFrame) -> dict[str, int]:
    """How often each two characters are neighbours in the column ``string``. At most 66 x 66 rows.

    Equal strings are counted first, so that each is taken apart once.
    """
    counted = strings.where(F.char_length("string") > 1).groupBy("string").count()
    pairs = _neighbours(F.col("string"), lambda a, b: F.concat(a, b))
    return {r.pair: r.n for r in counted.select("count", F.explode(pairs).alias("pair")).groupBy("pair").agg(F.sum("count").alias("n")).collect()}


def log_ratios(random: dict[str, int], ordinary: dict[str, int]) -> list[float]:
    """Log of P(next | character) in random strings over that in ordinary ones, by the places in ALPHABET.

    Every character starts with PRIOR_PAIRS pairs, or PRIOR_SHARE of its own if these are more, spread evenly
    over its successors. The model of random strings is also half even, as those that the patterns find show
    few of the possible alphabets.
    """

    def chances(counts: dict[str, int], a: str) -> list[float]:
        own = [counts.get(a + b, 0) for b in ALPHABET]
        prior = max(PRIOR_PAIRS, PRIOR_SHARE * sum(own))
        return [(n + prior / len(ALPHABET)) / (sum(own) + prior) for n in own]

    return [round(math.log((p + 1 / len(ALPHABET)) / 2 / q), 2) for a in ALPHABET for p, q in zip(chances(random, a), chances(ordinary, a))]


def learned_ratios(docs: DataFrame) -> list[float]:
    """Trains both models on all documents: on the values that the patterns find, and on the words around them."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    labelled = docs.select(
        F.explode(F.concat(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), _matches(text, ACCESS), _matches(text, HEX))).alias("string")
    )
    plain = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, ASSIGN, " "), ACCESS, " "), HEX, " ")
    words = docs.select(F.explode(_matches(plain, "[A-Za-z0-9_-]{2,}")).alias("string"))
    return log_ratios(_pair_counts(labelled.where(F.char_length("string") >= 16)), _pair_counts(words))


def with_random_spans(found: DataFrame, ratios: list[float]) -> DataFrame:
    """Adds ``spans``: those in ``base`` and every random-looking string that touches none of them."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def ratio(string: Column) -> Column:
        def step(a: Column, b: Column) -> Column:
            a, b = (F.instr(F.lit(ALPHABET), x) - 1 for x in (a, b))
            return F.get(table, a * len(ALPHABET) + b)

        return F.aggregate(_neighbours(string, step), F.lit(0.0), lambda total, x: total + x)

    rows = found.withColumn("_strings", _matches(text, RANDOM))
    judged = F.arrays_zip(
        _spans(text, F.col("_strings"), RANDOM, 3).alias("span"), F.transform("_strings", lambda s: ratio(s) >= LEAST_RATIO).alias("random")
    )
    apart = lambda x: ~F.exists("base", lambda b: (b["start"] < x["span"]["end"]) & (x["span"]["start"] < b["end"]))
    added = F.transform(F.filter(judged, lambda x: x["random"] & apart(x)), lambda x: x["span"])
    return rows.withColumn("spans", F.array_sort(F.concat("base", added))).drop("_strings")


def found_secrets(docs: DataFrame) -> DataFrame:
    """Adds the arrays ``base`` and ``spans`` of (start, kind, end) to every row of ``docs`` (doc_id, text).

    ``kind`` is a place in KINDS. A null or empty text has no spans. The rows keep all other columns,
    except that columns named base or spans are replaced.
    """
    return with_random_spans(with_base_spans(docs), learned_ratios(docs))


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each span, or group of overlapping spans, replaced by the mark."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def cut(seen: Column, span: Column) -> Column:
        plain = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        out = F.when(span["start"] >= seen["at"], F.concat(seen["out"], plain, F.lit(mark))).otherwise(seen["out"])
        return F.struct(out.alias("out"), F.greatest(seen["at"], span["end"]).alias("at"))

    whole = F.aggregate(spans, start, cut, lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def span_list(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and place of the secrets in every document of the folder."""
    found = found_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
