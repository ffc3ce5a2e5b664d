"""Operators on documents, against plain Python versions on small made-up rows."""

from __future__ import annotations

import base64
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from teamsheet.llm import decontamination, mixing, near_duplicates, quality, secrets, toxicity, words

DOCS = "doc_id long, text string, source string"


def _folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _made_up_texts(seed=1, n=60):
    """Random texts with copies, near copies, nulls, blanks and one long text."""
    rng = random.Random(seed)
    base = [" ".join(rng.choice("ab cé de fgh ij k lm no pq".split()) + str(rng.randrange(30)) for _ in range(rng.randrange(1, 80))) for _ in range(n)]
    near = [" ".join(w if rng.random() > 0.03 else "Changed" for w in t.split(" ")) for t in base * 2]
    return [*base, *near, base[0].upper(), base[1], None, "", " \n\t", "one", "One", "x " * 30_000]


def _near_duplicates_by_hand(texts):
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", _folded(text))
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    root = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_hashed_words_follow_the_text(monkeypatch):
    monkeypatch.setattr(words, "_SEGMENT", 32)
    texts = [*_made_up_texts(), "é" * 90]
    hashes, bounds = words.hashed_words(pa.array(texts))
    known = {}
    for text, start, end in zip(texts, bounds, bounds[1:]):
        own = re.findall(r"[^\x20\x09-\x0D]+", _folded(text))
        assert len(own) == end - start
        assert all(known.setdefault(w, h) == h for w, h in zip(own, hashes[start:end]))
    assert len(set(known.values())) == len(known)


def test_near_duplicates_equal_all_pairs(spark):
    texts = _made_up_texts()
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == _near_duplicates_by_hand(texts)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_hits_equal_a_plain_search(spark):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choice("abcdefgh") for _ in range(n))) for i, n in enumerate((12, 30, 10, 3, 1, 0))] + [(6, None), (10, "É1, b! c")]
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(40)) + "; " + (rng.choice(items)[1] or "") + ". End" for _ in range(40)] + [None, "", "é1 B C"]
    windows = {}
    token = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _folded(t).replace("É", "É"))
    for i, text in items:
        own = token(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[at : at + 10]), set()).add(str(i))
    want = {}
    for i, text in enumerate(texts):
        own, hit, found = token(text), set(), set()
        for window, ids in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= ids
        want[i] = (len(own), len(hit), sorted(found))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want


def test_slack_finds_terms_near_their_place(spark):
    docs = spark.createDataFrame([(1, "a b x c d"), (2, "a b x x x c d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    near = {r.doc_id for r in decontamination.benchmark_hits(docs, items, slack=1).where("n_hit > 0").collect()}
    assert near == {1}
    assert decontamination.benchmark_hits(docs, items).where("n_hit > 0").count() == 0


def test_proximity_does_not_depend_on_other_documents():
    rng = random.Random(8)
    texts = [[rng.choice("aaabbcd") for _ in range(rng.randrange(9))] for _ in range(300)]
    phrase, slack = "abcb", 1

    def found(group):
        flat, firsts = sum(group, []), np.cumsum([0, *map(len, group)])
        lists = [np.array([i for i, w in enumerate(flat) if w == term], int) for term in phrase]
        return [(place, start - firsts[place]) for start, place in zip(*decontamination.phrase_starts(lists, firsts, slack))] if all(map(len, lists)) else []

    near = lambda text, start, k: any(text[i] == phrase[k] for i in range(max(0, start + k - slack), min(len(text), start + k + slack + 1)))
    want = [(d, s) for d, text in enumerate(texts) for s, w in enumerate(text) if w == "a" and all(near(text, s, k) for k in range(1, len(phrase)))]
    assert want and found(texts) == want
    assert [(d, s) for d, text in enumerate(texts) for _, s in found([text])] == want


def test_secrets_are_found_and_redacted(spark):
    # Credentials made up for the test.
    key, token = "AKIA" + "Q7" * 8, "xK9fQzT2vLw8RbN4mYc7"
    texts = [f"é password: 'abc123!' and {key}", "token=short", "secret = password=hunter22", "f" * 24 + " 0" * 30, f"see {token} there", None, "",
             "an_ordinary_identifier_of_some_length"]
    plain = "the Ordinary identifier_of_some_length and another word that stands here, Quite Long Kept Names Too "
    training = [(i, f"API_KEY={random.Random(i).randbytes(12).hex()} {plain * 5}") for i in range(30)]
    docs, known = (spark.createDataFrame(rows, "doc_id long, text string") for rows in (list(enumerate(texts)), training))
    found = secrets.with_random_spans(secrets.with_base_spans(docs), secrets.learned_ratios(known))
    spans = {r.doc_id: r.s for r in found.select("doc_id", secrets.span_list(F.col("spans")).alias("s")).collect()}
    assert spans == {0: "assign:2:19,access:26:46", 1: "", 2: "assign:0:26", 3: "hex:0:24", 4: "random:4:24", 5: "", 6: "", 7: ""}
    clean = {r.doc_id: r.t for r in found.select("doc_id", secrets.redacted(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert clean[0] == "é [SECRET]!' and [SECRET]" and clean[4] == "see [SECRET] there" and clean[5] is None


def test_secrets_are_counted_by_kind(spark, scratch):
    # Credentials made up for the test.
    key, code = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [f"{code} token=abc1234", f"{key} {key} {code} {key}", "password: hunter22 secret=hunter23", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in secrets.document_secrets(spark, scratch).collect()}
    assert found == {0: (1, 0, 1), 1: (0, 3, 1), 2: (2, 0, 0), 3: (0, 0, 0)}


def test_mix_meets_every_target(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * (rng.randrange(20))), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(400)] + [(400, None, "d"), (3, "w w", "a")]
    got = mixing.mixed_sources(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == int(own[0].target)
        assert all(r.source_size == sum(x["size"] for x in own) and r.taken <= 2 * r["size"] for r in own)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))
    assert {r.source: r.target for r in got} == pytest.approx(_targets({r.source: r.source_size for r in got}))


def _targets(sizes):
    """Plain version of the targets: hand out words in small steps to all sources that can still give some."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    low, high = 0.0, 2.0 * sum(sizes.values()) + 1
    for _ in range(200):
        unit = (low + high) / 2
        given = sum(min(unit * weight[s], 2 * n) for s, n in sizes.items())
        low, high = (unit, high) if given < 1.5 * sum(sizes.values()) else (low, unit)
    return {s: min(high * weight[s], 2 * n) for s, n in sizes.items()}


def test_mix_with_very_many_sources_equals_the_broadcast_one(spark, monkeypatch):
    rows = [(i, "w " * (i % 9), None if i % 5 == 0 else f"site{i % 40}") for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    want = sorted(mixing.mixed_sources(docs).collect(), key=str)
    monkeypatch.setattr(mixing, "MOST_BROADCAST", 3)
    assert sorted(mixing.mixed_sources(docs).collect(), key=str) == want
    assert {r.source: r.target for r in want} == pytest.approx(_targets({r.source: r.source_size for r in want}))


def test_mix_spreads_rows_without_an_id(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 50)
    docs = spark.createDataFrame([(None, f"w{i} w", "a") for i in range(1_000)] + [(1, "w", "b")], DOCS)
    got = mixing.mixed_sources(docs).where("source = 'a'").select("size", "taken", "target").collect()
    assert len(got) == 1_000 and sum(r.taken for r in got) == int(got[0].target)
    places = docs.select(F.xxhash64("doc_id", "text", F.lit(0))).distinct().count()
    assert places == 1_001
    assert mixing.mixed_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("score", "label"), [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_classifiers_are_right_on_held_out_documents(spark, score, label):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    odd = spark.createDataFrame([(None, "no id"), (-1, None), (-2, "")], "doc_id long, text string")
    scored = score(docs.select("doc_id", "text").union(odd), labels).drop("text").cache()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    assert scored.count() == docs.count() + 3
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
    assert right > 0.97


def test_pipeline_keeps_the_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes
        assert kept.count() > 0.7 * docs.count()
        docs = spark.createDataFrame(kept.toArrow())
    assert corpus_pipeline.mix_sources(spark, docs, folder).where("taken <= 0").count() == 0


def test_columns_of_the_user_come_out_unchanged(spark, scratch):
    spark.createDataFrame([("q", "some item of the benchmark")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    own = ["score", "spans", "taken", "page-id", "key", "row", "a.b", "base", "size", "place"]
    rows = [(i, f"text number {i} of many api_key=abcdef{i}", "a", *(f"{c}{i}" for c in own)) for i in range(9)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *own])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        got = docs.collect()
        assert docs.columns[: len(own) + 3] == ["doc_id", "text", "source", *own]
        assert {r[0] for r in got} == set(range(9)) and all(r[3 + k] == f"{c}{r[0]}" for r in got for k, c in enumerate(own))
    assert docs.columns[-1] == "taken_" and {r["taken_"] for r in got} <= {1, 2, 3, 4, 5, 6} and all("abcdef" not in r.text for r in got)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).count() == 0


def test_mix_writes_as_many_words_as_each_source_should_give(spark):
    rng = random.Random(5)
    texts = [rng.choice(["", " \n"]) + rng.choice([" ", "\t\n"]).join(f"é{i}w{k}" for k in range(rng.randrange(30))) for i in range(300)]
    rows = [(i if i % 7 else None, t, rng.choice(["a", "b", "b", "b", "c", None]), len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (1, None, "a", None)], f"{DOCS}, n_chars long")
    mix = corpus_pipeline.mix_sources(spark, docs, "").collect()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    written = dict.fromkeys(sizes, 0)
    for r in mix:
        assert len(r.text.split()) == r.taken and len(r.text) == r.n_chars
        written[r.source] += r.taken
    assert written == {s: int(t + 1e-6) for s, t in _targets(sizes).items()}
    assert sum(r.text not in texts for r in mix) <= len(sizes)
    assert all(any(t.startswith(r.text) for t in texts) for r in mix)
    assert any(r.doc_id is None for r in mix)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(5, one), (5, one), (7, two), (7, three), (6, two + " more"), (None, three), (None, one), (None, "alone"), (None, "alone"), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(5, one), (6, two + " more"), (7, three), (None, "alone"), (8, None), (8, None)], key=str)


def test_every_stage_treats_rows_without_an_id_like_others(spark, scratch):
    # Texts and the password are made up for the test.
    passage, toxic = " ".join(f"item{i}" for i in range(12)), "vile hateful slur"
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    clean = [" ".join(f"word{random.Random(i).randrange(50)}n{k}" for k in range(20)) for i in range(80)]
    known = [(i, f"{toxic} {t}" if i < 40 else t, "a") for i, t in enumerate(clean)]

    def left(stage, texts, others=()):
        docs = spark.createDataFrame([*others, *((None, t, "a") for t in texts)], DOCS).withColumn("n_chars", F.char_length("text").cast("long"))
        return sorted(r.text for r in stage(spark, docs, scratch).where("doc_id is null").collect())

    assert left(corpus_pipeline.drop_toxic, [f"{toxic} {toxic}", "word1n1 word2n2"], known) == ["word1n1 word2n2"]
    assert left(corpus_pipeline.drop_near_duplicates, ["a b c d e f", "a b c d e f", "other"]) == ["a b c d e f", "other"]
    assert left(corpus_pipeline.drop_contaminated, [f"see {passage} there", "other"]) == ["other"]
    assert left(corpus_pipeline.redact_secrets, ["password: abc1234", "other"]) == ["[SECRET]", "other"]
    assert sum(len(t.split()) for t in left(corpus_pipeline.mix_sources, ["a b c d", "e f"])) == 9


def test_very_long_strings_are_judged_in_linear_time(spark):
    # An inline picture and a long name, made up for the test.
    noise = base64.b64encode(random.Random(3).randbytes(750_000)).decode().replace("=", "")
    docs = spark.createDataFrame([(1, f"see {noise} here"), (2, "plain_words_" * 80_000), (3, None)], "doc_id long, text string")
    started = time.monotonic()
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.found_secrets(docs).collect()}
    assert found == {1: [(4, 3, 4 + len(noise))], 2: [], 3: []}
    assert time.monotonic() - started < 60


def test_identifiers_of_a_small_source_are_not_taken_for_secrets(spark):
    # Identifiers and keys are made up for the test.
    name = "XQ-ZJ_VK-WQ_XJ-ZK_VQ"
    plain = "some ordinary identifier_of_some_length and other words that stand here " * 3
    rows = [(i, f"{name} " * 100 if i in (11, 12) else f"api_key={random.Random(i).randbytes(12).hex()} {plain}") for i in range(3_000)]
    found = secrets.found_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: len(r.spans) for r in found.where("doc_id in (10, 11, 12)").collect()} == {10: 2, 11: 0, 12: 0}
